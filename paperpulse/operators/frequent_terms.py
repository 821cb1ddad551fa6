"""Find the most frequent terms per group without counting every distinct term.

Nearly all distinct terms are rare, so counts are first aggregated by hash bucket. A bucket's count
is an upper bound for each of its terms, so only terms in high-count buckets need an exact count.
The bucket settings affect performance only, not results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.ranking import top_per_group
from paperpulse.sources.workspace import materialize

BUCKETS_PER_GROUP = 2**14
SPARE_BUCKETS = 500
# All groups share one bucket id space, which bounds the size of any broadcast bucket list.
BUCKET_NUMBERS = 2**20


def most_frequent(
    rows: DataFrame, by: Sequence[str], term: str, limit: int
) -> DataFrame:
    """Return ``(*by, term, count, rank)`` for each group's top ``limit`` terms by row count.

    Ties are broken by term. The first pass counts ``rows`` per bucket, and the second counts the
    terms in the largest buckets. The count at rank ``limit`` is then the threshold that any other
    bucket must reach to be included in a third pass. Usually none does, and adaptive query
    execution skips that pass.
    """
    by, count_desc = list(by), [F.desc("count")]
    group_bucket = F.pmod(F.xxhash64(term), BUCKETS_PER_GROUP)
    hashed = rows.withColumn(
        "_bucket", F.pmod(F.xxhash64(*by, group_bucket), BUCKET_NUMBERS)
    )

    def count_terms(buckets: DataFrame) -> DataFrame:
        return (
            hashed.join(F.broadcast(buckets), "_bucket", "left_semi")
            .groupBy(*by, term)
            .count()
        )

    bucket_counts = materialize(hashed.groupBy(*by, "_bucket").count())
    top_buckets = top_per_group(
        bucket_counts, by, count_desc, "_bucket", limit + SPARE_BUCKETS
    )
    top_bucket_ids = materialize(top_buckets.select("_bucket").distinct())
    top_terms = materialize(
        top_per_group(count_terms(top_bucket_ids), by, count_desc, term, limit)
    )

    thresholds = top_terms.filter(F.col("rank") == limit).select(
        *by, F.col("count").alias("needed")
    )
    candidate_buckets = bucket_counts.join(thresholds, by, "left").filter(
        "needed IS NULL OR count >= needed"
    )
    extra_terms = count_terms(
        candidate_buckets.select("_bucket").subtract(top_bucket_ids)
    )
    return top_per_group(
        top_terms.drop("rank").union(extra_terms), by, count_desc, term, limit
    )
