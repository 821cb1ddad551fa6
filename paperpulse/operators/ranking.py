"""Per-group top-k ranking and the derived chart metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.operators.sizing import get_shuffle_partitions
from paperpulse.sources.workspace import materialize

# A pie chart with more than seven wedges labels the six largest and lists the rest as "other".
MAX_FULLY_LABELLED = 7
LABELLED_WEDGES = 6

_CUTOFF_RANK = 600
_CUTOFF_MARGIN = 1.5


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order``. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    tie_breaker: str,
    limit: int,
) -> DataFrame:
    """Return each group's top ``limit`` rows by ``order``, then ``tie_breaker``, with a ``rank``.

    For small limits, Spark applies the group limit before the shuffle. For larger ones, groups are
    salted by ``tie_breaker`` and limited per salt first. That still leaves ``limit`` rows per salt,
    so pass wide rows through :func:`prefilter_top_n` if the limit is large.
    """
    if limit < 0:
        raise ValueError(f"The number of rows to keep cannot be negative: {limit}")

    def rank_and_limit(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy(*by, *salt_cols).orderBy(*order, tie_breaker)
        ranked = candidates.withColumn("rank", F.row_number().over(window))
        return ranked.filter(F.col("rank") <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, F.pmod(F.xxhash64(tie_breaker), get_shuffle_partitions(spark))
        )
    return rank_and_limit(df)


def prefilter_top_n(
    df: DataFrame, by: Sequence[str], sort_key: Column, limit: int
) -> DataFrame:
    """Keep each group's first ``limit`` rows by ascending ``sort_key``, plus roughly 50% more.

    Keys must be distinct. A cutoff for each large group is estimated from a hash-based sample of
    the keys, then a count verifies that it retains enough rows. Only keys are shuffled to do so.
    """
    by = list(by)
    keyed = df.withColumn("_key", sort_key)
    keys = materialize(keyed.select(*by, "_key"))
    stride = max(math.ceil(_CUTOFF_MARGIN * limit / _CUTOFF_RANK), 1)
    sample = keys.filter(F.pmod(F.xxhash64("_key"), stride) == 0)
    cutoffs = top_per_group(sample, by, [], "_key", _CUTOFF_RANK)
    cutoffs = cutoffs.filter(F.col("rank") == _CUTOFF_RANK).selectExpr(
        *by, "_key AS _cut_off"
    )
    within_cutoff = keys.join(materialize(cutoffs), by).filter("_key <= _cut_off")
    valid_cutoffs = (
        within_cutoff.groupBy(*by, "_cut_off")
        .count()
        .filter(F.col("count") >= limit)
        .drop("count")
    )
    candidates = keyed.join(materialize(valid_cutoffs), by, "left").filter(
        "_cut_off IS NULL OR _key <= _cut_off"
    )
    return candidates.select(*df.columns)


def with_chart_shares(top_terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``share_pct`` (of the group's top-term counts), the wedge ``rank`` and ``is_other``.

    Wedges are ordered by count and then term, both descending.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc("count"), F.desc("term"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.row_number().over(rank_window)
    exceeds_label_limit = F.count("*").over(group_window) > MAX_FULLY_LABELLED
    return top_terms.select(
        *by,
        "term",
        "count",
        (100.0 * F.col("count") / F.sum("count").over(group_window)).alias("share_pct"),
        rank.alias("rank"),
        (exceeds_label_limit & (rank > LABELLED_WEDGES)).alias("is_other"),
    )
