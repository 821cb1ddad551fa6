"""Build and query bounded-size probabilistic sketches that can be stored and merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.lookup import Lookup
from paperpulse.operators.sizing import get_shuffle_partitions

# 2**14 registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# Even in the worst case, a count-min estimate exceeds the true count by 0.01% of the total with
# probability below 1/250.
COUNT_MIN_DEPTH = 3
COUNT_MIN_WIDTH = 2**16

# The error of a frequent-items sketch is at most this factor * total count / number of slots.
_FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate non-null strings into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )


def build_count_min_table(occurrences: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a count-min sketch of ``term`` per group, as ``(*by, cell, count)`` rows.

    Each group has at most depth * width rows, and tables are merged by summing their cell counts.
    Spark's built-in ``count_min_sketch`` can be created in a query but cannot be read in one.
    """
    cells = occurrences.withColumn("cell", _cells())
    return cells.groupBy(*by, "cell").agg(F.count("term").alias("count"))


def count_min_totals(sketch_table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact number of occurrences added to each sketch as ``total``."""
    first_row = sketch_table.filter(F.col("cell") < COUNT_MIN_WIDTH)
    return first_row.groupBy(*by).agg(F.sum("count").alias("total"))


def count_min_estimates(
    sketch_table: DataFrame, by: Sequence[str], terms: Lookup
) -> DataFrame:
    """Return ``total`` and an upper-bound estimate of ``occurrences`` per sketch and ``term``."""
    return (
        terms.repeat(count_min_totals(sketch_table, by), "term")
        .withColumn("cell", _cells())
        .join(sketch_table, [*by, "cell"], "left")
        .groupBy(*by, "term", "total")
        .agg(F.min(F.zeroifnull("count")).alias("occurrences"))
    )


def _cells() -> Column:
    """Explode ``term`` into its counter indices, one per row of the sketch."""
    cells = (
        row * COUNT_MIN_WIDTH + F.pmod(F.xxhash64(F.lit(row), "term"), COUNT_MIN_WIDTH)
        for row in range(COUNT_MIN_DEPTH)
    )
    return F.explode(F.array(*cells))


def estimate_frequent_terms(
    occurrences: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Estimate, in a single pass, which terms make up at least ``min_share`` of all occurrences.

    Count error is at most ``max_error`` times the exact ``total``. There are no false negatives,
    and no term with a share below ``min_share - max_error`` is returned. Each task builds one
    fixed-size sketch, and sketches are merged in two stages so that no task receives them all.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError("max_error must be positive and smaller than min_share")
    # Split the error budget: half for the sketch, half for lowering the cutoff below min_share.
    num_slots = math.ceil(_FREQUENT_ITEMS_ERROR / (max_error / 2))
    max_terms = math.ceil(1 / (min_share - max_error))
    num_merge_groups = math.isqrt(get_shuffle_partitions(occurrences.sparkSession))
    accumulate = F.call_function(
        "approx_top_k_accumulate", F.col("term"), F.lit(num_slots)
    )
    combine = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(num_slots))
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_terms)
    )
    return (
        occurrences.groupBy((F.spark_partition_id() % num_merge_groups).alias("merger"))
        .agg(accumulate.alias("sketch"), F.count("*").alias("total"))
        # Group by a constant: a global aggregation would also run on empty input and fail.
        .groupBy(F.lit("all"))
        .agg(combine.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(top_terms).alias("term", "occurrences"), "total")
        .filter(F.col("occurrences") >= (min_share - max_error / 2) * F.col("total"))
    )
