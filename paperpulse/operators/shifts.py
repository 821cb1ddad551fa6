"""Pairwise correlation and level shift detection for dense time series.

A series has one row per period, so the date range bounds how much of it a task holds in memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.functions.arrays import array_sum, dot, let, unit_length
from paperpulse.functions.stats import snap_to_zero
from paperpulse.operators.ranking import first_per_key
from paperpulse.operators.sizing import repartition_for_fan_out
from paperpulse.sources.workspace import materialize

_MIN_CORRELATED_POINTS = 3
_PAIR_BLOCKS = 16
_TIE_TOLERANCE = 1e-12


def correlate_series(
    series: DataFrame, group_key: str, series_key: str, period_col: str, value_col: str
) -> DataFrame:
    """Compute the pairwise Pearson ``correlation`` within each group, excluding all-zero series.

    All series in a group must cover the same periods. Each is first reduced to a standardised
    vector, so each output row costs one dot product. The self-join is salted with a block id to
    distribute large groups across tasks.
    """
    values = F.col("values")
    vectors = materialize(
        series.groupBy(group_key, series_key)
        .agg(
            F.sort_array(F.collect_list(F.struct(period_col, value_col)))[
                value_col
            ].alias("values")
        )
        .filter(F.exists(values, lambda x: x != 0))
        .select(
            group_key,
            series_key,
            F.size(values).alias("points"),
            _standardise(values).alias("vector"),
        )
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(_PAIR_BLOCKS - 1)))
    left = vectors.toDF(group_key, f"{series_key}_a", "points", "vector_a").withColumn(
        "block", block_ids
    )
    right = vectors.select(
        group_key,
        F.col(series_key).alias(f"{series_key}_b"),
        F.col("vector").alias("vector_b"),
        F.pmod(F.hash(series_key), _PAIR_BLOCKS).alias("block"),
    )
    correlation = snap_to_zero(dot(F.col("vector_a"), F.col("vector_b")))
    return (
        repartition_for_fan_out(left, group_key, "block")
        .join(right, [group_key, "block"])
        .filter(F.col(f"{series_key}_a") < F.col(f"{series_key}_b"))
        .select(
            group_key,
            f"{series_key}_a",
            f"{series_key}_b",
            "points",
            correlation.alias("correlation"),
        )
    )


def _standardise(values: Column) -> Column:
    """Centre and scale to unit length; null if the series is constant or too short to correlate."""
    centred = let(
        array_sum(values) / F.size(values),
        lambda mean: F.transform(values, lambda x: x - mean),
    )
    has_variance = F.array_min(values) < F.array_max(values)
    return F.when(
        has_variance & (F.size(values) >= _MIN_CORRELATED_POINTS),
        let(centred, unit_length),
    )


def detect_level_shifts(
    series: DataFrame, series_key: str, period_col: str, value_col: str, min_points: int
) -> DataFrame:
    """Find the change point in each series that minimises the within-segment sum of squares.

    Returns the first period of the second segment with ``mean_before`` and ``mean_after``.
    Both segments have at least ``min_points`` points; ties resolve to the earliest split.
    """
    if min_points < 1:
        raise ValueError("Each stretch needs at least one point")
    ordered_window = Window.partitionBy(series_key).orderBy(period_col)
    before_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    after_window = Window.partitionBy(series_key).orderBy(F.desc(period_col))
    splits = series.select(
        series_key,
        period_col,
        F.count("*").over(before_window).alias("before"),
        F.avg(value_col).over(before_window).alias("mean_before"),
        F.count("*").over(after_window).alias("after"),
        F.avg(value_col).over(after_window).alias("mean_after"),
    ).filter((F.col("before") >= min_points) & (F.col("after") >= min_points))
    # Maximising the explained sum of squares minimises the residual sum of squares.
    explained_ss = F.expr("before * pow(mean_before, 2) + after * pow(mean_after, 2)")
    is_best = (
        explained_ss
        >= F.max(explained_ss).over(Window.partitionBy(series_key)) - _TIE_TOLERANCE
    )
    best_splits = splits.withColumn("is_best", is_best).filter("is_best")
    return first_per_key(best_splits, [series_key], [period_col]).select(
        series_key, period_col, "mean_before", "mean_after"
    )
