"""Least-squares trend lines for monthly time series, with confidence bands.

A series has one ``value`` per group and ``month``, so group size is bounded by the date range.
Time is measured in days since 1970-01-01, so slopes are per day. Rows with a null month or value
are excluded from the fit, and missing months are skipped rather than treated as zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.functions.arrays import array_sum, dot, let
from paperpulse.functions.stats import snap_to_zero, t_critical

BAND_POINTS = 100
CONFIDENCE = 0.95

# Huber threshold in standard deviations; gives 95% efficiency for normally distributed errors.
HUBER_CONSTANT = 1.345
_HUBER_MAX_STEPS = 2_000
_HUBER_TOLERANCE = 1e-11


def fit_lines(series: DataFrame, by: Sequence[str], day: str = "month") -> DataFrame:
    """Return ``points``, ``slope`` and ``intercept`` per group. A fit needs at least two points."""
    x, y = F.unix_date(day), F.col("value")
    return (
        series.filter(x.isNotNull() & y.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("points"),
            snap_to_zero(F.regr_slope(y, x)).alias("slope"),
            snap_to_zero(F.regr_intercept(y, x)).alias("intercept"),
        )
    )


def with_trend(
    series: DataFrame, by: Sequence[str], confidence: float = CONFIDENCE
) -> DataFrame:
    """Add ``slope``, ``fit``, ``band_low`` and ``band_high`` to every point of the series."""
    x = F.col("x")
    return _with_model(series, by, confidence).select(
        *series.columns,
        F.when(x.isNotNull(), snap_to_zero(F.col("slope"))).alias("slope"),
        *_confidence_band(x),
    )


def compute_trend_band(
    series: DataFrame,
    by: Sequence[str],
    num_points: int = BAND_POINTS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Evaluate the trend line and confidence band at evenly spaced ``x`` for each fitted group."""
    if num_points < 2:
        raise ValueError("A band needs at least two points")
    first_x = F.col("first_x")
    last_x = F.col("last_x")
    x = first_x + F.col("point") * (last_x - first_x) / (num_points - 1)
    return (
        _with_model(series, by, confidence)
        .filter((F.col("x") == first_x) & (F.col("n") >= 2))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .select(*by, "point", x.alias("x"), *_confidence_band(x))
    )


def fit_robust_lines(
    series: DataFrame, by: Sequence[str], min_points: int
) -> DataFrame:
    """Fit a Huber regression per group and return its endpoints, ``fit_first`` and ``fit_last``.

    The ``threshold`` is derived from the ordinary least squares (OLS) residuals and held constant.
    Each iteration adds the OLS fit of the clipped residuals (Huber, "Robust Statistics", 7.8). All
    iterations run in one expression over the group's points, so no driver-side loop is needed.
    The job fails if a fit does not converge within the iteration limit.
    """
    window = Window.partitionBy(*by)
    day = F.unix_date("month")
    y = F.col("value")
    # With x standardised, the OLS fit of any values v is mean(v) + mean(v * x) * x.
    x = F.try_divide(day - F.avg(day).over(window), F.stddev_pop(day).over(window))
    residual = y - F.col("level") - F.col("slope") * F.col("x")
    ols_fits = (
        series.filter(day.isNotNull() & y.isNotNull())
        .withColumn("x", x)
        .withColumns(
            {"level": F.avg(y).over(window), "slope": F.regr_slope(y, "x").over(window)}
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("points"),
            F.sum(residual**2).alias("squares"),
            F.first(F.struct("level", "slope", F.lit(False).alias("is_final"))).alias(
                "line"
            ),
            F.sort_array(F.collect_list(F.struct("x", y.alias("y")))).alias("data"),
        )
        .filter(F.col("points") >= max(min_points, 3))
    )
    residual_std = F.sqrt(F.col("squares") / (F.col("points") - 2))

    def predict_at(position: int, output_col: str) -> Column:
        point_x = F.element_at("data", position)["x"]
        return (F.col("line.level") + F.col("line.slope") * point_x).alias(output_col)

    steps = F.sequence(F.lit(1), F.lit(_HUBER_MAX_STEPS))
    convergence_error = F.raise_error(
        f"A robust line did not settle in {_HUBER_MAX_STEPS} steps"
    )
    return (
        ols_fits.withColumn("threshold", snap_to_zero(HUBER_CONSTANT * residual_std))
        .withColumn(
            "line", F.aggregate(steps, F.col("line"), lambda line, _: _huber_step(line))
        )
        .withColumn(
            "line",
            F.when(F.col("line.is_final"), F.col("line")).otherwise(convergence_error),
        )
        .select(
            *by,
            "points",
            "threshold",
            predict_at(1, "fit_first"),
            predict_at(-1, "fit_last"),
        )
    )


def _huber_step(line: Column) -> Column:
    threshold = F.col("threshold")
    data = F.col("data")

    def clip_and_scale_residual(point: Column) -> Column:
        residual = point["y"] - line["level"] - line["slope"] * point["x"]
        return F.greatest(F.least(residual, threshold), -threshold) / F.col("points")

    def update_line(scaled_residuals: Column) -> Column:
        level_delta = array_sum(scaled_residuals)
        slope_delta = dot(scaled_residuals, data["x"])
        return F.struct(
            (line["level"] + level_delta).alias("level"),
            (line["slope"] + slope_delta).alias("slope"),
            (
                F.abs(level_delta) + F.abs(slope_delta) <= _HUBER_TOLERANCE * threshold
            ).alias("is_final"),
        )

    return F.when(line["is_final"], line).otherwise(
        let(F.transform(data, clip_and_scale_residual), update_line)
    )


def _with_model(series: DataFrame, by: Sequence[str], confidence: float) -> DataFrame:
    """Add the group's regression statistics to every row."""
    window = Window.partitionBy(*by)
    x = F.col("x")
    y = F.col("value")
    degrees_of_freedom = F.col("n") - 2
    moments = {
        "n": F.regr_count(y, x),
        "mean_x": F.regr_avgx(y, x),
        "mean_y": F.regr_avgy(y, x),
        "spread_x": F.regr_sxx(y, x),
        "slope": F.regr_slope(y, x),
        "first_x": F.min(x),
        "last_x": F.max(x),
    }
    # Sum squared residuals directly: using moments causes catastrophic cancellation on close fits.
    variance = F.try_divide(
        F.sum((y - _fitted_value(x)) ** 2).over(window), degrees_of_freedom
    )
    return (
        series.withColumn(
            "x", F.when(y.isNotNull(), F.unix_date("month").cast("double"))
        )
        .withColumns({name: moment.over(window) for name, moment in moments.items()})
        .withColumn(
            "margin", t_critical(degrees_of_freedom, confidence) * F.sqrt(variance)
        )
    )


def _fitted_value(x: Column) -> Column:
    return F.col("mean_y") + F.col("slope") * (x - F.col("mean_x"))


def _confidence_band(x: Column) -> list[Column]:
    """Return the fit and the mean's confidence interval (not a prediction interval) at ``x``."""
    leverage = F.try_divide(F.lit(1.0), "n") + F.try_divide(
        (x - F.col("mean_x")) ** 2, "spread_x"
    )
    fit = _fitted_value(x)
    half_width = F.col("margin") * F.sqrt(leverage)
    return [
        snap_to_zero(fit).alias("fit"),
        snap_to_zero(fit - half_width).alias("band_low"),
        snap_to_zero(fit + half_width).alias("band_high"),
    ]
