"""Forecast monthly counts from a smoothed per-series trend and a shared seasonal index."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_MONTHS = 18

# Pseudocount added to each calendar month to smooth the seasonal index on sparse data.
_SEASON_PRIOR = 20


def forecast_year(
    monthly: DataFrame,
    series_column: str,
    value_column: str,
    year: int,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Return a ``forecast`` per series and ``month`` of ``year``, using only earlier data.

    The trend uses Brown's double exponential smoothing. It is linear in the counts, so it reduces
    to one weighted sum per series, with missing months counting as 0. The trend is evaluated at
    mid-year; the seasonal index captures growth within the year.
    """
    history = monthly.filter(F.col("month") < date(year, 1, 1))
    decay = 0.5 ** (1 / half_life)
    alpha = 1 - decay
    lag = 12 * (year - F.year("month")) - F.month("month")
    level = alpha * (1 + decay - lag * alpha)
    slope = alpha**2 * (1 - lag * alpha / decay)
    weight = F.pow(decay, lag) * (level + 6.5 * slope)
    levels = history.groupBy(series_column).agg(
        F.sum(weight * F.col(value_column)).alias("level")
    )

    month_totals = history.groupBy(F.month("month").alias("number")).agg(
        F.sum(value_column).alias("in_month")
    )
    mean_month_total = history.select(F.sum(value_column) / 12).scalar()
    seasonal_index = (F.zeroifnull("in_month") + _SEASON_PRIOR) / (
        mean_month_total + _SEASON_PRIOR
    )
    return (
        levels.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(month_totals, "number", "left")
        .select(
            series_column,
            F.make_date(F.lit(year), "number", F.lit(1)).alias("month"),
            (F.greatest("level", F.lit(0.0)) * seasonal_index).alias("forecast"),
        )
    )
