"""Statistical expressions that are not built into Spark SQL."""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperpulse.functions.arrays import nested_literal

# Above this many degrees of freedom, the t quantile's series expansion is accurate to 11 digits.
_MAX_TABULATED_DEGREES = 200
_EPSILON = 1e-12
_RANKING_DECIMALS = 9


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero floating-point error with an exact 0."""
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to nine decimals so that summation order cannot affect a ranking."""
    return F.round(score, _RANKING_DECIMALS)


def t_critical(dof: Column, confidence: float = 0.95) -> Column:
    """Return the two-sided Student's t critical value, or null below one degree of freedom."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    lookup_table = nested_literal(_critical_values(confidence), "array<double>")
    series = F.lit(0.0)
    for coefficient in reversed(_series_coefficients(confidence)):
        series = series / dof + coefficient
    return F.when(dof > _MAX_TABULATED_DEGREES, series).otherwise(
        F.get(lookup_table, dof.cast("int") - 1)
    )


def _series_coefficients(confidence: float) -> list[float]:
    """Return the t quantile's coefficients in powers of 1 / dof (Abramowitz and Stegun, 26.7.5)."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]


@cache
def _critical_values(confidence: float) -> list[float]:
    return [
        _critical_value(dof, confidence) for dof in range(1, _MAX_TABULATED_DEGREES + 1)
    ]


def _critical_value(dof: int, confidence: float) -> float:
    """Solve for t by Newton's method on ``atan(t / sqrt(dof))``, whose density is a cosine power."""
    target = confidence * _cosine_power_integral(dof - 1, math.pi / 2)
    angle, step = 0.0, 1.0
    while step > 1e-13:
        residual = target - _cosine_power_integral(dof - 1, angle)
        step = residual / math.cos(angle) ** (dof - 1)
        angle += step
    return math.sqrt(dof) * math.tan(angle)


def _cosine_power_integral(power: int, angle: float) -> float:
    sine, cosine = math.sin(angle), math.cos(angle)
    integral = sine if power % 2 else angle
    for n in range(2 + power % 2, power + 1, 2):
        integral = (cosine ** (n - 1) * sine + (n - 1) * integral) / n
    return integral
