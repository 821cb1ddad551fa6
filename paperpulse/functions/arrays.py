"""Helpers for array column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions inside higher-order functions, so an expensive
    expression referenced in a lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a ``select`` or ``withColumn`` expression so downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into the filter, but does not do so for
    generator output.
    """
    return F.explode(F.array(value))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded once."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def unit_length(vector: Column) -> Column:
    """Scale a non-zero vector to unit L2 norm."""
    return let(
        F.sqrt(dot(vector, vector)),
        lambda norm: F.transform(vector, lambda x: x / norm),
    )
