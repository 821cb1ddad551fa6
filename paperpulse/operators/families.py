"""Families: groups of domains that share a name prefix, such as ``cs`` for ``cs.AI``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import nested_literal, let
from paperpulse.functions.identity import domain_key
from paperpulse.operators.lookup import JoinedLookup, Lookup
from paperpulse.operators.sizing import join_per_key

# Every row is compared with every inline family, so a join is cheaper above this limit.
MAX_INLINE_FAMILIES = 256
_MAX_FILTERED_FAMILIES = 8
_SEPARATORS = str.maketrans("-.", "__")


def in_families(families: Sequence[str], domain_col: str = "domain") -> Column:
    """Return a predicate that checks whether a row belongs to any of ``families``.

    This enables partition pruning on a store partitioned by domain. The prefix filter on the raw
    column is logically redundant, but can be pushed down and checked against Parquet statistics.
    """
    prefixes = [family.translate(_SEPARATORS) for family in families]
    pushdown_filter = reduce(
        or_, (F.col(domain_col).startswith(prefix.split("_")[0]) for prefix in prefixes)
    )
    return pushdown_filter & reduce(
        or_, (domain_key(domain_col).startswith(prefix) for prefix in prefixes)
    )


def with_family(
    df: DataFrame,
    families: Lookup,
    *,
    domain: str = "domain",
    keep_outsiders: bool = False
) -> DataFrame:
    """Add a ``family`` column, emitting one row per family that matches the row's domain.

    Unmatched rows are dropped, or kept with a null family if ``keep_outsiders`` is set.
    """
    if isinstance(families, JoinedLookup):
        return _join_by_prefix(df, families.table, domain, keep_outsiders)
    if not keep_outsiders and 0 < len(families.keys) <= _MAX_FILTERED_FAMILIES:
        df = df.filter(in_families(families.keys, domain))
    candidates = nested_literal(
        [
            {"name": name, "prefix": name.translate(_SEPARATORS)}
            for name in families.keys
        ],
        "array<struct<name: string, prefix: string>>",
    )
    matching_families = let(
        domain_key(domain),
        lambda key: F.filter(
            candidates, lambda family: key.startswith(family["prefix"])
        )["name"],
    )
    explode = F.explode_outer if keep_outsiders else F.explode
    return df.withColumn("family", explode(matching_families))


def _join_by_prefix(
    df: DataFrame, family_names: DataFrame, domain_col: str, keep_outsiders: bool
) -> DataFrame:
    """Match families using an equi-join on every prefix of the domain."""
    if keep_outsiders:
        domain_families = _join_by_prefix(
            df.select(domain_col).distinct(), family_names, domain_col, False
        )
        return join_per_key(df, domain_families, domain_col, "left")
    lengths = F.sequence(F.lit(0), F.length(domain_col))
    prefixes = F.transform(
        lengths, lambda length: F.left(domain_key(domain_col), length)
    )
    families = family_names.select(
        F.col("key").alias("family"), domain_key("key").alias("_prefix")
    )
    return (
        df.withColumn("_prefix", F.explode(prefixes))
        .join(families, "_prefix")
        .drop("_prefix")
    )
