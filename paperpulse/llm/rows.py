"""Shared operator helpers for document row keys, passthrough columns and skewed joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.sizing import get_shuffle_partitions

PASSTHROUGH_PREFIX = "carried_"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a compact join key from the id and text hash. It is never null, so all rows can join."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def deterministic_uniform(*seeds: Column) -> Column:
    """Hash ``seeds`` to a uniform value in the open interval (0, 1), stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2**52


def select_with_passthrough(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Select ``working_cols`` plus the input columns, which are prefixed to avoid collisions."""
    passthrough_cols = (
        _quoted_column(name).alias(PASSTHROUGH_PREFIX + name) for name in docs.columns
    )
    return docs.select(
        *passthrough_cols,
        *(column.alias(name) for name, column in working_cols.items())
    )


def restore_passthrough(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the passthrough columns and add ``result_cols``, overwriting any of the same name."""
    names = [
        name.removeprefix(PASSTHROUGH_PREFIX)
        for name in rows.columns
        if name.startswith(PASSTHROUGH_PREFIX)
    ]
    columns = {
        name.lower(): _quoted_column(PASSTHROUGH_PREFIX + name).alias(name)
        for name in names
    }
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return rows.select(*columns.values())


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, overwriting any of the same name.

    The struct is evaluated once per row, regardless of downstream filters and projections.
    """
    fields = F.inline(F.array(struct_col))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def join_salted(
    rows: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, salting to handle key skew.

    The salt is a hash of the ``salt_by`` column. Each ``lookup`` row is replicated only for the
    salts that occur with its key, so a rare key costs no more than in a plain join.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    replicated_lookup = (
        salted.select(join_key, "salt").distinct().join(lookup, join_key)
    )
    return salted.join(replicated_lookup, [join_key, "salt"], how).drop("salt")
