"""String-keyed lookup tables for stop words, lemmas, watched terms and the load plan.

These tables are usually small. :func:`lookup` checks the size and inlines a small table into the
query plan, where array expressions can read it without a shuffle. A table over the limit stays
distributed and gives the same results through joins.
"""

import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import cached_property
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paperpulse.functions.arrays import nested_literal
from paperpulse.functions.identity import nested_digest
from paperpulse.operators.sizing import collect_if_small, join_per_key
from paperpulse.sources.workspace import materialize, unique_name

MAX_INLINE_ROWS = 50_000
MAX_INLINE_KEY_BYTES = 1_000
MAX_INLINE_TOTAL_KEY_BYTES = 2 * 1024 * 1024
_MAX_LISTED_KEYS = 500
_REPLICATION_BLOCKS = 256


class Entries(Protocol):
    """Access to lookup entries from column expressions, including inside array lambdas."""

    def has(self, key: Column) -> Column: ...

    def get(self, key: Column) -> Column: ...


class Lookup(ABC):
    """Maps each string key to one value. In a key-only table, every value is ``true``."""

    @abstractmethod
    def bind(self, rows: DataFrame, keys: Column) -> tuple[DataFrame, Entries]:
        """Make the entries for each row's array of ``keys`` available to expressions.

        The returned DataFrame may include a helper column, which the caller must drop.
        """

    @abstractmethod
    def attach(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the value for each row's ``key`` as ``output_col``, or null if there is no match."""

    @abstractmethod
    def keep(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the lookup."""

    @abstractmethod
    def drop(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is not in the lookup. Keys must not be null."""

    @abstractmethod
    def repeat(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Cross join ``rows`` with all keys, so that reports can include keys that never occur."""


class InlineLookup(Lookup):
    """A lookup whose entries are embedded in the query plan as literals."""

    def __init__(self, entries: Mapping[str, Any], value_type: str):
        self._entries = entries
        self._value_type = value_type
        self.keys = sorted(entries)

    def has(self, key: Column) -> Column:
        if len(self.keys) > _MAX_LISTED_KEYS:
            return self.get(key).isNotNull()
        return key.isin(self._literals)

    def get(self, key: Column) -> Column:
        bucket = F.crc32(key.cast("binary")) % self._bucket_count
        return F.try_element_at(F.get(self._buckets, bucket.cast("int")), key)

    def bind(self, rows: DataFrame, keys: Column) -> tuple[DataFrame, Entries]:
        return rows, self

    def attach(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        return rows.withColumn(output_col, self.get(F.col(key)))

    def keep(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.filter(self.has(F.col(key)))

    def drop(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.filter(~self.has(F.col(key)))

    def repeat(self, rows: DataFrame, output_col: str) -> DataFrame:
        return rows.withColumn(
            output_col, F.explode(nested_literal(self.keys, "array<string>"))
        )

    @cached_property
    def _literals(self) -> list[Column]:
        return [F.lit(key) for key in self.keys]

    @property
    def _bucket_count(self) -> int:
        return len(self.keys) // 2 + 1

    @cached_property
    def _buckets(self) -> Column:
        # Spark map lookups are linear scans, so hash the entries into many small maps.
        buckets: list[dict[str, Any]] = [{} for _ in range(self._bucket_count)]
        for key in self.keys:
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = self._entries[key]
        return nested_literal(buckets, f"array<map<string, {self._value_type}>>")


class _RowEntries:
    """Per-row lookup entries, stored in a map column."""

    def __init__(self, entries: Column):
        self._entries = entries

    def has(self, key: Column) -> Column:
        return self.get(key).isNotNull()

    def get(self, key: Column) -> Column:
        return F.try_element_at(self._entries, key)


class JoinedLookup(Lookup):
    """A join-based lookup of any size, backed by a DataFrame of ``key`` and ``value``."""

    def __init__(self, table: DataFrame):
        self.table = table

    def bind(self, rows: DataFrame, keys: Column) -> tuple[DataFrame, Entries]:
        if rows.isStreaming:
            raise ValueError("A word list this long can only be applied batch by batch")
        entries_col = unique_name("entries")
        rows = rows.withColumn("_keys", nested_digest(keys))
        entry_maps = (
            rows.select("_keys", F.explode(keys).alias("key"))
            .join(self.table, "key")
            .groupBy("_keys")
            .agg(
                F.map_from_entries(F.collect_set(F.struct("key", "value"))).alias(
                    entries_col
                )
            )
        )
        return join_per_key(rows, entry_maps, "_keys", "left").drop(
            "_keys"
        ), _RowEntries(F.col(entries_col))

    def attach(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        return rows.join(self.table.toDF(key, output_col), key, "left").select(
            *rows.columns, output_col
        )

    def keep(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.join(self.table.toDF(key, "_value"), key, "left_semi").select(
            *rows.columns
        )

    def drop(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.join(self.table.toDF(key, "_value"), key, "left_anti").select(
            *rows.columns
        )

    def repeat(self, rows: DataFrame, output_col: str) -> DataFrame:
        blocks = F.sequence(F.lit(0), F.lit(_REPLICATION_BLOCKS - 1))
        keys = self.table.select(
            F.col("key").alias(output_col),
            F.pmod(F.hash("key"), _REPLICATION_BLOCKS).alias("_block"),
        )
        return (
            rows.withColumn("_block", F.explode(blocks))
            .join(keys, "_block")
            .drop("_block")
        )


def listed(keys: Iterable[str]) -> InlineLookup:
    """Build a key-only inline lookup from ``keys``."""
    return InlineLookup(dict.fromkeys(keys, True), "boolean")


def lookup(
    table: DataFrame, key: str, value: Column | None = None, max_rows: int | None = None
) -> Lookup:
    """Build a lookup on ``key``. Null keys are ignored; duplicate keys must have equal values."""
    value = F.lit(True) if value is None else value
    entries = table.select(F.col(key).alias("key"), value.alias("value")).filter(
        "key IS NOT NULL"
    )
    inlinable_key = F.when(F.octet_length("key") <= MAX_INLINE_KEY_BYTES, F.col("key"))
    limit = min(max_rows or MAX_INLINE_ROWS, MAX_INLINE_ROWS)
    rows = collect_if_small(entries.select(inlinable_key, "value"), limit)
    is_complete = rows is not None and all(k is not None for k, _ in rows)
    if (
        not is_complete
        or sum(len(k.encode()) for k, _ in rows) > MAX_INLINE_TOTAL_KEY_BYTES
    ):
        return JoinedLookup(materialize(entries.distinct()))
    inline_entries = {k: v.asDict() if isinstance(v, Row) else v for k, v in rows}
    return InlineLookup(inline_entries, entries.schema["value"].dataType.simpleString())
