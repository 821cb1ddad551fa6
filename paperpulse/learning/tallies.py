"""Exact co-occurrence counts for pairs that are too numerous to shuffle as individual rows.

Each block of documents pre-aggregates its own (key, partner) pairs. Keys are partitioned into
shards, and each block emits one compressed row of counts per shard. These partial counts are then
summed within each shard.
"""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from paperpulse.functions.arrays import nested_literal
from paperpulse.operators.sizing import repartition_for_fan_out
from paperpulse.sources.workspace import materialize

PAIRS_PER_SHARD = 2_000_000
TALLY_SCHEMA = "shard long, tally binary"
_SHARDS_PER_TASK = 4

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tally:
    """Sparse ``counts`` of ``(keys[owners], partners)`` pairs, in ascending order of pair."""

    def __init__(self, keys: np.ndarray, packed_pairs: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.owners = packed_pairs >> 32
        self.partners = packed_pairs & 0xFFFFFFFF

    def packed(self) -> bytes:
        """Serialize with delta encoding and byte shuffling, as the small deltas compress well."""
        deltas = (
            np.diff(array, prepend=0)
            for array in (self.keys, self.owners << 32 | self.partners)
        )
        values = np.concatenate([*deltas, self.counts], dtype="<i8")
        byte_planes = values.view(np.uint8).reshape(-1, 8).T.ravel()
        header = np.array([len(self.keys), len(self.counts)], "<i8")
        return header.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)

    @classmethod
    def unpacked(cls, payload: bytes) -> "Tally":
        num_keys, num_pairs = np.frombuffer(payload, "<i8", 2)
        byte_planes = np.frombuffer(
            pa.decompress(payload[16:], 8 * (num_keys + 2 * num_pairs), "zstd"),
            np.uint8,
        )
        values = np.stack(list(byte_planes.reshape(8, -1)), axis=1).ravel().view("<i8")
        key_deltas, pair_deltas, counts = np.split(
            values, [num_keys, num_keys + num_pairs]
        )
        return cls(np.cumsum(key_deltas), np.cumsum(pair_deltas), counts.copy())


def index_words_by_total(
    words: DataFrame,
) -> tuple[DataFrame, Callable[[np.ndarray], np.ndarray]]:
    """Add a zero-based index column, ``number``, ordered by ``total`` and ``word``.

    Also return a function that maps indices to their totals. Only the distinct totals are collected
    to the driver. If the totals sum to n, at most sqrt(2n) of them are distinct.
    """
    id_cols = [
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("number"),
    ]
    sorted_words = materialize(words.orderBy("total", "word").select("*", *id_cols))
    runs = (
        sorted_words.groupBy("part", "total")
        .agg(F.min("number"), F.count("*"))
        .collect()
    )
    offset_by_partition, run_starts, totals, rows_seen = {}, [], [], 0
    for partition_id, total, first_id, run_length in sorted(runs):
        offset_by_partition.setdefault(partition_id, rows_seen - first_id)
        run_starts.append(rows_seen)
        totals.append(total)
        rows_seen += run_length
    offsets = [
        offset_by_partition.get(partition_id, 0)
        for partition_id in range(max(offset_by_partition, default=0) + 1)
    ]
    word_index = (
        F.col("number") + nested_literal(offsets, "array<bigint>")[F.col("part")]
    )
    run_starts, totals = np.array(run_starts, np.int64), np.array(totals, float)
    return (
        sorted_words.withColumn("number", word_index).drop("part"),
        lambda indices: totals[np.searchsorted(run_starts, indices, "right") - 1],
    )


def estimate_shard_count(num_pairs: float) -> int:
    """Return a shard count for ``num_pairs``, odd so that all bits of a key affect its shard."""
    return math.ceil(num_pairs / PAIRS_PER_SHARD) | 1


def build_tallies(
    keys: np.ndarray,
    get_partners: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    num_shards: int,
) -> pa.Table:
    """Aggregate one block's occurrences of ``keys`` into a serialized ``tally`` per ``shard``.

    ``get_partners`` takes positions in ``keys`` and returns the number of partners at each position
    and a flat array of all those partners.
    """
    order = np.argsort(keys % num_shards, kind="stable")
    shard_ids, starts = np.unique(keys[order] % num_shards, return_index=True)
    payloads = []
    for positions in np.split(order, starts)[1:]:
        unique_keys, key_indices = np.unique(keys[positions], return_inverse=True)
        partner_counts, partners = get_partners(positions)
        packed_pairs, counts = np.unique(
            np.repeat(key_indices << 32, partner_counts) | partners, return_counts=True
        )
        payloads.append(Tally(unique_keys, packed_pairs, counts).packed())
    return pa.table({"shard": shard_ids, "tally": pa.array(payloads, pa.binary())})


def group_by_shard(tallies: DataFrame, num_shards: int) -> GroupedData:
    """Group tallies by shard, repartitioning so that each task handles only a few shards."""
    return repartition_for_fan_out(
        tallies, "shard", min_tasks=num_shards // _SHARDS_PER_TASK
    ).groupBy("shard")


def merge_tally_batches(batches: Iterator[pa.RecordBatch]) -> Tally:
    """Sum a shard's tallies incrementally, bounding memory however many blocks contain a key."""
    partials, buffered_pairs = [], 0
    for batch in batches:
        for payload in batch["tally"]:
            if buffered_pairs > PAIRS_PER_SHARD:
                partials = [_sum_tallies(partials)]
                buffered_pairs = 0
            partials.append(Tally.unpacked(payload.as_py()))
            buffered_pairs += len(partials[-1].counts)
    return _sum_tallies(partials)


def _sum_tallies(tallies: list[Tally]) -> Tally:
    keys, key_indices = np.unique(
        np.concatenate([tally.keys for tally in tallies]), return_inverse=True
    )
    offsets = np.cumsum([0, *(len(tally.keys) for tally in tallies)])
    packed_pairs = np.concatenate(
        [
            key_indices[offset + tally.owners] << 32 | tally.partners
            for offset, tally in zip(offsets, tallies)
        ]
    )
    order = np.argsort(packed_pairs, kind="stable")
    packed_pairs = packed_pairs[order]
    counts = np.concatenate([tally.counts for tally in tallies])[order]
    starts = np.flatnonzero(np.diff(packed_pairs, prepend=-1))
    return Tally(keys, packed_pairs[starts], np.add.reduceat(counts, starts))
