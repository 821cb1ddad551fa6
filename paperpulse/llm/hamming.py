"""Link 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints are near-duplicates if and only if their Hamming balls of half the distance share
a variant. A ball is large (2,081 variants for distance 4), so it is only fully expanded after the
shuffle: variants are sharded by their low bits, each fingerprint is sent once to every shard that
its ball overlaps, and the shard's task enumerates the remaining bits to find colliding variants.
"""

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.sizing import repartition_for_fan_out
from paperpulse.sources.workspace import materialize

MAX_SHARD_VARIANTS = 2_000_000
_BITS = 64
_FEWEST_SHARD_BITS = 4
_SPLIT_BITS = 8


def find_hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(fingerprint, other)`` edges that connect near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    ``fingerprints`` must hold distinct ``fingerprint`` values. Each shard emits at most one edge
    per fingerprint, regardless of how many near-duplicates it contains.
    """
    radius = (max_distance + 1) // 2
    shards = _shards(fingerprints.select("fingerprint"), radius).groupBy(
        "bits", "shard"
    )
    return shards.applyInArrow(
        lambda rows: _links_in_shard(rows, radius, max_distance),
        "fingerprint long, other long",
    )


def _shards(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Replicate each fingerprint to every ``shard`` that its Hamming ball overlaps.

    The shard key is the low ``bits`` of a variant. Shards start at a quarter of the size limit on
    average. Near-duplicates skew a few of them, which are split on additional bits until they fit.
    """
    num_variants = fingerprints.count() * _ball_size(_BITS, radius)
    shard_bits = min(
        max((4 * num_variants // MAX_SHARD_VARIANTS).bit_length(), _FEWEST_SHARD_BITS),
        _BITS,
    )
    rows = fingerprints.withColumns(
        {"shard": F.lit(0).cast("long"), "spare": F.lit(radius)}
    )
    fixed_bits, completed_shards = 0, []
    while True:
        rows = _expand_shards(
            repartition_for_fan_out(rows, "fingerprint"),
            range(fixed_bits, shard_bits),
            radius,
        )
        ball_sizes = F.lit(
            [
                _ball_size(_BITS - shard_bits, remaining_flips)
                for remaining_flips in range(radius + 1)
            ]
        )
        shard_sizes = rows.groupBy("shard").agg(
            F.sum(ball_sizes[F.col("spare")]).alias("variants")
        )
        skewed_shards = materialize(
            shard_sizes.filter(F.col("variants") > MAX_SHARD_VARIANTS)
        )
        if shard_bits == _BITS or skewed_shards.isEmpty():
            return reduce(DataFrame.unionByName, completed_shards, rows).drop("spare")
        completed_shards.append(rows.join(skewed_shards, "shard", "left_anti"))
        rows = materialize(rows.join(skewed_shards, "shard", "left_semi"))
        fixed_bits, shard_bits = shard_bits, min(shard_bits + _SPLIT_BITS, _BITS)


def _expand_shards(rows: DataFrame, bits: range, radius: int) -> DataFrame:
    """Extend each shard key over ``bits``, with one row per combination of up to ``spare`` flips."""
    flip_masks = F.array(
        *(
            F.lit(_flip_masks(bits, remaining_flips).view(np.int64))
            for remaining_flips in range(radius + 1)
        )
    )
    range_mask = F.lit(int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64)))
    variant = F.col("fingerprint").bitwiseXOR(F.col("flip"))
    return rows.withColumn("flip", F.explode(flip_masks[F.col("spare")])).select(
        "fingerprint",
        F.lit(bits.stop).alias("bits"),
        F.col("shard").bitwiseOR(variant.bitwiseAND(range_mask)).alias("shard"),
        (F.col("spare") - F.bit_count("flip")).alias("spare"),
    )


def _ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, num_flips) for num_flips in range(radius + 1))


def _flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return every bitmask with at most ``radius`` of ``bits`` set."""
    single_bit_masks = [1 << bit for bit in bits]
    subsets = (
        subset
        for size in range(radius + 1)
        for subset in combinations(single_bit_masks, size)
    )
    return np.fromiter(map(sum, subsets), np.uint64)


def _links_in_shard(rows: pa.Table, radius: int, max_distance: int) -> pa.Table:
    """Link fingerprints that share a variant to the fingerprint nearest to that variant.

    If any two of them are within ``max_distance`` via this variant, the nearest one is within that
    distance of them all, which avoids pairwise comparisons within the group.
    """
    fingerprints = np.sort(rows["fingerprint"].to_numpy()).view(np.uint64)
    shard = rows["shard"].to_numpy().view(np.uint64)[0]
    variants, source_indices = _colliding_variants(
        fingerprints, shard, rows["bits"][0].as_py(), radius
    )
    order = np.lexsort(
        (
            source_indices,
            np.bitwise_count(variants ^ fingerprints[source_indices]),
            variants,
        )
    )
    variants = variants[order]
    source_indices = source_indices[order]
    nearest_indices = source_indices[np.searchsorted(variants, variants)]
    left, right = np.divmod(
        np.unique(
            nearest_indices.astype(np.int64) * len(fingerprints) + source_indices
        ),
        len(fingerprints),
    )
    is_close = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    roots = _component_roots(len(fingerprints), left[is_close], right[is_close])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    signed = fingerprints.view(np.int64)
    return pa.table(
        {"fingerprint": signed[non_roots], "other": signed[roots[non_roots]]}
    )


def _colliding_variants(
    fingerprints: np.ndarray, shard: np.uint64, shard_bits: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return this shard's colliding variants and the index of each one's source fingerprint."""
    base_variants = fingerprints & ~np.uint64((1 << shard_bits) - 1) | shard
    used_flips = np.bitwise_count(base_variants ^ fingerprints)
    variants, source_indices = [], []
    for num_flips in range(radius + 1):
        indices = np.flatnonzero(used_flips == num_flips).astype(np.int32)
        flip_masks = _flip_masks(range(shard_bits, _BITS), radius - num_flips)
        variants.append((base_variants[indices, None] ^ flip_masks).ravel())
        source_indices.append(np.repeat(indices, len(flip_masks)))
    variants = np.concatenate(variants)
    source_indices = np.concatenate(source_indices)
    order = np.argsort(variants)
    duplicates = np.flatnonzero(np.diff(variants[order]) == 0)
    colliding = order[np.union1d(duplicates, duplicates + 1)]
    return variants[colliding], source_indices[colliding]


def _component_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
