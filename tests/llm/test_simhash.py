import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paperpulse.llm import hamming
from paperpulse.llm.queries import simhash_groups
from paperpulse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_same_rows, create_df, to_tuples
from tests.llm.corpus import collect_by_doc_id, make_documents, make_prose, read_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def label_components(n_nodes, edges):
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def assert_links_are_exact(spark, fingerprints, max_distance):
    index_by_fingerprint = {
        value: i for i, value in enumerate(to_signed_int64(fingerprints))
    }
    links = hamming.find_hamming_links(
        create_df(spark, "fingerprint long", zip(index_by_fingerprint)), max_distance
    )
    edges = [
        (index_by_fingerprint[a], index_by_fingerprint[b]) for a, b in to_tuples(links)
    ]
    expected = label_components(
        len(fingerprints), find_close_pairs(fingerprints, max_distance)
    )
    assert label_components(len(fingerprints), edges) == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_connected_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(
                rng, rng.choice(fingerprints), rng.randint(1, distance + 2)
            )
        )
    assert_links_are_exact(spark, sorted(set(fingerprints)), distance)


def test_splits_skewed_shards_until_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(hamming, "MAX_SHARD_VARIANTS", 200_000)
    rng = random.Random(3)
    fingerprints = sorted(
        {flip_random_bits(rng, 12345 << 40, rng.randint(1, 8)) for _ in range(400)}
    )
    sharded = hamming._shards(
        create_df(spark, "fingerprint long", zip(to_signed_int64(fingerprints))), 2
    )
    remaining_flips = 2 - F.expr(
        "bit_count((fingerprint ^ shard) & (shiftleft(1L, bits) - 1))"
    )
    free_bits = 64 - F.col("bits")
    n_variants = F.array(F.lit(1), 1 + free_bits, 1 + free_bits * (free_bits + 1) / 2)[
        remaining_flips
    ]
    shard_sizes = to_tuples(sharded.groupBy("bits", "shard").agg(F.sum(n_variants)))
    assert len({bits for bits, _, _ in shard_sizes}) > 1
    assert max(size for *_, size in shard_sizes) <= 200_000
    assert sum(size for *_, size in shard_sizes) == 2081 * len(fingerprints)
    assert_links_are_exact(spark, fingerprints, 4)


def test_fingerprints_match_reference_for_short_and_edge_case_texts(spark):
    texts = [
        None,
        " \n",
        "a",
        "A  b\tC",
        "a b c d",
        "a b c d e",
        "É é\xa0x",
        "a " * 9,
        make_prose(1),
    ]
    actual = collect_by_doc_id(
        near_duplicate_groups(make_documents(spark, texts)), "fingerprint"
    )
    assert actual == to_signed_int64([reference_fingerprint(text) for text in texts])


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = make_prose(1, 2000)
    rows = [
        (5, text, "x"),
        (3, text + " more", "z"),
        (3, text + " more", "y"),
        (3, text + " more", "y"),
        (None, text.upper(), "x"),
        (None, make_prose(2), "x"),
        (8, "", "x"),
        (7, None, "x"),
    ]
    deduped = drop_near_duplicates(
        create_df(spark, "doc_id long, text string, source string", rows)
    )
    assert_same_rows(deduped, [rows[2], rows[5], rows[7]])


def test_sample_matches_brute_force(spark, sample_dir):
    documents = read_rows(sample_dir, "documents")
    ids, texts = zip(*sorted((row["doc_id"], row["text"]) for row in documents))
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = label_components(len(ids), find_close_pairs(fingerprints, 4))
    assert len(set(groups)) < len(ids)
    assert_same_rows(
        simhash_groups(spark, sample_dir),
        [
            (doc_id, f"{fingerprint:016x}", ids[group])
            for doc_id, fingerprint, group in zip(ids, fingerprints, groups)
        ],
    )
