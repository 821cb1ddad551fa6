"""Find near-duplicate documents using SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.graphs.components import with_component
from paperpulse.llm.batches import map_texts
from paperpulse.llm.hamming import find_hamming_links
from paperpulse.llm.rows import join_salted, row_key
from paperpulse.sources.workspace import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_536


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and group ``component_id`` of every input row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half of the text's shingles. A text shorter than a shingle is
    treated as one shingle, and null or blank text has fingerprint 0. Fingerprints within Hamming
    distance ``max_distance`` are linked, and each connected component forms a group.

    A group's id is its smallest ``doc_id``, or null if all are null. Each row is grouped by its own
    full text, even if it shares an id with another. Other columns are ignored, and empty input
    returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labelled = join_salted(members, component_ids, "component", "key")
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash and
    then by the remaining columns, and exact duplicates are reduced to one row.
    """
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    members = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = members.groupBy("component").agg(min_key.alias("key"))
    # Match the stored key's type exactly so the groupBy and join share one shuffle of the texts.
    key = row_key().cast(canonical_keys.schema["key"].dataType)
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
        "row"
    )
    return (
        rows.groupBy("key")
        .agg(canonical_row)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component``.

    Fingerprints are deduplicated before linking.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and the distance cannot be negative")
    fingerprint = map_texts(partial(_fingerprints, shingle_words), "long")
    rows = materialize(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    vertices = materialize(rows.select("fingerprint").distinct())
    components = with_component(
        vertices, "fingerprint", find_hamming_links(vertices, max_distance)
    )
    return materialize(join_salted(rows, components, "fingerprint", "key"))


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = (
        _fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = hashes[start : start + _SHINGLES_PER_BATCH]
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
