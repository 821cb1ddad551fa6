"""Measure the semantic similarity of terms from their context words.

A term's vector holds its positive pointwise mutual information (PPMI) with each context word. With
smoothed context counts this rivals trained embeddings on similarity (Levy, Goldberg and Dagan,
TACL 2015), and it needs only counts: no model has to fit in one machine's memory.

Counts are stored compressed and sharded by term. Query vectors are sent to every shard, which
returns only its candidate nearest neighbours.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.text import is_bigram, words_and_bigrams
from paperpulse.learning.blocks import Block, Blocks
from paperpulse.learning.tallies import (
    TALLY_SCHEMA,
    Tally,
    merge_tally_batches,
    group_by_shard,
    index_words_by_total,
    estimate_shard_count,
    build_tallies,
)
from paperpulse.sources.workspace import materialize

WINDOW = 2
QUERY_CONTEXTS_PER_VISIT = 1_000_000
_CONTEXT_SMOOTHING = 0.75

# Terms with few contexts can match by chance. At this many contexts, similarity is halved.
_MIN_RELIABLE_CONTEXTS = 5

_PREFIX_LENGTH = 3
_MAX_VARIANT_EDITS = 3

# Similarities within this tolerance may tie after being rounded for ranking.
_TIE_TOLERANCE = 1e-8

# A word's key is its ID (the ``number`` column). A bigram's key is
# (first word ID + 1) * multiplier + last word ID.
_BIGRAM_KEY_MULTIPLIER = 1 << 32

ProbabilityFunction = Callable[[np.ndarray], np.ndarray]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ContextVectors:
    """Context counts (``tally``) per ``shard``, and the ID (``number``) of each ``word``."""

    tallies: DataFrame
    shards: int
    words: DataFrame
    chance_of: ProbabilityFunction


def build_context_vectors(texts: DataFrame) -> ContextVectors:
    """Build context vectors for all words and bigrams in ``tokens``.

    Contexts have no minimum count; ``find_similar_terms`` discounts terms with few contexts.
    """
    words, get_total = index_words_by_total(_context_totals(texts))
    num_pairs, normalizer = words.select(
        F.sum("total"), F.sum(F.col("total") ** _CONTEXT_SMOOTHING)
    ).first()
    words = words.select("word", "number")
    num_shards = estimate_shard_count(num_pairs or 0)
    blocks = Blocks.of(texts)

    def count_contexts(block: Block, word_ids: pa.Table) -> pa.Table:
        tokens = block.by_place(word_ids["place"], word_ids["number"])[block.places]
        return pa.concat_tables(
            _count_ngram_contexts(block, tokens, length, num_shards)
            for length in (1, 2)
        )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "shard": [key[0].as_py()],
                "tally": [merge_tally_batches(batches).packed()],
            }
        )

    def context_prob(contexts: np.ndarray) -> np.ndarray:
        return get_total(contexts) ** _CONTEXT_SMOOTHING / normalizer

    partials = group_by_shard(
        blocks.meet(blocks.placed(words), count_contexts, TALLY_SCHEMA), num_shards
    )
    return ContextVectors(
        materialize(partials.applyInArrow(merge_shard, TALLY_SCHEMA)),
        num_shards,
        words,
        context_prob,
    )


def find_similar_terms(
    vectors: ContextVectors, queries: DataFrame, top_n: int, wanted: DataFrame
) -> DataFrame:
    """Return the ``similarity`` of each ``query`` to the nearest terms sharing a context with it.

    The score is cosine similarity, discounted for terms with few contexts. Words are compared with
    words and bigrams with bigrams. The result includes at least each query's ``top_n`` terms with
    ties, plus the ``(query, term)`` pairs in ``wanted``.
    """
    context_prob = vectors.chance_of
    query_vectors = materialize(_query_vectors(vectors, queries, wanted))
    num_contexts = query_vectors.select(F.sum(F.size("contexts"))).first()[0] or 1
    batch_id = F.pmod(
        F.hash("query"), math.ceil(num_contexts / QUERY_CONTEXTS_PER_VISIT)
    )
    query_batches = query_vectors.groupBy(batch_id).agg(
        F.collect_list(F.struct(*query_vectors.columns)).alias("queries")
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tally, shard_queries in _iter_shard_queries(batches):
            for key_mask in (
                tally.keys < _BIGRAM_KEY_MULTIPLIER,
                tally.keys >= _BIGRAM_KEY_MULTIPLIER,
            ):
                yield from _nearest_neighbours(
                    *_compute_context_weights(tally, key_mask, context_prob),
                    shard_queries,
                    top_n,
                )

    joined = vectors.tallies.crossJoin(materialize(query_batches.select("queries")))
    return (
        joined.mapInArrow(search_shards, "query string, key long, similarity double")
        .withColumn("first_number", F.expr(f"key DIV {_BIGRAM_KEY_MULTIPLIER} - 1"))
        .withColumn("last_number", F.col("key") % _BIGRAM_KEY_MULTIPLIER)
        .join(vectors.words.toDF("first", "first_number"), "first_number", "left")
        .join(vectors.words.toDF("last", "last_number"), "last_number")
        .select("query", F.concat_ws(" ", "first", "last").alias("term"), "similarity")
    )


def find_spelling_variants(texts: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(query, term, likeness)`` for terms in ``tokens`` that fuzzy-match a query.

    Only terms with matching word prefixes are compared. ``likeness`` is the normalized Levenshtein
    similarity, from 0 to 1, discounted for rare terms.
    """

    def prefix_key(column: str) -> Column:
        return F.regexp_replace(column, rf"(?<=\S{{{_PREFIX_LENGTH}}})\S+", "").alias(
            "stems"
        )

    terms = texts.select(F.explode(words_and_bigrams(F.col("tokens"))).alias("term"))
    edit_distance = F.levenshtein("query", "term", _MAX_VARIANT_EDITS)
    similarity = 1 - edit_distance / F.greatest(F.length("query"), F.length("term"))
    confidence = F.col("count") / (F.col("count") + 1)
    return (
        terms.select("term", prefix_key("term"))
        .join(queries.select("query", prefix_key("query")).distinct(), "stems")
        .groupBy("query", "term")
        .count()
        .filter((edit_distance >= 0) & (similarity >= 0.5))
        .select("query", "term", (similarity * confidence).alias("likeness"))
    )


def _context_totals(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``total`` occurrences as context for a word or bigram."""
    tokens = texts.select(F.size("tokens").alias("size"), F.posexplode("tokens"))
    context_count = sum(
        F.least(F.greatest(tokens_on_side - (length - 1), F.lit(0)), F.lit(WINDOW))
        for tokens_on_side in (F.col("pos"), F.col("size") - F.col("pos") - 1)
        for length in (1, 2)
    )
    return tokens.groupBy(F.col("col").alias("word")).agg(
        F.sum(context_count).alias("total")
    )


def _count_ngram_contexts(
    block: Block, tokens: np.ndarray, length: int, num_shards: int
) -> pa.Table:
    """Count co-occurrences of each n-gram of ``length`` tokens with its context words."""
    doc_ends = np.repeat(block.ends, block.sizes)
    doc_starts = doc_ends - np.repeat(block.sizes, block.sizes)
    starts = np.flatnonzero(np.arange(len(tokens)) + length <= doc_ends)
    window_offsets = np.array([*range(-WINDOW, 0), *range(length, length + WINDOW)])

    def get_contexts(ngram_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = starts[ngram_indices, None]
        positions = start + window_offsets
        is_in_text = (positions >= doc_starts[start]) & (positions < doc_ends[start])
        return is_in_text.sum(1), tokens[positions[is_in_text]]

    keys = (length - 1) * _BIGRAM_KEY_MULTIPLIER * (tokens[starts] + 1) + tokens[
        starts + length - 1
    ]
    return build_tallies(keys, get_contexts, num_shards)


def _query_vectors(
    vectors: ContextVectors, queries: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Return each query's ``key``, ``wanted`` keys and unit vector (``contexts``, ``shares``)."""
    context_prob = vectors.chance_of
    bigram_offset = F.when(
        is_bigram(F.col("term")), (F.col("first_number") + 1) * _BIGRAM_KEY_MULTIPLIER
    )
    key = F.zeroifnull(bigram_offset) + F.col("last_number")
    queries_by_shard = (
        queries.selectExpr("query", "query AS term")
        .unionByName(wanted.select("query", "term"))
        .filter(F.size(F.split("term", " ")) <= 2)
        .withColumn("first", F.substring_index("term", " ", 1))
        .withColumn("last", F.substring_index("term", " ", -1))
        .join(vectors.words.toDF("first", "first_number"), "first")
        .join(vectors.words.toDF("last", "last_number"), "last")
        .groupBy("query")
        .agg(
            F.max(F.when(F.col("term") == F.col("query"), key)).alias("key"),
            F.collect_set(key).alias("wanted"),
        )
        .groupBy((F.col("key") % vectors.shards).alias("shard"))
        .agg(F.collect_list(F.struct("query", "key", "wanted")).alias("queries"))
    )

    def extract_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tally, shard_queries in _iter_shard_queries(batches):
            for query in shard_queries.to_pylist():
                _, contexts, weights = _compute_context_weights(
                    tally, tally.keys == query["key"], context_prob
                )
                if len(contexts):
                    vector = {
                        "contexts": contexts,
                        "shares": weights / np.linalg.norm(weights),
                    }
                    yield pa.RecordBatch.from_pylist([query | vector])

    return vectors.tallies.join(materialize(queries_by_shard), "shard").mapInArrow(
        extract_vectors,
        "query string, key long, wanted array<long>, contexts array<long>, shares array<double>",
    )


def _iter_shard_queries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Tally, pa.StructArray]]:
    for batch in batches:
        for packed, queries in zip(batch["tally"], batch["queries"]):
            yield Tally.unpacked(packed.as_py()), queries.values


def _compute_context_weights(
    tally: Tally, key_mask: np.ndarray, context_prob: ProbabilityFunction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, context and weight of each positive PMI entry for the selected keys."""
    entries = np.flatnonzero(key_mask[tally.owners])
    key_indices = tally.owners[entries]
    contexts = tally.partners[entries]
    counts = tally.counts[entries]
    weights = np.log(
        counts / np.bincount(key_indices, counts)[key_indices] / context_prob(contexts)
    )
    is_positive = weights > 0
    return (
        tally.keys[key_indices[is_positive]],
        contexts[is_positive],
        weights[is_positive],
    )


def _nearest_neighbours(
    keys: np.ndarray,
    contexts: np.ndarray,
    weights: np.ndarray,
    queries: pa.StructArray,
    top_n: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top and wanted terms for each query with the same n-gram length as ``keys``."""
    if not len(keys):
        return
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    terms = keys[starts]
    sizes = np.diff(starts, append=len(keys))
    scales = (
        sizes
        / (sizes + _MIN_RELIABLE_CONTEXTS)
        / np.sqrt(np.add.reduceat(weights**2, starts))
    )
    term_indices = np.repeat(np.arange(len(terms)), sizes)
    encoded = pa.array(contexts).dictionary_encode()
    context_indices = encoded.indices.to_numpy().astype(np.int64)
    for query in queries:
        if (query["key"].as_py() < _BIGRAM_KEY_MULTIPLIER) != (
            terms[0] < _BIGRAM_KEY_MULTIPLIER
        ):
            continue
        query_positions = pc.index_in(encoded.dictionary, query["contexts"].values)
        query_weights = (
            query["shares"].values.take(query_positions).fill_null(0).to_numpy()
        )
        similarities = scales * np.bincount(
            term_indices, query_weights[context_indices] * weights
        )
        matches = np.flatnonzero(similarities)
        cutoff = (
            np.sort(similarities[matches])[::-1][:top_n].min(initial=np.inf)
            - _TIE_TOLERANCE
        )
        is_wanted = np.isin(terms[matches], query["wanted"].values.to_numpy())
        selected = matches[(similarities[matches] >= cutoff) | is_wanted]
        query_column = pa.repeat(query["query"], len(selected))
        yield pa.record_batch(
            {
                "query": query_column,
                "key": terms[selected],
                "similarity": similarities[selected],
            }
        )
