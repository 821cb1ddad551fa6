"""Cluster documents into topics with cosine k-means, storing the centroids in a DataFrame.

Documents stay in their blocks across iterations, and each block receives only the centroid entries
for its own words, so the vocabulary can be of any size. Only per-topic scalars are collected to the
driver.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.functions.arrays import nested_literal, evaluate_once
from paperpulse.functions.stats import round_for_ranking
from paperpulse.learning.blocks import Block, Blocks, as_lists
from paperpulse.operators.ranking import top_per_group
from paperpulse.sources.workspace import drop_materialized, materialize

TOP_WORDS_PER_TOPIC = 10
MAX_ROUNDS = 200

# Use large blocks, since each iteration sends the centroid entries of common words to every block.
WORDS_PER_BLOCK = 8_000_000

# Relative document frequency at which a word gets half the weight of a rare word.
_HALF_WEIGHT_SHARE = 0.05
_SEEDING_ROUNDS = 3
_MIN_FIT = 0.02
_TOLERANCE = 2e-4
_FIT_DECIMALS = 9
_DOCUMENT_KEYS = ["block", "row"]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Topics:
    """A fitted topic model.

    ``members`` maps each ``id`` to its zero-based ``topic``. ``centres`` maps each ``word`` to its
    per-topic weight ``sums``.
    """

    members: DataFrame
    centres: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, count: int, seed: int = 7) -> "Topics":
        """Fit up to ``count`` topics to documents with an ``id`` and distinct ``tokens``.

        Topics are seeded over the first few iterations, favouring documents that are far from all
        existing topics. Fitting stops once cohesion no longer improves, and raises ``RuntimeError``
        if it does not converge.
        """
        if count < 1:
            raise ValueError("There must be at least one topic")
        blocks = Blocks.of(documents.select("id", "tokens"), WORDS_PER_BLOCK)
        words = materialize(
            blocks.vocabulary.join(_compute_word_weights(documents), "word")
        )
        signatures = materialize(_document_signatures(blocks, words))
        members = materialize(
            signatures.selectExpr(*_DOCUMENT_KEYS, "int(NULL) AS topic", "0D AS fit")
        )
        num_seeded, cohesion, seed_signatures = 0, 0.0, []
        for _ in range(MAX_ROUNDS):
            new_topics = range(
                num_seeded, min(num_seeded + math.ceil(count / _SEEDING_ROUNDS), count)
            )
            prev_members = members
            if new_topics:
                members = members.join(signatures, _DOCUMENT_KEYS)
                new_seeds = _sample_topic_seeds(
                    members.filter(~F.col("wording").isin(seed_signatures)),
                    new_topics,
                    seed,
                )
                members = _assign_seed_topics(members, dict(zip(new_seeds, new_topics)))
                seed_signatures = seed_signatures + new_seeds
            centroids = materialize(_compute_centroids(blocks, words, members, count))
            squared_norms, sizes = _compute_topic_stats(centroids, members, count)
            num_seeded = new_topics.stop
            prev_cohesion = cohesion
            cohesion = sum(map(math.sqrt, squared_norms))
            if not new_topics and cohesion - prev_cohesion <= _TOLERANCE * cohesion:
                return cls(
                    blocks.documents.join(members, _DOCUMENT_KEYS).select(
                        "id", "topic"
                    ),
                    centroids,
                )
            # Exclude each member's dot product with itself, which inflates a small topic's norm.
            lengths = [
                math.sqrt(max(squared_norm - size, 0) + 1)
                for squared_norm, size in zip(squared_norms, sizes)
            ]
            members = materialize(
                _reassign_topics(blocks, words, members, centroids, lengths)
            )
            drop_materialized(prev_members, centroids)
        raise RuntimeError(f"The topics did not settle in {MAX_ROUNDS} rounds")

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add ``topic`` to the training documents, using 0 for those with no shared words."""
        return documents.join(self.members, "id", "left").fillna({"topic": 0})

    def leading_words(self) -> DataFrame:
        """Return the top ``words`` for each ``topic``, in descending order of weight."""
        weights = self.centres.select(
            "word", F.posexplode("sums").alias("topic", "weight")
        )
        return top_words_by_weight(weights.filter("weight > 0"), ["topic"])


def top_words_by_weight(weights: DataFrame, by: list[str]) -> DataFrame:
    """Return the top ``words`` for each group, in descending order of ``weight``."""
    top_words = top_per_group(
        weights, by, [round_for_ranking("weight").desc()], "word", TOP_WORDS_PER_TOPIC
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy(*by).agg(sorted_words.alias("words"))


def _compute_word_weights(documents: DataFrame) -> DataFrame:
    """Return ``(word, weight)`` for each word that occurs in more than one document."""
    words = documents.select(F.explode("tokens").alias("word"))
    scaled_frequency = F.col("count") / (_HALF_WEIGHT_SHARE * max(documents.count(), 1))
    shared_words = words.groupBy("word").count().filter("count > 1")
    return shared_words.select("word", (1 / (1 + scaled_frequency**2)).alias("weight"))


def _document_signatures(blocks: Blocks, words: DataFrame) -> DataFrame:
    """Hash each document's ``words`` into a ``wording`` signature, dropping documents with none."""

    def hash_documents(block: Block, rows: pa.Table) -> pa.Table:
        signatures = block.per_document(
            block.by_place(rows["place"], rows["hash"]), np.bitwise_xor
        )
        has_words = (
            block.per_document(block.by_place(rows["place"], np.ones(len(rows)))) > 0
        )
        return block.documents.append_column("wording", pa.array(signatures)).filter(
            has_words
        )

    hashes = words.select("block", "place", F.xxhash64("word").alias("hash"))
    return blocks.meet(hashes, hash_documents, "block int, row int, wording long")


def _sample_topic_seeds(members: DataFrame, topics: range, seed: int) -> list[int]:
    """Sample a signature to seed each of the new ``topics``, favouring poorly fitted documents."""
    random_key = F.shiftrightunsigned(
        F.xxhash64("wording", F.lit(seed), F.lit(topics.start)), 1
    )
    candidates = members.groupBy("wording").agg(F.min("fit").alias("fit"))
    sampled = candidates.orderBy(random_key * (F.col("fit") + _MIN_FIT)).limit(
        len(topics)
    )
    return [row["wording"] for row in sampled.collect()]


def _assign_seed_topics(
    members: DataFrame, topic_by_signature: dict[int, int]
) -> DataFrame:
    topic_map = nested_literal(topic_by_signature, "map<string, int>")
    seed_topic = F.try_element_at(topic_map, F.col("wording").cast("string"))
    return members.withColumn("topic", F.coalesce(seed_topic, "topic"))


def _combine_words_and_members(words: DataFrame, members: DataFrame) -> DataFrame:
    """Union the words and topic assignments into a single input for per-block tasks."""
    assigned = members.filter("topic IS NOT NULL").select(*_DOCUMENT_KEYS, "topic")
    return words.unionByName(assigned, allowMissingColumns=True)


def _unpack_block_vectors(
    block: Block, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word weights, and each document's L2 scaling factor and topic (-1 if unassigned)."""
    words, members = (
        rows.filter(rows[column].is_valid()) for column in ("place", "row")
    )
    weights = block.by_place(words["place"], words["weight"])
    norms = np.sqrt(block.per_document(weights**2))
    topics = np.full(len(norms), -1)
    topics[members["row"].to_numpy()] = members["topic"].to_numpy()
    scales = 1 / np.where(norms > 0, norms, np.inf)
    return weights, scales, topics[block.documents["row"].to_numpy()]


def _compute_centroids(
    blocks: Blocks, words: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    def sum_member_vectors(block: Block, rows: pa.Table) -> pa.Table:
        weights, scales, topics = _unpack_block_vectors(block, rows)
        flat_indices = np.repeat((topics + 1) * block.vocabulary_size, block.sizes)
        flat_indices += block.places
        shape = (count + 1, block.vocabulary_size)
        sums = np.bincount(
            flat_indices, np.repeat(scales, block.sizes), math.prod(shape)
        ).reshape(shape)
        word_rows = rows.filter(rows["word"].is_valid())
        sums = (sums[1:] * weights).T[word_rows["place"].to_numpy()]
        return pa.table(
            {"word": word_rows["word"], "sums": as_lists(sums.ravel(), len(sums))}
        )

    schema = "word string, sums array<double>"
    partial_sums = blocks.meet(
        _combine_words_and_members(words, members), sum_member_vectors, schema
    )
    sum_exprs = ", ".join(f"sum(sums[{topic}])" for topic in range(count))
    return partial_sums.groupBy("word").agg(F.expr(f"array({sum_exprs})").alias("sums"))


def _compute_topic_stats(
    centroids: DataFrame, members: DataFrame, count: int
) -> tuple[list[float], list[int]]:
    """Return each topic's squared centroid norm and member count."""
    totals = (
        centroids.select(F.posexplode("sums").alias("topic", "sum"))
        .unionByName(members.select("topic", "row"), allowMissingColumns=True)
        .groupBy("topic")
        .agg(F.sum(F.col("sum") ** 2), F.count("row"))
        .collect()
    )
    stats_by_topic = {
        topic: (squared_norm, size) for topic, squared_norm, size in totals
    }
    squared_norms, sizes = zip(
        *(stats_by_topic.get(topic, (0.0, 0)) for topic in range(count))
    )
    return list(squared_norms), list(sizes)


def _reassign_topics(
    blocks: Blocks,
    words: DataFrame,
    members: DataFrame,
    centroids: DataFrame,
    lengths: list[float],
) -> DataFrame:
    """Assign each document to the nearest centroid, excluding the document's own contribution."""

    def assign_nearest_topic(block: Block, rows: pa.Table) -> pa.Table:
        weights, scales, topics = _unpack_block_vectors(block, rows)
        word_indices = rows["place"].drop_null().to_numpy()
        sums = pc.list_flatten(rows["sums"]).to_numpy().reshape(-1, len(lengths))
        best_topics = np.zeros(len(topics), np.int32)
        best_scores = np.full(len(topics), -np.inf)
        for topic, norm in enumerate(lengths):
            dot_products = scales * block.per_document(
                weights * block.by_place(word_indices, sums[:, topic])
            )
            scores = np.round((dot_products - (topics == topic)) / norm, _FIT_DECIMALS)
            best_topics[scores > best_scores] = topic
            best_scores = np.maximum(best_scores, scores)
        assigned = block.documents.append_column(
            "topic", pa.array(best_topics, mask=best_scores <= 0)
        )
        return assigned.append_column("fit", pa.array(best_scores)).filter(scales > 0)

    rows = _combine_words_and_members(
        words.join(centroids, "word").drop("word"), members
    )
    return blocks.meet(
        rows, assign_nearest_topic, "block int, row int, topic int, fit double"
    )
