"""A naive Bayes text classifier stored as DataFrames, so it scales to any vocabulary size."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperpulse.learning.blocks import Block, Blocks, as_lists
from paperpulse.operators.lookup import Lookup
from paperpulse.sources.workspace import materialize

SMOOTHING = 0.1

# Use smaller blocks because each task expands every text to one row per label.
WORDS_PER_BLOCK = 1_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class NaiveBayes:
    """Word likelihoods per label, with additive smoothing.

    Only observed word-label pairs are stored. ``evidence`` holds their log-likelihood ratios
    against an unseen pair, grouped by word, and ``label_totals`` determines that baseline.
    """

    evidence: DataFrame
    label_totals: DataFrame
    vocabulary_size: int
    smoothing: float

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = SMOOTHING) -> "NaiveBayes":
        """Fit the model on rows with a ``label`` and distinct ``tokens``."""
        words = examples.select("label", F.explode("tokens").alias("word"))
        counts = materialize(words.groupBy("word", "label").count())
        totals = counts.groupBy("label").agg(F.sum("count").alias("label_total"))
        entry = F.struct("label", F.log1p(F.col("count") / smoothing).alias("evidence"))
        entries = F.collect_list(F.when(F.col("label").isNotNull(), entry))
        evidence = materialize(
            counts.groupBy("word").agg(F.sort_array(entries).alias("seen"))
        )
        return cls(evidence, materialize(totals), evidence.count(), smoothing)

    def log_likelihoods(self, texts: DataFrame, labels: Lookup) -> DataFrame:
        """Return a ``log_likelihood`` per ``label`` for each row of ``id`` and ``tokens``.

        Out-of-vocabulary words are ignored; a text with no known words scores 0.
        """
        metadata = texts.drop("tokens")
        new_fields = StructType.fromDDL(
            "known_words double, labels array<string>, sums array<double>"
        )
        blocks = Blocks.of(texts, WORDS_PER_BLOCK)
        schema = StructType([*metadata.schema, *new_fields])
        sums = blocks.meet(
            blocks.placed(self.evidence), _sum_evidence, schema, metadata.columns
        )
        evidence = F.get(
            "sums", F.array_position("labels", F.col("label")).cast("int") - 1
        )
        normalizer = F.zeroifnull("label_total") / self.smoothing + max(
            self.vocabulary_size, 1
        )
        log_likelihood = F.zeroifnull("evidence") - F.col("known_words") * F.ln(
            normalizer
        )
        return (
            labels.repeat(sums, "label")
            .select(
                *metadata.columns, "label", "known_words", evidence.alias("evidence")
            )
            .join(self.label_totals, "label", "left")
            .select(*metadata.columns, "label", log_likelihood.alias("log_likelihood"))
        )


def _sum_evidence(block: Block, words: pa.Table) -> pa.Table:
    """Count each text's ``known_words`` and sum their evidence per label."""
    entries = words["seen"].combine_chunks()
    word_indices = words["place"].to_numpy()
    known_words = block.per_document(
        block.by_place(word_indices, np.ones(len(word_indices)))
    )
    word_indices = np.repeat(word_indices, entries.value_lengths().to_numpy())
    evidence = entries.flatten().field("evidence").to_numpy()
    labels = entries.flatten().field("label").dictionary_encode()
    num_texts = len(block.sizes)
    label_ids = np.arange(len(labels.dictionary))
    sums = np.zeros((num_texts, len(label_ids)))
    for label_id in label_ids:
        mask = labels.indices.to_numpy() == label_id
        sums[:, label_id] = block.per_document(
            block.by_place(word_indices[mask], evidence[mask])
        )
    return (
        block.documents.append_column("known_words", pa.array(known_words))
        .append_column(
            "labels",
            as_lists(labels.dictionary.take(np.tile(label_ids, num_texts)), num_texts),
        )
        .append_column("sums", as_lists(sums.ravel(), num_texts))
        .drop_columns(["block", "row"])
    )
