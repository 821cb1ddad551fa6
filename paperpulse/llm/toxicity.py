"""Text toxicity grading using ordinal regression on word and word-stem features."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.llm.batches import Words, map_texts, split_batches, valid_text
from paperpulse.llm.ordinal import SparseRows, fit_ordinal, sigmoid
from paperpulse.llm.rows import with_fields
from paperpulse.llm.sampling import bounded_sample
from paperpulse.sources.workspace import materialize

_STEM_LENGTHS = (4, 5, 6)
_TYPICAL_WORDS = 400
_LENGTH_SMOOTHING_WORDS = 100
_RANKING_TASKS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per feature (a word, or a stem such as ``idio*``), and thresholds between grades."""

    features: list[str]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def train_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 2_000,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Train a model on ``grades``: a ``doc_id`` and an integer ``grade`` from 0 (non-toxic) up.

    Training uses a sample of at most ``max_examples`` full documents. Class weights are balanced
    so that rare grades are learned too; predicted probabilities therefore assume a uniform prior.
    Spark selects the ``max_features`` features most correlated with the grade, and only their
    values are collected to the driver. ``penalty`` shrinks uninformative weights to zero.

    Null ids and grades are ignored. Duplicate ids resolve to the highest grade and the first text
    in code-point order. With no training examples, the model predicts every text as non-toxic.
    """
    labels = grades.groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    sample = bounded_sample(labels, "grade", F.lit(1), max_examples)
    examples = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
    )
    num_examples, mean_grade = examples.select(F.count("*"), F.avg("grade")).first()
    if not num_examples:
        return ToxicityModel([], np.zeros(0), np.zeros(1, np.int32), np.zeros(0))
    features = _select_features(examples, num_examples, mean_grade, max_features)
    entries = map_texts(
        partial(_entries, features), "array<struct<column int, value double>>"
    )
    table = examples.select("doc_id", "grade", entries.alias("entries")).toArrow()
    table = table.sort_by("doc_id")
    entry_lists = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    rows = pc.list_parent_indices(entry_lists).to_numpy()
    classes, class_indices = np.unique(table["grade"].to_numpy(), return_inverse=True)
    sample_weights = (num_examples / len(classes) / np.bincount(class_indices))[
        class_indices
    ]
    matrix = SparseRows((num_examples, len(features)), rows, columns, values)
    weights, thresholds = fit_ordinal(matrix, class_indices, sample_weights, penalty)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        [features[i] for i in nonzero], weights[nonzero], classes, thresholds
    )


def grade_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``p_toxic`` (P(grade > 0)).

    Each row is scored independently on its full text, so ids, duplicate rows and empty inputs need
    no special handling. A null or empty text has no features and is scored from the thresholds
    alone. Ties resolve to the lower grade. Existing columns with the same names are overwritten.
    """
    result_type = "struct<severity double, grade int, p_toxic double>"
    return with_fields(docs, map_texts(partial(_predict, model), result_type))


def _select_features(
    examples: DataFrame, count: int, mean_grade: float, limit: int
) -> list[str]:
    """Return the ``limit`` features with the highest squared correlation with the grade."""
    moments = (
        examples.select((F.col("grade") - mean_grade).alias("excess"), valid_text())
        .mapInArrow(_feature_moments, "feature string, x double, xx double, xy double")
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("x", "xx", "xy")))
    )
    score = F.try_divide(F.col("xy") ** 2, F.col("xx") - F.col("x") ** 2 / count)
    # Coalesce first: each task sends its local top-k to a single final task, and the bounded
    # sample needs only a few tasks.
    order = F.round(score, 9).desc(), "feature"
    top_features = moments.coalesce(_RANKING_TASKS).orderBy(*order).limit(limit)
    return sorted(top_features.select("feature").toArrow()["feature"].to_pylist())


def _feature_matrix(
    texts: pa.Array, features: list[str] | None = None
) -> tuple[pa.Array, SparseRows]:
    """Return the feature names and a sparse matrix of their log-scaled counts per text.

    ``features`` defaults to all features that occur in ``texts``.
    """
    words = Words.of(texts)
    lengths = pc.utf8_length(words.distinct)
    forms = [words.distinct]
    for stem_length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words.distinct, 0, stem_length)
        stems = pc.binary_join_element_wise(prefixes, "*", "")
        forms.append(pc.if_else(pc.greater_equal(lengths, stem_length), stems, None))
    forms = pa.concat_arrays(forms)
    names = (
        forms.drop_null().unique()
        if features is None
        else pa.array(features, pa.string())
    )
    columns = pc.index_in(forms, names).fill_null(-1).to_numpy()
    columns = columns.reshape(1 + len(_STEM_LENGTHS), -1)[:, words.codes]
    form_idx, word_idx = np.nonzero(columns >= 0)
    flat_indices = words.owners()[word_idx] * len(names) + columns[form_idx, word_idx]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, len(names))
    # Sublinear length normalization down-weights an insult in a long text but keeps its signal.
    values = np.log1p(
        counts
        * np.sqrt(_TYPICAL_WORDS / (words.counts()[rows] + _LENGTH_SMOOTHING_WORDS))
    )
    return names, SparseRows((len(texts), len(names)), rows, columns, values)


def _feature_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        names, matrix = _feature_matrix(batch["text"])
        x = matrix.values
        y = batch["excess"].to_numpy()[matrix.rows]
        moments = {"x": x, "xx": x * x, "xy": x * y}
        yield pa.record_batch(
            {"feature": names}
            | {name: matrix.column_sums(terms) for name, terms in moments.items()}
        )


def _entries(features: list[str], texts: pa.Array) -> pa.Array:
    _, matrix = _feature_matrix(texts, features)
    entries = pa.record_batch(
        {"column": matrix.columns.astype(np.int32), "value": matrix.values}
    )
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, entries.to_struct_array())


def _predict(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    _, matrix = _feature_matrix(texts, model.features)
    exceedance_probs = sigmoid(matrix.times(model.weights)[:, None] - model.thresholds)
    grade_probs = -np.diff(exceedance_probs, prepend=1.0, append=0.0)
    return pa.record_batch(
        {
            "severity": grade_probs @ model.grades,
            "grade": model.grades[(exceedance_probs > 0.5).sum(axis=1)],
            "p_toxic": grade_probs @ (model.grades > 0),
        }
    ).to_struct_array()
