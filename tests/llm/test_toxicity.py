import random

import numpy as np
import pytest

from paperpulse.llm import ordinal
from paperpulse.llm.ordinal import SparseRows, fit_ordinal
from paperpulse.llm.queries import toxicity_grades
from paperpulse.llm.toxicity import grade_toxicity, train_toxicity
from tests.comparing import create_df
from tests.llm.corpus import collect_by_doc_id, make_documents, make_prose, read_rows

GRADE_SCHEMA = "doc_id long, grade int"


def simulate_ordinal_data(weights, thresholds, n_samples=6000):
    rng = np.random.default_rng(1)
    features = rng.random((n_samples, len(weights))) * (
        rng.random((n_samples, len(weights))) < 0.5
    )
    rows, columns = features.nonzero()
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=n_samples)
    )
    return (
        SparseRows(features.shape, rows, columns, features[rows, columns]),
        ranks,
        np.ones(n_samples),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    weights, thresholds = fit_ordinal(
        *simulate_ordinal_data([3, -2, 0], [-1, 0.5, 2.5]), penalty=0.05
    )
    assert weights == pytest.approx([3, -2, 0], abs=0.2)
    assert thresholds == pytest.approx([-1, 0.5, 2.5], abs=0.15)


def test_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(ordinal, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="converge"):
        fit_ordinal(*simulate_ordinal_data([3], [0]), penalty=0.05)


def test_predicts_four_grades_on_unseen_texts(spark):
    # Synthetic insults in increasing order of severity, starting with no insult.
    insults = [
        [""],
        ["snorf", "snorfish"],
        ["grumbix", "grumbixes"],
        ["vexwort", "vexworts"],
    ]
    rng = random.Random(1)
    texts = [
        f"{make_prose(n, 60)} {rng.choice(insults[n % 4]).upper()}!" for n in range(600)
    ]
    docs = make_documents(spark, [*texts, None, ""])
    labels = create_df(
        spark, GRADE_SCHEMA, [*((n, n % 4) for n in range(400)), (3, 0), (400, None)]
    )
    predictions = grade_toxicity(docs, train_toxicity(docs, labels, max_examples=300))
    expected = [n % 4 for n in range(400, 600)] + [0, 0]
    assert collect_by_doc_id(predictions, "grade")[400:] == expected
    assert collect_by_doc_id(predictions, "severity")[400:] == pytest.approx(
        expected, abs=0.35
    )


def test_single_class_model_predicts_constant_severity(spark):
    docs = make_documents(spark, ["one", "two"])
    predictions = grade_toxicity(
        docs, train_toxicity(docs, create_df(spark, GRADE_SCHEMA, [(0, 2)]))
    )
    assert collect_by_doc_id(predictions, "severity") == [2, 2]


def test_detects_held_out_toxic_documents(spark, large_sample_dir):
    labels = [
        (row["doc_id"], row["toxic"]) for row in read_rows(large_sample_dir, "labels")
    ]
    held_out = dict(labels[::4])
    docs = spark.read.parquet(f"{large_sample_dir}/documents.parquet").repartition(4)
    model = train_toxicity(
        docs,
        create_df(spark, GRADE_SCHEMA, [x for x in labels if x[0] not in held_out]),
    )
    predictions = dict(grade_toxicity(docs, model).select("doc_id", "grade").collect())
    predictions_by_label = [
        [predictions[n] for n, toxic in held_out.items() if toxic == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.01
        and np.mean(predictions_by_label[1]) >= 0.9
    )


def test_every_sample_document_is_graded(spark, sample_dir):
    predictions = dict(
        toxicity_grades(spark, sample_dir).select("doc_id", "toxic").collect()
    )
    assert len(predictions) == len(read_rows(sample_dir, "documents"))
    labels = read_rows(sample_dir, "labels")
    assert (
        np.mean([predictions[row["doc_id"]] == row["toxic"] for row in labels]) >= 0.99
    )
