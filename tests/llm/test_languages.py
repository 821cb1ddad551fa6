import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paperpulse.llm import languages
from paperpulse.llm.languages import identify_languages, train_languages
from paperpulse.llm.ppm import grams_of
from paperpulse.llm.queries import document_languages
from paperpulse.llm.sampling import bounded_sample
from tests.comparing import create_df, to_tuples
from tests.llm.corpus import collect_by_doc_id, make_documents, read_rows

LABELLED_SCHEMA = "doc_id long, lang string, text string"
TRAINING_ROWS = [
    (1, "en", "the cat and the dog went to the theatre"),
    (2, "en", "then they thought that it was there"),
    (3, "de", "der Hund und die Katze gehen über die Straße"),
    (4, None, "unlabelled"),
    (5, "fr", None),
]


def reference_bits(training_texts, text, order):
    def get_context_byte_pairs(sample):
        padded = (None,) * order + tuple(sample.encode())
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            next_byte_counts[context[start:]][byte] += 1
    bits = 0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in next_byte_counts[context[start:]].items()
                if b not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    ("order", "window_bytes"), [(0, 1000), (3, 1000), (3, 7), (6, 4)]
)
def test_code_lengths_match_reference(spark, monkeypatch, order, window_bytes):
    monkeypatch.setattr(languages, "_WINDOW_BYTES", window_bytes)
    models = train_languages(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), order=order
    )
    texts = ["the theatre", "", "die Straße 😀", "t", "zzz then the", ""]
    corpora = [
        [text for _, lang, text in TRAINING_ROWS if lang == label]
        for label in ("de", "en")
    ]
    expected = [
        [reference_bits(corpus, text, order) for corpus in corpora] for text in texts
    ]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_next_byte_probabilities_sum_to_one(spark):
    tree = train_languages(create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS)).trees["en"]
    for context in (b"the", b"zth", b"zzz"):
        data = np.array([[*context, byte] for byte in range(256)], np.uint8).ravel()
        ngrams = grams_of(data, np.arange(0, 1025, 4), 3)[3::4]
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark):
    models = train_languages(create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS))
    predictions_df = identify_languages(
        make_documents(spark, ["the dog", "die Katze", None, "", "12 ²!"]), models
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        "en",
        "de",
        "und",
        "und",
        "und",
    ]
    assert collect_by_doc_id(predictions_df, "score") == pytest.approx(
        [1, 1, 0, 0, 0], abs=0.01
    )


def test_ties_are_broken_alphabetically(spark):
    models = train_languages(
        create_df(spark, LABELLED_SCHEMA, [(1, "nl", "water"), (2, "af", "water")])
    )
    row = identify_languages(make_documents(spark, ["水"]), models).first()
    assert (row.lang_pred, row.score) == ("af", 0.5)


def test_bounded_sample_respects_budget_and_keeps_rare_labels(spark):
    rows = [(n, "common", 10) for n in range(5000)] + [
        (0, "rare", 10),
        (0, "huge", 10**6),
    ]
    examples_df = create_df(spark, "id long, label string, cost int", rows)
    sample_df = bounded_sample(examples_df, "label", F.col("cost"), 6000)
    costs = dict(to_tuples(sample_df.groupBy("label").sum("cost")))
    assert 1700 <= costs.pop("common") <= 2000 and costs == {"rare": 10, "huge": 10**6}


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "en" if zlib.crc32(b"%d" % n) % 5 else "leak", f"text {n}")
        for n in range(40)
    ]
    create_df(spark, LABELLED_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert set(
        collect_by_doc_id(document_languages(spark, str(tmp_path)), "lang_pred")
    ) == {"en"}
