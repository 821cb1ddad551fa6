"""Tests for frequent phrase mining against a brute-force n-gram count."""

import random

import pytest

from paperpulse.operators import lookup, phrases
from paperpulse.plans.vocabulary import frequent_phrases
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.tables import make_synthetic_words, paper, read_table


def reference_phrases(data_dir):
    tokenize = by_hand.make_tokenizer(data_dir)
    papers = [row for row in read_table(data_dir, "papers") if row["id"] is not None]
    min_support = max(3, len({row["id"] for row in papers}) / 1000)
    documents = {(row["id"], tuple(tokenize(row["summary"]))) for row in papers}
    frequent, length = {}, 3
    while True:
        ids_by_phrase = by_hand.group_into_sets(
            (tokens[start : start + length], paper_id)
            for paper_id, tokens in documents
            for start in range(len(tokens) - length + 1)
        )
        counts = {
            phrase: len(ids)
            for phrase, ids in ids_by_phrase.items()
            if len(ids) >= min_support
        }
        if not counts:
            subphrases = {
                part for phrase in frequent for part in (phrase[1:], phrase[:-1])
            }
            return [
                (" ".join(p), len(p), count, p not in subphrases)
                for p, count in frequent.items()
            ]
        frequent, length = frequent | counts, length + 1


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_frequent_phrases_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(frequent_phrases(spark, data_dir), reference_phrases(data_dir))


def test_finds_long_and_repetitive_phrases_with_joined_lookup(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_INLINE_ROWS", 15)
    phrase = " ".join(f"word{letter}" for letter in "abcdefghijklmnopqrstuvwxyz")
    texts = [
        f"first {phrase}",
        f"{phrase} last",
        f"{phrase} and {phrase}",
        *["la " * 9] * 3,
    ]
    data_dir = tables(
        papers=[paper(f"p{n}", summary=text) for n, text in enumerate(texts)]
    )
    expected = reference_phrases(data_dir)
    assert (phrase, 26, 3, True) in expected
    assert_same_rows(frequent_phrases(spark, data_dir), expected)


@pytest.mark.parametrize(("buckets", "most_counted"), [(2**19, 100), (1, 20_000)])
def test_hash_filter_prunes_rare_phrases_and_tolerates_collisions(
    spark, tables, monkeypatch, buckets, most_counted
):
    rng = random.Random(1)
    words = make_synthetic_words(1_000)
    texts = [rng.sample(words, 50) + ["cold dark matter"] * (n < 3) for n in range(200)]
    data_dir = tables(
        papers=[paper(f"p{n}", summary=" ".join(t)) for n, t in enumerate(texts)]
    )
    row_counts, sum_papers = [], phrases.sum_papers
    monkeypatch.setattr(phrases, "SIEVE_BUCKETS", buckets, raising=False)
    monkeypatch.setattr(
        phrases,
        "sum_papers",
        lambda df, by: row_counts.append(df.count()) or sum_papers(df, by),
    )
    assert_same_rows(
        frequent_phrases(spark, data_dir), [("cold dark matter", 3, 3, True)]
    )
    assert sum(row_counts) <= most_counted
