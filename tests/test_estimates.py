"""Check that estimates are within their documented error bounds of the exact values."""

import math
from collections import Counter

import pytest

from paperpulse.operators.sketches import estimate_frequent_terms
from paperpulse.plans import estimates
from tests import by_hand
from tests.comparing import to_tuples
from tests.tables import paper, read_table


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(values):
    return pytest.approx(len(values), rel=0.05, abs=2)


def read_family_rows(data_dir):
    return list(by_hand.iter_family_rows(data_dir, by_hand.read_dated_papers(data_dir)))


def read_dated_abstracts(data_dir):
    tokenize = by_hand.make_tokenizer(data_dir)
    return [
        (row["domain"], row["submission_date"].year, tokenize(row["summary"]))
        for row in read_table(data_dir, "papers")
        if row["submission_date"]
    ]


def test_family_papers(spark, data_dir):
    groups = by_hand.group_into_sets(
        ((family, year), (row["id"], row["domain"]))
        for family, row in read_family_rows(data_dir)
        for year in (row["year"], None)
    )
    actual = {
        row[:2]: row[2:]
        for row in to_tuples(estimates.approx_family_papers(spark, data_dir))
    }
    assert actual == {
        key: (
            approx_count({paper_id for paper_id, _ in rows}),
            len({domain for _, domain in rows}),
        )
        for key, rows in groups.items()
    }


def test_active_authors(spark, data_dir):
    authors = by_hand.group_into_sets(
        ((family, row["year"]), name)
        for family, row in read_family_rows(data_dir)
        for name in row["author"] or [None]
    )

    def get_active_authors(family, year, window_years):
        yearly_authors = (
            authors.get((family, year - offset), ()) for offset in range(window_years)
        )
        return set().union(*yearly_authors) - {None}

    actual = {
        row[:2]: row[2:]
        for row in to_tuples(estimates.approx_active_authors(spark, data_dir))
    }
    assert actual == {
        key: (
            approx_count(get_active_authors(*key, 1)),
            approx_count(get_active_authors(*key, 5)),
        )
        for key in authors
    }


def test_vocabulary_growth(spark, data_dir):
    expected = {}
    words = {}
    bigrams = {}
    token_counts = Counter()
    for domain, year, tokens in sorted(read_dated_abstracts(data_dir)):
        words.setdefault(domain, set()).update(tokens)
        bigrams.setdefault(domain, set()).update(by_hand.bigrams(tokens))
        token_counts[domain] += len(tokens)
        expected[domain, year] = (
            approx_count(words[domain]),
            approx_count(bigrams[domain]),
            token_counts[domain],
        )
    growth = to_tuples(estimates.approx_vocabulary_growth(spark, data_dir))
    assert {row[:2]: row[2:] for row in growth} == expected


def assert_frequent(rows, counts, min_support, epsilon):
    total = counts.total()
    assert {term for term, count in counts.items() if count >= min_support * total} <= {
        r[0] for r in rows
    }
    for term, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[term] >= (min_support - epsilon) * total
        assert abs(estimate - counts[term]) <= epsilon * total


def test_frequent_bigrams(spark, data_dir):
    tokenize = by_hand.make_tokenizer(data_dir)
    abstracts = (tokenize(row["summary"]) for row in read_table(data_dir, "papers"))
    counts = Counter(
        bigram for tokens in abstracts for bigram in by_hand.bigrams(tokens)
    )
    assert_frequent(
        to_tuples(estimates.approx_frequent_bigrams(spark, data_dir)),
        counts,
        2e-4,
        5e-5,
    )


def test_frequent_terms_when_sketch_capacity_is_exceeded(spark):
    terms = spark.range(60_000).selectExpr(
        "string(if(id % 2 = 0, -id, int(sqrt(id % 900)))) AS term"
    )
    counts = Counter(term for (term,) in to_tuples(terms))
    assert_frequent(
        to_tuples(estimate_frequent_terms(terms, 0.02, 0.005)), counts, 0.02, 0.005
    )


def test_empty_input_returns_no_frequent_bigrams(spark, tables):
    assert to_tuples(estimates.approx_frequent_bigrams(spark, tables())) == []


def test_estimates_are_zero_for_year_without_authors_or_words(spark, tables):
    data_dir = tables(
        papers=[
            paper("a", author=None, summary=None),
            paper("b", author=[], summary=""),
        ]
    )
    assert to_tuples(estimates.approx_active_authors(spark, data_dir)) == [
        ("hep-ex", 2012, 0, 0)
    ]
    assert to_tuples(estimates.approx_vocabulary_growth(spark, data_dir)) == [
        ("hep-ex", 2012, 0, 0, 0)
    ]
    assert {
        row[1:] for row in to_tuples(estimates.approx_term_lookup(spark, data_dir))
    } == {(2012, 0, 0)}


def test_length_quantiles(spark, data_dir):
    metrics = {"title_words": "title", "summary_words": "summary", "authors": "author"}

    def make_length_record(row, column):
        value = row[column]
        length = len(value) if column == "author" else value.count(" ") + 1
        return length, row["id"], row["submission_date"], repr(value)

    groups = by_hand.group_into_sets(
        ((family, row["year"], metric), make_length_record(row, column))
        for family, row in read_family_rows(data_dir)
        for metric, column in metrics.items()
        if row[column] is not None
    )
    rows = to_tuples(estimates.approx_length_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for *key, n, p50, p90, p99, max_length in rows:
        lengths = sorted(length for length, *_ in groups[tuple(key)])
        assert (n, max_length) == (len(lengths), lengths[-1])
        for p, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert (
                estimate
                in lengths[
                    max(math.floor((p - 0.005) * n) - 1, 0) : math.ceil((p + 0.005) * n)
                ]
            )


def test_term_lookup(spark, data_dir):
    counts = {}
    for _, year, tokens in read_dated_abstracts(data_dir):
        counts.setdefault(year, Counter()).update(tokens + by_hand.bigrams(tokens))
    watch_terms = {row["term"] for row in read_table(data_dir, "watch_terms")} - {None}
    rows = to_tuples(estimates.approx_term_lookup(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (term, year) for term in watch_terms for year in counts
    )
    n_within_tolerance = 0
    for term, year, estimate, total in rows:
        assert total == counts[year].total()
        assert 0 <= estimate - counts[year][term] <= 0.001 * total + 2
        n_within_tolerance += estimate - counts[year][term] <= 0.0001 * total + 1
    assert n_within_tolerance >= 0.99 * len(rows)
