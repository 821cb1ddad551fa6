"""Hash-bucket pruning returns the exact top terms. All test texts are synthetic."""

import random
from collections import Counter

import pytest

from paperpulse.operators import frequent_terms, reports
from paperpulse.operators.frequent_terms import most_frequent
from paperpulse.operators.ranking import top_per_group
from paperpulse.plans import domain_reports
from paperpulse.plans.domain_reports import top_bigram_occurrences
from paperpulse.plans.reports import refresh_report_store
from tests.comparing import assert_matches_sql, assert_same_rows, create_df
from tests.tables import make_synthetic_words, paper

EDGE_CASE_PAPERS = [
    *[paper("crowded", title="decay search", summary="dark matter halo")] * 100,
    paper(
        "revised", "2011-01-01", title="decay decay", summary="dark matter, dark matter"
    ),
    paper("revised", "2012-01-01", title="rare decay", summary="cold dark matter"),
    paper("undated", None, title="decay", summary="dark matter"),
    paper("blank", title=None, summary=None),
    paper("empty", domain="cs.AI", title="", summary="of the"),
    paper(None, title="decay", summary="dark matter"),
    paper(None, "2020-01-01", title="collision", summary="higgs boson"),
]
RARE_BIGRAMS = 40_000


@pytest.fixture
def long_tail_dir(tables):
    """Write abstracts with a common prefix followed by a long tail of rare bigrams."""
    words = make_synthetic_words(5_000)
    rng = random.Random(1)
    texts = (
        " ".join(words[:30] + rng.sample(words, 100))
        for _ in range(RARE_BIGRAMS // 100)
    )
    return tables(papers=[paper(f"p{n}", summary=text) for n, text in enumerate(texts)])


def spy_on_ranked_row_counts(monkeypatch, module):
    """Patch ``top_per_group`` and return a list that records each call's input row count."""
    row_counts = []

    def top_per_group_spy(df, *args):
        row_counts.append(df.count())
        return top_per_group(df, *args)

    for target in (module, frequent_terms):
        monkeypatch.setattr(target, "top_per_group", top_per_group_spy)
    return row_counts


@pytest.mark.parametrize(
    ("limit", "buckets", "spare", "numbers"),
    [
        (5, 2**14, 500, 2**20),
        (5, 64, 0, 2**20),
        (5, 64, 0, 50),
        (5, 2, 0, 2**20),
        (0, 64, 0, 50),
    ],
)
def test_top_terms_are_exact_despite_hash_collisions(
    spark, monkeypatch, limit, buckets, spare, numbers
):
    monkeypatch.setattr(frequent_terms, "BUCKETS_PER_GROUP", buckets)
    monkeypatch.setattr(frequent_terms, "SPARE_BUCKETS", spare)
    monkeypatch.setattr(frequent_terms, "BUCKET_NUMBERS", numbers)
    words = make_synthetic_words(700)
    groups = {
        "steep": Counter(
            {word: 1 + 60 // rank for rank, word in enumerate(words[::-1], 1)}
        ),
        "tied": Counter(words),
        "short": Counter(words[:3]),
        None: Counter(words + words[-7:]),
    }
    rows = [
        (group, term) for group, counts in groups.items() for term in counts.elements()
    ]
    expected = [
        (group, term, counts[term], rank)
        for group, counts in groups.items()
        for rank, term in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:limit], 1
        )
    ]
    terms_df = create_df(spark, "chart string, term string", rows)
    assert_same_rows(most_frequent(terms_df, ["chart"], "term", limit), expected)


def test_refresh_prunes_terms_before_ranking(spark, long_tail_dir, monkeypatch):
    row_counts = spy_on_ranked_row_counts(monkeypatch, reports)
    refreshed_df = refresh_report_store(spark, long_tail_dir)
    assert_matches_sql(refreshed_df, "refresh_report_store", long_tail_dir)
    assert max(row_counts) < 0.6 * RARE_BIGRAMS


@pytest.mark.parametrize("papers", [EDGE_CASE_PAPERS, []])
def test_refresh_handles_edge_cases_and_empty_input(spark, tables, papers):
    data_dir = tables(papers=papers)
    assert_matches_sql(
        refresh_report_store(spark, data_dir), "refresh_report_store", data_dir
    )


def test_top_bigrams_prunes_bigrams_before_ranking(spark, long_tail_dir, monkeypatch):
    row_counts = spy_on_ranked_row_counts(monkeypatch, domain_reports)
    top_df = top_bigram_occurrences(spark, long_tail_dir)
    assert_matches_sql(top_df, "top_bigram_occurrences", long_tail_dir)
    assert max(row_counts) < 0.6 * RARE_BIGRAMS


@pytest.mark.parametrize("papers", [EDGE_CASE_PAPERS, []])
def test_top_bigrams_handles_edge_cases_and_empty_input(spark, tables, papers):
    data_dir = tables(papers=papers)
    assert_matches_sql(
        top_bigram_occurrences(spark, data_dir), "top_bigram_occurrences", data_dir
    )
