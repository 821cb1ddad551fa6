"""Job tests on small datasets, with all expected values calculated by hand."""

from datetime import date
from math import log, log2, pi, sqrt, tan

import pytest

from paperpulse.jobs import all_jobs
from tests.comparing import assert_same_rows
from tests.tables import entry, paper, write_tables

JOBS = all_jobs()
CROSS_LISTED = {
    "title": "decay",
    "summary": "dark matter",
    "author": ["A", "B"],
    "primary_category": "cs.AI",
    "categories": ["cs.AI", "cs.SI"],
}
PAPERS = [
    paper(
        "e", "2019-12-31", "hep-ex", title="decay", summary="dark matter", author=["C"]
    ),
    paper("a", "2020-01-10", "cs.AI", **CROSS_LISTED),
    paper("a", "2020-01-10", "cs.SI", **CROSS_LISTED),
    paper(
        "b",
        "2021-01-05",
        "cs.AI",
        title="net decay",
        summary="deep net decay",
        author=["A"],
    ),
    paper(
        "c",
        "2021-03-01",
        "cs.SI",
        title="net",
        summary="deep net dark matter",
        author=[*"CA"],
    ),
    paper("d", "2022-01-01", "cs.AI", title="decay", summary="decay", author=["B"]),
]

EXPECTED = {
    "author_turnover": [
        ("cs", 2020, 2, 2, 0, 0, 0),
        ("cs", 2021, 2, 1, 1, 0, 1),
        ("cs", 2022, 1, 0, 0, 1, 0),
    ],
    "top_authors": [
        ("cs", 1, "A", 3, 2.0, 2),
        ("cs", 2, "B", 2, 1.5, 1),
        ("cs", 3, "C", 1, 0.5, 1),
    ],
    "closest_coauthors": [
        ("A", 3, 2, "B", 1),
        ("B", 2, 1, "A", 1),
        ("C", 2, 1, "A", 1),
    ],
    # Word frequencies: in 2020, "dark" and "matter" are 1/2 each. In 2021, "deep" and "net"
    # are 2/7 each and the other three words are 1/7 each.
    "vocabulary_drift": [
        ("cs", 2021, (log2(14 / 9) + 5 / 7 + 2 / 7 * log2(4 / 9)) / 2, 3, 0, 2),
        ("cs", 2022, (log2(7 / 4) + 6 / 7 + log2(1 / 4) / 7) / 2, 0, 4, 1),
    ],
    "paper_count_rollup": [
        ("domain_year", "hep-ex", 2019, 1, 1, 0),
        *(("domain_year", "cs.AI", year, 1, 1, 0) for year in (2020, 2021, 2022)),
        *(("domain_year", "cs.SI", year, 1, 1, 0) for year in (2020, 2021)),
        ("domain", "hep-ex", None, 1, 1, 0),
        ("domain", "cs.AI", None, 3, 3, 0),
        ("domain", "cs.SI", None, 2, 2, 0),
        ("family_year", "cs", 2020, 2, 1, 1),
        ("family_year", "cs", 2021, 2, 2, 0),
        ("family_year", "cs", 2022, 1, 1, 0),
        ("family", "cs", None, 5, 4, 1),
        ("year", None, 2019, 1, 1, 0),
        ("year", None, 2020, 2, 1, 1),
        ("year", None, 2021, 2, 2, 0),
        ("year", None, 2022, 1, 1, 0),
        ("all", None, None, 6, 5, 1),
    ],
    "watchlist_paper_search": [
        ("physics", 1, "d", date(2022, 1, 1), ["decay"], log(1 + 5 / 2)),
        ("physics", 2, "b", date(2021, 1, 5), ["decay"], log(1 + 5 / 2)),
        ("physics", 3, "c", date(2021, 3, 1), ["dark matter"], log(1 + 5 / 3)),
        ("physics", 4, "a", date(2020, 1, 10), ["dark matter"], log(1 + 5 / 3)),
        ("physics", 5, "e", date(2019, 12, 31), ["dark matter"], log(1 + 5 / 3)),
    ],
    "category_cross_listing": [(2020, "cs.AI", "cs.SI", 1, 1, 1.0)],
    "term_spread_across_domains": [
        ("dark matter", "hep-ex", 1, date(2019, 12, 31), "e", 0, 1),
        ("dark matter", "cs.AI", 1, date(2020, 1, 10), "a", 10, 2),
        ("dark matter", "cs.SI", 2, date(2020, 1, 10), "a", 10, 2),
        ("decay", "cs.AI", 2, date(2021, 1, 5), "b", 0, 1),
    ],
    "yearly_top_word_moves": [
        ("cs", 2020, 1, "decay", 1, None, 0),
        ("cs", 2021, 1, "net", 2, None, 0),
        ("cs", 2021, 2, "decay", 1, 1, 1),
        ("cs", 2022, 1, "decay", 1, 2, 1),
    ],
    "term_share_trends": [
        ("cs", "dark matter", 2020, 1, 1, 1.0),
        ("cs", "dark matter", 2021, 1, 2, 0.5),
        ("cs", "dark matter", 2022, 0, 1, 0.0),
        ("cs", "decay", 2020, 0, 1, 0.0),
        ("cs", "decay", 2021, 1, 2, 0.5),
        ("cs", "decay", 2022, 1, 1, 1.0),
    ],
    "watch_term_coverage": [
        ("cs", "dark matter", True, 1, 2020, 1),
        ("cs", "decay", True, 1, 2021, 1),
    ],
    # Yearly shares are 1, 1, 1/2, 0 for "dark matter" and 0, 0, 1/2, 1 for "decay".
    "explain_term_growth": [
        ("dark matter", 2020, "hep-ex", 0.0, -1.0),
        ("dark matter", 2020, "cs.AI", 0.0, 1.0),
        ("dark matter", 2021, "cs.AI", -0.75, -0.25),
        ("dark matter", 2021, "cs.SI", 0.0, 0.5),
        ("dark matter", 2022, "cs.SI", 0.0, -0.5),
        ("decay", 2021, "cs.AI", 0.75, -0.25),
        ("decay", 2022, "cs.AI", 0.0, 0.5),
    ],
    "conflicting_paper_copies": [],
    "term_trend_correlation": [("cs", "dark matter", "decay", 3, -1.0)],
    "report_word_trends": [
        ("cs", year, "decay", 1) for year in ("2020", "2021", "2022")
    ],
    "report_top_words_title": [
        ("cs", "decay", 3, 60.0, 1, False),
        ("cs", "net", 2, 40.0, 2, False),
    ],
    "report_top_bigrams_summary": [
        ("cs", "deep net", 2, 100 / 3, 1, False),
        ("cs", "dark matter", 2, 100 / 3, 2, False),
        ("cs", "net decay", 1, 100 / 6, 3, False),
        ("cs", "net dark", 1, 100 / 6, 4, False),
    ],
    "bigram_occurrence_trends": [
        ("hep-ex", "summary", "2019", "dark matter", 1),
        ("cs.AI", "summary", "2020", "dark matter", 1),
        ("cs.SI", "summary", "2020", "dark matter", 1),
        ("cs.SI", "summary", "2021", "dark matter", 1),
    ],
    "domain_monthly_averages": [
        ("hep-ex", "2019-12", 1, 1, 1.0, 2.0, 1.0),
        ("cs.AI", "2020-01", 1, 1, 1.0, 2.0, 2.0),
        ("cs.AI", "2021-01", 1, 1, 2.0, 3.0, 1.0),
        ("cs.AI", "2022-01", 1, 1, 1.0, 1.0, 1.0),
        ("cs.SI", "2020-01", 1, 1, 1.0, 2.0, 2.0),
        ("cs.SI", "2021-03", 1, 1, 1.0, 4.0, 2.0),
    ],
    # Document frequency across the five abstracts is 2 for "decay" and 3 for "dark" and "matter".
    "distinctive_domain_words": [
        ("cs.AI", 1, "decay", 2, 2 / 3 * log(5 / 3)),
        ("cs.SI", 1, "dark", 2, log(5 / 3)),
        ("cs.SI", 2, "matter", 2, log(5 / 3)),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("five"), papers=PAPERS, families=[("cs", True)]
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), EXPECTED[name])


def test_linear_trends_and_confidence_bands_over_three_months(spark, tables):
    # A linear fit to the values 1, 2 and 6, spaced 31 days apart, has residuals 1/2, -1 and 1/2.
    words_by_month = {
        f"2020-0{7 + i}": ["w"] * size for i, size in enumerate((1, 2, 6))
    }
    data_dir = tables(
        papers=[
            paper(
                month,
                f"{month}-15",
                title=" ".join(words),
                summary=" ".join(words),
                author=words,
            )
            for month, words in words_by_month.items()
        ]
    )
    slope, t_critical = 5 / 62, tan(0.475 * pi)
    mid_margin = t_critical * sqrt(1.5 / 3)
    end_margin = t_critical * sqrt(1.5 * (1 / 3 + 1 / 2))
    expected = [
        ("hep-ex", "2020-07", 1.0, slope, 0.5, 0.5 - end_margin, 0.5 + end_margin),
        ("hep-ex", "2020-08", 2.0, slope, 3.0, 3.0 - mid_margin, 3.0 + mid_margin),
        ("hep-ex", "2020-09", 6.0, slope, 5.5, 5.5 - end_margin, 5.5 + end_margin),
    ]
    for name in (
        "report_avg_title_length",
        "report_avg_summary_length",
        "report_avg_authors",
    ):
        assert_same_rows(JOBS[name](spark, data_dir), expected)
    coeffs = slope, 3 - slope * (date(2020, 8, 1) - date(1970, 1, 1)).days
    trends = [
        ("hep-ex", name, 3, *coeffs)
        for name in ("title_words", "summary_words", "authors")
    ]
    assert_same_rows(
        JOBS["monthly_trend_fit"](spark, data_dir),
        [("hep-ex", "papers", 3, 0.0, 1.0), *trends],
    )


def test_plural_matches_only_after_lemmatisation(spark, tables):
    data_dir = tables(
        papers=[paper("a", summary="Rare decays"), paper("b", summary="A decay.")]
    )
    assert_same_rows(
        JOBS["lemmatised_term_trends"](spark, data_dir), [("decay", 2012, 1, 2)]
    )
    assert_same_rows(
        JOBS["watchlist_filter"](spark, data_dir),
        [("decay", "summary", "b", date(2012, 7, 4))],
    )


def test_audits_detect_missing_data_in_planned_domain(spark, tables):
    cross_listed_fields = {"categories": ["hep-ex", "cs.AI"]}
    papers = [
        paper("landed", **cross_listed_fields),
        paper("landed", domain="cs.AI", **cross_listed_fields),
        paper("lost", domain="cs.AI", **cross_listed_fields),
        paper("misfiled", "2011-03-01", slice_year=2012),
        paper("undated", None),
    ]
    data_dir = tables(papers=papers, load_plan=[("hep-ex", 2012, 2014)])
    months_except_july = [*range(1, 7), *range(8, 13)]
    assert_same_rows(
        JOBS["slice_coverage_audit"](spark, data_dir),
        [
            ("hep-ex", 2012, "partial", 3, months_except_july, 1, 1),
            ("hep-ex", 2013, "missing", 0, [*range(1, 13)], 0, 0),
            ("cs.AI", 2012, "unplanned", 2, months_except_july, 0, 0),
        ],
    )
    assert_same_rows(
        JOBS["missing_cross_listed_copies"](spark, data_dir),
        [("hep-ex", "2012-07", 2, 1)],
    )


def test_feed_jobs_handle_out_of_order_versions_and_redelivery(spark, tables):
    # 2021-05-05 is a Wednesday and 2021-05-10 is the following Monday.
    data_dir = tables(
        feed_entries=[
            entry(1, "pv10", "2021-05-05", title="Dark jets"),
            entry(2, "pv9", "2021-05-05", title="Jets"),
            entry(3, "qv1", "2021-05-10", title="Old"),
            entry(4, "qv1", "2021-05-10", title="Jets"),
        ]
    )
    assert_same_rows(
        JOBS["latest_papers_per_category"](spark, data_dir).select(
            "rank", "id", "title"
        ),
        [(1, "qv1", "Jets"), (2, "pv10", "Dark jets"), (3, "pv9", "Jets")],
    )
    assert_same_rows(
        JOBS["stream_latest_versions"](spark, data_dir).select(
            "paper_key", "version", "title"
        ),
        [("p", 10, "Dark jets"), ("q", 1, "Jets")],
    )
    overlap_counts = [("jets", 3), ("dark", 1), ("old", 1)]
    rankings = {
        date(2021, 4, 12): [("jets", 2), ("dark", 1)],
        **dict.fromkeys(
            (date(2021, 4, 19), date(2021, 4, 26), date(2021, 5, 3)), overlap_counts
        ),
        date(2021, 5, 10): [("jets", 1), ("old", 1)],
    }
    assert_same_rows(
        JOBS["stream_trending_words"](spark, data_dir),
        [
            (day, rank, *row)
            for day, rows in rankings.items()
            for rank, row in enumerate(rows, 1)
        ],
    )


def test_term_surge_baseline_scales_with_paper_volume(spark, tables):
    papers = [paper(f"old{i}", "2020-01-01", summary="jet") for i in range(2)]
    papers += [paper(f"new{i}", "2021-01-01", summary="higgs boson") for i in range(4)]
    assert_same_rows(
        JOBS["term_surges"](spark, tables(papers=papers)),
        [("hep-ex", 1, "higgs boson", 2021, 4, 0, 2.0, 2 / sqrt(2))],
    )


def test_change_point_detection_and_monthly_volume_growth(spark, tables):
    days = [f"{2020 + i // 12}-{i % 12 + 1:02}-15" for i in range(26)]
    papers = [paper(day, day) for day in days]
    papers += [paper(f"more {day}", day, summary="decay") for day in days[13:]]
    data_dir = tables(papers=papers)
    assert_same_rows(
        JOBS["term_turning_points"](spark, data_dir), [("decay", "2021-02", 0.0, 0.5)]
    )
    assert_same_rows(
        JOBS["monthly_volume_growth"](spark, data_dir).filter(
            "month IN ('2020-11', '2021-12')"
        ),
        [
            ("hep-ex", "2020-11", 1, None, None, 11),
            ("hep-ex", "2021-12", 2, 23, 11 / 12, 35),
        ],
    )


def test_ids_with_overflowing_versions_are_different_papers(spark, tables):
    ids = ["pv1", "pv2147483647", "pv2147483648", "pv2147483649"]
    assert_same_rows(
        JOBS["conflicting_paper_copies"](spark, tables(papers=list(map(paper, ids)))),
        [("p", 2, ["hep-ex"], 2, 1, 1, 1, 1)],
    )


def test_initials_are_resolved_by_shared_coauthors(spark, tables):
    authors_by_paper = {
        "p1": [" ANN  Lee", "Bo Kim"],
        "p2": ["Al Lee", "Cy Roe"],
        "p3": ["A. Lee", "B. Kim", None, " "],
        "p4": ["A. Lee", "Z. Fox"],
    }
    papers = [
        paper(paper_id, author=authors)
        for paper_id, authors in authors_by_paper.items()
    ]
    assert_same_rows(
        JOBS["resolve_author_names"](spark, tables(papers=papers)),
        [
            ("p1", " ANN  Lee", "ann lee", "full"),
            ("p1", "Bo Kim", "bo kim", "full"),
            ("p2", "Al Lee", "al lee", "full"),
            ("p2", "Cy Roe", "cy roe", "full"),
            ("p3", "A. Lee", "ann lee", "resolved"),
            ("p3", "B. Kim", "bo kim", "resolved"),
            ("p4", "A. Lee", "a. lee", "ambiguous"),
            ("p4", "Z. Fox", "z. fox", "unmatched"),
        ],
    )
