"""Tests for reports on a small corpus with hand-computed expected values."""

import pytest

from paperpulse.catalogue import REPORT_NAMES
from paperpulse.dataset import Dataset
from paperpulse.operators.reports import report
from paperpulse.plans import domain_reports
from paperpulse.plans.loads import load_domain_table, load_planned_domains
from paperpulse.plans.reports import family_report, refresh_report_store
from paperpulse.sources.files import Location
from paperpulse.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows, to_tuples
from tests.failures import SimulatedCrash, fail_once
from tests.tables import paper, write_tables

# p1 is cross-listed, and p5 is not in the cs family.
PAPERS = [
    paper(
        "p1",
        "2012-07-04",
        "cs.AI",
        title="Dark matter and dark energy",
        author=["A", "B"],
    ),
    paper(
        "p1",
        "2012-07-04",
        "cs.SI",
        title="Dark matter and dark energy",
        author=["A", "B"],
    ),
    paper("p2", "2012-07-31", "cs.AI", title="Dark  matter", author=["C"]),
    paper("p3", "2012-09-01", "cs.SI", title="Search", author=[]),
    paper(
        "p4",
        "2013-01-01",
        "cs.AI",
        title="Search for dark matter",
        author=["A", "B", "C"],
    ),
    paper("p5", "2012-07-15", "hep-ex", title="Higgs boson search", author=["D"]),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    plan = [(domain, 2000, 2025) for domain in ("cs.AI", "cs.SI", "hep-ex")]
    return Dataset(
        spark,
        write_tables(tmp_path_factory.mktemp("few"), papers=PAPERS, load_plan=plan),
    )


def run_cs_report(data, name, **options):
    return report(data.papers, name, "cs", cleaner=data.cleaner, **options).drop(
        "family"
    )


@pytest.mark.parametrize(
    ("name", "values"),
    [
        ("papers_per_month", [2, 1, 1]),
        ("avg_title_length", [4, 1, 4]),
        ("avg_authors", [1.5, 0, 3]),
    ],
)
def test_monthly_reports_deduplicate_papers_and_sort_by_month(data, name, values):
    actual = to_tuples(run_cs_report(data, name).select("month", "value"))
    assert actual == list(zip(["2012-07", "2012-09", "2013-01"], values))


def test_top_words_include_chart_percentages(data):
    assert to_tuples(run_cs_report(data, "top_words_title", top_n=3)) == [
        ("matter", 3, 37.5, 1, False),
        ("dark", 3, 37.5, 2, False),
        ("search", 2, 25.0, 3, False),
    ]


def test_top_bigrams_skip_stop_words_and_break_ties_alphabetically(data):
    actual = run_cs_report(data, "top_bigrams_title", top_n=3).select("bigram", "count")
    assert_same_rows(
        actual, [("dark matter", 3), ("dark energy", 1), ("matter dark", 1)]
    )


def test_trends_match_terms_exactly(data):
    actual = run_cs_report(
        data, "word_trends", terms=["dark", "Dark", "decay", "dark matter", "x' OR 1"]
    )
    assert to_tuples(actual) == [("2012", "dark", 2), ("2013", "dark", 1)]


def test_trends_accept_custom_text_column(data):
    actual = run_cs_report(data, "bigram_trends", column="cleaned_title")
    assert to_tuples(actual) == [("2012", "dark matter", 2), ("2013", "dark matter", 1)]


def test_empty_term_list_returns_no_rows(data):
    assert run_cs_report(data, "word_trends", terms=[]).isEmpty()


def test_rejects_unknown_report_or_column(data):
    with pytest.raises(ValueError, match="Unknown report"):
        run_cs_report(data, "pie")
    with pytest.raises(ValueError, match="Unknown text column"):
        run_cs_report(data, "word_trends", column="id")


def test_reports_match_for_stored_corpus_and_duplicated_raw_papers(
    spark, data, output_dir
):
    load_planned_domains(spark, data.folder, output_dir=output_dir)
    duplicated = data.papers.unionByName(data.papers)
    for name in REPORT_NAMES:
        actual = family_report(
            spark,
            data.folder,
            name=name,
            family="cs",
            corpus_dir=f"{output_dir}/corpus",
        )
        assert_same_rows(
            actual, to_tuples(report(duplicated, name, "cs", cleaner=data.cleaner))
        )


def test_domain_reports_count_every_occurrence(spark, data):
    trends = domain_reports.word_occurrence_trends(spark, data.folder, terms=["dark"])
    assert_same_rows(
        trends.select("domain", "year", "count"),
        [("cs.AI", "2012", 3), ("cs.SI", "2012", 2), ("cs.AI", "2013", 1)],
    )


def test_failed_refresh_preserves_previous_reports(
    spark, data, tables, output_dir, monkeypatch
):
    published = to_tuples(
        refresh_report_store(spark, data.folder, output_dir=output_dir)
    )
    subset_dir = tables(papers=PAPERS[-1:])

    fail_once(monkeypatch, Location, "touch")
    with pytest.raises(SimulatedCrash):
        refresh_report_store(spark, subset_dir, output_dir=output_dir)
    assert_same_rows(VersionedTable(spark, f"{output_dir}/reports").read(), published)

    refreshed = refresh_report_store(spark, subset_dir, output_dir=output_dir)
    assert_same_rows(refreshed, [row for row in published if row[0] == "hep-ex"])


def test_reports_aggregate_specified_column(data):
    def get_values(name, column):
        return [row.value for row in run_cs_report(data, name, column=column).collect()]

    assert get_values("papers_per_month", "slice_year") == [1, 1, 1]
    assert get_values("avg_authors", "categories") == [1, 1, 1]
    assert get_values("avg_title_length", "summary") == [2, 2, 2]
    top_words = run_cs_report(data, "top_words_title", column="cleaned_summary")
    assert_same_rows(top_words.select("word", "count"), [("an", 4), ("abstract", 4)])


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("papers_per_month", "author"),
        ("avg_authors", "slice_year"),
        ("top_words_title", "id"),
    ],
)
def test_rejects_incompatible_column(data, name, column):
    with pytest.raises(ValueError, match=column):
        run_cs_report(data, name, column=column)


def test_single_domain_report_uses_stored_tokens(spark, data, tables, output_dir):
    load_planned_domains(spark, data.folder, output_dir=output_dir)
    actual = domain_reports.top_word_occurrences(
        spark, tables(), top_n=1, domain="cs.AI", corpus_dir=f"{output_dir}/corpus"
    )
    assert_same_rows(
        actual, [("cs.AI", "title", "dark", 4), ("cs.AI", "summary", "abstract", 3)]
    )


def test_reports_from_loaded_table_do_not_need_source_data(
    spark, data, tables, output_dir
):
    load_domain_table(spark, data.folder, domain="cs.AI", output_dir=output_dir)
    actual = domain_reports.reports_from_domain_table(
        spark,
        tables(),
        domain="cs.AI",
        load=False,
        countings=["papers"],
        distinct_columns=[],
        length_columns=["cleaned_title"],
        text_columns=["title"],
        terms=["dark"],
        top_n=1,
        output_dir=output_dir,
    )
    assert_same_rows(
        actual,
        [
            ("papers", "mean_length", "cleaned_title", "2012-07", None, 3.0),
            ("papers", "mean_length", "cleaned_title", "2013-01", None, 3.0),
            ("papers", "top_words", "title", None, "dark", 3.0),
            ("papers", "top_bigrams", "title", None, "dark matter", 3.0),
            ("papers", "trends", "title", "2012", "dark", 2.0),
            ("papers", "trends", "title", "2013", "dark", 1.0),
        ],
    )


@pytest.mark.parametrize("option", ["countings", "distinct_columns", "text_columns"])
def test_rejects_invalid_option_before_loading(spark, data, output_dir, option):
    with pytest.raises(ValueError):
        domain_reports.reports_from_domain_table(
            spark, data.folder, output_dir=output_dir, **{option: ["author"]}
        )
    assert not Location(spark, output_dir).exists()
