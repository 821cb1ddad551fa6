"""Per-domain metrics computed over the stored rows without deduplication.

Unlike the family reports, these count every row and every term occurrence, so duplicating the
input doubles the counts. Pass ``domain`` to filter to one domain, and ``corpus_dir`` to read a
loaded corpus and its precomputed tokens instead of the raw papers.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.catalogue import TOKEN_COLUMNS, TOP_TERMS, TREND_REPORTS
from paperpulse.dataset import Dataset
from paperpulse.functions.periods import month_label, year_label
from paperpulse.operators.enrichment import Cleaner, StoredTokens
from paperpulse.operators.frequent_terms import most_frequent
from paperpulse.operators.lookup import listed
from paperpulse.operators.ranking import top_per_group
from paperpulse.operators.regression import fit_lines
from paperpulse.operators.series import SIZE_METRICS, aggregate_monthly_by_row
from paperpulse.operators.table_reports import COUNTING_MODES, TableReports
from paperpulse.operators.terms import (
    unpivot_text_fields,
    find_term_mentions,
    explode_tokens,
)
from paperpulse.plans import loads
from paperpulse.schema import (
    ENRICHED_PAPER_SCHEMA,
    SLICE_KEY,
    TEXT_COLUMNS,
    create_empty_df,
)
from paperpulse.sources import sinks
from paperpulse.sources.stores import Corpus
from paperpulse.sources.workspace import resolve_output_folder

_DEFAULT_TERMS = tuple(
    term for report in TREND_REPORTS.values() for term in report.terms
)
_TEXT_GROUP = ["domain", "field"]


def domain_monthly_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    domain: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Return row and paper counts, mean text lengths and mean team size per domain and month."""
    monthly = _DomainSource(spark, data_dir, domain, corpus_dir).monthly()
    rename_map = {metric: f"avg_{metric}" for metric in SIZE_METRICS}
    return monthly.withColumn("month", month_label("month")).withColumnsRenamed(
        rename_map
    )


def monthly_trend_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    domain: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Fit a linear trend to each domain's monthly paper count, text lengths and team size.

    The slope is per day and the intercept is the fitted value on 1970-01-01.
    """
    monthly = _DomainSource(spark, data_dir, domain, corpus_dir).monthly()
    series = monthly.withColumn("papers", F.col("papers").cast("double")).unpivot(
        ["domain", "month"], ["papers", *SIZE_METRICS], "metric", "value"
    )
    return fit_lines(series, ["domain", "metric"])


def top_word_occurrences(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_TERMS,
    domain: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Return each domain's most frequent words, separately for titles and abstracts."""
    return _DomainSource(spark, data_dir, domain, corpus_dir).most_often("word", top_n)


def top_bigram_occurrences(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_TERMS,
    domain: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Return each domain's most frequent bigrams, separately for titles and abstracts."""
    return _DomainSource(spark, data_dir, domain, corpus_dir).most_often(
        "bigram", top_n
    )


def word_occurrence_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] | None = None,
    domain: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Count yearly occurrences of the given words in each domain's titles and abstracts."""
    return _DomainSource(spark, data_dir, domain, corpus_dir).yearly_occurrences(
        "word_trends", terms
    )


def bigram_occurrence_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] | None = None,
    domain: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Count yearly occurrences of the given bigrams in each domain's titles and abstracts."""
    return _DomainSource(spark, data_dir, domain, corpus_dir).yearly_occurrences(
        "bigram_trends", terms
    )


def reports_from_domain_table(
    spark: SparkSession,
    data_dir: str,
    *,
    domain: str = "hep-ex",
    load: bool = True,
    countings: Sequence[str] = COUNTING_MODES,
    distinct_columns: Sequence[str] = ("id", "primary_category"),
    length_columns: Sequence[str] = ("title", "summary", "author", "categories"),
    text_columns: Sequence[str] = TEXT_COLUMNS,
    terms: Sequence[str] = _DEFAULT_TERMS,
    top_n: int = TOP_TERMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build row-level and paper-level reports from a domain table and its precomputed tokens.

    Computes ``distinct`` and ``mean_length`` per month, and ``top_words``, ``top_bigrams`` and
    yearly ``trends`` per text column. Reports with no columns are skipped. With ``load=False``,
    reads the existing table that ``load_domain_table`` wrote to ``output_dir``.
    """

    def build_reports(df: DataFrame) -> DataFrame:
        reports = TableReports(df, countings)
        report_specs = [
            (reports.distinct, distinct_columns),
            (reports.mean_length, length_columns),
            (partial(reports.top_terms, top_n=top_n), text_columns),
            (partial(reports.trends, terms=terms), text_columns),
        ]
        if not (
            report_dfs := [
                report(columns) for report, columns in report_specs if columns
            ]
        ):
            raise ValueError("No report has a column")
        return reduce(DataFrame.unionByName, report_dfs)

    folder = resolve_output_folder(spark, output_dir, "domain_load")
    if load:
        # Plan the reports on an empty DataFrame so invalid options fail before anything is written.
        build_reports(create_empty_df(spark, ENRICHED_PAPER_SCHEMA).drop(*SLICE_KEY))
        loaded = loads.load_domain_table(
            spark, data_dir, domain=domain, output_dir=folder
        )
        return build_reports(loaded)
    table_name = sinks.domain_table_name(
        sinks.get_folder_database(spark, folder), domain
    )
    return build_reports(sinks.read_table(spark, table_name, loads.DOMAIN_TABLE_FORMAT))


class _DomainSource:
    """Report source backed by the raw papers or a loaded corpus, optionally filtered by domain."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        domain: str | None,
        corpus_dir: str | None,
    ):
        self._data = Dataset(spark, data_dir)
        self._corpus = Corpus(spark, corpus_dir) if corpus_dir else None
        self._is_wanted = F.lit(True) if domain is None else F.col("domain") == domain

    def monthly(self) -> DataFrame:
        papers = self._corpus.read() if self._corpus else self._data.papers
        return aggregate_monthly_by_row(papers.filter(self._is_wanted), ["domain"])

    def most_often(self, term: str, top_n: int) -> DataFrame:
        texts, cleaner = self._texts()
        occurrences = explode_tokens(texts, "text", cleaner).filter(F.isnotnull(term))
        if term == "bigram":
            # Bigrams have much higher cardinality than words, so a second pass is cheaper than
            # counting them all.
            return most_frequent(occurrences, _TEXT_GROUP, term, top_n).drop("rank")
        counts = occurrences.groupBy(*_TEXT_GROUP, term).count()
        return top_per_group(counts, _TEXT_GROUP, [F.desc("count")], term, top_n).drop(
            "rank"
        )

    def yearly_occurrences(self, report: str, terms: Sequence[str] | None) -> DataFrame:
        (texts, cleaner), defaults = self._texts(), TREND_REPORTS[report]
        mentions = find_term_mentions(
            texts, "text", cleaner, listed(defaults.matchable(terms))
        )
        year = year_label("submission_date").alias("year")
        counts = mentions.groupBy(*_TEXT_GROUP, year, "term").count()
        return counts.withColumnRenamed("term", defaults.term_name)

    def _texts(self) -> tuple[DataFrame, Cleaner]:
        if self._corpus:
            token_columns = {
                text: F.col(tokens) for tokens, text in TOKEN_COLUMNS.items()
            }
            papers = self._corpus.read().withColumns(token_columns)
            cleaner = StoredTokens()
        else:
            papers = self._data.spread("papers")
            cleaner = self._data.cleaner
        filtered = papers.filter(self._is_wanted).select(
            "domain", "submission_date", *TEXT_COLUMNS
        )
        return unpivot_text_fields(filtered), cleaner
