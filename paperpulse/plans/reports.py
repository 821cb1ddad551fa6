"""Build the ten named reports for all families, individually or as one published table.

Each paper is counted once per family, regardless of duplicates or cross-listings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.catalogue import MONTHLY_REPORTS, TOP_TERMS
from paperpulse.dataset import Dataset
from paperpulse.functions.periods import period_start
from paperpulse.operators.families import with_family
from paperpulse.operators.regression import BAND_POINTS, fit_lines, compute_trend_band
from paperpulse.operators.reports import ReportMetrics, report
from paperpulse.sources.stores import Corpus
from paperpulse.sources.versioned import VersionedTable
from paperpulse.sources.workspace import resolve_output_folder


def family_report(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "papers_per_month",
    family: str | None = None,
    top_n: int = TOP_TERMS,
    terms: Sequence[str] | None = None,
    column: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Build a report by name, for one family or by default for all available families.

    If ``corpus_dir`` is given, read a loaded corpus instead of the raw papers, pruning to the
    family's partitions and reusing the stored tokens.
    """
    dataset = Dataset(spark, data_dir)
    return report(
        Corpus(spark, corpus_dir).read() if corpus_dir else dataset.papers,
        name,
        dataset.offered_families if family is None else family,
        cleaner=None if corpus_dir else dataset.cleaner,
        top_n=top_n,
        terms=terms,
        column=column,
    )


def report_papers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers by family and month, with a trend line and its 95% confidence band."""
    return _build_monthly_report(Dataset(spark, data_dir), "papers_per_month")


def report_avg_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean words per title by family and month, with trend line and confidence band."""
    return _build_monthly_report(Dataset(spark, data_dir), "avg_title_length")


def report_avg_summary_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean words per abstract by family and month, with trend line and confidence band."""
    return _build_monthly_report(Dataset(spark, data_dir), "avg_summary_length")


def report_avg_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean authors per paper by family and month, with trend line and confidence band."""
    return _build_monthly_report(Dataset(spark, data_dir), "avg_authors")


def report_top_words_title(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_TERMS
) -> DataFrame:
    """Return each family's top title words by document frequency, with their chart shares."""
    return _build_top_terms_report(Dataset(spark, data_dir), "top_words_title", top_n)


def report_top_words_summary(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_TERMS
) -> DataFrame:
    """Return each family's top abstract words by document frequency, with their chart shares."""
    return _build_top_terms_report(Dataset(spark, data_dir), "top_words_summary", top_n)


def report_top_bigrams_title(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_TERMS
) -> DataFrame:
    """Return each family's top title bigrams by document frequency, with their chart shares."""
    return _build_top_terms_report(Dataset(spark, data_dir), "top_bigrams_title", top_n)


def report_top_bigrams_summary(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_TERMS
) -> DataFrame:
    """Return each family's top abstract bigrams by document frequency, with their chart shares."""
    return _build_top_terms_report(
        Dataset(spark, data_dir), "top_bigrams_summary", top_n
    )


def report_word_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] | None = None,
    column: str | None = None,
) -> DataFrame:
    """Count papers containing each given word by family and year (in titles by default)."""
    return _build_trend_report(Dataset(spark, data_dir), "word_trends", terms, column)


def report_bigram_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] | None = None,
    column: str | None = None,
) -> DataFrame:
    """Count papers containing each given bigram by family and year (in abstracts by default)."""
    return _build_trend_report(Dataset(spark, data_dir), "bigram_trends", terms, column)


def monthly_trend_band(
    spark: SparkSession, data_dir: str, *, points: int = BAND_POINTS
) -> DataFrame:
    """Compute the trend line and confidence band of the four monthly reports for plotting.

    ``x`` is in days since 1970-01-01, evenly spaced from a series' first month to its last.
    """
    dataset = Dataset(spark, data_dir)
    metrics = ReportMetrics(with_family(dataset.papers, dataset.families), "family")
    return compute_trend_band(
        metrics.monthly(MONTHLY_REPORTS), ["family", "report"], points
    )


def refresh_report_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute all ten reports for every family and atomically publish the ``reports`` table.

    Readers see the previous version until the new one is complete, even if the refresh fails.
    """
    dataset = Dataset(spark, data_dir)
    metrics = ReportMetrics(
        with_family(dataset.papers, dataset.families), "family", dataset.cleaner
    )
    reports = [metrics.monthly(MONTHLY_REPORTS), *metrics.all_term_reports()]
    store = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'report_store')}/reports"
    )
    store.replace(metrics.as_one_table(reports))
    return store.read()


def published_trend_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear trend to every monthly and yearly series in the published ``reports``.

    The papers are read only if nothing has been published yet. Period labels are converted to
    their start date, undated rows are excluded, and slopes are per day.
    """
    folder = resolve_output_folder(spark, output_dir, "report_store")
    store = VersionedTable(spark, f"{folder}/reports")
    if store.version() < 0:
        refresh_report_store(spark, data_dir, output_dir=folder)
    series = store.read().withColumn("day", period_start(F.col("period")))
    return fit_lines(series, ["family", "report", "term"], "day")


def _build_monthly_report(dataset: Dataset, name: str) -> DataFrame:
    return report(dataset.papers, name, dataset.families)


def _build_top_terms_report(dataset: Dataset, name: str, top_n: int) -> DataFrame:
    return report(
        dataset.papers, name, dataset.families, cleaner=dataset.cleaner, top_n=top_n
    )


def _build_trend_report(
    dataset: Dataset, name: str, terms: Sequence[str] | None, column: str | None
) -> DataFrame:
    papers = dataset.spread("papers")
    return report(
        papers,
        name,
        dataset.families,
        cleaner=dataset.cleaner,
        terms=terms,
        column=column,
    )
