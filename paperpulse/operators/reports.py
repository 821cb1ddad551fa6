"""The ten named reports, computed from raw papers or an enriched corpus."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.catalogue import (
    MONTHLY_REPORTS,
    REPORT_NAMES,
    TOKEN_COLUMNS,
    TOP_TERM_REPORTS,
    TOP_TERMS,
    TREND_REPORTS,
)
from paperpulse.functions.periods import month_label, year_label
from paperpulse.functions.text import bigrams, is_bigram, words, words_and_bigrams
from paperpulse.operators.enrichment import Cleaner, StoredTokens
from paperpulse.operators.families import with_family
from paperpulse.operators.frequent_terms import most_frequent
from paperpulse.operators.lookup import Lookup, listed
from paperpulse.operators.ranking import top_per_group, with_chart_shares
from paperpulse.operators.regression import with_trend
from paperpulse.operators.series import count_papers, aggregate_monthly_by_paper
from paperpulse.operators.sizing import estimate_text_partitions
from paperpulse.operators.terms import get_distinct_paper_terms, find_term_mentions
from paperpulse.sources.workspace import drop_materialized, materialize


def report(
    papers: DataFrame,
    name: str,
    family: str | Lookup,
    *,
    cleaner: Cleaner | None = None,
    top_n: int = TOP_TERMS,
    terms: Iterable[str] | None = None,
    column: str | None = None,
) -> DataFrame:
    """Compute a report by name for one or more families, sorted for display.

    Monthly reports include a trend line and confidence band, and top-term reports include pie
    chart shares. Trend reports accept custom ``terms``. Raw papers require a ``cleaner``; an
    enriched corpus is already tokenised.

    ``column`` overrides the report's input column: any scalar column for monthly counts, a string
    or array for mean length, or a token column. An unsupported column raises ``ValueError``.
    """
    if name not in REPORT_NAMES:
        raise ValueError(f"Unknown report {name}; there are {', '.join(REPORT_NAMES)}")
    families = listed([family]) if isinstance(family, str) else family
    metrics = ReportMetrics(with_family(papers, families), "family", cleaner)

    if name in MONTHLY_REPORTS:
        value = F.col("value").cast(
            "bigint" if MONTHLY_REPORTS[name] == "id" else "double"
        )
        series = with_trend(metrics.monthly([name], column).drop("report"), ["family"])
        labelled = series.withColumns({"month": month_label("month"), "value": value})
        return labelled.orderBy("family", "month")
    if name in TOP_TERM_REPORTS:
        chart = with_chart_shares(metrics.top_terms([name], top_n, column), ["family"])
        term_name = TOP_TERM_REPORTS[name].term_name
        return chart.orderBy("family", "rank").withColumnRenamed("term", term_name)
    trends = (
        metrics.trends(name, terms, column)
        .drop("report")
        .orderBy("family", "year", "term")
    )
    return trends.withColumnRenamed("term", TREND_REPORTS[name].term_name)


class ReportMetrics:
    """Unformatted report metrics, grouped by the ``by`` column.

    Duplicate rows of a paper are counted once per group.
    """

    def __init__(self, papers: DataFrame, by: str, cleaner: Cleaner | None = None):
        self._papers = papers
        self._by = by
        self._cleaner = cleaner

    def monthly(self, names: Iterable[str], column: str | None = None) -> DataFrame:
        """Return ``(by, report, month, value)`` for monthly reports in one pass over the papers."""
        metrics = {name: column or MONTHLY_REPORTS[name] for name in names}
        count_metrics = [name for name in metrics if MONTHLY_REPORTS[name] == "id"]
        series = aggregate_monthly_by_paper(
            self._papers, [self._by], metrics, count_metrics
        )
        return series.withColumnRenamed("metric", "report")

    def top_terms(
        self, names: Iterable[str], top_n: int = TOP_TERMS, column: str | None = None
    ) -> DataFrame:
        """Return ``(by, report, term, count)`` for top-term reports in one pass per text column."""
        reports_by_column: dict[str, dict[bool, str]] = {}
        for name in names:
            spec = TOP_TERM_REPORTS[name]
            reports_by_column.setdefault(column or spec.column, {})[
                spec.on_bigrams
            ] = name
        counts = reduce(
            DataFrame.unionByName,
            (
                self._term_counts(token_col, reports)
                for token_col, reports in reports_by_column.items()
            ),
        )
        top_terms = top_per_group(
            counts, [self._by, "report"], [F.desc("count")], "term", top_n
        )
        return top_terms.select(self._by, "report", "term", "count")

    def trends(
        self, name: str, terms: Iterable[str] | None = None, column: str | None = None
    ) -> DataFrame:
        """Return yearly paper counts for each listed term as ``(by, report, year, term, count)``."""
        spec = TREND_REPORTS[name]
        text_col, cleaner = self._tokens(spec.column if column is None else column)
        papers = self._papers.select(self._by, "id", "submission_date", text_col)
        mentions = find_term_mentions(
            papers, text_col, cleaner, listed(spec.matchable(terms))
        )
        yearly_mentions = mentions.withColumns(
            {"report": F.lit(name), "year": year_label("submission_date")}
        )
        return count_papers(
            yearly_mentions, [self._by, "report", "year", "term"], "count"
        )

    def all_term_reports(self) -> list[DataFrame]:
        """Compute all top-term and default trend reports, cleaning each text column only once."""
        return [df for name in TREND_REPORTS for df in self._trend_and_top_terms(name)]

    def as_one_table(self, reports: Sequence[DataFrame]) -> DataFrame:
        """Union reports as ``(by, report, period, term, value)``; missing columns are null."""

        def align_schema(df: DataFrame) -> DataFrame:
            columns = df.columns
            null_string = F.lit(None).cast("string")
            year = F.col("year") if "year" in columns else null_string
            return df.select(
                self._by,
                "report",
                (month_label("month") if "month" in columns else year).alias("period"),
                (F.col("term") if "term" in columns else null_string).alias("term"),
                F.col("value" if "value" in columns else "count")
                .cast("double")
                .alias("value"),
            )

        return reduce(DataFrame.unionByName, map(align_schema, reports))

    def _trend_and_top_terms(self, trend_name: str) -> tuple[DataFrame, DataFrame]:
        spec, by = TREND_REPORTS[trend_name], self._by
        text_col, cleaner = self._tokens(spec.column)
        papers = self._papers.select(
            by, "id", year_label("submission_date").alias("year"), text_col
        )
        paper_terms = get_distinct_paper_terms(
            papers,
            text_col,
            cleaner,
            by=[by, "year"],
            terms=words_and_bigrams,
            first_within=[by],
            tasks=estimate_text_partitions(papers, text_col),
        )
        paper_terms = materialize(paper_terms.drop("id"))
        # Rows with a null id add nothing to the paper count but still produce a trend data point.
        null_id_mentions = find_term_mentions(
            papers.filter("id IS NULL"), text_col, cleaner, listed(spec.terms)
        )
        group_keys = [by, "term", "year"]
        trend_counts = materialize(
            paper_terms.filter(F.col("term").isin(*spec.terms))
            .select(*group_keys, F.lit(1).alias("papers"))
            .union(null_id_mentions.select(*group_keys, F.lit(0)))
            .groupBy(*group_keys)
            .agg(F.sum("papers").alias("count"))
        )
        first_mentions = paper_terms.filter("is_first").withColumn(
            "is_bigram", is_bigram(F.col("term"))
        )
        top_terms = materialize(
            most_frequent(first_mentions, [by, "is_bigram"], "term", TOP_TERMS)
        )
        drop_materialized(paper_terms)
        names = {
            r.on_bigrams: n
            for n, r in TOP_TERM_REPORTS.items()
            if r.column == spec.column
        }
        name = F.when(F.col("is_bigram"), names[True]).otherwise(names[False])
        return trend_counts.withColumn(
            "report", F.lit(trend_name)
        ), top_terms.withColumn("report", name)

    def _term_counts(
        self, column: str, report_by_is_bigram: dict[bool, str]
    ) -> DataFrame:
        text_col, cleaner = self._tokens(column)
        word_report = report_by_is_bigram.get(False)
        bigram_report = report_by_is_bigram.get(True)
        if word_report and bigram_report:
            extract_terms = words_and_bigrams
        else:
            extract_terms = words if word_report else bigrams
        name = F.when(is_bigram(F.col("term")), bigram_report).otherwise(word_report)
        paper_terms = get_distinct_paper_terms(
            self._papers, text_col, cleaner, by=[self._by], terms=extract_terms
        )
        return paper_terms.groupBy(self._by, "term").count().withColumn("report", name)

    def _tokens(self, column: str) -> tuple[str, Cleaner]:
        if column not in TOKEN_COLUMNS:
            raise ValueError(
                f"Unknown text column {column}; there are {', '.join(TOKEN_COLUMNS)}"
            )
        if self._cleaner is None:
            return column, StoredTokens()
        return TOKEN_COLUMNS[column], self._cleaner
