"""Validate and process batches of report requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.catalogue import MONTHLY_REPORTS, TOP_TERM_REPORTS, TREND_REPORTS
from paperpulse.dataset import Dataset
from paperpulse.functions.arrays import evaluate_once
from paperpulse.functions.periods import month_label, year_label
from paperpulse.functions.text import is_bigram
from paperpulse.operators.families import MAX_INLINE_FAMILIES, with_family
from paperpulse.operators.lookup import Lookup, lookup
from paperpulse.operators.ranking import with_chart_shares
from paperpulse.operators.regression import with_trend
from paperpulse.operators.reports import ReportMetrics
from paperpulse.operators.series import count_papers
from paperpulse.operators.terms import unpivot_text_fields, find_term_mentions
from paperpulse.sources.requests import validate_requests
from paperpulse.sources.sinks import overwrite_folder
from paperpulse.sources.workspace import materialize, resolve_output_folder

_BIGRAM_REPORTS = [name for name, report in TREND_REPORTS.items() if report.on_bigrams]


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept each request with its defaults filled in, or reject it with a reason."""
    return _load_validated_requests(Dataset(spark, data_dir))


def unmatchable_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested terms that can never match a paper and would silently yield an empty chart.

    Terms are compared with cleaned text but are not cleaned themselves. ``problem`` is
    ``wrong_length`` if the token count after cleaning differs from what the report expects.
    Otherwise it is ``not_cleaned``, and ``cleaned`` holds the spelling to request instead.
    """
    dataset = Dataset(spark, data_dir)
    requested_terms = _get_requested_terms(_load_validated_requests(dataset))
    request_counts = requested_terms.groupBy("report", "term").agg(
        F.count("*").alias("requests")
    )
    request_counts, tokens = dataset.cleaner.apply(request_counts, "term")
    expected_token_count = F.when(F.col("report").isin(_BIGRAM_REPORTS), 2).otherwise(1)
    problem = F.when(F.size("tokens") != expected_token_count, "wrong_length").when(
        F.col("cleaned") != F.col("term"), "not_cleaned"
    )
    return (
        request_counts.withColumn("tokens", evaluate_once(tokens))
        .withColumn("cleaned", F.array_join("tokens", " "))
        .select("report", "term", problem.alias("problem"), "cleaned", "requests")
        .filter("problem IS NOT NULL")
    )


def answer_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly paper counts for each term of every valid trend request.

    The papers are scanned once for the whole batch, and each distinct query is computed once and
    shared across requests. Invalid requests and terms that never occur produce no rows.
    """
    dataset = Dataset(spark, data_dir)
    return _compute_trend_answers(dataset, _load_validated_requests(dataset))


def answer_report_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Process a batch of requests for all ten report types, computing each distinct query once.

    Returns the ``value`` for each ``label`` (a month or a term) of every valid monthly or top-term
    request. For each requested family and report, writes the trend line and its 95% confidence
    band to ``monthly_trends``, and the shares and ranks to ``top_charts``. Trend request results
    are written to ``trend_answers``. Invalid requests produce no rows.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "answers")
    valid_requests = materialize(
        _load_validated_requests(dataset).filter("outcome = 'ok'")
    )
    overwrite_folder(
        _compute_trend_answers(dataset, valid_requests), f"{folder}/trend_answers"
    )

    query_keys = ["family", "report"]
    queries = materialize(valid_requests.select(*query_keys).distinct())
    metrics = ReportMetrics(
        with_family(dataset.papers, _build_family_lookup(queries)),
        "family",
        dataset.cleaner,
    )
    series = with_trend(
        metrics.monthly(MONTHLY_REPORTS).join(queries, query_keys), query_keys
    )
    series = series.withColumn("month", month_label("month"))
    series = overwrite_folder(series, f"{folder}/monthly_trends")
    charts = with_chart_shares(
        metrics.top_terms(TOP_TERM_REPORTS).join(queries, query_keys), query_keys
    )
    charts = overwrite_folder(charts, f"{folder}/top_charts")
    results = series.selectExpr(*query_keys, "month AS label", "value").union(
        charts.select(*query_keys, "term", "count")
    )
    return valid_requests.join(results, query_keys).select(
        "request_id", *query_keys, "label", "value"
    )


def _compute_trend_answers(
    dataset: Dataset, validated_requests: DataFrame
) -> DataFrame:
    query_keys = ["family", "text_column", "term"]
    requested_terms = materialize(
        _get_requested_terms(validated_requests)
        .filter(is_bigram(F.col("term")) == F.col("report").isin(_BIGRAM_REPORTS))
        .select("request_id", *query_keys)
    )
    term_lookup = lookup(requested_terms.select("term").distinct(), "term")
    papers = dataset.spread("papers").select(
        "id", "domain", "submission_date", "title", "summary"
    )
    mentions = find_term_mentions(
        unpivot_text_fields(papers), "text", dataset.cleaner, term_lookup
    )
    mentions = with_family(mentions, dataset.offered_families).withColumns(
        {
            "text_column": F.concat(F.lit("cleaned_"), "field"),
            "year": F.trunc("submission_date", "year"),
        }
    )
    yearly_counts = count_papers(mentions, [*query_keys, "year"], "count")
    return requested_terms.join(
        yearly_counts.withColumn("year", year_label("year")), query_keys
    ).select("request_id", "term", "year", "count")


def _load_validated_requests(dataset: Dataset) -> DataFrame:
    return validate_requests(dataset.table("report_requests"), dataset.offered_families)


def _build_family_lookup(requests: DataFrame) -> Lookup:
    return lookup(
        requests.select("family").distinct(), "family", max_rows=MAX_INLINE_FAMILIES
    )


def _get_requested_terms(validated_requests: DataFrame) -> DataFrame:
    """Explode each valid trend request into one row per distinct ``term``."""
    return validated_requests.withColumn("term", F.explode(F.array_distinct("terms")))
