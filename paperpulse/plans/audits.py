"""Data quality audits for missing, invalid or conflicting records in fetched and landed data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.identity import nested_digest, paper_key, text_digest
from paperpulse.functions.periods import month_label
from paperpulse.functions.text import is_blank
from paperpulse.operators.selection import get_planned_slices, filter_by_load_plan
from paperpulse.operators.series import filter_dated_papers
from paperpulse.operators.sizing import join_per_key
from paperpulse.schema import LANDED_PAPER_SCHEMA, SLICE_KEY, require_schema
from paperpulse.sources.feed_entries import explode_categories
from paperpulse.sources.feed_pages import entry_id, parse_pages
from paperpulse.sources.sinks import overwrite_folder
from paperpulse.sources.workspace import resolve_output_folder


def slice_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landed slices with the load plan to find missing years and empty months.

    Rows with a null date, or a date outside their slice's year, do not count toward any month.
    """
    data = Dataset(spark, data_dir)
    submission_date = F.col("submission_date")
    is_in_year = F.year(submission_date) == F.col("slice_year")
    month_bit = F.when(is_in_year, F.expr("shiftleft(1, month(submission_date))"))
    landed = data.papers.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("row_count"),
        F.bit_or(month_bit).alias("filled_months"),
        F.count_if(~is_in_year).alias("misfiled_rows"),
        F.count_if(submission_date.isNull()).alias("undated_rows"),
    )
    planned = get_planned_slices(data.table("load_plan")).withColumn(
        "is_planned", F.lit(True)
    )
    empty_months = F.filter(
        F.sequence(F.lit(1), F.lit(12)),
        lambda month: F.getbit("filled_months", month) == 0,
    )
    status = (
        F.when(F.col("is_planned").isNull(), "unplanned")
        .when(F.col("row_count") == 0, "missing")
        .when(F.size("empty_months") > 0, "partial")
        .otherwise("complete")
    )
    return (
        landed.join(planned, SLICE_KEY, "full")
        .fillna(0)
        .withColumn("empty_months", empty_months)
        .withColumn("status", status)
        .select(
            *SLICE_KEY,
            "status",
            "row_count",
            "empty_months",
            "misfiled_rows",
            "undated_rows",
        )
    )


def missing_cross_listed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each planned domain and month against other domains' slices.

    A cross-listed paper should have landed under every domain it lists. ``missing`` counts the
    ``expected`` papers that did not. This detects partially fetched months, which pass the
    coverage audit because they are not empty.
    """
    data = Dataset(spark, data_dir)
    listings = explode_categories(
        filter_dated_papers(data.papers).withColumnRenamed("domain", "filed_in")
    )
    expected = filter_by_load_plan(listings, data.load_plan).filter(
        "domain != filed_in"
    )
    landed = data.papers.selectExpr("domain", "id", "true AS has_landed").distinct()
    return (
        expected.select("domain", "month", "id")
        .distinct()
        .join(landed, ["domain", "id"], "left")
        .groupBy("domain", "month")
        .agg(
            F.count("*").alias("expected"),
            F.count_if(F.isnull("has_landed")).alias("missing"),
        )
        .withColumn("month", month_label("month"))
    )


def fetch_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each paginated fetch received the number of entries the feed reported.

    A fetch is ``failed`` if it has no valid page, ``complete`` if it has enough distinct entries,
    and otherwise ``partial``, meaning its month should be refetched.
    """
    pages = parse_pages(Dataset(spark, data_dir).spread("feed_pages"))
    ids = F.transform("entries", entry_id)
    entries = pages.select("*", F.posexplode_outer(ids).alias("position", "id"))
    is_first_in_page = F.zeroifnull("position") == 0
    status = (
        F.when(F.col("bad_pages") == F.col("pages"), "failed")
        .when(F.col("received") >= F.col("announced"), "complete")
        .otherwise("partial")
    )
    return (
        entries.groupBy("fetch_id", "domain", "query_month")
        .agg(
            F.count_if(is_first_in_page).alias("pages"),
            F.count("problem").alias("bad_pages"),
            F.max("announced").alias("announced"),
            F.count_distinct("id").alias("received"),
            (F.count("id") - F.count_distinct("id")).alias("repeats"),
        )
        .withColumn("status", status)
    )


def broken_rules() -> Column:
    """Return the names of the validation rules a landed row fails; empty for a valid row."""
    rules = {
        "no_id": is_blank(F.col("id")),
        "no_title": is_blank(F.col("title")),
        "no_summary": is_blank(F.col("summary")),
        "no_date": F.col("submission_date").isNull(),
        "wrong_year": F.year("submission_date") != F.col("slice_year"),
        "no_authors": ~F.exists("author", lambda name: name.isNotNull()).eqNullSafe(
            True
        ),
        "wrong_domain": ~F.array_contains("categories", F.col("domain")).eqNullSafe(
            True
        ),
    }
    return F.array_compact(
        F.array(*(F.when(violated, name) for name, violated in rules.items()))
    )


def validate_landed_papers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate landed rows and return the quarantined ones with their failure reasons.

    Writes every row with all its columns to ``checked/verdict=accepted`` or
    ``checked/verdict=quarantined`` in a single pass. Fails before writing if the input files have
    a missing column or a type mismatch.
    """
    data = Dataset(spark, data_dir)
    require_schema(data.stored_schema("papers"), LANDED_PAPER_SCHEMA)
    status = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
    validated = overwrite_folder(
        data.papers.withColumn("reasons", broken_rules()).withColumn("verdict", status),
        f"{resolve_output_folder(spark, output_dir, 'validation')}/checked",
        partition_by=["verdict"],
    )
    return validated.filter("verdict = 'quarantined'").select(
        *SLICE_KEY, "id", "reasons"
    )


def conflicting_paper_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers with conflicting duplicate records, which the reports count more than once.

    Returns each paper's number of distinct ids, dates, titles, abstracts and author lists. Null
    counts as a distinct value. Exact duplicates and plain cross-listings are not conflicts.
    """
    fingerprints = {
        "ids": text_digest("id"),
        "dates": F.struct("submission_date"),
        "titles": text_digest("title"),
        "summaries": text_digest("summary"),
        "author_lists": nested_digest("author"),
    }
    papers = Dataset(spark, data_dir).papers.filter("id IS NOT NULL")
    records = papers.withColumns({"paper_key": paper_key("id"), **fingerprints})
    # Five distinct aggregates expand the rows sixfold, so compute them only for conflicting papers.
    row_hash = F.xxhash64(*fingerprints)
    conflicts = records.groupBy("paper_key").agg(
        (F.min(row_hash) != F.max(row_hash)).alias("differs")
    )
    return (
        join_per_key(records, conflicts.filter("differs"), "paper_key", "left_semi")
        .groupBy("paper_key")
        .agg(
            F.count("*").alias("copies"),
            F.sort_array(F.collect_set("domain")).alias("domains"),
            *(F.count_distinct(name).alias(name) for name in fingerprints),
        )
    )
