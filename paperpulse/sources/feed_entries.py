"""Convert entries delivered by the feed client into paper rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.functions.periods import month_start, utc_date
from paperpulse.operators.ranking import first_per_key, prefilter_top_n

# Maximum number of entries loaded per domain and month.
MONTHLY_FETCH_LIMIT = 10_000


def get_latest_deliveries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by ``entry_id``, keeping the latest delivery."""
    return first_per_key(entries, ["entry_id"], [F.desc("delivery_id")])


def entries_to_papers(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Map feed entries to the seven paper columns, followed by any ``extra_cols``."""
    return entries.select(
        F.col("entry_id").alias("id"),
        "title",
        "summary",
        utc_date("published").alias("submission_date"),
        F.col("authors.name").alias("author"),
        "primary_category",
        "categories",
        *extra_cols,
    )


def explode_categories(papers: DataFrame) -> DataFrame:
    """Return one row per dated paper and distinct category (as ``domain``), with ``slice_year``."""
    return (
        papers.filter(F.col("submission_date").isNotNull())
        .withColumn("domain", F.explode(F.array_distinct("categories")))
        .filter(F.col("domain").isNotNull())
        .withColumn("slice_year", F.year("submission_date"))
    )


def get_search_results(entries: DataFrame) -> DataFrame:
    """Return the feed's category search results: each entry's latest delivery, once per category."""
    return explode_categories(
        entries_to_papers(get_latest_deliveries(entries), "published")
    )


def get_latest_per_month(
    results: DataFrame, limit: int = MONTHLY_FETCH_LIMIT
) -> DataFrame:
    """Return the ``limit`` most recently published search results per domain and month."""
    monthly_results = results.withColumn("month", month_start("submission_date"))
    group_cols = ["domain", "month"]
    sort_key = F.struct(-F.unix_micros("published"), "id")
    candidates = prefilter_top_n(monthly_results, group_cols, sort_key, limit)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(sort_key))
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .drop("month", "rank")
    )
