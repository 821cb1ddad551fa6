"""Ingest papers from the feed into the raw slice store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.operators.lookup import Lookup
from paperpulse.operators.ranking import first_per_key, top_per_group
from paperpulse.operators.selection import SliceSet, filter_by_load_plan
from paperpulse.schema import LANDED_PAPER_SCHEMA, PAPER_COLUMNS, SLICE_KEY
from paperpulse.sources.feed_entries import (
    MONTHLY_FETCH_LIMIT,
    get_latest_per_month,
    get_search_results,
)
from paperpulse.sources.feed_pages import extract_page_papers, parse_pages
from paperpulse.sources.sinks import overwrite_folder
from paperpulse.sources.stores import SliceStore
from paperpulse.sources.workspace import materialize, resolve_output_folder

SEARCH_LIMIT = 500


def latest_papers_per_category(
    spark: SparkSession, data_dir: str, *, limit: int = SEARCH_LIMIT
) -> DataFrame:
    """List the most recently submitted papers of every category in the feed, newest first."""
    results = get_search_results(Dataset(spark, data_dir).table("feed_entries"))
    return top_per_group(
        results, ["domain"], [F.desc("published")], "id", limit
    ).select(
        F.col("domain").alias("category"),
        "rank",
        "id",
        "submission_date",
        "title",
        "author",
    )


def harvest_feed_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the stored feed pages and land their entries as raw slices.

    Writes ``slices``, records each rejected page with its reason in ``bad_pages``, and returns
    the landed rows. Entries from retried pages are not deduplicated.
    """
    folder = resolve_output_folder(spark, output_dir, "harvest")
    pages = materialize(parse_pages(Dataset(spark, data_dir).spread("feed_pages")))
    bad_pages = pages.filter("problem IS NOT NULL").selectExpr(
        "page_id", "problem AS reason"
    )
    overwrite_folder(bad_pages, f"{folder}/bad_pages")
    store = SliceStore(spark, f"{folder}/slices")
    store.replace(extract_page_papers(pages))
    return store.read()


def fetch_missing_slices(
    entries: DataFrame,
    load_plan: Lookup,
    landed_slices: SliceSet,
    monthly_limit: int = MONTHLY_FETCH_LIMIT,
) -> DataFrame:
    """Return the feed's papers for the planned slices that are not in ``landed_slices``."""
    missing_papers = landed_slices.outside(
        filter_by_load_plan(get_search_results(entries), load_plan)
    )
    return get_latest_per_month(missing_papers, monthly_limit).select(
        *LANDED_PAPER_SCHEMA.names
    )


def land_missing_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    monthly_limit: int = MONTHLY_FETCH_LIMIT,
) -> DataFrame:
    """Backfill missing planned slices from the feed, and return the added rows.

    The ``slices`` store is first seeded from the ``papers`` table. Non-empty slices are skipped
    even if incomplete, so the job is idempotent and can resume after an interruption.
    """
    dataset = Dataset(spark, data_dir)
    store = SliceStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'landing')}/slices"
    )
    store.add_missing(dataset.papers)
    landed_slices = SliceSet(store.read())
    store.replace(
        fetch_missing_slices(
            dataset.table("feed_entries"),
            dataset.load_plan,
            landed_slices,
            monthly_limit,
        )
    )
    return landed_slices.outside(store.read())


def repair_slices_from_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the papers from re-fetched pages that are missing from their slice.

    The ``slices`` store is first seeded from the ``papers`` table. Existing files are never
    rewritten. If a paper appears on several pages, the most recently fetched copy is used. Returns
    each slice's initial row count, added row count and final distinct paper count.
    """
    dataset = Dataset(spark, data_dir)
    store = SliceStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'repair')}/slices"
    )
    store.add_missing(dataset.papers)

    key_columns = [*SLICE_KEY, "id"]
    fetched_papers = extract_page_papers(
        parse_pages(dataset.spread("feed_pages")), "fetched_at", "page_id"
    )
    deduplicated_papers = first_per_key(
        fetched_papers.filter("slice_year IS NOT NULL"),
        key_columns,
        [F.desc("fetched_at"), F.desc("page_id"), *PAPER_COLUMNS],
    )
    existing_keys = store.read().select(*key_columns).distinct()
    new_papers = materialize(
        deduplicated_papers.join(existing_keys, key_columns, "left_anti")
    )
    store.append(new_papers)

    added_counts = new_papers.groupBy(*SLICE_KEY).agg(F.count("*").alias("rows_added"))
    return (
        store.read()
        .groupBy(*SLICE_KEY)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("id").alias("papers_after"),
        )
        .join(added_counts, SLICE_KEY, "left")
        .fillna({"rows_added": 0})
        .withColumn("rows_before", F.col("rows_after") - F.col("rows_added"))
        .select(*SLICE_KEY, "rows_before", "rows_added", "papers_after")
    )
