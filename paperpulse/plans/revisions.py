"""Upsert paper revisions and track their version history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.identity import text_digest
from paperpulse.operators.revisions import (
    get_revisions_to_upsert,
    get_current_papers,
    get_latest_revisions,
    with_adjacent_versions,
    with_version,
)
from paperpulse.sources.feed_entries import entries_to_papers
from paperpulse.sources.versioned import VersionedTable
from paperpulse.sources.workspace import resolve_output_folder


def upsert_paper_revisions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_papers``, which holds one current row per paper.

    A new table is seeded from the landed papers. The upsert is atomic and writes only new papers
    and higher versions. ``action`` records each row's origin: ``kept`` from the landed papers, or
    ``inserted`` or ``updated`` from the feed.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "revisions")
    table = VersionedTable(spark, f"{folder}/current_papers", key=["paper_key"])
    if table.version() < 0:
        table.replace(
            get_current_papers(dataset.papers).withColumn("action", F.lit("kept"))
        )
    revisions = get_latest_revisions(
        entries_to_papers(dataset.table("feed_entries"), "delivery_id")
    )
    table.upsert(get_revisions_to_upsert(table.read(), revisions))
    return table.read().select(
        "paper_key", "version", "action", "submission_date", "title", "summary"
    )


def paper_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered paper version with its validity interval and text change flags.

    Deliveries are aggregated to one narrow row per version before the versions are ordered, so a
    paper with many duplicate deliveries does not cause skew.
    """
    entries = Dataset(spark, data_dir).table("feed_entries")
    content = F.struct(
        "updated",
        text_digest("title").alias("title"),
        text_digest("summary").alias("summary"),
    )
    versions = (
        with_version(entries_to_papers(entries, "delivery_id", "updated"))
        .withColumn("content", content)
        .groupBy("paper_key", "version")
        .agg(
            F.max_by("content", "delivery_id").alias("content"),
            F.count_distinct("delivery_id").alias("deliveries"),
        )
    )

    def has_changed(field: str) -> Column:
        return F.coalesce(
            F.col("content")[field] != F.col("previous")[field], F.lit(False)
        )

    return with_adjacent_versions(versions, "content").select(
        "paper_key",
        "version",
        F.col("content.updated").alias("valid_from"),
        F.col("next.updated").alias("valid_to"),
        F.isnull("next").alias("is_current"),
        has_changed("title").alias("title_changed"),
        has_changed("summary").alias("summary_changed"),
        "deliveries",
    )
