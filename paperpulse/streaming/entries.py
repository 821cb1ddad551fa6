"""Streaming ingestion of raw entries, enriched entries and each paper's latest version."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.functions.identity import nested_digest
from paperpulse.operators.enrichment import enrich
from paperpulse.operators.lookup import Lookup
from paperpulse.operators.revisions import with_version
from paperpulse.schema import DERIVED_COLUMNS, LANDED_PAPER_SCHEMA, SLICE_KEY
from paperpulse.sources.feed_entries import entries_to_papers, explode_categories
from paperpulse.sources.files import Location
from paperpulse.streaming.runner import BYTES_PER_CORE_AND_BATCH, FeedStream


def stream_land_entries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated entries to ``slices`` for each of their domains in the load plan.

    Entries missing a publication date or a planned domain go to ``set_aside`` with the reason.
    """
    stream = FeedStream(spark, data_dir, output_dir)
    load_plan = stream.data.load_plan
    entries_df = stream.entries()

    # Use just enough write tasks for a slice that fills a whole batch, since each creates a file.
    feed_bytes = Location(spark, stream.data.path("feed_entries")).size()
    batch_bytes = min(feed_bytes, stream.max_batch_bytes)
    writers_per_slice = max(math.ceil(batch_bytes / BYTES_PER_CORE_AND_BATCH), 1)
    df = (
        load_plan.keep(explode_categories(entries_to_papers(entries_df)), "domain")
        .withColumn("digest", nested_digest(F.struct(*LANDED_PAPER_SCHEMA.names)))
        .dropDuplicates(["digest"])
        .select(*LANDED_PAPER_SCHEMA.names)
        .repartition(*SLICE_KEY, F.pmod(F.hash("id"), writers_per_slice))
    )
    path = f"{stream.folder}/slices"
    stream.run(
        slices=df.writeStream.format("parquet")
        .partitionBy(*SLICE_KEY)
        .option("path", path),
        set_aside=stream.by_batch(
            "set_aside",
            entries_df,
            lambda batch_df: _get_rejected_entries(batch_df, load_plan),
        ),
    )
    return (
        spark.read.schema(LANDED_PAPER_SCHEMA)
        .parquet(path)
        .select(*LANDED_PAPER_SCHEMA.names)
    )


def _get_rejected_entries(entries_df: DataFrame, load_plan: Lookup) -> DataFrame:
    """Return the entries that cannot be ingested, with the rejection ``reason``."""
    bound_df, planned_domains = load_plan.bind(entries_df, F.col("categories"))
    reason = F.when(F.col("published").isNull(), "no_published").when(
        ~F.exists("categories", planned_domains.has).eqNullSafe(True),
        "no_planned_domain",
    )
    return bound_df.select(*entries_df.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def stream_enrich_entries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate deliveries, add tokens and sentiment, and append the result to ``enriched``."""
    stream = FeedStream(spark, data_dir, output_dir)
    transform = partial(
        enrich, cleaner=stream.data.cleaner, sentiment=stream.data.sentiment
    )
    deliveries_df = stream.entries().dropDuplicates(["delivery_id"])
    folder = f"{stream.folder}/enriched"
    Location(spark, folder).make_folder()
    stream.run(enriched=stream.by_batch("enriched", deliveries_df, transform))
    enriched_df = spark.read.schema(
        transform(stream.data.table("feed_entries")).schema
    ).parquet(folder)
    return enriched_df.select("delivery_id", "entry_id", *DERIVED_COLUMNS)


def stream_latest_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each paper's latest version into ``latest_versions``, regardless of arrival order."""
    stream = FeedStream(spark, data_dir, output_dir)
    record = F.struct(
        "version", "delivery_id", "submission_date", "updated", "title", "categories"
    )
    latest_df = (
        with_version(entries_to_papers(stream.entries(), "delivery_id", "updated"))
        .groupBy("paper_key")
        .agg(F.max(record).alias("newest"))
        .select("paper_key", "newest.*")
    )
    return stream.maintain("latest_versions", latest_df, ["paper_key"])
