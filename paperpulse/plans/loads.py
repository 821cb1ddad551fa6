"""Enrich landed papers and load them into folders and tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.operators.enrichment import enrich
from paperpulse.operators.selection import (
    filter_domain_years,
    get_planned_slices,
    filter_by_load_plan,
)
from paperpulse.schema import (
    DERIVED_COLUMNS,
    LANDED_PAPER_SCHEMA,
    PAPER_SCHEMA,
    PAPER_COLUMNS,
    SLICE_KEY,
    TEXT_COLUMNS,
    find_schema_differences,
)
from paperpulse.sources import csv_files, sinks
from paperpulse.sources.stores import Corpus, SliceStore
from paperpulse.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

CSV_SAMPLE_ROWS = 1_000
DOMAIN_TABLE_FORMAT = "orc"


def load_domain_table(
    spark: SparkSession,
    data_dir: str,
    *,
    domain: str = "hep-ex",
    start_year: int = 2000,
    end_year: int = 2025,
    land: bool = True,
    process: bool = True,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Land one domain's slices, add lemmatised words and sentiment, and overwrite its table.

    ``land`` copies the years up to, but not including, ``end_year`` into ``slices``. ``process``
    enriches the landed rows and overwrites the ORC table ``papers_<domain>`` in ``database``,
    which defaults to the database for ``output_dir``. Returns the table, or an empty DataFrame if
    nothing was written because processing is disabled or no slice is in range.
    """
    if unknown_columns := sorted(set(text_columns) - set(TEXT_COLUMNS)):
        raise ValueError(f"Unknown text column {', '.join(unknown_columns)}")
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "domain_load")
    store = SliceStore(spark, f"{folder}/slices")
    if land:
        store.replace(filter_domain_years(dataset.papers, domain, start_year, end_year))

    landed_papers = filter_domain_years(
        store.read(), domain, start_year, end_year
    ).select(*PAPER_COLUMNS)
    enriched_papers = enrich(
        landed_papers, dataset.lemma_cleaner, dataset.sentiment, text_columns
    )
    if not process:
        return enriched_papers.limit(0)
    if landed_papers.isEmpty():
        logger.warning(
            "No slice of %s has landed for %d to %d", domain, start_year, end_year - 1
        )
        return enriched_papers
    table = sinks.domain_table_name(
        database or sinks.get_folder_database(spark, folder), domain
    )
    sinks.save_table(enriched_papers, table, file_format=DOMAIN_TABLE_FORMAT)
    return spark.table(table)


def load_planned_domains(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add unlemmatised tokens and sentiment to each planned domain and overwrite it in the corpus.

    All domains are loaded in one job; domains that are outside the plan or have no slices keep
    their existing data in ``corpus``. Planned years without a slice go to ``skipped_years``.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "planned_load")
    corpus = Corpus(spark, f"{folder}/corpus")
    # Rebalance so that one task enriches and writes a small domain, while large domains are split.
    planned_papers = filter_by_load_plan(dataset.papers, dataset.load_plan).hint(
        "rebalance", "domain"
    )
    corpus.replace(enrich(planned_papers, dataset.cleaner, dataset.sentiment))

    landed_slices = dataset.papers.select(*SLICE_KEY).distinct()
    missing_slices = get_planned_slices(dataset.table("load_plan")).join(
        landed_slices, SLICE_KEY, "left_anti"
    )
    if skipped_count := sinks.overwrite_folder(
        missing_slices, f"{folder}/skipped_years"
    ).count():
        logger.warning(
            "%d planned years have no slice, see %s/skipped_years",
            skipped_count,
            folder,
        )
    return corpus.read().select(*SLICE_KEY, "id", "submission_date", *DERIVED_COLUMNS)


def enrich_slices_to_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Lemmatise and score all papers, and overwrite ``enriched``, partitioned by submission year.

    Differences between the stored and expected schemas are logged first. Papers without a
    submission date go to the null year partition.
    """
    dataset = Dataset(spark, data_dir)
    for difference in find_schema_differences(
        dataset.stored_schema("papers"), LANDED_PAPER_SCHEMA
    ):
        logger.warning("In %s, %s", dataset.path("papers"), difference)
    papers_by_year = dataset.papers.withColumn("year", F.year("submission_date")).hint(
        "rebalance", "year"
    )
    enriched_papers = sinks.overwrite_folder(
        enrich(papers_by_year, dataset.lemma_cleaner, dataset.sentiment),
        f"{resolve_output_folder(spark, output_dir, 'enrichment')}/enriched",
        partition_by=["year"],
        single_file=single_file,
    )
    return enriched_papers.select(
        "year", "domain", "id", "submission_date", *DERIVED_COLUMNS
    )


def bulk_load_table(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str | None = None,
    table: str | None = None,
    append: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Bulk load the Parquet files matching a glob pattern into a table, and profile each slice.

    Without a ``pattern``, the ``papers`` table is exported to ``files`` and loaded from there.
    ``table`` defaults to ``papers`` in the database for ``output_dir``, and is overwritten unless
    ``append`` is set. Rows are not cleaned or deduplicated.
    """
    folder = resolve_output_folder(spark, output_dir, "bulk_load")
    if pattern is None:
        sinks.overwrite_folder(Dataset(spark, data_dir).papers, f"{folder}/files")
        pattern = f"{folder}/files/*.parquet"
    table = table or f"{sinks.get_folder_database(spark, folder)}.papers"
    row_count = sinks.bulk_load(spark, pattern, table, append=append)
    logger.info("Table %s now holds %d rows", table, row_count)
    return (
        spark.table(table)
        .groupBy(*SLICE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("papers"),
            F.sum(F.zeroifnull(F.array_size("author"))).alias("author_names"),
            F.sum(F.zeroifnull(F.array_size("categories"))).alias("category_terms"),
            F.count_if(F.col("author").isNull()).alias("null_author_lists"),
            F.min("submission_date").alias("first_date"),
            F.max("submission_date").alias("last_date"),
        )
    )


def csv_sample_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int = CSV_SAMPLE_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a sample of papers as CSV for inspection, and return it as read back from ``sample``.

    Also logs the column types that CSV schema inference produces for the file.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'csv')}/sample"
    csv_files.write_csv(
        Dataset(spark, data_dir).papers.select(*PAPER_COLUMNS).limit(rows), path
    )
    logger.info(
        "Types inferred from %s: %s", path, csv_files.infer_csv_types(spark, path)
    )
    return csv_files.read_csv(spark, path, PAPER_SCHEMA)
