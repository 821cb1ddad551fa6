"""Row-level extracts of the data behind the reports, for inspection or downstream use."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from paperpulse.dataset import Dataset
from paperpulse.operators.families import with_family
from paperpulse.operators.lookup import listed
from paperpulse.operators.selection import (
    filter_domain_years,
    filter_by_categories,
    filter_by_load_plan,
)
from paperpulse.operators.terms import unpivot_text_fields, find_term_mentions
from paperpulse.schema import LANDED_PAPER_SCHEMA, PAPER_COLUMNS
from paperpulse.sources.feed_entries import entries_to_papers, get_latest_deliveries


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each feed entry, flattened to the seven paper columns."""
    return entries_to_papers(
        get_latest_deliveries(Dataset(spark, data_dir).table("feed_entries"))
    )


def scan_years(
    spark: SparkSession,
    data_dir: str,
    *,
    domain: str | None = None,
    start_year: int = 2000,
    end_year: int = 2025,
) -> DataFrame:
    """Read the landed rows covered by the load plan with the fixed schema, keeping duplicates.

    If ``domain`` is given, ignore the plan and read only that domain from ``start_year`` to
    ``end_year`` (exclusive).
    """
    dataset = Dataset(spark, data_dir)
    if domain is None:
        return filter_by_load_plan(dataset.papers, dataset.load_plan)
    return filter_domain_years(dataset.papers, domain, start_year, end_year)


def scan_family(
    spark: SparkSession, data_dir: str, *, family: str | None = None
) -> DataFrame:
    """Read the landed rows of one or all families, keeping duplicates and cross-listed copies."""
    dataset = Dataset(spark, data_dir)
    families = dataset.families if family is None else listed([family])
    return with_family(dataset.papers, families).select(
        "family", *LANDED_PAPER_SCHEMA.names
    )


def scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the landed files' stored schema: types, null and empty counts."""
    dataset = Dataset(spark, data_dir)
    stored_schema = dataset.stored_schema("papers")
    expected_types = {
        field.name: field.dataType.simpleString() for field in LANDED_PAPER_SCHEMA
    }

    def profile_column(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        length_fn = {StringType: F.length, ArrayType: F.array_size}.get(
            type(field.dataType)
        )
        return F.struct(
            F.lit(field.name).alias("name"),
            F.lit(field.dataType.simpleString()).alias("stored_type"),
            F.lit(expected_types.get(field.name)).cast("string").alias("expected_type"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("nulls"),
            F.count_if(length_fn(column) == 0 if length_fn else F.lit(False)).alias(
                "empties"
            ),
        )

    papers = spark.read.schema(stored_schema).parquet(dataset.path("papers"))
    return papers.agg(
        F.array(*map(profile_column, stored_schema)).alias("columns")
    ).select(F.inline("columns"))


def select_papers(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter the landed papers by category and submission date, across all slices.

    Defaults to all papers of every planned domain. Exact duplicates are removed.
    """
    dataset = Dataset(spark, data_dir)
    category_lookup = dataset.load_plan if categories is None else listed(categories)
    matched_papers = filter_by_categories(dataset.papers, category_lookup, start, end)
    return matched_papers.select("category", *PAPER_COLUMNS).distinct()


def watchlist_filter(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] | None = None
) -> DataFrame:
    """Find papers whose title or abstract contains any of ``terms`` (default: the watchlist)."""
    dataset = Dataset(spark, data_dir)
    papers = dataset.spread("papers").filter("id IS NOT NULL")
    texts = unpivot_text_fields(
        papers.select("id", "submission_date", "title", "summary")
    )
    term_lookup = dataset.watched_terms if terms is None else listed(terms)
    mentions = find_term_mentions(texts, "text", dataset.cleaner, term_lookup)
    return mentions.select("term", "field", "id", "submission_date").distinct()
