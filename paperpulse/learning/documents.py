"""Build one training document per paper."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.enrichment import Cleaner
from paperpulse.sources.workspace import materialize

_METADATA_COLUMNS = ["submission_date", "primary_category"]


def merge_duplicate_papers(papers: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ``id``, keeping ``submission_date``, ``primary_category`` and text columns.

    When duplicates conflict, each column takes its minimum non-null value.
    """
    min_exprs = (
        F.min(column).alias(column) for column in [*_METADATA_COLUMNS, *text_columns]
    )
    return papers.filter("id IS NOT NULL").groupBy("id").agg(*min_exprs)


def documents(
    papers: DataFrame, cleaner: Cleaner, text_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate papers and replace their text columns with distinct ``tokens``."""
    merged = merge_duplicate_papers(papers, text_columns).withColumn(
        "text", F.concat_ws(" ", *text_columns)
    )
    merged, tokens = cleaner.apply(merged, "text")
    return materialize(
        merged.select(
            "id", *_METADATA_COLUMNS, F.array_distinct(tokens).alias("tokens")
        )
    )
