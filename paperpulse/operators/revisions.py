"""Paper versioning: select current versions and detect inserts and updates in a feed batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.functions.identity import paper_key, paper_version
from paperpulse.operators.ranking import first_per_key
from paperpulse.schema import PAPER_COLUMNS

CURRENT_PAPER_COLUMNS = ["paper_key", "version", *PAPER_COLUMNS]
_VERSIONS_PER_BLOCK = 10_000
_TIEBREAK_COLUMNS = (
    "domain",
    "submission_date",
    "title",
    "summary",
    "author",
    "primary_category",
    "categories",
    "id",
)


def with_version(papers: DataFrame) -> DataFrame:
    """Parse ``id`` into ``paper_key`` and ``version``."""
    return papers.withColumns(
        {"paper_key": paper_key("id"), "version": paper_version("id")}
    )


def with_adjacent_versions(versions: DataFrame, column: str) -> DataFrame:
    """Add ``previous`` and ``next``: the non-null ``column`` of a paper's adjacent versions.

    Versions are sorted within blocks, then a second window links only the block boundary rows.
    This avoids sorting all versions of a heavily skewed paper in a single task.
    """
    window = Window.partitionBy("paper_key", "_block").orderBy("version")
    offset_exprs = {"previous": F.lag(column), "next": F.lead(column)}
    return (
        versions.withColumn("_block", F.floor(F.col("version") / _VERSIONS_PER_BLOCK))
        .withColumns({name: expr.over(window) for name, expr in offset_exprs.items()})
        .withColumn(
            "_block", F.expr("if(previous IS NULL OR next IS NULL, -1, _block)")
        )
        .withColumns(
            {
                name: F.coalesce(name, expr.over(window))
                for name, expr in offset_exprs.items()
            }
        )
        .drop("_block")
    )


def get_current_papers(raw_papers: DataFrame) -> DataFrame:
    """Deduplicate landed papers to their highest version, breaking ties deterministically."""
    order = [F.desc("version"), *map(F.asc_nulls_last, _TIEBREAK_COLUMNS)]
    versions = with_version(raw_papers.filter("id IS NOT NULL"))
    return first_per_key(versions, ["paper_key"], order).select(*CURRENT_PAPER_COLUMNS)


def get_latest_revisions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each paper's highest version."""
    order = [F.desc("version"), F.desc("delivery_id")]
    latest_revisions = first_per_key(with_version(deliveries), ["paper_key"], order)
    return latest_revisions.select(*CURRENT_PAPER_COLUMNS)


def get_revisions_to_upsert(
    stored_papers: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return new papers and newer versions, with ``action`` set to ``inserted`` or ``updated``."""
    stored_versions = stored_papers.groupBy("paper_key").agg(
        F.max("version").alias("stored_version")
    )
    action = F.when(F.col("stored_version").isNull(), "inserted").when(
        F.col("version") > F.col("stored_version"), "updated"
    )
    return (
        revisions.join(stored_versions, "paper_key", "left")
        .select(*revisions.columns, action.alias("action"))
        .filter("action IS NOT NULL")
    )
