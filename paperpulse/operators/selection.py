"""Filter papers by domain, category, date range or load plan.

All ranges are start-inclusive and end-exclusive. On a store partitioned by slice, filters on
``domain`` and ``slice_year`` are resolved by partition pruning alone.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.lookup import Lookup, lookup
from paperpulse.schema import SLICE_KEY


def filter_domain_years(
    papers: DataFrame, domain: str, start_year: int, end_year: int
) -> DataFrame:
    """Filter to the slices of one exact domain in a year range. Missing years are ignored."""
    year = F.col("slice_year")
    return papers.filter(
        (F.col("domain") == domain) & (year >= start_year) & (year < end_year)
    )


def filter_by_categories(
    papers: DataFrame,
    categories: Lookup,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return papers in a date range, with one row per paper and matching ``category``."""
    if start:
        papers = papers.filter(F.col("submission_date") >= start)
    if end:
        papers = papers.filter(F.col("submission_date") < end)
    paper_categories = papers.withColumn(
        "category", F.explode(F.array_distinct("categories"))
    )
    return categories.keep(paper_categories, "category")


def filter_by_load_plan(papers: DataFrame, plan: Lookup) -> DataFrame:
    """Return rows whose domain and ``slice_year`` are covered by the load plan."""
    year = F.col("slice_year")
    year_range = F.col("_planned")
    return (
        plan.attach(papers, "domain", "_planned")
        .filter((year >= year_range["start_year"]) & (year < year_range["end_year"]))
        .drop("_planned")
    )


class SliceSet:
    """A snapshot of the slice keys in ``rows``, unaffected by later writes."""

    def __init__(self, rows: DataFrame):
        self._names = lookup(self._named(rows.select(*SLICE_KEY).distinct()), "_slice")

    def inside(self, rows: DataFrame) -> DataFrame:
        return self._names.keep(self._named(rows), "_slice").drop("_slice")

    def outside(self, rows: DataFrame) -> DataFrame:
        return self._names.drop(self._named(rows), "_slice").drop("_slice")

    @staticmethod
    def _named(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_slice", F.concat_ws("/", *SLICE_KEY))


def get_planned_slices(plan: DataFrame) -> DataFrame:
    """Expand the load plan table into ``(domain, slice_year)`` rows."""
    years = F.sequence("start_year", F.col("end_year") - 1)
    return plan.filter("start_year < end_year").select(
        "domain", F.explode(years).alias("slice_year")
    )
