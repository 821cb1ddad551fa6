"""Reports on paper volume, category cross-listing and sentiment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.identity import text_digest
from paperpulse.functions.periods import month_label
from paperpulse.learning.forecast import forecast_year
from paperpulse.operators.families import with_family
from paperpulse.operators.regression import fit_robust_lines
from paperpulse.operators.series import (
    count_papers,
    filter_dated_papers,
    fill_missing_months,
)
from paperpulse.operators.sizing import join_per_key
from paperpulse.sources.workspace import materialize


def monthly_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly paper counts per family, with trailing-year totals, growth and a running total.

    ``growth`` compares the last twelve months with the twelve before them.
    """
    dataset = Dataset(spark, data_dir)
    monthly_counts = count_papers(
        with_family(filter_dated_papers(dataset.papers), dataset.families),
        ["family", "month"],
    )
    family_window = Window.partitionBy("family").orderBy("month")
    trailing_total = F.sum("papers").over(
        family_window.rowsBetween(-11, Window.currentRow)
    )
    growth = (
        F.try_divide("trailing_year", F.lag("trailing_year", 12).over(family_window))
        - 1
    )
    return (
        fill_missing_months(monthly_counts, "family", "papers")
        .withColumn(
            "trailing_year",
            F.when(F.row_number().over(family_window) >= 12, trailing_total),
        )
        .select(
            "family",
            month_label("month").alias("month"),
            "papers",
            "trailing_year",
            growth.alias("growth"),
            F.sum("papers").over(family_window).alias("running_total"),
        )
    )


def robust_volume_trend(
    spark: SparkSession, data_dir: str, *, min_months: int = 12
) -> DataFrame:
    """Fit a linear trend to each domain's monthly paper counts, robust to spikes and dips."""
    monthly_counts = count_papers(
        filter_dated_papers(Dataset(spark, data_dir).papers),
        ["domain", "month"],
        "value",
    )
    return fit_robust_lines(monthly_counts, ["domain"], min_months)


def forecast_monthly_volume(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Forecast each family's monthly paper counts in ``year`` from the preceding years.

    ``actual`` is the observed count, and ``last_year`` is the seasonal naive baseline.
    """
    dataset = Dataset(spark, data_dir)
    papers = with_family(filter_dated_papers(dataset.papers), dataset.families)
    monthly_counts = materialize(count_papers(papers, ["family", "month"], "actual"))
    baseline = monthly_counts.selectExpr(
        "family", "add_months(month, 12) AS month", "actual AS last_year"
    )
    return (
        forecast_year(monthly_counts, "family", "actual", year)
        .join(monthly_counts, ["family", "month"], "left")
        .join(baseline, ["family", "month"], "left")
        .fillna(0)
        .select(
            "family",
            month_label("month").alias("month"),
            "actual",
            "last_year",
            "forecast",
        )
    )


def paper_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct paper counts by domain, family and year, with all subtotals.

    The counts are not additive, because a cross-listed paper counts once per subtotal.
    ``cross_listed`` is the number of papers in the group listed under more than one domain.
    """
    dataset = Dataset(spark, data_dir)
    papers = filter_dated_papers(dataset.papers)
    null_name = F.lit(None).cast("string")
    null_year = F.lit(None).cast("int")

    def build_grouping_sets(
        yearly_level: str, overall_level: str, name: Column
    ) -> list[Column]:
        return [
            F.struct(
                F.lit(level).alias("level"), name.alias("name"), year.alias("year")
            )
            for level, year in (
                (yearly_level, F.col("year")),
                (overall_level, null_year),
            )
        ]

    def explode_grouping_sets(df: DataFrame, grouping_sets: list[Column]) -> DataFrame:
        return df.select(
            "id",
            F.xxhash64("domain").alias("listing"),
            F.inline(F.array(*grouping_sets)),
        )

    base_sets = build_grouping_sets(
        "domain_year", "domain", F.col("domain")
    ) + build_grouping_sets("year", "all", null_name)
    family_sets = build_grouping_sets("family_year", "family", F.col("family"))
    return (
        explode_grouping_sets(papers, base_sets)
        .unionByName(
            explode_grouping_sets(with_family(papers, dataset.families), family_sets)
        )
        .groupBy("level", "name", "year", "id")
        .agg(
            F.count("*").alias("copies"),
            (F.min("listing") != F.max("listing")).alias("is_cross_listed"),
        )
        .groupBy("level", "name", "year")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("papers"),
            F.count_if("is_cross_listed").alias("cross_listed"),
        )
    )


def category_cross_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly share of each primary category's papers cross-listed in each other category."""
    papers = filter_dated_papers(Dataset(spark, data_dir).papers).filter(
        "primary_category IS NOT NULL"
    )
    join_keys = ["year", "primary_category"]
    cross_listings = papers.withColumn(
        "other_category", F.explode("categories")
    ).filter("other_category != primary_category")
    return join_per_key(
        count_papers(cross_listings, [*join_keys, "other_category"]),
        count_papers(papers, join_keys, "primary_papers"),
        join_keys,
    ).withColumn("share", F.col("papers") / F.col("primary_papers"))


def monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sentiment and counts of positive and negative abstracts per family and month.

    Abstracts are scored map-side, so only scores and digests are shuffled rather than the text.
    """
    dataset = Dataset(spark, data_dir)
    papers, score = dataset.sentiment.apply(
        filter_dated_papers(dataset.spread("papers")), "summary"
    )
    scored = papers.withColumns({"digest": text_digest("summary"), "score": score})
    return (
        with_family(scored, dataset.families)
        .select("family", "month", "id", "submission_date", "digest", "score")
        .distinct()
        .groupBy("family", "month")
        .agg(
            F.count("*").alias("abstracts"),
            F.avg("score").alias("mean_sentiment"),
            F.count_if(F.col("score") > 0).alias("positive"),
            F.count_if(F.col("score") < 0).alias("negative"),
        )
        .withColumn("month", month_label("month"))
    )
