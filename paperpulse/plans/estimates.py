"""Approximate aggregations using bounded-size sketches, to avoid shuffling every value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.operators.families import with_family
from paperpulse.operators.series import (
    SIZE_METRICS,
    filter_dated_papers,
    compute_paper_metrics,
)
from paperpulse.operators.sketches import (
    count_min_estimates,
    build_count_min_table,
    distinct_sketch,
    estimate_frequent_terms,
)
from paperpulse.operators.terms import explode_tokens
from paperpulse.sources.sinks import overwrite_folder
from paperpulse.sources.workspace import resolve_output_folder

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000


def approx_family_papers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct papers per family from HyperLogLog sketches of ids per domain and year.

    The sketches are written to ``id_sketches`` and can be merged without double-counting
    cross-listed papers. A null year marks the total across all years.
    """
    dataset = Dataset(spark, data_dir)
    sketches = overwrite_folder(
        filter_dated_papers(dataset.papers)
        .groupBy("domain", "year")
        .agg(distinct_sketch("id").alias("ids")),
        f"{resolve_output_folder(spark, output_dir, 'sketches')}/id_sketches",
    )
    return (
        with_family(sketches, dataset.families)
        .groupingSets([["family", "year"], ["family"]], "family", "year")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("papers"),
            F.count_distinct("domain").cast("int").alias("domains"),
        )
    )


def approx_active_authors(
    spark: SparkSession, data_dir: str, *, span_years: int = 5
) -> DataFrame:
    """Estimate each family's distinct authors per year and over a trailing window of years."""
    dataset = Dataset(spark, data_dir)
    trailing_window = (
        Window.partitionBy("family").orderBy("year").rangeBetween(1 - span_years, 0)
    )
    return (
        with_family(filter_dated_papers(dataset.papers), dataset.families)
        .select("family", "year", F.explode_outer("author").alias("name"))
        .groupBy("family", "year")
        .agg(distinct_sketch("name").alias("names"))
        .select(
            "family",
            "year",
            F.hll_sketch_estimate("names").alias("authors_in_year"),
            F.hll_sketch_estimate(F.hll_union_agg("names").over(trailing_window)).alias(
                "authors_in_span"
            ),
        )
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct words and bigrams in each domain's abstracts by year.

    ``tokens`` is the exact running total of word occurrences.
    """
    cumulative_window = Window.partitionBy("domain").orderBy("year")
    return (
        _occurrences_by(Dataset(spark, data_dir), "domain", "year")
        .groupBy("domain", "year")
        .agg(
            distinct_sketch("word").alias("words"),
            distinct_sketch("bigram").alias("bigrams"),
            F.count("word").alias("tokens"),
        )
        .select(
            "domain",
            "year",
            F.hll_sketch_estimate(
                F.hll_union_agg("words").over(cumulative_window)
            ).alias("words"),
            F.hll_sketch_estimate(
                F.hll_union_agg("bigrams").over(cumulative_window)
            ).alias("bigrams"),
            F.sum("tokens").over(cumulative_window).alias("tokens"),
        )
    )


def approx_frequent_bigrams(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.0002,
    max_error: float = 0.00005,
) -> DataFrame:
    """Find the frequent bigrams across all abstracts without counting every distinct bigram."""
    dataset = Dataset(spark, data_dir)
    abstracts = dataset.spread("papers").select("summary")
    bigrams = (
        explode_tokens(abstracts, "summary", dataset.cleaner)
        .selectExpr("bigram AS term")
        .dropna()
    )
    return estimate_frequent_terms(bigrams, min_share, max_error).withColumnRenamed(
        "term", "bigram"
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of text length and author count per family and year.

    Unlike means, quantiles are robust to a few very long author lists. Each quantile is an
    observed value with a rank error of at most 0.05%.
    """
    dataset = Dataset(spark, data_dir)
    papers = with_family(filter_dated_papers(dataset.papers), dataset.families)
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_paper_metrics(papers, ["family"], SIZE_METRICS)
        .filter("value IS NOT NULL")
        .groupBy("family", F.year("day").alias("year"), "metric")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("value").alias("largest"),
        )
    )


def approx_term_lookup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one count-min sketch of all terms per year, and estimate watched term counts from it.

    ``term_sketches`` does not depend on the watchlist, so it can be queried for other terms later.
    """
    dataset = Dataset(spark, data_dir)
    terms = _occurrences_by(dataset, "year").withColumn(
        "term", F.explode(F.array("word", "bigram"))
    )
    sketches = overwrite_folder(
        build_count_min_table(terms, ["year"]),
        f"{resolve_output_folder(spark, output_dir, 'sketches')}/term_sketches",
    )
    estimates = count_min_estimates(sketches, ["year"], dataset.watched_terms)
    return estimates.select("term", "year", "occurrences", "total")


def _occurrences_by(dataset: Dataset, *group_columns: str) -> DataFrame:
    """Explode dated abstracts into words and bigrams, sorted by group within each partition.

    The local sort lets each task build its sketches one group at a time. Only the sketches are
    shuffled.
    """
    papers = dataset.papers.withColumn("year", F.year("submission_date")).filter(
        "year IS NOT NULL"
    )
    abstracts = papers.select(*group_columns, "summary").sortWithinPartitions(
        *group_columns
    )
    return explode_tokens(abstracts, "summary", dataset.cleaner, keep_empty=True)
