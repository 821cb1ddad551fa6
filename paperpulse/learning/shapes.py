"""Compute and cluster normalized word frequency time series (shapes)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import nested_literal, unit_length
from paperpulse.learning.concurrency import fit_each
from paperpulse.operators.enrichment import Cleaner
from paperpulse.operators.series import count_papers
from paperpulse.operators.terms import get_distinct_paper_terms
from paperpulse.sources.workspace import materialize


def word_shapes(
    papers: DataFrame, column: str, cleaner: Cleaner, min_papers: int
) -> DataFrame:
    """Return ``papers``, ``peak_year``, ``years`` and ``shape`` per ``word`` in dated papers.

    ``shape`` is the word's share of each year's papers, normalized to unit length so that rare and
    common words are comparable.
    """
    totals = sorted(count_papers(papers, ["year"], "total").collect())
    years = nested_literal(
        [row.asDict() for row in totals], "array<struct<year: int, total: bigint>>"
    )
    shares = F.transform(
        years,
        lambda entry: F.zeroifnull(F.try_element_at("by_year", entry["year"]))
        / entry["total"],
    )
    peak_position = F.array_position("shares", F.array_max("shares")).cast("int")
    return (
        get_distinct_paper_terms(papers, column, cleaner, by=["year"], first_within=[])
        .groupBy(F.col("term").alias("word"), "year")
        .agg(F.count("*").alias("in_year"), F.count_if("is_first").alias("papers"))
        .groupBy("word")
        .agg(
            F.sum("papers").alias("papers"),
            F.map_from_entries(F.collect_list(F.struct("year", "in_year"))).alias(
                "by_year"
            ),
        )
        .filter(F.col("papers") >= min_papers)
        .withColumn("shares", shares)
        .select(
            "word",
            "papers",
            F.element_at(years, peak_position)["year"].alias("peak_year"),
            years["year"].alias("years"),
            unit_length(F.col("shares")).alias("shape"),
        )
    )


def with_cluster(shapes: DataFrame, num_clusters: int, restarts: int) -> DataFrame:
    """Add a ``cluster`` column from the k-means run with the lowest training cost."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        return shapes.withColumn("cluster", F.lit(0))
    points = shapes.withColumn("features", array_to_vector("shape"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit(points)

    models = fit_each(shapes.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def mean_shapes(clustered: DataFrame) -> DataFrame:
    """Return each cluster's average shape as ``(cluster, year, mean_shape)`` rows."""
    points = clustered.select("cluster", F.inline(F.arrays_zip("years", "shape")))
    return (
        points.groupBy("cluster", "years")
        .avg("shape")
        .toDF("cluster", "year", "mean_shape")
    )
