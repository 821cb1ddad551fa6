"""Unsupervised topic modelling and trend shape clustering."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.learning.documents import documents
from paperpulse.learning.evolution import track_topic_evolution
from paperpulse.learning.shapes import mean_shapes, with_cluster, word_shapes
from paperpulse.learning.topics import Topics
from paperpulse.operators.series import filter_dated_papers
from paperpulse.sources.sinks import overwrite_folder
from paperpulse.sources.workspace import resolve_output_folder


def assign_paper_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 30,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a topic model on the abstracts and assign each paper its dominant topic.

    Writes the assignments to ``paper_topics``, each topic's top words to ``topic_words``, and its
    share of each year's papers to ``topic_shares``. Papers with no abstract tokens are excluded.
    """
    abstracts = _load_tokenized_abstracts(Dataset(spark, data_dir))
    if abstracts.isEmpty():
        return abstracts.select("id", "year", F.lit(0).alias("topic"))
    model = Topics.fit(abstracts, topics)

    folder = resolve_output_folder(spark, output_dir, "topics")
    paper_topics = overwrite_folder(
        model.assign(abstracts.drop("tokens")), f"{folder}/paper_topics"
    )
    overwrite_folder(model.leading_words(), f"{folder}/topic_words")
    shares = (
        paper_topics.groupBy("year", "topic")
        .agg(F.count("*").alias("papers"))
        .withColumn(
            "share", F.col("papers") / F.sum("papers").over(Window.partitionBy("year"))
        )
    )
    overwrite_folder(shares, f"{folder}/topic_shares")
    return paper_topics


def topic_evolution(
    spark: SparkSession, data_dir: str, *, period_years: int = 5, min_lift: float = 3.0
) -> DataFrame:
    """Detect topics in each period and link them across periods to track their evolution.

    Returns one row per ``period`` (its first year) and ``topic``, with the papers where it is
    dominant, its top words, and the linked topics in adjacent periods. ``origin`` is ``born``,
    ``continued``, ``split`` or ``merged``, and ``fate`` is ``died`` or one of the last three.
    The first period has no ``origin`` and the last has no ``fate``.

    A topic's words co-occur at least ``min_lift`` times as often as expected by chance; raise it
    for finer-grained topics. A sparse first or last period is merged into the adjacent one.
    """
    abstracts = _load_tokenized_abstracts(Dataset(spark, data_dir)).filter(
        "year IS NOT NULL"
    )
    return track_topic_evolution(abstracts, period_years, min_lift)


def cluster_trend_shapes(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 6,
    min_papers: int = 20,
    restarts: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the words in abstracts by trend shape, such as rising, falling, peaked or steady.

    A shape is the word's share of each year's papers, normalised to unit length so that rare and
    common words are comparable. Keeps the best of several k-means runs, and writes each cluster's
    mean shape by year to ``cluster_shapes``.
    """
    dataset = Dataset(spark, data_dir)
    shapes = word_shapes(
        filter_dated_papers(dataset.papers), "summary", dataset.cleaner, min_papers
    )
    clustered = with_cluster(shapes, clusters, restarts)
    folder = resolve_output_folder(spark, output_dir, "shapes")
    overwrite_folder(mean_shapes(clustered), f"{folder}/cluster_shapes")
    return clustered.select("word", "papers", "peak_year", "cluster")


def _load_tokenized_abstracts(dataset: Dataset) -> DataFrame:
    papers = documents(dataset.papers, dataset.cleaner, ["summary"]).filter(
        "size(tokens) > 0"
    )
    return papers.select("id", F.year("submission_date").alias("year"), "tokens")
