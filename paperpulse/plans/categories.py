"""Predict categories for recent papers with models trained on older papers."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.stats import round_for_ranking
from paperpulse.learning.documents import documents
from paperpulse.learning.naive_bayes import NaiveBayes
from paperpulse.operators.lookup import lookup
from paperpulse.operators.ranking import top_per_group
from paperpulse.sources.sinks import overwrite_folder
from paperpulse.sources.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

HELD_OUT_FROM = date(2023, 1, 1)

# Naive Bayes assumes words are independent, which makes it overconfident. Down-weight the text
# likelihood relative to the primary category's cross-listing prior.
_TEXT_WEIGHT = 0.25
_UNSEEN_CROSS_LISTING_RATE = 0.05


def predict_primary_category(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = HELD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each held-out paper's primary category from its title and abstract alone.

    The model is trained on papers dated before ``held_out_from``. Writes ``predictions`` and
    their ``accuracy`` on the held-out papers with a known category.
    """
    data = Dataset(spark, data_dir)
    papers = documents(data.papers, data.cleaner, ["title", "summary"])
    is_train = F.col("submission_date") < held_out_from
    train_df = (
        papers.filter(is_train)
        .selectExpr("primary_category AS label", "tokens")
        .dropna()
    )
    test_df = papers.filter(~is_train).selectExpr(
        "id", "primary_category AS actual", "tokens"
    )

    priors = materialize(train_df.groupBy("label").count())
    scored = NaiveBayes.fit(train_df).log_likelihoods(test_df, lookup(priors, "label"))
    score = round_for_ranking(F.ln("count") + F.col("log_likelihood"))
    top_labels = top_per_group(
        scored.join(priors, "label"), ["id"], [score.desc()], "label", 1
    )

    folder = resolve_output_folder(spark, output_dir, "categories")
    predictions = top_labels.selectExpr("id", "actual", "label AS predicted")
    predictions = overwrite_folder(predictions, f"{folder}/predictions")
    accuracy = predictions.selectExpr(
        "count(actual) AS papers", "avg(int(actual = predicted)) AS accuracy"
    )
    _write_metrics(accuracy, f"{folder}/accuracy")
    return predictions


def suggest_cross_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = HELD_OUT_FROM,
    top_n: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Suggest cross-listing domains for each held-out paper, ranked by score.

    A domain's score combines how often training papers with the same primary category were
    cross-listed to it and the likelihood of the text in that domain. Writes ``suggestions`` and
    their ``recall`` against the held-out papers' actual cross-listings.
    """
    data = Dataset(spark, data_dir)
    papers = documents(data.papers, data.cleaner, ["title", "summary"])
    papers = papers.filter("primary_category IS NOT NULL")
    is_train = F.col("submission_date") < held_out_from
    domains = lookup(data.papers.select("domain").distinct(), "domain")
    labels = domains.keep(
        data.papers.select("id", F.explode("categories").alias("label")), "label"
    )
    cross_listings = materialize(
        labels.distinct().join(papers, "id").filter("label != primary_category")
    )

    primary_listings = papers.withColumn("label", F.col("primary_category"))
    model = NaiveBayes.fit(
        primary_listings.unionByName(cross_listings).filter(is_train)
    )
    # Materialize the priors so Spark knows their size and can broadcast them in the join with the
    # much larger candidate set.
    priors = materialize(
        cross_listings.filter(is_train).groupBy("primary_category", "label").count()
    )
    likelihoods = model.log_likelihoods(papers.filter(~is_train), domains)
    candidates = likelihoods.filter("label != primary_category")
    candidates = candidates.join(priors, ["primary_category", "label"], "left")
    score = F.ln(
        F.zeroifnull("count") + _UNSEEN_CROSS_LISTING_RATE
    ) + _TEXT_WEIGHT * F.col("log_likelihood")
    top_labels = top_per_group(
        candidates, ["id"], [round_for_ranking(score).desc()], "label", top_n
    )

    folder = resolve_output_folder(spark, output_dir, "cross_listings")
    suggestions = top_labels.selectExpr("id", "rank", "label AS suggested")
    suggestions = overwrite_folder(suggestions, f"{folder}/suggestions")
    ground_truth = cross_listings.filter(~is_train).selectExpr(
        "id", "label AS suggested"
    )
    recall = ground_truth.join(suggestions, ["id", "suggested"], "left").selectExpr(
        "count(*) AS cross_listings", "avg(int(rank IS NOT NULL)) AS recall"
    )
    _write_metrics(recall, f"{folder}/recall")
    return suggestions


def _write_metrics(metrics: DataFrame, path: str) -> None:
    logger.info(
        "On the held-out papers: %s", overwrite_folder(metrics, path).first().asDict()
    )
