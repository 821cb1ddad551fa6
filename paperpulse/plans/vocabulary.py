"""Detect trends across the whole vocabulary, without a predefined list of terms."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperpulse.catalogue import TOP_TERMS
from paperpulse.dataset import Dataset
from paperpulse.functions.stats import round_for_ranking, snap_to_zero
from paperpulse.functions.text import bigrams, words, words_and_bigrams
from paperpulse.operators.families import with_family
from paperpulse.operators.phrases import mine_phrases
from paperpulse.operators.ranking import top_per_group
from paperpulse.operators.series import (
    count_papers,
    filter_dated_papers,
    total_paper_count,
    previous_year_value,
)
from paperpulse.operators.sizing import join_per_key, estimate_text_partitions
from paperpulse.operators.terms import TermFunction, get_distinct_paper_terms
from paperpulse.sources.workspace import materialize

_FAMILY_YEAR = ["family", "year"]

# Aggregation and sorting hold several copies of a row, while tokenization holds at most one.
_COUNTING_TASKS_PER_TEXT_TASK = 4


def emerging_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2022, 1, 1),
    top_n: int = 50,
    min_papers: int = 2,
) -> DataFrame:
    """Return the words and bigrams with the highest recent growth in each family's abstracts.

    ``growth`` is ``(recent + 1) / (earlier + 1)``. Papers dated on or after ``since`` are recent.
    """
    dataset = Dataset(spark, data_dir)
    papers = _load_family_papers(dataset).withColumn(
        "is_recent", F.col("submission_date") >= since
    )
    period_cols = ["family", "is_recent"]
    paper_terms = get_distinct_paper_terms(
        papers,
        "summary",
        dataset.cleaner,
        by=[*period_cols, "submission_date"],
        terms=words_and_bigrams,
        first_within=period_cols,
    )
    candidates = (
        paper_terms.groupBy("family", "term")
        .agg(
            F.count_if(F.col("is_first") & F.col("is_recent")).alias("recent"),
            F.count_if(F.col("is_first") & ~F.col("is_recent")).alias("earlier"),
            F.min("submission_date").alias("first_date"),
        )
        .filter(F.col("recent") >= min_papers)
        .withColumn("growth", (F.col("recent") + 1) / (F.col("earlier") + 1))
    )
    top_terms = top_per_group(
        candidates, ["family"], [F.desc("growth"), F.desc("recent")], "term", top_n
    )
    return top_terms.select(
        "family", "rank", "term", "recent", "earlier", "growth", "first_date"
    )


def term_surges(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_TERMS, min_papers: int = 2
) -> DataFrame:
    """Return each family's largest yearly bigram spikes relative to the expected paper count.

    The expected count is the previous year's count plus one, scaled by the family's growth. The
    score is the excess in standard deviations of a Poisson count.
    """
    dataset = Dataset(spark, data_dir)
    family_papers = _load_family_papers(dataset)
    totals = count_papers(family_papers, _FAMILY_YEAR, "total").withColumn(
        "total_before", previous_year_value("total", "family")
    )
    num_partitions = estimate_text_partitions(family_papers, "summary")
    counts = (
        _count_yearly_terms(dataset, family_papers, "summary", bigrams, num_partitions)
        .withColumn(
            "previous", F.zeroifnull(previous_year_value("papers", "family", "term"))
        )
        .filter(F.col("papers") >= min_papers)
    )
    observed = F.col("papers")
    expected = F.col("expected")
    # Repartition the few remaining counts into their own tasks. With the size of the totals known,
    # Spark broadcasts them instead of shuffling each family and year into a single task.
    surges = (
        counts.repartition(num_partitions, "family", "term")
        .join(materialize(totals), _FAMILY_YEAR)
        .withColumn(
            "expected",
            (F.col("previous") + 1.0) * F.col("total") / F.col("total_before"),
        )
        .filter(observed > expected)
        .withColumn("score", (observed - expected) / F.sqrt(expected))
        .withColumnRenamed("term", "bigram")
    )
    top_surges = top_per_group(
        surges, ["family"], [round_for_ranking("score").desc(), "year"], "bigram", top_n
    )
    return top_surges.select(
        "family", "rank", "bigram", "year", "papers", "previous", "expected", "score"
    )


def rising_and_falling_words(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_TERMS, min_years: int = 3
) -> DataFrame:
    """Return the words in abstracts whose share of each family's papers rose or fell fastest.

    A least-squares slope is a weighted sum of the yearly counts, so years in which a word is
    absent do not need to be zero-filled.
    """
    dataset = Dataset(spark, data_dir)
    papers = _load_family_papers(dataset)
    family_window = Window.partitionBy("family")
    year = F.col("year")
    weight = F.try_divide(
        year - F.avg(year).over(family_window),
        F.regr_sxx(year, year).over(family_window) * F.col("total"),
    )
    weights = (
        count_papers(papers, _FAMILY_YEAR, "total")
        .withColumns({"weight": weight, "years": F.count("*").over(family_window)})
        .filter(F.col("years") >= min_years)
    )
    slope = round_for_ranking("slope")
    slopes = (
        get_distinct_paper_terms(
            papers, "summary", dataset.cleaner, by=_FAMILY_YEAR, first_within=["family"]
        )
        .groupBy(*_FAMILY_YEAR, F.col("term").alias("word"))
        .agg(F.count("*").alias("in_year"), F.count_if("is_first").alias("papers"))
        .join(weights, _FAMILY_YEAR)
        .groupBy("family", "word")
        .agg(F.expr("sum(in_year * weight) AS slope"), F.sum("papers").alias("papers"))
        .filter(slope != 0)
        .withColumn("direction", F.when(slope > 0, "rising").otherwise("falling"))
    )
    top_words = top_per_group(
        slopes, ["family", "direction"], [F.abs(slope).desc()], "word", top_n
    )
    return top_words.select("family", "direction", "rank", "word", "slope", "papers")


def yearly_top_word_moves(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_TERMS
) -> DataFrame:
    """Return each family's top title words per year with their previous year's rank, however low.

    The previous rank is computed by counting higher-ranked words, avoiding a full vocabulary sort.
    """
    dataset = Dataset(spark, data_dir)
    counts = _count_yearly_terms(dataset, _load_family_papers(dataset), "title", words)
    counts = materialize(counts.withColumnRenamed("term", "word"))
    previous_counts = counts.withColumn("year", F.col("year") + 1)
    top_words = top_per_group(
        counts, _FAMILY_YEAR, [F.desc("papers")], "word", top_n
    ).join(
        previous_counts.withColumnRenamed("papers", "previous_papers"),
        [*_FAMILY_YEAR, "word"],
        "left",
    )
    top_words = materialize(top_words)
    previous_ranks = (
        previous_counts.toDF(*_FAMILY_YEAR, "rival", "rival_papers")
        .join(top_words.filter("previous_papers IS NOT NULL"), _FAMILY_YEAR)
        .filter(
            "rival_papers > previous_papers OR rival_papers = previous_papers AND rival <= word"
        )
        .groupBy(*_FAMILY_YEAR, "rank")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return (
        top_words.join(previous_ranks, [*_FAMILY_YEAR, "rank"], "left")
        .fillna({"previous_papers": 0})
        .select(
            *_FAMILY_YEAR, "rank", "word", "papers", "previous_rank", "previous_papers"
        )
    )


def distinctive_domain_words(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_TERMS, min_papers: int = 2
) -> DataFrame:
    """Return the words in abstracts that best distinguish each domain from the whole corpus.

    With ``p`` the word's share of the domain's papers and ``q`` of all papers, the score is
    ``p * ln(p / q)``: a word must be both common in the domain and rare elsewhere.
    """
    dataset = Dataset(spark, data_dir)
    counts = (
        get_distinct_paper_terms(
            dataset.papers, "summary", dataset.cleaner, by=["domain"], first_within=[]
        )
        .groupBy("domain", F.col("term").alias("word"))
        .agg(F.count("*").alias("papers"), F.count_if("is_first").alias("counted_here"))
        .withColumn("anywhere", F.sum("counted_here").over(Window.partitionBy("word")))
        .filter(F.col("papers") >= min_papers)
    )
    totals = count_papers(dataset.papers, ["domain"], "total")
    totals = totals.withColumn("grand_total", total_paper_count(dataset.papers))
    p = F.try_divide("papers", "total")
    q = F.try_divide("anywhere", "grand_total")
    overrepresented = join_per_key(counts, totals, "domain").filter(p > q)
    scored = overrepresented.withColumn("score", p * F.ln(p / q))
    top_words = top_per_group(
        scored, ["domain"], [round_for_ranking("score").desc()], "word", top_n
    )
    return top_words.select("domain", "rank", "word", "papers", "score")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year vocabulary drift in each family's abstracts.

    ``divergence`` is the Jensen-Shannon divergence in bits: 0 for identical word distributions and
    1 for disjoint ones. It is computed as 1 minus an overlap summed over the words in both years.
    """
    dataset = Dataset(spark, data_dir)
    counts = materialize(
        _count_yearly_terms(dataset, _load_family_papers(dataset), "summary", words)
    )
    yearly_totals = (
        counts.groupBy(*_FAMILY_YEAR)
        .agg(F.sum("papers").alias("mass"), F.count("*").alias("words"))
        .withColumns(
            {
                f"{name}_before": previous_year_value(name, "family")
                for name in ("mass", "words")
            }
        )
        .filter("mass_before IS NOT NULL")
    )
    p = F.col("papers") / F.col("mass")
    q = F.col("papers_before") / F.col("mass_before")
    overlap = (p * F.log2((p + q) / p) + q * F.log2((p + q) / q)) / 2
    yearly_overlap = (
        counts.withColumn(
            "papers_before", previous_year_value("papers", "family", "term")
        )
        .filter("papers_before IS NOT NULL")
        .join(yearly_totals, _FAMILY_YEAR)
        .groupBy(*_FAMILY_YEAR)
        .agg(F.sum(overlap).alias("overlap"), F.count("*").alias("shared_words"))
    )
    return (
        yearly_totals.join(yearly_overlap, _FAMILY_YEAR, "left")
        .fillna(0)
        .select(
            *_FAMILY_YEAR,
            snap_to_zero(1 - F.col("overlap")).alias("divergence"),
            (F.col("words") - F.col("shared_words")).alias("new_words"),
            (F.col("words_before") - F.col("shared_words")).alias("dropped_words"),
            "shared_words",
        )
    )


def frequent_phrases(
    spark: SparkSession,
    data_dir: str,
    *,
    min_words: int = 3,
    min_papers: int = 3,
    one_paper_in: int = 1_000,
) -> DataFrame:
    """Mine frequent phrases from the abstracts, with no upper limit on phrase length.

    The minimum support is one in every ``one_paper_in`` papers, and at least ``min_papers``.
    ``is_maximal`` marks the phrases that no frequent phrase extends.
    """
    dataset = Dataset(spark, data_dir)
    papers = dataset.papers.filter("id IS NOT NULL")
    min_support = max(
        min_papers, math.ceil(papers.select("id").distinct().count() / one_paper_in)
    )
    return mine_phrases(papers, "summary", dataset.cleaner, min_support, min_words)


def _load_family_papers(dataset: Dataset) -> DataFrame:
    return with_family(filter_dated_papers(dataset.papers), dataset.families)


def _count_yearly_terms(
    dataset: Dataset,
    papers: DataFrame,
    text_col: str,
    terms: TermFunction,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count ``papers`` per family, year and ``term``.

    Set ``num_partitions`` for terms that rarely repeat within a year, where map-side aggregation
    saves little. The texts are tokenized in that many partitions, then shuffled once by family and
    term, so all years of a term can be counted and compared within one partition.
    """
    paper_terms = get_distinct_paper_terms(
        papers,
        text_col,
        dataset.cleaner,
        by=_FAMILY_YEAR,
        terms=terms,
        tasks=num_partitions,
    )
    if num_partitions is not None:
        paper_terms = paper_terms.repartition(
            num_partitions * _COUNTING_TASKS_PER_TEXT_TASK, "family", "term"
        )
    return paper_terms.groupBy(*_FAMILY_YEAR, "term").agg(F.count("*").alias("papers"))
