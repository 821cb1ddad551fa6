"""Track mentions of users' watched terms in the abstracts.

Terms are not normalised: each must match a token or bigram exactly, so a capitalised or
whitespace-padded term matches nothing.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.periods import month_label
from paperpulse.functions.stats import round_for_ranking, snap_to_zero
from paperpulse.learning.documents import merge_duplicate_papers
from paperpulse.operators.cooccurrence import cooccurrence
from paperpulse.operators.families import with_family
from paperpulse.operators.lookup import lookup
from paperpulse.operators.ranking import top_per_group
from paperpulse.operators.series import (
    count_papers,
    filter_dated_papers,
    total_paper_count,
)
from paperpulse.operators.shifts import detect_level_shifts, correlate_series
from paperpulse.operators.sizing import join_per_key
from paperpulse.operators.terms import find_term_mentions
from paperpulse.sources.workspace import materialize

_TERM_YEAR = ["term", "year"]


def watch_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watched term occurs in each family, with its peak count and peak year.

    ``overall_peak`` is the highest peak in the family, used to scale chart axes.
    """
    dataset = Dataset(spark, data_dir)
    peaks = (
        _count_papers_per_family_year(dataset)
        .groupBy("family", "term")
        .agg(
            F.max("papers").alias("peak"),
            F.max_by("year", F.struct("papers", -F.col("year"))).alias("peak_year"),
        )
    )
    family_term_pairs = dataset.watched_terms.repeat(
        dataset.table("families").select("family"), "term"
    )
    return family_term_pairs.join(peaks, ["family", "term"], "left").select(
        "family",
        "term",
        F.col("peak").isNotNull().alias("found"),
        F.zeroifnull("peak").alias("peak_count"),
        "peak_year",
        F.zeroifnull(F.max("peak").over(Window.partitionBy("family"))).alias(
            "overall_peak"
        ),
    )


def term_share_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly share of each family's papers mentioning each watched term, including zeros.

    Unlike raw counts, shares control for the overall growth of a field.
    """
    dataset = Dataset(spark, data_dir)
    papers = with_family(filter_dated_papers(dataset.papers), dataset.families)
    totals = count_papers(papers, ["family", "year"], "total")
    shares = _compute_term_shares(
        dataset, _count_papers_per_family_year(dataset), totals
    )
    return shares.select("family", "term", "year", "papers", "total", "share")


def lemmatised_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per watched term and year, using both exact and lemmatised matching.

    ``lemma_papers`` lemmatises both the term and the abstracts, so ``decay`` matches ``decays``
    and ``Decay`` also matches. The difference from ``exact_papers`` is what exact matching misses.
    """
    dataset = Dataset(spark, data_dir)
    watch_terms, lemmas = dataset.lemma_cleaner.apply(
        dataset.table("watch_terms"), "term"
    )
    term_lemmas = watch_terms.select(
        "term", F.array_join(lemmas, " ").alias("lemma")
    ).distinct()
    papers = filter_dated_papers(dataset.spread("papers"))
    mentions = find_term_mentions(
        papers, "summary", dataset.lemma_cleaner, lookup(term_lemmas, "lemma")
    )
    return (
        count_papers(
            mentions.withColumnRenamed("term", "lemma"),
            ["lemma", "year"],
            "lemma_papers",
        )
        .join(term_lemmas, "lemma")
        .drop("lemma")
        .join(
            count_papers(_find_dated_mentions(dataset), _TERM_YEAR, "exact_papers"),
            _TERM_YEAR,
            "full",
        )
        .fillna(0)
        .select("term", "year", "exact_papers", "lemma_papers")
    )


def term_trend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of yearly shares for the watched terms found in each family."""
    shares = term_share_trends(spark, data_dir)
    correlations = correlate_series(shares, "family", "term", "year", "share")
    return correlations.withColumnRenamed("points", "years")


def term_turning_points(
    spark: SparkSession, data_dir: str, *, min_months: int = 12
) -> DataFrame:
    """Detect the month of a level shift in each watched term's share of all papers."""
    dataset = Dataset(spark, data_dir)
    counts = count_papers(_find_dated_mentions(dataset), ["term", "month"])
    shares = _compute_term_shares(
        dataset,
        counts,
        count_papers(filter_dated_papers(dataset.papers), ["month"], "total"),
    )
    return (
        detect_level_shifts(shares, "term", "month", "share", min_months)
        .filter("mean_before > 0 OR mean_after > 0")
        .select(
            "term",
            month_label("month").alias("change_month"),
            F.col("mean_before").alias("share_before"),
            F.col("mean_after").alias("share_after"),
        )
    )


def term_spread_across_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched term's first mention per domain, and its lag from the earliest domain."""
    first_mentions = (
        _find_dated_mentions(Dataset(spark, data_dir))
        .groupBy("term", "domain", "id")
        .agg(F.min("submission_date").alias("day"))
        .groupBy("term", "domain")
        .agg(F.count("*").alias("papers"), F.min(F.struct("day", "id")).alias("first"))
        .selectExpr(
            "term",
            "domain",
            "papers",
            "first.day AS first_date",
            "first.id AS first_id",
        )
    )
    term_window = Window.partitionBy("term").orderBy("first_date")
    return first_mentions.withColumns(
        {
            "lag_days": F.datediff("first_date", F.min("first_date").over(term_window)),
            "arrival": F.rank().over(term_window),
        }
    )


def term_cooccurrence(
    spark: SparkSession, data_dir: str, *, top_n: int = 10, min_papers: int = 2
) -> DataFrame:
    """Return the top words that co-occur with each watched term in the abstracts.

    Words are ranked by the Jaccard similarity between the word's and the term's sets of papers.
    """
    dataset = Dataset(spark, data_dir)
    intersection_size = F.col("together")
    union_size = F.col("term_papers") + F.col("word_papers") - intersection_size
    candidates = (
        cooccurrence(dataset.papers, "summary", dataset.cleaner, dataset.watched_terms)
        .filter(
            (intersection_size >= min_papers)
            & ~F.array_contains(F.split("term", " "), F.col("word"))
        )
        .withColumn("jaccard", intersection_size / union_size)
    )
    top_words = top_per_group(candidates, ["term"], [F.desc("jaccard")], "word", top_n)
    return top_words.select("term", "rank", "word", "together", "jaccard")


def watchlist_paper_search(
    spark: SparkSession, data_dir: str, *, top_n: int = 20
) -> DataFrame:
    """Rank the papers that best match each watchlist, weighting terms by inverse document frequency."""
    dataset = Dataset(spark, data_dir)
    abstracts = (
        dataset.spread("papers").filter("id IS NOT NULL").select("id", "summary")
    )
    mentions = materialize(
        find_term_mentions(
            abstracts, "summary", dataset.cleaner, dataset.watched_terms
        ).distinct()
    )
    idf_weights = (
        mentions.groupBy("term")
        .count()
        .select(
            "term",
            F.log1p(total_paper_count(dataset.papers) / F.col("count")).alias("weight"),
        )
        .join(dataset.table("watch_terms").distinct(), "term")
    )
    latest_dates = dataset.papers.groupBy("id").agg(
        F.max("submission_date").alias("submission_date")
    )
    matches = (
        join_per_key(mentions, idf_weights, "term")
        .groupBy("watchlist", "id")
        .agg(
            F.sort_array(F.collect_list("term")).alias("matched"),
            F.sum("weight").alias("score"),
        )
        .join(latest_dates, "id")
    )
    sort_order = [
        round_for_ranking("score").desc(),
        F.desc_nulls_last("submission_date"),
    ]
    top_matches = top_per_group(matches, ["watchlist"], sort_order, "id", top_n)
    return top_matches.select(
        "watchlist", "rank", "id", "submission_date", "matched", "score"
    )


def explain_term_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each watched term's year-over-year change into rate and mix effects per category.

    ``uptake`` is the effect of the category's mention rate changing, and ``mix`` the effect of its
    share of papers changing. Across all categories they sum to the change in the term's share of
    all papers. If a category is absent in one year, its rate from the other year is used.
    """
    dataset = Dataset(spark, data_dir)
    papers = merge_duplicate_papers(dataset.papers, ["summary"]).withColumn(
        "year", F.year("submission_date")
    )
    group_cols = ["year", "primary_category"]
    papers = papers.dropna(subset=group_cols).select(*group_cols, "id", "summary")
    category_counts = materialize(
        papers.groupBy(*group_cols).agg(F.count("*").alias("papers"))
    )
    totals = category_counts.groupBy("year").agg(F.sum("papers").alias("total"))
    mentions = find_term_mentions(
        papers, "summary", dataset.cleaner, dataset.watched_terms
    )
    yoy_counts = (
        _with_previous_year(
            count_papers(mentions, ["term", *group_cols], "having"), "having"
        )
        .join(_with_previous_year(category_counts, "papers"), group_cols)
        .join(_with_previous_year(totals, "total").dropna(), "year")
    )
    suffixes = ("before", "now")
    previous_weight, weight = (
        F.zeroifnull(f"papers_{suffix}") / F.col(f"total_{suffix}")
        for suffix in suffixes
    )
    rates = [
        F.zeroifnull(f"having_{suffix}") / F.col(f"papers_{suffix}")
        for suffix in suffixes
    ]
    previous_rate = F.coalesce(*rates)
    rate = F.coalesce(*reversed(rates))
    return yoy_counts.select(
        "term",
        *group_cols,
        snap_to_zero((rate - previous_rate) * (previous_weight + weight) / 2).alias(
            "uptake"
        ),
        snap_to_zero((weight - previous_weight) * (previous_rate + rate) / 2).alias(
            "mix"
        ),
    )


def _with_previous_year(df: DataFrame, value_col: str) -> DataFrame:
    """Return ``<value_col>_now`` and ``<value_col>_before`` for each year where a series has either."""
    series_cols = [column for column in df.columns if column not in ("year", value_col)]
    current_value, previous_value = (
        F.max(F.when(F.col("age") == offset, F.col(value_col))) for offset in (0, 1)
    )
    return (
        df.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(*series_cols, (F.col("year") + F.col("age")).alias("year"))
        .agg(
            current_value.alias(f"{value_col}_now"),
            previous_value.alias(f"{value_col}_before"),
        )
    )


def _find_dated_mentions(dataset: Dataset) -> DataFrame:
    return find_term_mentions(
        filter_dated_papers(dataset.spread("papers")),
        "summary",
        dataset.cleaner,
        dataset.watched_terms,
    )


def _count_papers_per_family_year(dataset: Dataset) -> DataFrame:
    mentions = with_family(_find_dated_mentions(dataset), dataset.families)
    return count_papers(mentions, ["family", "term", "year"])


def _compute_term_shares(
    dataset: Dataset, counts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return ``papers`` and ``share`` for every watched term in every period that has a ``total``."""
    join_keys = [column for column in counts.columns if column != "papers"]
    return (
        dataset.watched_terms.repeat(totals, "term")
        .join(counts, join_keys, "left")
        .fillna({"papers": 0})
        .withColumn("share", F.col("papers") / F.col("total"))
    )
