"""Incrementally update counts and alerts as entries arrive.

Each job counts distinct entries with a stateful deduplication per group, followed by a stateful
aggregation. Deduplication is keyed by entry and the aggregation uses a map-side combine, so hot
keys do not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperpulse.catalogue import TOP_TERMS
from paperpulse.functions.periods import month_label, utc_date, week_start
from paperpulse.operators.families import with_family
from paperpulse.operators.ranking import top_per_group
from paperpulse.operators.terms import (
    unpivot_text_fields,
    find_term_mentions,
    explode_tokens,
)
from paperpulse.sources.workspace import materialize
from paperpulse.streaming.runner import FeedStream

_DELIVERY_COLUMNS = ("delivery_id", "entry_id", "published", "updated", "fetched_at")


def stream_papers_per_month(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain paper counts per family and month in ``monthly_papers``, including late data."""
    stream = FeedStream(spark, data_dir, output_dir)
    listings_df = (
        stream.entries()
        .filter("published IS NOT NULL")
        .withColumn("month", month_label(utc_date("published")))
        .withColumn("domain", F.explode("categories"))
    )
    key = ["family", "month"]
    counts_df = _count_entries(with_family(listings_df, stream.data.families), key)
    return stream.maintain("monthly_papers", counts_df, key)


def stream_watch_term_trends(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain paper counts and last fetch times per watched term and year in ``term_trends``."""
    stream = FeedStream(spark, data_dir, output_dir)
    year = F.year(utc_date("published"))
    mentions_df = (
        _read_watched_mentions(stream)
        .filter("published IS NOT NULL")
        .withColumn("year", year)
    )
    key = ["term", "year"]
    trends_df = _count_entries(
        mentions_df, key, F.max("arrival.fetched_at").alias("last_fetched")
    )
    return stream.maintain("term_trends", trends_df, key)


def stream_trending_words(
    spark: SparkSession,
    data_dir: str,
    *,
    window_weeks: int = 4,
    top_n: int = TOP_TERMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the most frequent title words of new and revised entries per sliding window.

    A window starts every Monday. ``window_counts`` stores counts for all words, since late data can
    move any of them into the top N.
    """
    stream = FeedStream(spark, data_dir, output_dir)
    update_week = week_start(utc_date("updated"))
    words_df = (
        _read_title_words(stream)
        .filter("updated IS NOT NULL")
        .withColumn("monday", update_week)
    )
    window_starts = F.array(
        *(F.date_sub("monday", 7 * offset) for offset in range(window_weeks))
    )
    words_df = words_df.withColumn("window_start", F.explode(window_starts))
    key = ["window_start", "word"]
    counts_df = stream.maintain("window_counts", _count_entries(words_df, key), key)
    top_words_df = top_per_group(
        counts_df, ["window_start"], [F.desc("papers")], "word", top_n
    )
    return top_words_df.select("window_start", "rank", "word", "papers")


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_weeks: int = 4,
    factor: float = 2.0,
    min_papers: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain ``alerts`` for weeks when a watched term reaches ``factor`` times its baseline.

    The baseline is the average paper count over the preceding ``baseline_weeks``. Late data can
    raise the baseline of later weeks, so alerts are recomputed from ``weekly_counts`` after each
    batch, which updates or retracts stale ones.
    """
    stream = FeedStream(spark, data_dir, output_dir)
    alerts_table = stream.table("alerts")
    term_window = Window.partitionBy("term").orderBy(F.unix_date("week_start"))
    trailing_sum = F.sum("papers").over(
        term_window.rangeBetween(-7 * baseline_weeks, -1)
    )

    def publish_alerts(counts_df: DataFrame) -> None:
        baseline_df = counts_df.withColumn(
            "baseline", F.zeroifnull(trailing_sum) / baseline_weeks
        )
        threshold = F.greatest(factor * F.col("baseline"), F.lit(min_papers))
        alerts_table.replace(baseline_df.filter(F.col("papers") >= threshold))

    update_week = week_start(utc_date("updated"))
    mentions_df = (
        _read_watched_mentions(stream)
        .filter("updated IS NOT NULL")
        .withColumn("week_start", update_week)
    )
    key = ["term", "week_start"]
    stream.maintain(
        "weekly_counts", _count_entries(mentions_df, key), key, publish_alerts
    )
    return alerts_table.read()


def stream_new_words(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``new_words``: title words absent from landed papers, with their first occurrence.

    ``title_words`` tracks all words, so a word can be retracted once a paper containing it lands
    and restored with its full history if that paper is deleted.
    """
    stream = FeedStream(spark, data_dir, output_dir)
    texts_df = unpivot_text_fields(
        stream.data.spread("papers").select("title", "summary")
    )
    landed_tokens_df = explode_tokens(texts_df, "text", stream.data.cleaner)
    vocabulary_df = materialize(landed_tokens_df.select("word").distinct())
    new_words_table = stream.table("new_words")

    def publish_new_words(words_df: DataFrame) -> None:
        new_words_table.replace(words_df.join(vocabulary_df, "word", "left_anti"))

    first_arrival = F.min("arrival").alias("first")
    words_df = _count_entries(
        _read_title_words(stream), ["word"], first_arrival
    ).selectExpr(
        "word",
        "first.fetched_at AS first_fetched",
        "first.entry_id AS first_entry_id",
        "papers",
    )
    stream.maintain("title_words", words_df, ["word"], publish_new_words)
    return new_words_table.read()


def _read_watched_mentions(stream: FeedStream) -> DataFrame:
    cleaner = stream.data.cleaner
    terms = stream.data.watched_terms
    return stream.prepared(
        lambda df: find_term_mentions(df, "summary", cleaner, terms),
        *_DELIVERY_COLUMNS,
        "summary",
    )


def _read_title_words(stream: FeedStream) -> DataFrame:
    cleaner = stream.data.cleaner
    return stream.prepared(
        lambda df: explode_tokens(df, "title", cleaner).drop("bigram"),
        *_DELIVERY_COLUMNS,
        "title",
    )


def _count_entries(
    deliveries_df: DataFrame, key: Sequence[str], arrival_agg: Column | None = None
) -> DataFrame:
    """Count distinct entries per key as ``papers``.

    If provided, ``arrival_agg`` aggregates the ``arrival`` of every delivery, including duplicates.
    """
    distinct_df = (
        deliveries_df.select(*key, "entry_id")
        .distinct()
        .withColumn("is_first", F.lit(True))
    )
    paper_count = F.count("is_first").alias("papers")
    if arrival_agg is None:
        return distinct_df.groupBy(*key).agg(paper_count)
    arrival = F.struct("fetched_at", "delivery_id", "entry_id").alias("arrival")
    union_df = distinct_df.unionByName(
        deliveries_df.select(*key, arrival), allowMissingColumns=True
    )
    return union_df.groupBy(*key).agg(paper_count, arrival_agg)
