"""Detect topics per period and link them across adjacent periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.learning.blocks import Blocks
from paperpulse.learning.strands import period_topics, strand_uses, word_strands
from paperpulse.learning.topics import top_words_by_weight
from paperpulse.operators.ranking import first_per_key
from paperpulse.sources.workspace import materialize

_TOPIC_KEYS = ["period", "topic"]


def track_topic_evolution(
    documents: DataFrame, period_years: int, min_lift: float
) -> DataFrame:
    """Return one row per ``period`` and ``topic``, with its predecessors and successors.

    Topics in adjacent periods are linked if they share a word cluster (``strand``).
    """
    start = F.col("year") - F.pmod("year", period_years)
    sizes = _merge_sparse_boundary_periods(
        dict(sorted(documents.groupBy(start).count().collect())) or {0: 0}
    )
    periods = list(sizes)
    period = F.least(F.greatest(start, F.lit(periods[0])), F.lit(periods[-1])).alias(
        "period"
    )
    blocks = Blocks.of(documents.select(period, "tokens"))
    strands = word_strands(blocks, periods, min_lift)
    strand_usage = strand_uses(blocks, strands)
    topic_id = F.dense_rank().over(Window.partitionBy("period").orderBy("topic")) - 1
    topics = materialize(
        period_topics(strand_usage, sizes).withColumn("topic", topic_id)
    )

    weights = blocks.word_counts("period").withColumnRenamed("count", "weight")
    weights = topics.join(strands, "strand").join(weights, ["period", "word"], "left")
    topic_usage = (
        strand_usage.join(topics, ["period", "strand"])
        .groupBy("id", *_TOPIC_KEYS)
        .sum("words")
    )
    paper_counts = (
        first_per_key(topic_usage, ["id"], [F.desc("sum(words)"), "topic"])
        .groupBy(*_TOPIC_KEYS)
        .count()
    )

    next_period = F.get(
        F.lit(periods), F.array_position(F.lit(periods), F.col("period")).cast("int")
    )
    candidates = topics.selectExpr(
        "strand", "period AS other_period", "topic AS other_topic"
    )
    successors = topics.withColumn("other_period", next_period).join(
        candidates, ["strand", "other_period"]
    )
    successors = successors.select(
        *_TOPIC_KEYS, "other_period", "other_topic"
    ).distinct()
    predecessors = successors.toDF("other_period", "other_topic", *_TOPIC_KEYS)
    return (
        top_words_by_weight(weights, _TOPIC_KEYS)
        .join(paper_counts, _TOPIC_KEYS, "left")
        .join(_aggregate_linked_topics(predecessors, "past"), _TOPIC_KEYS, "left")
        .join(_aggregate_linked_topics(successors, "future"), _TOPIC_KEYS, "left")
        .select(
            *_TOPIC_KEYS,
            F.zeroifnull("count").alias("papers"),
            "words",
            F.coalesce("past.topics", F.array()).alias("predecessors"),
            _classify_event(
                F.col("past"), periods[1:], "born", "merged", "split"
            ).alias("origin"),
            F.coalesce("future.topics", F.array()).alias("successors"),
            _classify_event(
                F.col("future"), periods[:-1], "died", "split", "merged"
            ).alias("fate"),
        )
    )


def _merge_sparse_boundary_periods(sizes: dict[int, int]) -> dict[int, int]:
    """Merge a first or last period into its neighbour if it has under a quarter as many papers."""
    for boundary, adjacent in ((0, 1), (-1, -2)):
        while (
            len(periods := list(sizes)) > 1
            and 4 * sizes[periods[boundary]] < sizes[periods[adjacent]]
        ):
            sizes[periods[adjacent]] += sizes.pop(periods[boundary])
    return sizes


def _aggregate_linked_topics(links: DataFrame, output_column: str) -> DataFrame:
    """Collect each topic's linked ``topics`` and flag whether another topic shares any of them."""
    is_shared = F.count("*").over(Window.partitionBy("other_period", "other_topic")) > 1
    linked = F.struct(
        F.sort_array(F.collect_list("other_topic")).alias("topics"),
        F.bool_or("is_shared").alias("is_shared"),
    )
    return (
        links.withColumn("is_shared", is_shared)
        .groupBy(*_TOPIC_KEYS)
        .agg(linked.alias(output_column))
    )


def _classify_event(
    linked: Column, periods: list[int], if_none: str, if_multiple: str, if_shared: str
) -> Column:
    """Label topics in ``periods`` by whether they have no link, multiple links or a shared link."""
    event = (
        F.when(linked.isNull(), if_none)
        .when(F.size(linked["topics"]) > 1, if_multiple)
        .when(linked["is_shared"], if_shared)
        .otherwise("continued")
    )
    return F.when(F.col("period").isin(periods), event)
