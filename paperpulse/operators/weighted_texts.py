"""Deduplicate texts and weight them by paper count, for analyses with a high fan-out per text.

Boilerplate shared by a million papers is then processed once rather than a million times.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.sizing import split_hot_keys


def build_weighted_texts(papers: DataFrame, column: str) -> DataFrame:
    """Return ``(id, text, papers)``, where a null-id row aggregates the papers with only that text.

    A paper that may have multiple texts keeps its id on each row so that :func:`sum_papers` can
    count it once.
    """
    texts = papers.filter("id IS NOT NULL").select("id", F.col(column).alias("text"))
    regular_df, hot_key_df = split_hot_keys(texts, "id")
    dfs = [] if hot_key_df is None else [hot_key_df]
    dfs.append(
        regular_df.groupBy("id")
        .agg(F.collect_set("text").alias("texts"))
        .selectExpr("if(size(texts) > 1, id, NULL) AS id", "explode(texts) AS text")
    )
    all_texts = reduce(DataFrame.unionByName, dfs)
    return all_texts.groupBy("id", "text").agg(F.count("*").alias("papers"))


def sum_papers(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count distinct ``papers`` per group from rows derived from weighted texts.

    Each text must contribute at most once per group.
    """
    preaggregated = rows.filter("id IS NULL").select(*by, "papers")
    deduplicated = (
        rows.filter("id IS NOT NULL").select(*by, "id").distinct().select(*by, F.lit(1))
    )
    return (
        preaggregated.union(deduplicated)
        .groupBy(*by)
        .agg(F.sum("papers").alias("papers"))
    )
