"""Build the paper-to-author mapping."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.sizing import join_per_key, split_hot_keys


def authorships(papers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group, paper and ``author``.

    A paper is identified by a non-null id. Its team is the set of non-null author names across its
    rows in the group, deduplicated by exact match. Each output row also has ``team_size``, the
    team's ``smallest_name``, and ``is_lead``, which is true if any row lists the author first.
    """
    paper_key = [*by, "id"]
    regular_df, hot_key_df = split_hot_keys(
        papers.filter("id IS NOT NULL").select(*paper_key, "author"), "id"
    )
    parts = [_merge_author_lists(regular_df, paper_key)]
    if hot_key_df is not None:
        parts.append(_deduplicate_exploded_authors(hot_key_df, paper_key))
    return reduce(DataFrame.unionByName, parts)


def _merge_author_lists(df: DataFrame, paper_key: Sequence[str]) -> DataFrame:
    """Merge each paper's author arrays in a single shuffle. Intended for ids with few rows."""
    return (
        df.groupBy(*paper_key)
        .agg(F.collect_set("author").alias("lists"))
        .withColumn("team", F.array_distinct(F.array_compact(F.flatten("lists"))))
        .withColumns(
            {
                "team_size": F.size("team").cast("bigint"),
                "smallest_name": F.array_min("team"),
                "leads": F.array_compact(
                    F.transform("lists", lambda names: F.get(names, 0))
                ),
            }
        )
        .withColumn("author", F.explode_outer("team"))
        .filter("author IS NOT NULL")
        .withColumn("is_lead", F.array_contains("leads", F.col("author")))
        .select(*paper_key, "author", "is_lead", "team_size", "smallest_name")
    )


def _deduplicate_exploded_authors(df: DataFrame, paper_key: Sequence[str]) -> DataFrame:
    """Explode the author arrays and deduplicate per paper. Scales to any number of rows per id."""
    authors = (
        df.select(*paper_key, F.posexplode("author").alias("place", "author"))
        .filter("author IS NOT NULL")
        .groupBy(*paper_key, "author")
        .agg((F.min("place") == 0).alias("is_lead"))
    )
    team_stats = authors.groupBy(*paper_key).agg(
        F.count("*").alias("team_size"), F.min("author").alias("smallest_name")
    )
    return join_per_key(authors, team_stats, paper_key)
