"""Exact co-author counts that avoid enumerating author pairs on papers with large teams.

Pairs are generated only for small teams, which bounds the number of rows per authorship. Large
teams are compared by circle (authors with the same set of large papers), in
:mod:`paperpulse.graphs.circles`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.identity import text_digest
from paperpulse.graphs.circles import circle_neighbours
from paperpulse.operators.sizing import join_per_key
from paperpulse.sources.workspace import materialize

MAX_SMALL_TEAM = 32


def coauthor_summary(
    authorships: DataFrame, max_small_team: int = MAX_SMALL_TEAM
) -> DataFrame:
    """Count each author's ``papers`` and distinct ``coauthors``.

    Also returns the most frequent co-author as ``closest``, with the number of ``shared_papers``.
    """
    author_papers = materialize(authorships.select("id", "author", "team_size"))
    is_large = F.col("team_size") > max_small_team
    members, circle_papers = build_circles(author_papers.filter(is_large))
    closest = F.min(
        F.when(
            F.col("other").isNotNull(), F.struct(-F.col("shared"), "other", "shared")
        )
    )
    return (
        _small_team_coauthors(author_papers.filter(~is_large), members, circle_papers)
        .unionByName(
            _large_team_coauthors(members, circle_papers), allowMissingColumns=True
        )
        .unionByName(author_papers.select("author", "id"), allowMissingColumns=True)
        .groupBy("author")
        .agg(
            F.count("id").alias("papers"),
            (F.zeroifnull(F.max("on_large_teams")) + F.count_if("only_small")).alias(
                "coauthors"
            ),
            closest["other"].alias("closest"),
            F.zeroifnull(closest["shared"]).alias("shared_papers"),
        )
    )


def build_circles(large_team_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each author's ``circle`` and ``large_papers``, and the circle-paper memberships."""
    paper_hash = text_digest("id")
    signature = F.struct(
        *(F.bit_xor(paper_hash[field]).alias(field) for field in ("high", "low"))
    )
    authors = large_team_df.groupBy("author").agg(
        signature.alias("signature"), F.count("*").alias("large_papers")
    )
    circles = authors.groupBy("signature").agg(
        F.min("author").alias("circle"), F.count("*").alias("members")
    )
    members = materialize(join_per_key(authors, circles, "signature").drop("signature"))
    circle_papers = large_team_df.join(members.filter("author = circle"), "author")
    return members, materialize(
        circle_papers.select("id", "team_size", "circle", "members")
    )


def _small_team_coauthors(
    small_team_df: DataFrame, members: DataFrame, circle_papers: DataFrame
) -> DataFrame:
    """Count the papers shared by each small-team co-author pair, including their large papers."""
    circle_authorships = small_team_df.join(members, "author").select(
        "id", F.struct("large_papers", "circle", "author").alias("author")
    )
    # A pair can share a large paper only if both authors belong to a circle.
    # Join on the author with fewer large papers first.
    candidate_pairs = (
        _team_pairs(circle_authorships).filter("author < other").distinct()
    )
    large_paper_pairs = (
        candidate_pairs.selectExpr(
            "author.*", "other.author AS other", "other.circle AS theirs"
        )
        .join(circle_papers, "circle")
        .join(
            circle_papers.selectExpr("circle AS theirs", "id"),
            ["theirs", "id"],
            "left_semi",
        )
        .selectExpr(
            "stack(2, author, other, other, author) AS (author, other)",
            "true AS is_large",
        )
    )
    return (
        _team_pairs(small_team_df)
        .unionByName(large_paper_pairs, allowMissingColumns=True)
        .groupBy("author", "other")
        .agg(
            F.count("*").alias("shared"), (F.count("is_large") == 0).alias("only_small")
        )
    )


def _team_pairs(small_team_df: DataFrame) -> DataFrame:
    teams = small_team_df.groupBy("id").agg(F.collect_list("author").alias("team"))
    exploded_df = teams.select(F.explode("team").alias("author"), "team")
    return exploded_df.select("author", F.explode("team").alias("other")).filter(
        "author != other"
    )


def _large_team_coauthors(members: DataFrame, circle_papers: DataFrame) -> DataFrame:
    """Return each circle member's large-paper co-author count and closest co-author candidates.

    The closest is the smallest name in the closest other circle, or the smallest other name in the
    member's own circle.
    """
    inter_circle = join_per_key(
        members, circle_neighbours(circle_papers), "circle"
    ).selectExpr("author", "other", "shared", "reach - 1 AS on_large_teams")
    intra_circle = members.filter("author != circle").selectExpr(
        "stack(2, author, circle, circle, author) AS (author, other)",
        "large_papers AS shared",
    )
    return inter_circle.unionByName(intra_circle, allowMissingColumns=True)
