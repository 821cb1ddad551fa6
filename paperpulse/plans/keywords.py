"""Keyword analysis: centrality, community detection and related-term suggestions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.arrays import let
from paperpulse.functions.stats import round_for_ranking
from paperpulse.graphs.communities import find_communities
from paperpulse.graphs.random_walk import with_stationary_scores, with_unique_id
from paperpulse.graphs.word_links import word_links
from paperpulse.learning.meanings import (
    build_context_vectors,
    find_similar_terms,
    find_spelling_variants,
)
from paperpulse.operators.ranking import top_per_group
from paperpulse.operators.sizing import join_per_key
from paperpulse.operators.terms import get_distinct_paper_terms
from paperpulse.sources.workspace import materialize


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of title words in each domain's word adjacency graph.

    An edge's weight is the number of papers in whose title the two words are adjacent.
    ``centrality`` is the word's PageRank in that graph, and averages 1 in each domain.
    """
    dataset = Dataset(spark, data_dir)
    endpoints = F.split("term", " ")
    edges = materialize(
        get_distinct_paper_terms(
            dataset.papers,
            "title",
            dataset.cleaner,
            by=["domain"],
            terms=_adjacent_token_pairs,
        )
        .groupBy("domain", "term")
        .agg(F.count("*").alias("weight"))
        .withColumn("ends", F.explode(F.array(endpoints, F.reverse(endpoints))))
        .selectExpr("domain", "ends[0] AS word", "ends[1] AS other", "weight")
        .filter("word != other")
    )
    nodes = with_unique_id(
        edges.groupBy("domain", "word").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    transitions = materialize(
        edges.join(nodes, ["domain", "word"])
        .join(
            nodes.selectExpr("domain", "word AS other", "node AS target"),
            ["domain", "other"],
        )
        .selectExpr("node AS source", "target", "weight / strength AS chance")
    )
    mean_strengths = nodes.groupBy("domain").agg(
        F.avg("strength").alias("mean_strength")
    )
    nodes_with_mean = join_per_key(nodes, mean_strengths, "domain")
    scores = with_stationary_scores(
        nodes_with_mean, F.col("strength") / F.col("mean_strength"), [transitions]
    )
    return scores.selectExpr("domain", "word", "neighbours", "score AS centrality")


def _adjacent_token_pairs(tokens: Column) -> Column:
    """Return adjacent token pairs, each sorted alphabetically so that pairs are undirected."""

    def build_pairs(bound_tokens: Column) -> Column:
        def pair_with_previous(token: Column, index: Column) -> Column:
            previous = F.get(bound_tokens, index)
            return F.concat_ws(
                " ", F.least(previous, token), F.greatest(previous, token)
            )

        return F.transform(
            F.slice(bound_tokens, 2, F.size(bound_tokens)), pair_with_previous
        )

    return let(tokens, build_pairs)


def keyword_communities(
    spark: SparkSession, data_dir: str, *, min_papers: int = 2
) -> DataFrame:
    """Identify research themes by detecting communities of co-occurring title words.

    Each ``community`` is a connected subgraph labelled with its first word; ``strength`` is the
    sum of a word's edge weights.
    """
    dataset = Dataset(spark, data_dir)
    edges = word_links(dataset.papers, "title", dataset.cleaner, min_papers)
    return find_communities(edges).selectExpr("name AS word", "community", "strength")


def suggest_related_terms(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Suggest synonyms and variants to add to each watched term's trend, most similar first.

    ``similarity`` is the mean of context similarity in the abstracts and spelling similarity,
    which captures variants such as plurals (``is_variant``). Watched terms are cleaned like any
    other text, so ``Decay`` gets the suggestion ``decay``, the spelling that would match.
    """
    dataset = Dataset(spark, data_dir)
    abstracts, tokens = dataset.cleaner.apply(
        dataset.papers.select("summary").distinct(), "summary"
    )
    texts = materialize(abstracts.select(tokens.alias("tokens")))
    vectors = build_context_vectors(texts)
    watched_terms, term_tokens = dataset.cleaner.apply(
        dataset.table("watch_terms"), "term"
    )
    cleaned_terms = watched_terms.select(
        "term", F.array_join(term_tokens, " ").alias("query")
    )
    queries = materialize(cleaned_terms.distinct())
    variants = materialize(find_spelling_variants(texts, queries))
    # Request one extra neighbour, since the watched term itself may be among the nearest.
    candidates = (
        find_similar_terms(vectors, queries, top_n + 1, wanted=variants)
        .join(variants, ["query", "term"], "full")
        .withColumn(
            "similarity", (F.zeroifnull("similarity") + F.zeroifnull("likeness")) / 2
        )
        .withColumnRenamed("term", "suggestion")
        .join(queries, "query")
        .filter("suggestion != term")
    )
    order_by = [round_for_ranking("similarity").desc()]
    top_suggestions = top_per_group(candidates, ["term"], order_by, "suggestion", top_n)
    is_variant = F.col("likeness").isNotNull()
    return top_suggestions.select(
        "term", "rank", "suggestion", "similarity", is_variant.alias("is_variant")
    )
