"""Paper-level co-occurrence counts between target terms and words."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import let
from paperpulse.functions.text import is_bigram, words_and_bigrams
from paperpulse.operators.enrichment import Cleaner
from paperpulse.operators.lookup import InlineLookup, Lookup
from paperpulse.operators.sizing import join_per_key, split_hot_keys
from paperpulse.operators.terms import (
    collect_term_sets,
    explode_hot_key_terms,
    match_terms,
)
from paperpulse.sources.workspace import materialize

# Sentinel for "any term" or "any word" in the counts. Safe because real terms are never empty.
_WILDCARD = ""


def cooccurrence(
    papers: DataFrame, column: str, cleaner: Cleaner, targets: Lookup
) -> DataFrame:
    """Count papers containing each target ``term``, each ``word``, and both (``together``).

    Terms and words are combined across all rows of a paper. Only target terms are paired with
    words, never words with each other, and all three counts come from one pass over the text.
    """

    def extract_terms(tokens: Column) -> Column:
        if isinstance(targets, InlineLookup):
            return let(
                tokens, lambda bound: F.concat(bound, match_terms(bound, targets))
            )
        return words_and_bigrams(tokens)

    regular_df, hot_key_df = split_hot_keys(
        papers.filter("id IS NOT NULL").select("id", column), "id"
    )
    term_sets = collect_term_sets(regular_df, column, cleaner, [], extract_terms)
    paper_terms = term_sets.select(F.explode_outer("term_sets").alias("found"))
    paper_terms, entries = targets.bind(paper_terms, F.col("found"))
    terms = F.filter("found", entries.has)
    words = F.filter("found", lambda term: ~is_bigram(term))
    parts = [
        paper_terms.select(
            terms.alias("terms"), F.array_append(words, _WILDCARD).alias("words")
        )
        .select(F.explode(F.array_append("terms", _WILDCARD)).alias("term"), "words")
        .select("term", F.explode_outer("words").alias("word"))
    ]
    if hot_key_df is not None:
        paper_terms = materialize(
            explode_hot_key_terms(hot_key_df, column, cleaner, extract_terms)
        )
        wildcards = (
            paper_terms.select("id").distinct().withColumn("term", F.lit(_WILDCARD))
        )
        terms = targets.keep(paper_terms, "term").unionByName(wildcards)
        words = (
            paper_terms.filter(~is_bigram(F.col("term")))
            .unionByName(wildcards)
            .toDF("id", "word")
        )
        parts.append(join_per_key(words, terms, "id").drop("id"))

    counts = materialize(
        reduce(DataFrame.unionByName, parts).groupBy("term", "word").count()
    )
    term, word = F.col("term"), F.col("word")
    pair_counts = counts.filter(
        (term != _WILDCARD) & (word != _WILDCARD)
    ).withColumnRenamed("count", "together")
    term_counts = counts.filter(word == _WILDCARD).selectExpr(
        "term", "count AS term_papers"
    )
    word_counts = counts.filter(term == _WILDCARD).selectExpr(
        "word", "count AS word_papers"
    )
    return pair_counts.join(word_counts, "word").join(term_counts, "term")
