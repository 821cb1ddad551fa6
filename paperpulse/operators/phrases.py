"""Mine frequent phrases of any length."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import let, evaluate_once
from paperpulse.functions.text import ngrams
from paperpulse.operators.enrichment import Cleaner
from paperpulse.operators.lookup import lookup
from paperpulse.operators.sizing import repartition_for_fan_out
from paperpulse.operators.weighted_texts import sum_papers, build_weighted_texts
from paperpulse.sources.workspace import materialize

SIEVE_BUCKETS = 2**19
_MAX_LENGTHS_PER_TASK = 16


def mine_phrases(
    papers: DataFrame, column: str, cleaner: Cleaner, min_papers: int, min_words: int
) -> DataFrame:
    """Return all n-grams of ``min_words`` or more tokens found in at least ``min_papers`` ids.

    Every sub-phrase of a frequent phrase is frequent (the Apriori property). After one length is
    counted, texts are trimmed to the passages covered by its frequent phrases, and only those are
    searched for all lengths up to twice as long. The number of passes is logarithmic in the length
    of the longest phrase.
    """
    texts, tokens = cleaner.apply(build_weighted_texts(papers, column), "text")
    texts = materialize(texts.select("id", F.array(tokens).alias("passages"), "papers"))
    min_length = max_length = min_words
    results = []
    while True:
        phrases = _explode_phrases(texts, min_length, max_length)
        counts = sum_papers(
            phrases if results else _prune_infrequent_phrases(phrases, min_papers),
            ["phrase", "words"],
        )
        results.append(materialize(counts.filter(F.col("papers") >= min_papers)))
        seed_phrases = results[-1].filter(F.col("words") == max_length)
        if seed_phrases.isEmpty():
            return _mark_maximal(reduce(DataFrame.unionByName, results))
        texts = materialize(_trim_passages(texts, seed_phrases, max_length))
        min_length = max_length + 1
        max_length = 2 * max_length


def _passage_ngrams(length: Column | int) -> Column:
    return F.flatten(F.transform("passages", lambda passage: ngrams(passage, length)))


def _explode_phrases(texts: DataFrame, min_length: int, max_length: int) -> DataFrame:
    exploded = texts.withColumn(
        "words", F.explode(F.sequence(F.lit(min_length), F.lit(max_length)))
    )
    if max_length - min_length > _MAX_LENGTHS_PER_TASK:
        exploded = repartition_for_fan_out(exploded, "passages", "words")
    length = min_length if min_length == max_length else F.col("words")
    return (
        exploded.select(
            "id",
            "papers",
            "words",
            F.array_distinct(_passage_ngrams(length)).alias("phrase"),
        )
        .withColumn("phrase", F.explode_outer("phrase"))
        .filter("phrase IS NOT NULL")
    )


def _prune_infrequent_phrases(phrases: DataFrame, min_papers: int) -> DataFrame:
    """Keep only the rows of potentially frequent phrases, a small fraction in untrimmed texts.

    Paper counts are first aggregated into a fixed number of hash buckets. A bucket's count is an
    upper bound for each of its phrases, so buckets below ``min_papers`` need no exact counts.
    """
    hashed = phrases.withColumn("bucket", F.pmod(F.xxhash64("phrase"), SIEVE_BUCKETS))
    bucket_counts = hashed.groupBy("bucket").agg(F.sum("papers").alias("papers"))
    frequent_buckets = materialize(
        bucket_counts.filter(F.col("papers") >= min_papers).select("bucket")
    )
    return hashed.join(F.broadcast(frequent_buckets), "bucket", "left_semi").drop(
        "bucket"
    )


def _trim_passages(texts: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """Keep spans longer than ``length`` tokens whose ``length``-grams are all in ``phrases``."""
    texts, frequent = lookup(phrases, "phrase").bind(texts, _passage_ngrams(length))

    def extract_spans(passage: Column) -> Column:
        match_positions = F.transform(
            ngrams(passage, length),
            lambda phrase, start: F.when(frequent.has(phrase), start),
        )

        def slice_span(first: Column, last: Column) -> Column:
            return F.when(
                last > first, F.slice(passage, first + 1, last - first + length)
            )

        return let(
            F.array_compact(match_positions),
            lambda starts: F.zip_with(
                _run_boundaries(starts, -1), _run_boundaries(starts, 1), slice_span
            ),
        )

    spans = F.array_compact(F.flatten(F.transform("passages", extract_spans)))
    return (
        texts.withColumn("passages", evaluate_once(spans))
        .filter("size(passages) > 0")
        .groupBy("id", "passages")
        .agg(F.sum("papers").alias("papers"))
    )


def _run_boundaries(positions: Column, side: int) -> Column:
    """Return the starts (side -1) or ends (side 1) of consecutive runs in ascending ``positions``."""
    return F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + side).eqNullSafe(
            position + side
        ),
    )


def _mark_maximal(phrases: DataFrame) -> DataFrame:
    """Add ``is_maximal``: true if no frequent phrase extends this one by a word at either end."""
    subphrases = F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"),
        F.expr("substring_index(phrase, ' ', 1 - words)"),
    )
    non_maximal = phrases.select(F.explode(subphrases).alias("phrase")).distinct()
    flagged = phrases.join(
        non_maximal.withColumn("is_maximal", F.lit(False)), "phrase", "left"
    )
    return flagged.fillna({"is_maximal": True})
