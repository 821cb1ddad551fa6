"""Build the word co-occurrence graph from paper titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.identity import text_digest
from paperpulse.operators.enrichment import Cleaner
from paperpulse.operators.sizing import repartition_for_fan_out, join_per_key
from paperpulse.operators.weighted_texts import sum_papers, build_weighted_texts
from paperpulse.sources.workspace import materialize

MAX_SHORT_TEXT_WORDS = 32
_WORDS_PER_CHUNK = 256
_TEXT_KEYS = ["id", "papers", "digest"]


def word_links(
    papers: DataFrame,
    column: str,
    cleaner: Cleaner,
    min_papers: int,
    max_short_words: int = MAX_SHORT_TEXT_WORDS,
) -> DataFrame:
    """Return ``(a, b, weight)`` for words ``a < b`` co-occurring in at least ``min_papers`` papers.

    Only short texts are expanded into all word pairs, which bounds the rows per word, and those
    rows are aggregated map-side. Long texts still count in full, but only generate candidate pairs
    that can reach the threshold.
    """
    texts, tokens = cleaner.apply(build_weighted_texts(papers, column), "text")
    derived = {
        "digest": text_digest("text"),
        "words": F.sort_array(F.array_distinct(tokens)),
    }
    texts = materialize(texts.withColumns(derived).select(*_TEXT_KEYS, "words"))
    is_short = F.size("words") <= max_short_words
    pairs = _explode_followers(
        _explode_leading_words(texts.filter(is_short), max_short_words)
    )
    if not (long_texts := texts.filter(~is_short)).isEmpty():
        pairs = pairs.unionByName(_candidate_links(long_texts, pairs, min_papers))
    links = sum_papers(pairs, ["a", "b"]).filter(F.col("papers") >= min_papers)
    return links.withColumnRenamed("papers", "weight")


def _explode_leading_words(texts: DataFrame, num_words: int) -> DataFrame:
    """Explode the first ``num_words`` sorted words into ``a``, with later ones as ``followers``."""
    words = F.posexplode_outer(F.slice("words", 1, num_words)).alias("position", "a")
    return texts.select("*", words).selectExpr(
        "id", "papers", "a", "slice(words, position + 2, size(words)) AS followers"
    )


def _explode_followers(words: DataFrame) -> DataFrame:
    return words.select("id", "papers", "a", F.explode("followers").alias("b"))


def _candidate_links(
    long_texts: DataFrame, short_pairs: DataFrame, min_papers: int
) -> DataFrame:
    """Return the word pairs in long texts that can reach ``min_papers``.

    A pair can reach the threshold from long texts alone only if both words are frequent in them.
    Any other pair must also occur in a short text, so it is found by joining the short-text pairs
    against the long texts.
    """
    words = long_texts.select(*_TEXT_KEYS, F.explode("words").alias("a"))
    counts = sum_papers(words, ["a"]).withColumnRenamed("papers", "in_long_texts")
    words = materialize(join_per_key(words, counts, "a"))
    is_frequent = F.col("in_long_texts") >= min_papers

    sorted_words = F.sort_array(F.collect_list("a"))
    frequent = (
        words.filter(is_frequent).groupBy(*_TEXT_KEYS).agg(sorted_words.alias("words"))
    )
    # Replicate each text across tasks so each task pairs one chunk of words with all later words.
    offsets = F.sequence(F.lit(0), F.size("words") - 1, F.lit(_WORDS_PER_CHUNK))
    chunks = repartition_for_fan_out(
        frequent.withColumn("first", F.explode(offsets)), "digest", "first"
    )
    suffixes = chunks.withColumn(
        "words", F.slice("words", F.col("first") + 1, F.size("words"))
    )
    frequent_pairs = _explode_followers(
        _explode_leading_words(suffixes, _WORDS_PER_CHUNK)
    )

    candidates = (
        short_pairs.select("a", "b").union(short_pairs.select("b", "a")).distinct()
    )
    matched_pairs = (
        candidates.join(words.filter(~is_frequent), "a")
        .join(words.withColumnRenamed("a", "b"), ["digest", "b"], "left_semi")
        .select(
            *_TEXT_KEYS, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
    )
    return frequent_pairs.unionByName(matched_pairs.distinct().drop("digest"))
