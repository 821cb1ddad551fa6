"""Deduplicate lines across documents using only DataFrame operations."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import evaluate_once
from paperpulse.llm.rows import (
    select_with_passthrough,
    restore_passthrough,
    row_key,
    text_or_empty,
)
from paperpulse.operators.sizing import get_shuffle_partitions
from paperpulse.sources.workspace import materialize


def drop_repeated_lines(
    docs: DataFrame, *, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines that occur in at least ``min_documents`` documents.

    Each such line is kept only in the document with the smallest ``doc_id``. Text is split on line
    feeds, and lines are compared by a 128-bit hash after trimming ASCII whitespace and lowercasing
    A-Z. Lines shorter than ``min_length`` are always kept. Only hashes and positions are
    aggregated and joined, and each text is shuffled at most once.

    Returns every input row with the remaining lines as ``text``, which may be empty, and adds or
    overwrites ``n_lines`` (the original line count) and ``n_dropped``. Null or empty text counts
    as one empty line. Rows with the same id count as one document, so duplicate rows produce
    identical output. Rows with a null id do not count towards document frequency, but still have
    frequent lines removed. Texts are never truncated, and empty input produces empty output.
    """
    lines = materialize(_hashed_lines(docs, min_length))
    duplicates = materialize(
        lines.join(_frequent_lines(lines, min_documents), ["high", "low", "salt"])
        .filter(~F.col("key.doc_id").eqNullSafe(F.col("owner")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    df = select_with_passthrough(docs, key=row_key(), text=text_or_empty()).join(
        duplicates, "key", "left"
    )
    df = df.withColumn("lines", evaluate_once(F.split("text", "\n")))
    df = df.withColumn("dropped", F.coalesce("dropped", F.array()))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return restore_passthrough(
        df,
        text=F.array_join(
            F.transform(kept_positions, lambda pos: F.col("lines")[pos]), "\n"
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.size("dropped").cast("long"),
    )


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the row key, position, hash and document salt of each line meeting ``min_length``."""
    lines = docs.select(row_key().alias("key"), "text").select(
        "key", F.posexplode(F.split(text_or_empty(), "\n")).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(whitespace))
    normalised = lines.filter(F.length(trimmed) >= min_length).withColumn(
        "line", F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    return normalised.select(
        "key",
        "position",
        F.xxhash64("line").alias("high"),
        F.xxhash64(F.lit(1), "line").alias("low"),
        F.pmod(
            F.hash("key.doc_id"), F.lit(get_shuffle_partitions(docs.sparkSession))
        ).alias("salt"),
    )


def _frequent_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return each frequent line's smallest ``doc_id`` as ``owner``, one row per observed salt.

    Each document has a single salt, so the per-salt distinct counts can be summed. Salting avoids
    skew: even a line that occurs in every document is aggregated and joined across all tasks.
    """
    return (
        lines.groupBy("high", "low", "salt")
        .agg(
            F.countDistinct("key.doc_id").alias("documents"),
            F.min("key.doc_id").alias("owner"),
        )
        .groupBy("high", "low")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("owner").alias("owner"),
            F.collect_list("salt").alias("salts"),
        )
        .filter(F.col("documents") >= min_documents)
        .select("high", "low", F.explode("salts").alias("salt"), "owner")
    )
