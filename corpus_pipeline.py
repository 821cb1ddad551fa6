"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents into shuffled token ids.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, including extra columns with any name.
Every stage accepts texts of any length and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.llm.line_dedup import drop_repeated_lines
from paperpulse.llm.mixing import mix_sources
from paperpulse.llm.pieces import default_model_path, encode_texts
from paperpulse.llm.quality import judge_quality
from paperpulse.llm.rows import (
    PASSTHROUGH_PREFIX,
    select_with_passthrough,
    restore_passthrough,
    text_or_empty,
)
from paperpulse.llm.simhash import drop_near_duplicates
from paperpulse.llm.tables import read_table
from paperpulse.sources.workspace import drop_materialized, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Does not deduplicate."""
    return restore_passthrough(
        judge_quality(_apply_to_columns(docs, "text")).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the one with the smallest ``doc_id``.

    Recomputes ``n_chars`` if present. No rows are dropped, even if their text ends up empty.
    Null text becomes an empty string.
    """
    deduped_df = drop_repeated_lines(_apply_to_columns(docs, "doc_id", "text"))
    length_cols = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_passthrough(deduped_df, text=F.col("text"), **length_cols)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each near-duplicate cluster.

    Exact duplicates fall into the same cluster. All null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Oversampled documents appear as identical rows, including ``doc_id``. A null source is treated
    as a source of its own.
    """
    return restore_passthrough(
        mix_sources(_apply_to_columns(docs, "doc_id", "text", "source"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``, and check the decoding round trip.

    ``is_lossless`` is false where the model's normalisation changed the text. Duplicate rows are
    preserved, null text yields no ids, and the three new columns overwrite any of the same name.
    """
    input_df = select_with_passthrough(
        docs, text=F.col("text"), text_hash=F.xxhash64(text_or_empty())
    )
    return restore_passthrough(
        encode_texts(
            input_df.drop(f"{PASSTHROUGH_PREFIX}text"),
            default_model_path(),
            round_trip=True,
        ),
        ids=F.col("ids"),
        n_tokens=F.size("ids").cast("long"),
        is_lossless=F.xxhash64("decoded") == F.col("text_hash"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_and_shuffle),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        stage_output = materialize(stage(spark, docs, sf_dir))
        drop_materialized(docs)
        docs = stage_output
    return final_stage(spark, docs, sf_dir)


def _apply_to_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only ``columns`` to an operator so it cannot overwrite the caller's columns."""
    return select_with_passthrough(docs, **{name: F.col(name) for name in columns})
