"""Queries that run each corpus operator on a directory of tables with production settings.

Long outputs, such as texts and token ids, are reported as SHA-256 digests so that runs are cheap
to compare. Call the operators directly for the full outputs.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.llm.identifiers import KINDS
from paperpulse.llm.languages import identify_languages, train_languages
from paperpulse.llm.licenses import scan_licenses
from paperpulse.llm.line_dedup import drop_repeated_lines
from paperpulse.llm.mixing import mix_sources
from paperpulse.llm.pieces import default_model_path, encode_texts
from paperpulse.llm.quality import BASE_RULES, judge_quality
from paperpulse.llm.sanitising import sanitise
from paperpulse.llm.search import quantise, top_k
from paperpulse.llm.simhash import near_duplicate_groups
from paperpulse.llm.tables import read_table
from paperpulse.llm.toxicity import grade_toxicity, train_toxicity

_MENTION_SCORE = 0.5


def checking_statement(query_name: str) -> str:
    """Return a query's DuckDB reference SQL, which reads from views named after the tables."""
    return (files("paperpulse.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the deduplicated text."""
    docs = drop_repeated_lines(_texts(spark, data_dir))
    return docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those spans, and all spans to mask."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(_texts(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity on the scale of ``labels.toxic``."""
    docs = _texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    predictions = grade_toxicity(docs, train_toxicity(docs, labels))
    is_toxic = (F.col("grade") > 0).alias("toxic")
    return predictions.select("doc_id", is_toxic, "severity", "grade", "p_toxic")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_texts(
        _texts(spark, data_dir), default_model_path(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` of training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_languages(docs, train_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality counts, its ``kept`` flag, and the rules it fails."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return judge_quality(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the labels of all license matches.

    ``score`` is 0 with no match and 0.5 for a name-only mention. A license notice scores up to 1,
    based on the fraction of its words that match the template exactly.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    def score_match(match: Column) -> Column:
        exact_ratio = F.when(match["is_mention"], 0.0).otherwise(
            match["n_exact"] / match["n_words"]
        )
        return _MENTION_SCORE + (1 - _MENTION_SCORE) * exact_ratio

    mentions = F.filter("licenses", lambda match: match["is_mention"])
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", score_match)), F.lit(0.0)).alias(
            "score"
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
