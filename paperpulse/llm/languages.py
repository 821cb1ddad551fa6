"""Identify the language of a text by selecting the model that compresses it best."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.llm.batches import map_texts, split_batches, utf8_bytes, valid_text
from paperpulse.llm.ppm import MAX_ORDER, ContextTree, grams_of
from paperpulse.llm.rows import text_or_empty, with_fields
from paperpulse.llm.sampling import bounded_sample

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 16 * 1024 * 1024
_WINDOW_BYTES = 3 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (rows) per language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _gram_windows(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            non_empty = np.flatnonzero(np.diff(offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_grams)[indices]
                bits[non_empty, lang_idx] += np.add.reduceat(
                    bits_per_byte, offsets[non_empty]
                )
        return bits


def train_languages(
    docs: DataFrame, *, order: int = 3, max_training_bytes: int = MAX_TRAINING_BYTES
) -> LanguageModels:
    """Train a byte-level PPM model per ``lang``, with contexts of up to ``order`` bytes.

    N-gram counts come from a sample of full texts, with an equal budget per language. The sample
    size, ``max_training_bytes``, also bounds the size of the models sent to the executors. Rows
    with a null ``lang`` or a null or empty text are ignored. Duplicate rows are each counted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    examples = docs.filter(text_or_empty() != "").select(
        "doc_id", F.col("lang").cast("string").alias("lang"), "text"
    )
    sample = bounded_sample(
        examples, "lang", F.octet_length("text"), max_training_bytes
    )
    counts = (
        sample.select("lang", valid_text())
        .mapInArrow(partial(_count_grams, order), "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {
        language: ContextTree(
            group["gram"].to_numpy(), group["count"].to_numpy(), order
        )
        for language, group in _group_by_language(counts)
    }
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``bits_per_byte``, using only the text.

    Predicts the language with the shortest code length for the full text, breaking ties
    alphabetically. Texts that are null or contain no letters get ``und``, score 0 and a null
    ``bits_per_byte``, as do all texts if ``models`` has no languages. Rows are scored
    independently, so ids, duplicate rows and empty input need no special handling. Existing
    columns with the same names are overwritten.
    """
    result_type = "struct<lang_pred string, score double, bits_per_byte double>"
    if not models.trees:
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None))
        return with_fields(docs, undetermined.cast(result_type))
    return with_fields(docs, map_texts(partial(_predict, models), result_type))


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table]]:
    for language in sorted(rows["lang"].unique().to_pylist()):
        yield language, rows.filter(pc.equal(rows["lang"], language))


def _gram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of all texts and their per-text offsets, in windows of bounded size."""
    data, offsets = utf8_bytes(texts)
    for start in range(0, len(data), _WINDOW_BYTES):
        ctx_start = max(start - order, 0)
        stop = start + _WINDOW_BYTES
        grams = grams_of(
            data[ctx_start:stop], offsets.clip(ctx_start, stop) - ctx_start, order
        )
        yield grams[start - ctx_start :], offsets.clip(start, stop) - start


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for language, group in _group_by_language(batch):
            for window, _ in _gram_windows(group["text"], order):
                grams, counts = pc.value_counts(window).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )


def _predict(models: LanguageModels, texts: pa.Array) -> pa.Array:
    bits = models.code_lengths(texts)
    min_bits = bits.min(axis=1)
    predictions = pa.array(list(models.trees)).take(bits.argmin(axis=1))
    score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    bits_per_byte = min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return pa.record_batch(
        {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, score, 0.0),
            "bits_per_byte": pc.if_else(has_letter, bits_per_byte, None),
        }
    ).to_struct_array()
