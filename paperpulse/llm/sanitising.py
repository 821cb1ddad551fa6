"""Mask personal identifiers (PII) and correlated terms that could be used to infer them.

Each detected address or number is a protected entity ``c`` with information content ``-log p(c)``.
Its pointwise mutual information (PMI) with a term ``t`` is ``log(p(c | t) / p(c))``. The term's
disclosure is the PMI divided by the information content: near 1 for a surname that only occurs
with one e-mail address, and 0 or less for a common word. See
Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.llm.batches import (
    SLICE_BYTES,
    Words,
    map_texts,
    slice_by_size,
    split_batches,
    utf8_bytes,
    valid_text,
)
from paperpulse.llm.identifiers import KINDS, PROTECTED, IdentifierFinder, Identifier
from paperpulse.llm.rows import (
    select_with_passthrough,
    join_salted,
    restore_passthrough,
    row_key,
    text_or_empty,
)
from paperpulse.sources.workspace import materialize

GENERALISED, REMOVED = "linked", "revealing"

_SIEVE_BITS = 1 << 25
_SPARK_HASH_SEED = 42
_COUNT_BYTES_PER_TASK = 8 * 1024 * 1024
_MENTIONS_SCHEMA = "array<struct<kind string, start int, end int, entity long>>"
_OCCURRENCES_SCHEMA = (
    "array<struct<term string, start int, end int, is_personal boolean>>"
)


def sanitise(
    docs: DataFrame,
    *,
    protected: Sequence[str] = (),
    generalise_at: float = 0.8,
    remove_at: float = 0.97,
    min_evidence: int = 2,
) -> DataFrame:
    """Redact personal data from ``text`` and add the changed ``spans`` of the original text.

    An identifier is replaced by its kind, such as ``[email]``. A term with disclosure of at least
    ``remove_at`` is removed from every document (span kind ``revealing``). A term with disclosure
    of at least ``generalise_at`` is replaced by a placeholder such as ``[email-related]`` in
    documents that contain an identifier (kind ``linked``). Spans have a ``kind``, ``start``,
    exclusive ``end`` (in code points) and ``replacement``. They are sorted by start, then kind;
    overlapping spans are all masked.

    ``protected`` words and phrases, such as names or diagnoses, are a fifth kind of identifier.

    A term and an entity co-occur if they appear anywhere in the same text, and must co-occur in at
    least ``min_evidence`` texts. Words inside identifiers are not counted as terms. Exact duplicate
    texts are counted once, so they do not affect results. Near duplicates are counted separately:
    deduplicate them first, or their rare words will be masked along with their identifiers.

    Every row is returned regardless of id, and duplicate rows get identical results. Null text
    stays null with no spans, an existing ``spans`` column is overwritten, and empty input returns
    no rows.
    """
    texts = docs.select(row_key().alias("key"), "text")
    finder = IdentifierFinder(protected)
    mentions = materialize(
        texts.select(
            "key",
            F.inline(map_texts(partial(_extract_mentions, finder), _MENTIONS_SCHEMA)),
        )
    )
    terms = _term_disclosure(_distinct_texts(texts), mentions, finder, min_evidence)
    terms = materialize(
        terms.filter(F.col("disclosure") >= min(generalise_at, remove_at))
    )

    should_remove = F.col("disclosure") >= remove_at
    placeholder = F.format_string("[%s-related]", "kind")
    term_spans = _term_occurrences(texts, terms, finder).filter(
        should_remove | F.col("is_personal")
    )
    term_spans = term_spans.withColumns(
        {
            "kind": F.when(should_remove, REMOVED).otherwise(GENERALISED),
            "replacement": F.when(should_remove, "").otherwise(placeholder),
        }
    )
    fields = ["kind", "start", "end", "replacement"]
    kind_order = F.array_position(
        F.lit([*KINDS, PROTECTED, GENERALISED, REMOVED]), F.col("kind")
    )
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", kind_order, F.struct(*fields).alias("span")))
    )
    spans = materialize(
        mentions.withColumn("replacement", F.format_string("[%s]", "kind"))
        .select("key", *fields)
        .unionByName(term_spans.select("key", *fields))
        .groupBy("key")
        .agg(sorted_spans["span"].alias("spans"))
    )
    rows = select_with_passthrough(docs, key=row_key()).join(spans, "key", "left")
    rows = restore_passthrough(rows, spans=F.coalesce("spans", F.array()))
    redacted_text = F.arrow_udf(_rewrite_texts, "string")(valid_text(), "spans")
    return rows.withColumn("text", F.when(F.col("text").isNotNull(), redacted_text))


def _term_disclosure(
    texts: DataFrame, mentions: DataFrame, finder: IdentifierFinder, min_evidence: int
) -> DataFrame:
    """Return each ``term``'s maximum ``disclosure`` of any entity, and that entity's ``kind``."""
    text_entities = materialize(
        mentions.select("key.text_hash", "kind", "entity").distinct()
    )
    entity_counts = text_entities.groupBy("entity").agg(
        F.count("*").alias("with_entity")
    )
    entity_counts = materialize(
        entity_counts.filter(F.col("with_entity") >= min_evidence)
    )
    entities_by_text = materialize(
        join_salted(text_entities, entity_counts, "entity", "text_hash")
        .groupBy("text_hash")
        .agg(
            F.collect_list(F.struct("kind", "entity", "with_entity")).alias("entities")
        )
    )
    # Pairs are pre-aggregated per task, and grouping by term spreads a hot entity across partitions.
    pair_counts = materialize(
        texts.join(entities_by_text, "text_hash")
        .select(
            "entities",
            map_texts(partial(_extract_terms, finder), "array<string>").alias("terms"),
        )
        .select("terms", F.inline("entities"))
        .select("kind", "entity", "with_entity", F.explode_outer("terms").alias("term"))
        .groupBy("kind", "entity", "with_entity", "term")
        .agg(F.count("*").alias("together"))
        .filter(F.col("term").isNotNull() & (F.col("together") >= min_evidence))
    )
    term_counts = (
        texts.select(valid_text())
        .mapInArrow(
            partial(_count_documents, finder, _BitmapFilter(pair_counts)),
            "term string, documents long",
        )
        .groupBy("term")
        .agg(F.sum("documents").alias("with_term"))
    )
    pair_counts = join_salted(pair_counts, term_counts, "term", "entity")
    # Smooth with one pseudo-document (term but no entity) so low counts never imply certainty.
    prior = F.col("with_entity") / (texts.count() + 1)
    posterior = F.col("together") / (F.col("with_term") + 1)
    disclosure = F.log(posterior / prior) / -F.log(prior)
    max_disclosure = F.max(F.struct(disclosure.alias("disclosure"), "kind"))
    return (
        pair_counts.groupBy("term")
        .agg(max_disclosure.alias("worst"))
        .select("term", "worst.*")
    )


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``text_hash``. Only duplicate texts are regrouped."""
    texts = texts.select("key.text_hash", text_or_empty().alias("text"))
    duplicate_hashes = texts.groupBy("text_hash").count().filter(F.col("count") > 1)
    duplicate_hashes = materialize(duplicate_hashes.select("text_hash"))
    deduplicated = materialize(
        texts.join(duplicate_hashes, "text_hash", "left_semi").distinct()
    )
    return texts.join(duplicate_hashes, "text_hash", "left_anti").unionByName(
        deduplicated
    )


def _term_occurrences(
    texts: DataFrame, terms: DataFrame, finder: IdentifierFinder
) -> DataFrame:
    """Locate ``terms`` outside identifiers. ``is_personal`` flags texts that have an identifier."""
    occurrences = map_texts(
        partial(_find_occurrences, finder, _BitmapFilter(terms)), _OCCURRENCES_SCHEMA
    )
    return join_salted(
        materialize(texts.select("key", F.inline(occurrences))), terms, "term", "key"
    )


class _BitmapFilter:
    """A fixed-size, single-hash Bloom filter over a table's ``term`` column.

    It drops most words before the shuffle. A later join removes false positives, so a saturated
    filter only affects performance.
    """

    def __init__(self, terms: DataFrame):
        bit_indices = terms.select(
            F.pmod(F.xxhash64("term"), F.lit(_SIEVE_BITS)).alias("slot")
        )
        by_cell = bit_indices.groupBy(F.shiftright("slot", 6).alias("cell"))
        bitmasks = by_cell.agg(
            F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
        ).toArrow()
        self._cells = np.zeros(_SIEVE_BITS // 64, np.int64)
        self._cells[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()

    def passing(self, words: Words) -> np.ndarray:
        """Return the indices of the words that pass the filter."""
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = map(xxhash.xxh64_intdigest, vocabulary, repeat(_SPARK_HASH_SEED))
        bit_indices = (np.fromiter(hashes, np.uint64) % _SIEVE_BITS).astype(np.int64)
        is_set = (self._cells[bit_indices >> 6] >> bit_indices % 64 & 1).astype(bool)
        return np.flatnonzero(is_set[words.codes])


class _TextLayout:
    """Word and identifier positions for a batch of texts, as code point offsets in each text."""

    def __init__(self, texts: pa.Array, finder: IdentifierFinder):
        self.words = Words.of(texts)
        data, offsets = utf8_bytes(texts)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        starts, ends, text_starts = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (self.words.starts, self.words.ends, offsets)
        )
        text_starts = text_starts[self.words.owners()]
        self.starts = starts - text_starts
        self.ends = ends - text_starts
        self.identifiers = _find_identifiers(finder, texts)
        self.is_free = np.ones(len(starts), bool)
        for row, identifiers in enumerate(self.identifiers):
            for identifier in identifiers:
                self.is_free[self.words_in(row, identifier)] = False

    def words_in(self, row: int, identifier: Identifier) -> np.ndarray:
        """Return the indices of the words that overlap an identifier."""
        row_start, row_end = self.words.bounds[row : row + 2]
        start = row_start + np.searchsorted(
            self.ends[row_start:row_end], identifier.start, "right"
        )
        stop = row_start + np.searchsorted(
            self.starts[row_start:row_end], identifier.end
        )
        return np.arange(start, stop)


def _group_by_text(
    texts: pa.Array, row_indices: np.ndarray, items: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), items
    )


def _digest(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode()) - 2**63


def _find_identifiers(
    finder: IdentifierFinder, texts: pa.Array
) -> list[list[Identifier]]:
    candidate_mask = pc.match_substring_regex(texts, finder.telltale).to_pylist()
    return [
        finder.find(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _extract_mentions(finder: IdentifierFinder, texts: pa.Array) -> pa.Array:
    """Extract each text's identifiers, keeping only a hash of each value."""
    mentions = [
        [
            (kind, start, end, _digest(f"{kind} {value}"))
            for kind, start, end, value in identifiers
        ]
        for identifiers in _find_identifiers(finder, texts)
    ]
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "entity": pa.int64(),
    }
    return pa.array(mentions, pa.list_(pa.struct(fields)))


def _deduplicate_per_text(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, word code) pairs at ``word_indices`` as two arrays."""
    vocab_size = max(len(words.distinct), 1)
    pairs = np.sort(
        words.owners()[word_indices] * vocab_size + words.codes[word_indices]
    )
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], vocab_size)


def _extract_terms(finder: IdentifierFinder, texts: pa.Array) -> pa.Array:
    """Extract each text's distinct words, excluding occurrences inside identifiers."""
    layout = _TextLayout(texts, finder)
    row_indices, codes = _deduplicate_per_text(
        layout.words, np.flatnonzero(layout.is_free)
    )
    return _group_by_text(texts, row_indices, layout.words.distinct.take(codes))


def _count_documents(
    finder: IdentifierFinder, sieve: _BitmapFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts for terms that pass the filter, flushing at the size limit."""
    totals = empty_table = pa.schema(
        {"term": pa.string(), "documents": pa.int64()}
    ).empty_table()
    for batch in split_batches(batches):
        layout = _TextLayout(batch["text"], finder)
        word_indices = sieve.passing(layout.words)
        _, codes = _deduplicate_per_text(
            layout.words, word_indices[layout.is_free[word_indices]]
        )
        codes, doc_counts = pc.value_counts(codes).flatten()
        batch_counts = pa.table(
            [layout.words.distinct.take(codes), doc_counts], schema=empty_table.schema
        )
        by_term = pa.concat_tables([totals, batch_counts]).group_by(
            "term", use_threads=False
        )
        totals = by_term.aggregate([("documents", "sum")]).rename_columns(
            empty_table.column_names
        )
        if totals.nbytes > _COUNT_BYTES_PER_TASK:
            yield from totals.to_batches()
            totals = empty_table
    yield from totals.to_batches()


def _find_occurrences(
    finder: IdentifierFinder, sieve: _BitmapFilter, texts: pa.Array
) -> pa.Array:
    words = Words.of(texts)
    candidate_rows = np.unique(words.owners()[sieve.passing(words)])
    layout = _TextLayout(texts.take(candidate_rows), finder)
    word_indices = sieve.passing(layout.words)
    word_indices = word_indices[layout.is_free[word_indices]]
    row_indices = layout.words.owners()[word_indices]
    occurrences = pa.record_batch(
        {
            "term": layout.words.distinct.take(layout.words.codes[word_indices]),
            "start": layout.starts[word_indices].astype(np.int32),
            "end": layout.ends[word_indices].astype(np.int32),
            "is_personal": np.fromiter(map(bool, layout.identifiers), bool)[
                row_indices
            ],
        }
    )
    return _group_by_text(
        texts, candidate_rows[row_indices], occurrences.to_struct_array()
    )


def _rewrite_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    slices = slice_by_size(pc.binary_length(texts), SLICE_BYTES)
    redacted = (
        map(_apply_spans, texts[s].to_pylist(), spans[s].to_pylist()) for s in slices
    )
    return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in redacted])


def _apply_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["end"] > cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = span["end"]
    return "".join(parts) + text[cursor:]
