"""Helpers for processing Arrow batches of text within a task, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperpulse.llm.rows import text_or_empty

SLICE_BYTES = 2 * 1024 * 1024

# Byte lookup table for tokenization: lowercases A-Z and maps non-alphanumeric ASCII to 0.
_WORD_BYTES = np.array(
    [ord(chr(byte).lower()) * chr(byte).isalnum() for byte in range(128)]
    + [*range(128, 256)],
    np.uint8,
)


def valid_text() -> Column:
    """Return the text in a form Python can decode: null as empty and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size exceeds ``limit`` by at most their last item."""
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def split_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(pc.binary_length(batch["text"]), limit)
        )


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to small slices of the text column in an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts), SLICE_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return F.arrow_udf(apply, result_type)(valid_text())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into the byte strings between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    A word is a lowercased run of letters and digits.
    """

    distinct: pa.Array
    codes: np.ndarray  # each word's index in ``distinct``
    bounds: np.ndarray  # text i spans words bounds[i]:bounds[i + 1]
    starts: np.ndarray  # byte offsets into the concatenated texts
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, ascii_rules: bool = False) -> "Words":
        """Tokenize ``texts``. With ``ascii_rules``, non-ASCII characters are caseless letters."""
        data, offsets = utf8_bytes(texts)
        word_bytes = _WORD_BYTES[data]
        if not ascii_rules:
            _blank_typography(word_bytes)
        in_word = np.concatenate([[False], word_bytes != 0, [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        encoded = split_at_offsets(
            word_bytes[in_word[1:-1]], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        codes = encoded.indices.to_numpy()
        if not ascii_rules:
            lowercased = pc.utf8_lower(distinct).dictionary_encode()
            distinct = lowercased.dictionary
            codes = lowercased.indices.to_numpy()[codes]
        return cls(distinct, codes, np.searchsorted(starts, offsets), starts, ends)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def _blank_typography(word_bytes: np.ndarray) -> None:
    """Zero out U+0080-00BF and U+2000-203F (special spaces, quotes, dashes, symbols) in place."""
    two_byte_starts = np.flatnonzero(word_bytes == 0xC2)
    three_byte_starts = np.flatnonzero(
        (word_bytes[:-1] == 0xE2) & (word_bytes[1:] == 0x80)
    )
    word_bytes[two_byte_starts[:, None] + np.arange(2)] = 0
    word_bytes[three_byte_starts[:, None] + np.arange(3)] = 0
