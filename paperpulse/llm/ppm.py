"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion.

See Moffat, "Implementing the PPM Data Compression Scheme" (1990). Each n-gram is a byte and its
preceding context, packed into one integer with the most recent byte in the lowest bits. Masking an
n-gram shortens its context and right-shifting extracts the context, so each level of the tree can
be stored as two sorted arrays.
"""

from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6
_SYMBOL_BITS = 9
_BYTE_VALUES = 256
_BEFORE_TEXT = 256


def grams_of(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return one packed n-gram per byte. Contexts never cross text boundaries (``offsets``)."""
    symbols = np.insert(
        data.astype(np.int16), np.repeat(offsets[:-1], order), _BEFORE_TEXT
    )
    count = len(symbols) - order
    grams = np.zeros(count, np.int64)
    for i in range(order + 1):
        grams <<= _SYMBOL_BITS
        grams |= symbols[i : i + count]
    return grams[symbols[order:] != _BEFORE_TEXT]


@dataclass(frozen=True)
class _ContextLevel:
    """Next-byte statistics for all contexts of a given length."""

    mask: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray  # Number of distinct bytes observed after each context
    excluded: np.ndarray  # Total count of those bytes in the next lower-order context


class ContextTree:
    """A static PPM model for one language: scoring a text does not update its statistics."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        """Build all levels from the ``counts`` of the highest-order ``grams``."""
        self._levels: list[_ContextLevel] = []
        for context_length in range(order + 1):
            mask = (1 << _SYMBOL_BITS * (context_length + 1)) - 1
            level_grams, gram_idx = np.unique(grams & mask, return_inverse=True)
            level_counts = np.bincount(gram_idx, counts)
            contexts, context_idx = np.unique(
                level_grams >> _SYMBOL_BITS, return_inverse=True
            )
            suffix_counts = np.zeros(len(level_grams))
            if self._levels:
                lower_level = self._levels[-1]
                suffix_idx = np.searchsorted(
                    lower_level.grams, level_grams & lower_level.mask
                )
                suffix_counts = lower_level.counts[suffix_idx]
            sums = (
                np.bincount(context_idx, w) for w in (level_counts, None, suffix_counts)
            )
            self._levels.append(
                _ContextLevel(mask, level_grams, level_counts, contexts, *sums)
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        n_excluded_symbols = excluded_count = np.zeros(len(grams))
        for level in reversed(self._levels):
            query_grams = grams[pending] & level.mask
            context_idx, has_context = _search_sorted(
                level.contexts, query_grams >> _SYMBOL_BITS
            )
            gram_idx, has_gram = _search_sorted(level.grams, query_grams)
            # Escaping from an unseen context, or one with only excluded bytes, costs zero bits.
            escape_count = has_context * (level.kinds[context_idx] - n_excluded_symbols)
            total = (
                has_context * (level.totals[context_idx] - excluded_count)
                + escape_count
            )
            symbol_count = np.where(has_gram, level.counts[gram_idx], escape_count)
            bits[pending] += np.log2(np.maximum(total, 1) / np.maximum(symbol_count, 1))
            n_excluded_symbols = (has_context * level.kinds[context_idx])[~has_gram]
            excluded_count = (has_context * level.excluded[context_idx])[~has_gram]
            pending = pending[~has_gram]
        bits[pending] += np.log2(_BYTE_VALUES - n_excluded_symbols)
        return bits


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
