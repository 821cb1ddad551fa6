"""Column expressions for tokenizing text and building n-grams."""

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperpulse.functions.arrays import let

_WHITE_SPACE = r" \t\n\x0B\f\r"
_MAX_UNROLLED_NGRAM_LENGTH = 6


def _keep_characters(text: Column, allowed_chars: str, between: str) -> Column:
    # Java's regex engine matches long runs of allowed characters much faster than a negated class.
    return F.concat_ws(
        between, F.regexp_extract_all(text, F.lit(f"[{allowed_chars}]+"), 0)
    )


def _lower(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def ascii_words(text: Column, required_words: Sequence[str] = ()) -> Column:
    """Lowercase ``text``, remove everything except a-z and whitespace, and split on whitespace.

    Punctuation is removed rather than replaced by a space, so ``Higgs-boson`` is one token. Tokens
    can be empty; the cleaner drops those along with single-letter tokens. If ``required_words`` is
    given, a text that contains none of them as a substring skips the split and yields no tokens.
    """

    def tokenize(cleaned: Column) -> Column:
        return F.split(
            _keep_characters(cleaned, string.ascii_lowercase + " ", between=" "), " "
        )

    def tokenize_if_matching(cleaned: Column) -> Column:
        has_match = reduce(or_, (cleaned.contains(word) for word in required_words))
        return F.when(has_match, tokenize(cleaned)).otherwise(F.array())

    ascii_text = _keep_characters(
        _lower(text), string.ascii_lowercase + _WHITE_SPACE, between=""
    )
    return (
        let(ascii_text, tokenize_if_matching)
        if required_words
        else tokenize(ascii_text)
    )


def unicode_words(text: Column) -> Column:
    """Extract lowercase tokens of letters, digits and hyphens, expanding ``n't`` to ``not``."""
    expanded = F.replace(_lower(text), F.lit("n't"), F.lit(" not"))
    return F.regexp_extract_all(expanded, F.lit(r"[\p{L}0-9-]+"), 0)


def word_count(text: Column) -> Column:
    """Count words as spaces plus one. Empty text counts as 1, and newlines are not delimiters."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def words(tokens: Column) -> Column:
    """Return the tokens unchanged, as unigrams."""
    return tokens


def ngrams(tokens: Column, n: Column | int) -> Column:
    """Return all space-joined n-grams, or an empty array if there are fewer than ``n`` tokens."""
    return let(tokens, lambda bound_tokens: _sliding_ngrams(bound_tokens, n))


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    return ngrams(tokens, 2)


def words_and_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their bigrams."""
    return let(
        tokens,
        lambda bound_tokens: F.concat(bound_tokens, _sliding_ngrams(bound_tokens, 2)),
    )


def _sliding_ngrams(tokens: Column, n: Column | int) -> Column:
    def build_ngram(last_token: Column, start: Column) -> Column:
        if isinstance(n, Column) or n > _MAX_UNROLLED_NGRAM_LENGTH:
            return F.array_join(F.slice(tokens, start + 1, n), " ")
        positions = [start + offset if offset else start for offset in range(n - 1)]
        prefix_parts = (
            part for pos in positions for part in (F.get(tokens, pos), F.lit(" "))
        )
        return F.concat(*prefix_parts, last_token)

    return F.transform(F.slice(tokens, n, F.size(tokens)), build_ngram)


def is_bigram(term: Column) -> Column:
    """Return whether ``term`` is a bigram. Relies on tokens never containing a space."""
    return term.contains(" ")
