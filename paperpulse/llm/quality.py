"""Filter text by quality using threshold rules compiled into one projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import let, evaluate_once
from paperpulse.llm.rows import (
    select_with_passthrough,
    restore_passthrough,
    text_or_empty,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it not of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et il la le les par pour que qui sur un une
    al con del el es las los para por se su una y
    """.split())

_WORD = r"[^\x20\x09-\x0D]+"
_USUAL_CHARACTERS = r"[a-z\x20\x09-\x0D]+"
_START_BITS = 32


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether the value is out of bounds. A ratio with a zero denominator passes."""
        value = counts[self.count]
        if self.per:
            value = F.try_divide(value, counts[self.per])
        out_of_bounds = (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))
        return F.coalesce(out_of_bounds, F.lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_letters", "n_letters", per="word_chars", at_least=0.6),
    Rule("capitals", "n_capitals", per="n_letters", at_most=0.5),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("short_lines", "n_words", per="n_lines", at_least=3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, its ``broken_rules`` in rule order, and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. Rules can use:

    - ``n_words``, ``n_stop_words``, and ``n_repeat_words`` (words covered by a trigram that
      occurs more than once);
    - ``word_chars``, ``n_letters``, ``n_capitals``, and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_lines``, ``n_bullet_lines``, ``n_ellipsis_lines``, and ``n_dup_lines`` (duplicates of
      an earlier line).

    Each row is evaluated independently on its full text, without a shuffle, so ids, duplicate rows
    and empty tables need no special handling. Null text is treated as empty, and bounds are
    inclusive. The new columns overwrite existing columns of the same name. To keep text in other
    languages, pass their ``stop_words``.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(violations.cast("array<string>"))
        return counts.withField("broken_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    text = text_or_empty()
    rows = select_with_passthrough(
        docs,
        unusual=F.regexp_replace(text, _USUAL_CHARACTERS, ""),
        words=F.regexp_extract_all(text, F.lit(_WORD), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
    )
    # Sort outside a lambda so that Spark uses generated code and avoids boxing the values.
    rows = rows.withColumn("windows", F.sort_array(_hashed_windows(F.col("words"))))
    counts = _compute_text_counts(
        *map(F.col, ("unusual", "words", "windows", "lines")), stop_words
    )
    rows = rows.withColumn("verdict", evaluate_once(let(counts, evaluate_rules)))
    field_names = rows.schema["verdict"].dataType.names
    return restore_passthrough(
        rows, **{name: F.col("verdict")[name] for name in field_names}
    )


def _compute_text_counts(
    other_chars: Column,
    words: Column,
    windows: Column,
    lines: Column,
    stop_words: Sequence[str],
) -> Column:
    """Return a struct of all counts. ``other_chars`` is the text without a-z and whitespace."""
    max_stop_word_length = max(map(len, stop_words), default=0)

    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, predicate))

    def is_stop_word(word: Column) -> Column:
        return (F.length(word) <= max_stop_word_length) & F.lower(word).isin(
            *stop_words
        )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(other_chars, f"[^{char_class}]+", ""))

    word_chars = F.length(F.concat_ws("", words))
    counts = {
        "n_words": F.size(words),
        "n_stop_words": count_if(words, is_stop_word),
        "n_repeat_words": _count_repeated_words(words, windows),
        "word_chars": word_chars,
        "n_letters": word_chars - count_chars(r"\P{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_if(lines, _is_bullet),
        "n_ellipsis_lines": count_if(lines, _ends_with_ellipsis),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _is_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line, F.lit(" \t")), 1, 1).isin("-", "*", "•")


def _ends_with_ellipsis(line: Column) -> Column:
    line = F.rtrim(line, F.lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _window(words: Column, start: Column) -> list[Column]:
    return [words[start], words[start + 1], words[start + 2]]


def _hashed_windows(words: Column) -> Column:
    """Pack each word trigram into a long: hash in the high bits, start index in the low bits."""

    def pack_window(start: Column) -> Column:
        digest = F.hash(*_window(words, start)).cast("long")
        return F.shiftleft(digest, _START_BITS).bitwiseOR(start)

    last_start = F.size(words) - 3
    return F.transform(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(F.array()),
        pack_window,
    )


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated trigrams, given the sorted, hashed ``windows``.

    The few windows that share a hash are compared by text, so collisions do not affect the count.
    """

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        trigram = F.concat_ws(" ", *_window(words, start)).cast("binary")
        return F.struct(trigram.alias("wording"), start.alias("start"))

    candidates = _adjacent_duplicates(
        windows, lambda packed: F.shiftright(packed, _START_BITS)
    )
    trigrams = F.sort_array(F.transform(F.array_distinct(candidates), unpack_window))
    starts = let(
        trigrams,
        lambda items: _adjacent_duplicates(items, lambda window: window["wording"]),
    )["start"]
    word_indices = F.transform(
        starts, lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))


def _adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return both items of each adjacent pair with the same ``key``. An item may appear twice."""

    def pair_if_equal(item: Column, next_item: Column) -> Column:
        return F.when(key(item) == key(next_item), F.array(item, next_item))

    pairs = F.zip_with(
        sorted_items, F.slice(sorted_items, 2, F.size(sorted_items)), pair_if_equal
    )
    return F.flatten(F.array_compact(pairs))
