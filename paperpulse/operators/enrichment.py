"""Token cleaning and sentiment scoring for titles and abstracts.

Each rule is an array expression over a text's words and accesses its word lists through
:mod:`paperpulse.operators.lookup`. When the lists are small enough to inline, enrichment is a
projection that needs no shuffle or Python worker.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import array_sum, let
from paperpulse.functions.text import ascii_words, unicode_words
from paperpulse.operators.lookup import Entries, Lookup, listed
from paperpulse.schema import TEXT_COLUMNS, require_columns

WordFunction = Callable[[Column], Column]

# A negation flips and dampens the polarity of the word that follows it.
NEGATIONS = ("no", "not", "never")
NEGATION_FACTOR = -0.5

# Prefiltering a text on more words than this costs as much as tokenizing it.
_MAX_REQUIRED_WORDS = 8


class WordRule(ABC):
    """Splits a text into words and derives a value from them."""

    @abstractmethod
    def split(self, text: Column) -> Column:
        """Split ``text`` into words. Null text yields an empty array."""

    @abstractmethod
    def bind(self, df: DataFrame, words: Column) -> tuple[DataFrame, WordFunction]:
        """Bind the rule's lookups to ``df`` and return the DataFrame and the rule function.

        The function can be applied to any subset of a row's ``words``.
        """

    def apply(self, df: DataFrame, column: str) -> tuple[DataFrame, Column]:
        """Apply the rule to a text column; return a DataFrame and the expression to select on it."""
        require_columns(df, [column])
        words = self.split(F.col(column))
        df, rule = self.bind(df, words)
        return df, rule(words)


class Cleaner(WordRule):
    """A rule that returns a text's tokens, preserving order and duplicates."""

    def looking_for(self, tokens: Sequence[str]) -> "Cleaner":
        """Return a cleaner that may skip texts containing none of ``tokens``."""
        return self


@dataclass(frozen=True)
class PlainCleaner(Cleaner):
    """Keeps ASCII words of two or more letters, excluding stop words."""

    stop_words: Lookup
    required: Sequence[str] = ()

    @classmethod
    def english(cls) -> "PlainCleaner":
        """Create a cleaner with Spark's default English stop words."""
        return cls(listed(StopWordsRemover.loadDefaultStopWords("english")))

    def looking_for(self, tokens: Sequence[str]) -> "PlainCleaner":
        return (
            replace(self, required=tokens)
            if len(tokens) <= _MAX_REQUIRED_WORDS
            else self
        )

    def split(self, text: Column) -> Column:
        return ascii_words(text, self.required)

    def bind(self, df: DataFrame, words: Column) -> tuple[DataFrame, WordFunction]:
        df, stop_words = self.stop_words.bind(df, words)

        def is_valid_token(word: Column) -> Column:
            return (F.octet_length(word) > 1) & ~stop_words.has(word)

        return df, lambda tokens: F.filter(tokens, is_valid_token)


@dataclass(frozen=True)
class LemmaCleaner(Cleaner):
    """Keeps alphabetic words in any script, excluding stop words, and lemmatizes them."""

    stop_words: Lookup
    lemmas: Lookup

    split = staticmethod(unicode_words)

    def bind(self, df: DataFrame, words: Column) -> tuple[DataFrame, WordFunction]:
        df, stop_words = self.stop_words.bind(df, words)
        df, lemmas = self.lemmas.bind(df, words)

        def clean(tokens: Column) -> Column:
            valid_tokens = F.filter(
                tokens, lambda word: ~stop_words.has(word) & ~word.rlike("[0-9-]")
            )
            return F.transform(
                valid_tokens, lambda word: F.coalesce(lemmas.get(word), word)
            )

        return df, clean


class StoredTokens(Cleaner):
    """Pass-through cleaner for the already tokenized columns of an enriched corpus."""

    def split(self, text: Column) -> Column:
        return F.coalesce(text, F.array())

    def bind(self, df: DataFrame, words: Column) -> tuple[DataFrame, WordFunction]:
        return df, lambda tokens: tokens


@dataclass(frozen=True)
class Sentiment(WordRule):
    """Scores a text as the mean polarity (-1 to 1) of its lexicon words, or 0 if it has none.

    Lexicon values have ``polarity``, ``intensity`` and ``is_modifier``. A modifier such as
    ``very`` directly before a lexicon word scales that word instead of being scored itself. A
    negation directly before the word, or before its modifier, is applied last.
    """

    lexicon: Lookup

    split = staticmethod(unicode_words)

    def bind(self, df: DataFrame, words: Column) -> tuple[DataFrame, WordFunction]:
        df, lexicon = self.lexicon.bind(df, words)

        def mean(scores: Column) -> Column:
            return array_sum(scores) / F.greatest(F.size(scores), F.lit(1))

        return df, lambda tokens: let(
            let(tokens, lambda bound: _polarity_scores(bound, lexicon)), mean
        )


def _polarity_scores(words: Column, lexicon: Entries) -> Column:
    """Return the polarity of each scored word, adjusted for modifiers and negations."""

    def score_word(word: Column, position: Column) -> Column:
        def get_word_at(offset: int) -> Column:
            return F.get(words, position + offset)

        entry = lexicon.get(word)
        prev_entry = lexicon.get(get_word_at(-1))
        scaled = entry["polarity"] * prev_entry["intensity"]
        clamped = F.greatest(F.least(scaled, F.lit(1.0)), F.lit(-1.0))
        polarity = F.when(prev_entry["is_modifier"], clamped).otherwise(
            entry["polarity"]
        )
        is_negated = get_word_at(-1).isin(*NEGATIONS) | (
            prev_entry["is_modifier"] & get_word_at(-2).isin(*NEGATIONS)
        )
        is_unscored = ~lexicon.has(word) | (
            entry["is_modifier"] & lexicon.has(get_word_at(1))
        )
        multiplier = F.when(is_negated, NEGATION_FACTOR).otherwise(1.0)
        return F.when(is_unscored, None).otherwise(polarity * multiplier)

    return F.filter(F.transform(words, score_word), lambda value: value.isNotNull())


def enrich(
    papers: DataFrame,
    cleaner: Cleaner,
    sentiment: Sentiment,
    columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Add ``cleaned_<column>`` and ``sentiment_<column>`` for each text column.

    Sentiment is computed on the raw text, because it depends on words that cleaning removes.
    """
    require_columns(papers, columns)
    df, token_cols, score_cols = papers, [], []
    for column in columns:
        # Tokenization dominates the cost, so rules with the same tokenizer share one words column.
        df = df.withColumn(f"_words_{column}", sentiment.split(F.col(column)))
        words = F.col(f"_words_{column}")
        raw_tokens = (
            words if cleaner.split is sentiment.split else cleaner.split(F.col(column))
        )
        df, clean = cleaner.bind(df, raw_tokens)
        df, score = sentiment.bind(df, words)
        token_cols.append(clean(raw_tokens).alias(f"cleaned_{column}"))
        score_cols.append(score(words).cast("float").alias(f"sentiment_{column}"))
    return df.select(*papers.columns, *token_cols, *score_cols)
