"""Explode paper text into term rows, the input to all word and bigram counts.

There are two counting modes. *Occurrences* counts every appearance in every stored row (term
frequency). *Papers* counts a term once per id (document frequency), regardless of repeats in the
text or duplicate rows across slices.

Term arrays are projected into their own column and expanded with an outer explode. This keeps the
explode in the same whole-stage codegen as the downstream count. With a plain explode, Spark would
add a non-empty filter on the array and evaluate the text cleaning again for that filter.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.functions.arrays import let
from paperpulse.functions.text import words, words_and_bigrams
from paperpulse.operators.enrichment import Cleaner
from paperpulse.operators.lookup import (
    InlineLookup,
    JoinedLookup,
    Lookup,
    listed,
    lookup,
)
from paperpulse.operators.sizing import split_hot_keys
from paperpulse.schema import TEXT_COLUMNS, require_columns

TermFunction = Callable[[Column], Column]

_PREFIX_LENGTH = 16


def unpivot_text_fields(papers: DataFrame) -> DataFrame:
    """Unpivot title and summary into ``field`` and ``text`` columns, giving two rows per paper."""
    other_columns = [column for column in papers.columns if column not in TEXT_COLUMNS]
    return papers.unpivot(other_columns, list(TEXT_COLUMNS), "field", "text")


def explode_tokens(
    df: DataFrame, column: str, cleaner: Cleaner, *, keep_empty: bool = False
) -> DataFrame:
    """Explode the text ``column`` into one row per token.

    Each row has the token as ``word`` and the ``bigram`` starting with it, which is null for the
    last token. With ``keep_empty``, a text with no tokens yields one row where both are null.
    """
    other_columns = [name for name in df.columns if name != column]
    df, tokens = cleaner.apply(df, column)
    bigram = F.concat("word", F.lit(" "), F.get("_tokens", F.col("_position") + 1))
    exploded = (
        df.select(*other_columns, tokens.alias("_tokens"))
        .select("*", F.posexplode_outer("_tokens").alias("_position", "word"))
        .select(*other_columns, "word", bigram.alias("bigram"))
    )
    return exploded if keep_empty else exploded.filter("word IS NOT NULL")


def find_term_mentions(
    df: DataFrame, column: str, cleaner: Cleaner, term_lookup: Lookup
) -> DataFrame:
    """Explode the text ``column`` into one ``term`` row per exact match in ``term_lookup``."""
    if isinstance(term_lookup, InlineLookup):
        cleaner = cleaner.looking_for(_first_words(term_lookup).keys)
        return explode_terms(
            df, column, cleaner, lambda tokens: match_terms(tokens, term_lookup)
        )
    return term_lookup.keep(
        explode_terms(df, column, cleaner, _make_prefix_filter(term_lookup)), "term"
    )


def explode_terms(
    df: DataFrame, column: str, cleaner: Cleaner, terms: TermFunction
) -> DataFrame:
    """Explode the text ``column`` into one row per ``term`` occurrence."""
    other_columns = [name for name in df.columns if name != column]
    df, tokens = cleaner.apply(df, column)
    term_arrays = df.select(*other_columns, terms(tokens).alias("term"))
    return term_arrays.withColumn("term", F.explode_outer("term")).filter(
        "term IS NOT NULL"
    )


def _first_words(terms: InlineLookup) -> InlineLookup:
    return listed(term.split(" ")[0] for term in terms.keys)


def match_terms(tokens: Column, term_lookup: InlineLookup) -> Column:
    """Return the lookup terms in ``tokens``. Bigrams are built only if their first word matches."""
    candidates = _candidate_terms(tokens, _first_words(term_lookup).has)
    return F.filter(candidates, lambda term: term_lookup.has(term))


def _make_prefix_filter(term_lookup: JoinedLookup) -> TermFunction:
    """Build a pre-join filter that keeps terms whose first-word prefix occurs in ``term_lookup``.

    The prefixes may fit inline in the query plan even when the terms are too long or too numerous.
    """

    def get_prefix(word: Column) -> Column:
        return F.substring(word, 1, _PREFIX_LENGTH)

    prefix_df = term_lookup.table.select(
        get_prefix(F.substring_index("key", " ", 1)).alias("opening")
    )
    prefixes = lookup(prefix_df.distinct(), "opening")
    if not isinstance(prefixes, InlineLookup):
        return words_and_bigrams
    return lambda tokens: _candidate_terms(
        tokens, lambda word: prefixes.has(get_prefix(word))
    )


def _candidate_terms(
    tokens: Column, is_candidate: Callable[[Column], Column]
) -> Column:
    """Return each candidate word and the bigram starting with it (null for the last token)."""

    def build_candidates(bound_tokens: Column) -> Column:
        return F.transform(
            bound_tokens,
            lambda word, position: F.when(
                is_candidate(word),
                F.array(
                    word, F.concat(word, F.lit(" "), F.get(bound_tokens, position + 1))
                ),
            ),
        )

    return F.flatten(
        F.filter(let(tokens, build_candidates), lambda pair: pair.isNotNull())
    )


def get_distinct_paper_terms(
    df: DataFrame,
    column: str,
    cleaner: Cleaner,
    *,
    by: Sequence[str] = (),
    terms: TermFunction = words,
    first_within: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return distinct ``(id, *by, term)`` rows, so that row counts equal paper counts.

    Rows with a null id are dropped. If ``first_within`` (a subset of ``by``) is given, an
    ``is_first`` column flags exactly one row per ``(id, *first_within, term)``, so papers can be
    counted at that coarser grain without a second pass over the text.

    Exploding before deduplicating would shuffle the id once per token. Instead, the text is
    shuffled once to group each paper's rows, and its terms are deduplicated there, ready for
    map-side aggregation. Only hot ids, with too many rows to collect, are exploded first.
    ``tasks`` sets the number of partitions for grouping by id; by default Spark decides.
    """
    require_columns(df, ["id", column, *by])
    df = df.filter(F.col("id").isNotNull()).select("id", *by, column)
    regular_df, hot_key_df = split_hot_keys(df, "id")
    if tasks is not None:
        regular_df = regular_df.repartition(tasks, "id")
    term_sets = collect_term_sets(regular_df, column, cleaner, by, terms)
    dfs = [_explode_term_sets(term_sets, by, first_within)]
    if hot_key_df is not None:
        hot_key_terms = explode_hot_key_terms(hot_key_df, column, cleaner, terms)
        if first_within is not None:
            window = Window.partitionBy("id", *first_within, "term").orderBy(*by)
            hot_key_terms = hot_key_terms.withColumn(
                "is_first", F.row_number().over(window) == 1
            )
        dfs.append(hot_key_terms)
    return reduce(DataFrame.unionByName, dfs)


def count_terms(
    df: DataFrame, column: str, cleaner: Cleaner, by: Sequence[str], terms: TermFunction
) -> DataFrame:
    """Count ``papers`` and ``occurrences`` per group and ``term`` in one pass over the text."""
    df = df.filter("id IS NOT NULL").select("id", *by, column)
    regular_df, hot_key_df = split_hot_keys(df, "id")
    papers = regular_df.groupBy("id", *by).agg(F.collect_list(column).alias("texts"))
    papers, clean = cleaner.bind(papers, F.flatten(F.transform("texts", cleaner.split)))
    all_terms = F.flatten(
        F.transform("texts", lambda text: terms(clean(cleaner.split(text))))
    )
    dfs = [
        papers.select(*by, F.sort_array(all_terms).alias("terms"))
        .select("*", F.posexplode_outer("terms").alias("position", "term"))
        .filter("term IS NOT NULL")
        .selectExpr(
            *by, "term", "term <=> get(terms, position - 1) AS repeats", "1L AS count"
        )
    ]
    if hot_key_df is not None:
        hot_key_counts = (
            explode_terms(hot_key_df, column, cleaner, terms)
            .groupBy("id", *by, "term")
            .count()
        )
        dfs.append(hot_key_counts.selectExpr(*by, "term", "false AS repeats", "count"))
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy(*by, "term")
        .agg(
            F.count_if(~F.col("repeats")).alias("papers"),
            F.sum("count").alias("occurrences"),
        )
    )


def collect_term_sets(
    df: DataFrame, column: str, cleaner: Cleaner, by: Sequence[str], terms: TermFunction
) -> DataFrame:
    """Collect each id's ``groups`` and their distinct terms into one row. Unsuitable for hot ids.

    ``groups`` holds the ``by`` values and ``term_sets`` is a parallel array. Duplicate texts
    within an id are cleaned only once.
    """
    group = F.struct(*by) if by else F.lit(0)
    copies = F.col("copies")
    texts = F.col("texts")
    text_terms = F.col("text_terms")
    papers = (
        df.filter(F.col(column).isNotNull())
        .groupBy("id")
        .agg(F.collect_set(F.struct(group.alias("group"), column)).alias("copies"))
        .withColumn("groups", F.array_distinct(copies["group"]))
        .withColumn("texts", F.array_distinct(copies[column]))
    )
    papers, clean = cleaner.bind(papers, F.flatten(F.transform(texts, cleaner.split)))
    papers = papers.withColumn(
        "text_terms",
        F.transform(
            texts, lambda text: F.array_distinct(terms(clean(cleaner.split(text))))
        ),
    )

    def get_group_terms(group_key: Column) -> Column:
        def is_text_in_group(_: Column, index: Column) -> Column:
            group_text = F.struct(group_key.alias("group"), texts[index].alias(column))
            return F.array_contains(copies, group_text)

        merged = F.array_distinct(F.flatten(F.filter(text_terms, is_text_in_group)))
        return F.when(F.size(texts) == 1, text_terms[0]).otherwise(merged)

    return papers.select(
        "id", "groups", F.transform("groups", get_group_terms).alias("term_sets")
    )


def explode_hot_key_terms(
    df: DataFrame, column: str, cleaner: Cleaner, terms: TermFunction
) -> DataFrame:
    """Return distinct term rows for ids with arbitrarily many rows.

    Both shuffle keys include the text or the term, which spreads a hot id across partitions.
    """
    occurrences = explode_terms(
        df.distinct(), column, cleaner, lambda tokens: F.array_distinct(terms(tokens))
    )
    return occurrences.distinct()


def _explode_term_sets(
    term_sets: DataFrame, by: Sequence[str], first_within: Sequence[str] | None
) -> DataFrame:
    group_terms = term_sets.select(
        "*", F.posexplode_outer("term_sets").alias("index", "terms")
    )
    groups, index = F.col("groups"), F.col("index")
    keys = [groups[index][name].alias(name) for name in by]
    if first_within is None:
        return group_terms.select("id", *keys, "terms").select(
            "id", *by, F.explode("terms").alias("term")
        )

    def is_preceding_group(_: Column, i: Column) -> Column:
        key_matches = (
            groups[i][name].eqNullSafe(groups[index][name]) for name in first_within
        )
        return reduce(lambda a, b: a & b, key_matches, i < index)

    # array_union preserves the order of its first array, so the paper's unseen terms come first.
    unseen = F.array_except(
        "terms", F.flatten(F.filter("term_sets", is_preceding_group))
    )
    unseen_first = F.when(index == 0, F.col("terms")).otherwise(
        F.array_union("unseen", "terms")
    )
    return (
        group_terms.withColumn(
            "unseen", F.when(index == 0, F.col("terms")).otherwise(unseen)
        )
        .select(
            "id", *keys, F.size("unseen").alias("firsts"), unseen_first.alias("terms")
        )
        .select(
            "id", *by, "firsts", F.posexplode_outer("terms").alias("position", "term")
        )
        .filter("term IS NOT NULL")
        .selectExpr("id", *by, "term", "position < firsts AS is_first")
    )
