"""Detect license text in documents by template matching."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from paperpulse.llm.automaton import Automaton
from paperpulse.llm.batches import Words, map_texts
from paperpulse.llm.license_templates import TEMPLATES, Template
from paperpulse.llm.rows import with_fields

_RESULT_SCHEMA = (
    "struct<n_words long, licenses array<struct<"
    "label string, is_mention boolean, first_word long, n_words long, n_exact long>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    max_replaced_words: int | None = None,
) -> DataFrame:
    """Add the word count ``n_words`` and a ``licenses`` array of all template matches.

    Words are runs of ASCII letters, digits and any non-ASCII characters. Each match contains its
    template's ``label`` and ``is_mention``, a zero-based ``first_word``, ``n_words``, and
    ``n_exact``, the number of words outside replaceable regions. These regions are unbounded
    unless ``max_replaced_words`` is set. Matches are sorted by position, then by template. Matches
    with the same template and end position are deduplicated, keeping the one with the most exact
    words and, on a tie, the shortest.

    Each row's full text is scanned independently, so ids, duplicate rows and empty input need no
    special handling. Null text is treated as empty and has no matches. Existing columns with the
    same names are overwritten.
    """
    automaton = Automaton(
        [template.markup for template in templates], max_replaced_words
    )
    return with_fields(
        docs, map_texts(partial(_scan_licenses, automaton, templates), _RESULT_SCHEMA)
    )


def _scan_licenses(
    automaton: Automaton, templates: Sequence[Template], texts: pa.Array
) -> pa.Array:
    words = Words.of(texts, ascii_rules=True)
    best_matches: list[dict] = [{} for _ in range(len(texts))]
    for text_idx, match in automaton.matches(words):
        dedup_key = match.template, match.first_word + match.n_words
        if match.n_exact >= best_matches[text_idx].get(dedup_key, match).n_exact:
            best_matches[text_idx][dedup_key] = match

    def to_rows(matches: dict) -> list[tuple]:
        ordered = sorted(
            matches.values(), key=lambda match: (match.first_word, match.template)
        )
        return [
            (templates[i].label, templates[i].is_mention, *span) for i, *span in ordered
        ]

    fields = {"label": pa.string(), "is_mention": pa.bool_()}
    fields |= dict.fromkeys(("first_word", "n_words", "n_exact"), pa.int64())
    licenses = pa.array(
        [to_rows(matches) for matches in best_matches], pa.list_(pa.struct(fields))
    )
    return pa.record_batch(
        {"n_words": words.counts(), "licenses": licenses}
    ).to_struct_array()
