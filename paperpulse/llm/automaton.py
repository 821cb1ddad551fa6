"""Compile templates with optional and replaceable regions into a single word-level automaton.

Templates use the SPDX license template markup:

- ``<<beginOptional>>...<<endOptional>>`` marks an optional region and can be nested.
- ``<<var;name="holder";match=".+">>`` matches zero or more arbitrary words. If ``match`` only lists
  literal alternatives, as in ``"version 2|v2"``, one of them must match.

All other words must match exactly, ignoring ASCII case, punctuation and whitespace.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paperpulse.llm.batches import Words

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_ALTERNATIVES_PATTERN = re.compile(r'match="([\w |-]+)"')
_START_STATE = 0
_UNKNOWN_WORD = 0

_Configuration = tuple[int, frozenset[tuple[int, int]]]
_Ends = dict[int, tuple[int, int]]


class Match(NamedTuple):
    """A template match spanning ``n_words`` words, of which ``n_exact`` match literally."""

    template: int
    first_word: int
    n_words: int
    n_exact: int


class Automaton:
    """A nondeterministic finite automaton (NFA) that accepts any of ``templates``.

    A replaceable region matches any number of words, unless ``max_replaced_words`` is set.
    """

    def __init__(self, templates: Sequence[str], max_replaced_words: int | None = None):
        self._max_replaced_words = max_replaced_words
        self._vocabulary = {"": _UNKNOWN_WORD}
        self._on_word: dict[tuple[int, int], list[int]] = defaultdict(list)
        self._on_any_word: dict[int, int] = {}
        self._skips: list[list[int]] = [[]]
        self._accepted = {
            self._compile(text): template_id
            for template_id, text in enumerate(templates)
        }
        self._initial = self._closure([(_START_STATE, 0)])
        if self._accepted.keys() & self._initial.keys():
            raise ValueError("A template needs some mandatory wording")
        self._openers, self._opening_pairs = self._openings()

    def matches(self, words: Words) -> Iterator[tuple[int, Match]]:
        """Yield ``(text index, match)`` for the best match per template and start position."""
        vocabulary = pa.array(list(self._vocabulary))
        lookup = pc.index_in(words.distinct, vocabulary).fill_null(_UNKNOWN_WORD)
        tokens = lookup.to_numpy().astype(np.int64)[words.codes]
        bigrams = tokens * len(vocabulary) + np.roll(tokens, -1)
        can_start = np.isin(tokens, self._openers) | np.isin(
            bigrams, self._opening_pairs
        )
        starts = np.flatnonzero(can_start)
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_index, candidates in groupby(
            zip(text_indices.tolist(), starts.tolist()), itemgetter(0)
        ):
            text_start, text_end = words.bounds[text_index : text_index + 2].tolist()
            lookup: dict[_Configuration, _Ends] = {}
            for start in (position - text_start for _, position in candidates):
                best = self._run(
                    tokens[text_start:text_end],
                    can_start[text_start:text_end],
                    start,
                    lookup,
                )
                for template_id, (n_exact, end) in sorted(best.items()):
                    yield text_index, Match(template_id, start, end - start, n_exact)

    def _run(
        self,
        tokens: np.ndarray,
        can_start: np.ndarray,
        start: int,
        cache: dict[_Configuration, _Ends],
    ) -> _Ends:
        """Return ``(n_exact, end)`` per template for the shortest match with the most exact words.

        Runs that reach a candidate start position in the same states have the same result.
        ``cache`` memoizes these results to avoid rescanning the rest of the text for every
        replaceable region that starts in it.
        """
        best: _Ends = {}
        states, configurations = self._initial, []
        for position in range(start, len(tokens)):
            states = self._step(states, int(tokens[position]))
            if not states:
                break
            if can_start[position] or any(state in self._accepted for state in states):
                configuration = position, frozenset(states.items())
                if configuration in cache:
                    best = cache[configuration]
                    break
                configurations.append(configuration)
        for position, active_states in reversed(configurations):
            for state, n_exact in active_states:
                template_id = self._accepted.get(state)
                if (
                    template_id is not None
                    and n_exact >= best.get(template_id, (0, 0))[0]
                ):
                    best = best | {template_id: (n_exact, position + 1)}
            cache[position, active_states] = best
        return best

    def _step(self, states: dict[int, int], token: int) -> dict[int, int]:
        """Consume ``token`` and return the next states, each with its highest exact word count.

        A match must start with an exact word.
        """
        transitions = []
        for state, n_exact in states.items():
            transitions += [
                (target, n_exact + 1)
                for target in self._on_word.get((state, token), ())
            ]
            if n_exact and state in self._on_any_word:
                transitions.append((self._on_any_word[state], n_exact))
        return self._closure(transitions)

    def _closure(self, stack: list[tuple[int, int]]) -> dict[int, int]:
        states: dict[int, int] = {}
        while stack:
            state, n_exact = stack.pop()
            if n_exact > states.get(state, -1):
                states[state] = n_exact
                stack += [(target, n_exact) for target in self._skips[state]]
        return states

    def _openings(self) -> tuple[list[int], list[int]]:
        """Return the tokens that can start a match alone, and the bigrams that start the rest."""
        tokens_by_state = defaultdict(set)
        for state, token in self._on_word:
            tokens_by_state[state].add(token)
        unigrams, bigrams = [], []
        for first_token in {
            token for state in self._initial for token in tokens_by_state[state]
        }:
            states = self._step(self._initial, first_token)
            if any(
                state in self._on_any_word or state in self._accepted
                for state in states
            ):
                unigrams.append(first_token)
            next_tokens = {
                token for state in states for token in tokens_by_state[state]
            }
            bigrams += [
                first_token * len(self._vocabulary) + next_token
                for next_token in next_tokens
            ]
        return unigrams, bigrams

    def _compile(self, template: str) -> int:
        """Add the states for a template and return its accepting state."""
        prefix, *rest = _MARKUP.split(template)
        state = self._wording(self._join([_START_STATE]), prefix)
        open_regions = []
        for tag, attributes, literal in zip(rest[::3], rest[1::3], rest[2::3]):
            if tag == "var":
                state = self._replaceable(state, attributes)
            elif tag == "beginOptional":
                open_regions.append(state)
            elif open_regions:
                state = self._join([open_regions.pop(), state])
            else:
                raise ValueError(
                    f"An optional region ends but never began: {template[:60]!r}"
                )
            state = self._wording(state, literal)
        if open_regions:
            raise ValueError(f"An optional region never ends: {template[:60]!r}")
        return self._join([state])

    def _wording(self, state: int, literal: str) -> int:
        words = Words.of(pa.array([literal]), ascii_rules=True)
        for word in words.distinct.take(words.codes).to_pylist():
            token = self._vocabulary.setdefault(word, len(self._vocabulary))
            target = self._join([])
            self._on_word[state, token].append(target)
            state = target
        return state

    def _replaceable(self, state: int, attributes: str) -> int:
        if alternatives := _ALTERNATIVES_PATTERN.search(attributes):
            return self._join(
                [self._wording(state, choice) for choice in alternatives[1].split("|")]
            )
        if self._max_replaced_words is None:
            loop_state = self._join([state])
            self._on_any_word[loop_state] = loop_state
            return self._join([loop_state])
        chain = [
            self._join([state]),
            *(self._join([]) for _ in range(self._max_replaced_words)),
        ]
        self._on_any_word.update(zip(chain, chain[1:]))
        return self._join(chain)

    def _join(self, states: Iterable[int]) -> int:
        """Add and return a new state with an epsilon transition from each of ``states``."""
        for state in states:
            self._skips[state].append(len(self._skips))
        self._skips.append([])
        return len(self._skips) - 1
