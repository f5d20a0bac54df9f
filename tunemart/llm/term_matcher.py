"""Fuzzy matching of words against a lexicon, using a Levenshtein automaton intersected with a trie.

Each state is the set of trie nodes reachable from the input so far, each with its minimum edit
distance. States are built lazily and cached in a transition table, so all words in a batch
advance together with one table lookup per letter.
"""

import sys
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from tunemart.llm.arrays import code_points, find_true_runs

STEM_WILDCARD = "*"
# Leetspeak digits and the letters they replace.
LOOKALIKE_DIGITS = "013457"
LOOKALIKE_LETTERS = "oieast"

_SEPARATOR, _OTHER_LETTER = 0, 1
_UNKNOWN = -1
_State = frozenset[tuple[str, int]]


class Match(NamedTuple):
    """A lexicon term and its edit distance from the matched word."""

    term: str
    edits: int


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 1 for 4+ letters, 2 for 9+. Stems match any suffix, so they get 1 for 5+."""
    if term.endswith(STEM_WILDCARD):
        return int(len(term.removesuffix(STEM_WILDCARD)) >= 5)
    return (len(term) >= 4) + (len(term) >= 9)


class TermMatcher:
    """Fuzzy-matches the words of a lowercase text against terms. A stem such as ``fool*`` matches any suffix.

    Edits are allowed at any position, including the first. A word matches the term with the lowest edit
    distance; ties prefer whole terms over stems, then the longest term.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        self._terms = set(terms)
        # Trie nodes are term prefixes. A node's edit budget is the maximum over the terms in its subtree.
        self._children: dict[str, set[str]] = {"": set()}
        self._budget = {"": max(map(allowed_edits, terms), default=0)}
        for term in terms:
            for node in (term[:length] for length in range(1, len(term) + 1)):
                self._children.setdefault(node, set())
                self._children[node[:-1]].add(node)
                self._budget[node] = max(self._budget.get(node, 0), allowed_edits(term))

        self._letters = ["", "", *sorted(set("".join(terms)) - {STEM_WILDCARD})]
        all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._symbols = np.where(
            np.char.isalnum(all_chars), _OTHER_LETTER, _SEPARATOR
        ).astype(np.int32)
        self._symbols[code_points("".join(self._letters))] = np.arange(
            2, len(self._letters)
        )
        self._symbols[code_points(LOOKALIKE_DIGITS)] = self._symbols[
            code_points(LOOKALIKE_LETTERS)
        ]

        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._matches: list[Match | None] = []
        self._moves = np.full((1, len(self._letters)), _UNKNOWN, np.int32)
        self._accepts = np.zeros(1, bool)
        self._is_final = np.zeros(1, bool)
        self._number(self._closure([("", 0)]))

    def find(self, text: str) -> list[tuple[int, int, Match]]:
        """Return ``(start, end, match)`` for each matching alphanumeric token, ordered by position."""
        symbols = self._symbols.take(code_points(text))
        starts, ends = find_true_runs(symbols != _SEPARATOR)
        active_words, states, offset, results = (
            np.arange(len(starts)),
            np.zeros(len(starts), np.int32),
            0,
            [],
        )
        while len(active_words):
            positions = starts[active_words] + offset
            states = self._advance(states, symbols[positions])
            is_done = (positions + 1 == ends[active_words]) | self._is_final[states]
            is_match = is_done & self._accepts[states]
            matches = (self._matches[state] for state in states[is_match])
            results += zip(
                starts[active_words[is_match]].tolist(),
                ends[active_words[is_match]].tolist(),
                matches,
            )
            active_words, states, offset = (
                active_words[~is_done],
                states[~is_done],
                offset + 1,
            )
        return sorted(results)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._moves[states, symbols]
        is_uncached = next_states == _UNKNOWN
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            next_state = self._number(
                self._read(self._states[state], self._letters[symbol])
            )
            self._moves[state, symbol] = next_state
        next_states[is_uncached] = self._moves[
            states[is_uncached], symbols[is_uncached]
        ]
        return next_states

    def _read(self, state: _State, letter: str) -> _State:
        insertions = [
            (node, edits + (not node.endswith(STEM_WILDCARD))) for node, edits in state
        ]  # Extra letter in the word.
        transitions = [
            (child, edits + (child[-1] != letter))
            for node, edits in state
            for child in self._children[node]
        ]
        return self._closure(insertions + transitions)

    def _closure(self, nodes: Iterable[tuple[str, int]]) -> _State:
        """Return the epsilon closure of the nodes, pruning any that exceed their edit budget."""
        min_edits: dict[str, int] = {}

        def visit(node: str, edits: int) -> None:
            if edits <= self._budget.get(node, -1) and edits < min_edits.get(
                node, sys.maxsize
            ):
                min_edits[node] = edits
                for child in self._children[
                    node
                ]:  # A deletion, or a zero-cost transition to a stem's wildcard.
                    visit(child, edits + (not child.endswith(STEM_WILDCARD)))

        for node, edits in nodes:
            visit(node, edits)
        return frozenset(min_edits.items())

    def _number(self, state: _State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            if state_id == len(self._moves):
                self._moves = np.pad(
                    self._moves, ((0, state_id), (0, 0)), constant_values=_UNKNOWN
                )
                self._accepts, self._is_final = np.pad(
                    self._accepts, (0, state_id)
                ), np.pad(self._is_final, (0, state_id))
            candidates = (
                Match(node, edits) for node, edits in state if node in self._terms
            )
            matches = [
                match
                for match in candidates
                if match.edits <= allowed_edits(match.term)
            ]
            self._states.append(state)
            self._matches.append(min(matches, key=_match_sort_key, default=None))
            self._accepts[state_id] = bool(matches)
            self._is_final[state_id] = all(
                node.endswith(STEM_WILDCARD) for node, _ in state
            )
        return state_id


def _match_sort_key(match: Match) -> tuple:
    return match.edits, match.term.endswith(STEM_WILDCARD), -len(match.term), match.term
