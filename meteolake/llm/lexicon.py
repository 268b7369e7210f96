"""Fuzzy lexicon lookup using a trie and a Levenshtein automaton.

Terms are stored in a trie, which is intersected with a Levenshtein automaton. Each state is the set
of trie nodes reachable from the input so far, each with its minimum edit distance. States are built
lazily and cached, so with a warm cache a lookup costs one transition per character.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import regex

# Wildcard suffix that marks a term as a stem, which matches every word with that prefix.
STEM = "*"

_MAX_STATES = 50_000
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:[@$*!][\p{L}\p{M}\p{N}]+)*")
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!*", "oieastasi_")


def spellings(token: str) -> list[str]:
    """Split a token into lowercase words and normalize leetspeak."""
    if token.isalpha():
        return [token.lower()]
    words = _WORD.findall(token.lower())
    return [word.translate(_LEETSPEAK_TABLE) for word in words if not word.isdigit()]


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, which is 0 for short terms to avoid false positives."""
    length = len(term.removesuffix(STEM))
    return (length >= 5) + (length >= 9)


@dataclass(eq=False)
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    tolerance: int = 0


@dataclass(eq=False)
class _State:
    edits: dict[_Node, int]
    matches: list[tuple[str, int]]
    stems: list[tuple[str, int]]
    moves: dict[str, _State] = field(default_factory=dict)


class FuzzyLexicon:
    """Matches words against terms within each term's maximum edit distance."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _Node()
        for term in terms:
            path = [self._root]
            for char in term.removesuffix(STEM):
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].terms.append(term)
            for node in path:
                node.tolerance = max(node.tolerance, allowed_edits(term))
        self._forget_states()

    def _forget_states(self) -> None:
        self._states: dict[frozenset[tuple[_Node, int]], _State] = {}
        self._start = self._state([(self._root, 0)])

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for the ``frontier`` nodes and those reachable by deletions."""
        distances: dict[_Node, int] = {}
        while frontier:
            node, distance = frontier.pop()
            if distance < distances.get(node, node.tolerance + 1):
                distances[node] = distance
                if distance < node.tolerance:
                    frontier += (
                        (child, distance + 1) for child in node.children.values()
                    )
        key = frozenset(distances.items())
        if key not in self._states:
            candidates = (
                (term, distance)
                for node, distance in distances.items()
                for term in node.terms
            )
            matches = [
                (term, distance)
                for term, distance in candidates
                if distance <= allowed_edits(term)
            ]
            stems = [
                (term, distance) for term, distance in matches if term.endswith(STEM)
            ]
            self._states[key] = _State(distances, matches, stems)
        return self._states[key]

    def _move(self, state: _State, char: str) -> _State:
        frontier = []
        for node, distance in state.edits.items():
            frontier.append((node, distance + 1))
            frontier += (
                (child, distance + (edge != char))
                for edge, child in node.children.items()
            )
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def matches(self, word: str) -> dict[str, int]:
        """Map each matching term to its minimum edit distance. Stems may match any prefix."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state, matches = self._start, []
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.edits:
                break
            matches += state.stems
        matches += state.matches
        return dict(sorted(matches, reverse=True)) if matches else {}
