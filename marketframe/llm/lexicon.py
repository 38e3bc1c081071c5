"""Fuzzy lexicon lookup that tolerates misspellings.

Terms are stored in a trie, and a word is run through the Levenshtein automata of all terms at once. Each state
holds the trie nodes reachable from the current prefix, with their edit distances. States are built lazily
and cached, so a character usually costs one lookup, and most words are rejected after a few characters.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# Maps leetspeak characters in obfuscated words back to letters.
LOOK_ALIKES = str.maketrans("013457@$", "oieastas")

MAX_CACHED_STATES = 50_000


@dataclass(frozen=True)
class Term:
    """A lowercase word, or a stem matched as a prefix, with a ``weight`` from 0 to 1."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """The maximum edit distance. Zero for stems and short words, where edits cause too many false positives."""
        return (
            0 if self.is_stem or len(self.text) < 5 else 1 if len(self.text) < 9 else 2
        )


@dataclass(eq=False, slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    terms: list[Term] = field(default_factory=list)
    max_edits: int = 0


@dataclass(eq=False, slots=True)
class _MatcherState:
    reached: frozenset[tuple[_TrieNode, int]]
    stem: Term | None
    match: tuple[Term, int] | None
    moves: dict[str, _MatcherState] = field(default_factory=dict)


class Lexicon:
    """A fuzzy matcher for terms. ``harmless`` is an allowlist of words never treated as misspellings of a term."""

    def __init__(self, terms: Iterable[Term], harmless: Iterable[str] = ()) -> None:
        self._root = _TrieNode()
        self._harmless = frozenset(harmless)
        for term in terms:
            node = self._root
            for char in term.text:
                node.max_edits = max(node.max_edits, term.max_edits)
                node = node.children.setdefault(char, _TrieNode())
            node.max_edits = max(node.max_edits, term.max_edits)
            node.terms.append(term)
        self._forget_states()

    def match(self, word: str) -> tuple[Term, int] | None:
        """Return the closest term within its edit limit and the edit distance, or None. Ties go to the highest weight."""
        if len(self._states) > MAX_CACHED_STATES:
            self._forget_states()
        state = self._start
        for char in (
            word if word.isalpha() or word.isdigit() else word.translate(LOOK_ALIKES)
        ):
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                break
        return (
            None
            if state.match and state.match[1] and word in self._harmless
            else state.match
        )

    def _forget_states(self) -> None:
        self._states: dict[tuple, _MatcherState] = {}
        self._start = self._state([(self._root, 0)], None)

    def _move(self, state: _MatcherState, char: str) -> _MatcherState:
        candidates = []
        for node, edits in state.reached:
            if char in node.children:
                candidates.append((node.children[char], edits))
            if edits < node.max_edits:
                # Insertion or substitution.
                candidates += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        state.moves[char] = self._state(candidates, state.stem)
        return state.moves[char]

    def _state(
        self, candidates: list[tuple[_TrieNode, int]], stem: Term | None
    ) -> _MatcherState:
        min_edits: dict[_TrieNode, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < min_edits.get(node, node.max_edits + 1):
                min_edits[node] = edits
                if edits < node.max_edits:
                    # Deletion: the word omits the term's next character.
                    candidates += [
                        (child, edits + 1) for child in node.children.values()
                    ]
        key = frozenset(min_edits.items()), stem
        if key not in self._states:
            matches = [
                (term, edits)
                for node, edits in min_edits.items()
                for term in node.terms
                if edits <= term.max_edits
            ]
            matches = sorted(
                matches + [(stem, 0)] * bool(stem),
                key=lambda match: (match[1], -match[0].weight, match[0].text),
            )
            stems = (term for term, _ in matches if term.is_stem)
            self._states[key] = _MatcherState(
                key[0], next(stems, None), next(iter(matches), None)
            )
        return self._states[key]
