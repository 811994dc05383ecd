"""Fuzzy matching of words against a lexicon using a Levenshtein automaton."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import getitem

_MAX_STATES = 20_000

NfaStates = frozenset[tuple[int, int, str]]


class _DfaState(dict):
    """A DFA state that lazily maps characters to next states. ``matches`` holds the terms accepted in this state."""

    def __init__(
        self, matches: Mapping[str, int], transition: Callable[[str], _DfaState]
    ):
        super().__init__()
        self.matches, self._follow = matches, transition

    def __missing__(self, char: str) -> _DfaState:
        return self.setdefault(char, self._follow(char))


class FuzzyTrie:
    """A trie of terms intersected with their Levenshtein automaton and lazily converted to a DFA.

    Each term has its own maximum edit distance, counting insertions, deletions, substitutions and adjacent
    transpositions. The first character must match exactly. A DFA state is a set of NFA states, each a tuple of trie
    node, edit count and the pending character of an incomplete transposition. Transitions are cached, so matching a
    word costs one lookup per character regardless of lexicon size.
    """

    def __init__(self, max_edits: Mapping[str, int]):
        self._max_edits = dict(max_edits)
        self._children: list[dict[str, int]] = [{}]
        self._limits = [0]
        self._terms: dict[int, str] = {}
        for term, limit in max_edits.items():
            self._add(term, limit)
        self._forget_states()

    def matches(self, word: str) -> Mapping[str, int]:
        """Return the terms that match ``word`` within their edit limit, mapped to their edit distances."""
        return reduce(getitem, word, self._start).matches

    def _forget_states(self) -> None:
        self._states: dict[NfaStates, _DfaState] = {}
        self._start = self._state(frozenset({(0, 0, "")}))

    def _state(self, nfa_states: NfaStates) -> _DfaState:
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        if nfa_states not in self._states:
            candidates = (
                (self._terms[node], edits)
                for node, edits, pending in nfa_states
                if node in self._terms and not pending
            )
            matches = {
                term: edits
                for term, edits in candidates
                if edits <= self._max_edits[term]
            }
            self._states[nfa_states] = _DfaState(
                matches, lambda char: self._state(self._step(nfa_states, char))
            )
        return self._states[nfa_states]

    def _add(self, term: str, limit: int) -> None:
        node = 0
        for char in term:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._limits.append(0)
            self._limits[node] = max(self._limits[node], limit)
        self._terms[node] = term

    def _step(self, nfa_states: NfaStates, char: str) -> NfaStates:
        next_states = []
        for node, edits, pending in nfa_states:
            if pending:
                if pending == char:
                    next_states.append((node, edits, ""))
            elif node == 0:
                if char in self._children[node]:
                    next_states.append((self._children[node][char], 0, ""))
            else:
                next_states.append((node, edits + 1, ""))
                for label, child in self._children[node].items():
                    next_states.append((child, edits + (label != char), ""))
                    if char in self._children[child]:
                        next_states.append(
                            (self._children[child][char], edits + 1, label)
                        )
        return self._with_deletions(next_states)

    def _with_deletions(self, stack: list[tuple[int, int, str]]) -> NfaStates:
        """Return the epsilon closure under deletions (skipped term characters), keeping the fewest edits per state."""
        min_edits: dict[tuple[int, str], int] = {}
        while stack:
            node, edits, pending = stack.pop()
            if edits < min_edits.get((node, pending), self._limits[node] + 1):
                min_edits[node, pending] = edits
                if not pending:
                    stack.extend(
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    )
        return frozenset(
            (node, edits, pending) for (node, pending), edits in min_edits.items()
        )
