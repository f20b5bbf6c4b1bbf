"""Fuzzy-match words against a lexicon's terms by edit distance.

The Levenshtein automaton is intersected with a trie of the terms: each state holds the trie nodes
reachable from the input so far, with their minimum edit costs. States are built lazily and cached
in a transition table, so matching soon costs one lookup per character, vectorized over all words.
"""

from collections.abc import Iterable, Sequence

import numpy as np

_DEAD, _START, _UNKNOWN = 0, 1, -1
# The transition table is reset once it exceeds this many cells.
_MAX_CELLS = 1 << 24


class LexiconAutomaton:
    """Matches distinct ``terms``, each within its maximum edit distance in ``edits``.

    With ``any_ending``, terms match as prefixes: any suffix is allowed at no edit cost.
    """

    def __init__(
        self, terms: Sequence[str], edits: Sequence[int], any_ending: bool = False
    ):
        self._any_ending = any_ending
        alphabet = sorted({ord(char) for term in terms for char in term})
        # Symbol 0 represents any character that does not appear in a term.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._children = [{}]
        self._budget = [max(edits, default=0)]
        self._term_at = {}
        for term_id, (term, max_edits) in enumerate(zip(terms, edits, strict=True)):
            self._term_at[self._insert(term, max_edits)] = (term_id, max_edits)
        self._reset()

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (word, closest term, distance) per matching word; ties go to the first term."""
        if self._table.size > _MAX_CELLS:
            self._reset()
        symbols = self._symbols.take(code_points, mode="clip")
        states = np.full(len(starts), _START, np.int32)
        words, positions = np.arange(len(starts)), starts
        while len(words):
            states[words] = next_states = self._advance(
                states[words], symbols[positions]
            )
            active = np.flatnonzero(
                (next_states != _DEAD) & (positions + 1 < ends[words])
            )
            words = words[active]
            positions = positions[active] + 1
        matched = np.flatnonzero(self._accepted[:, 0][states] >= 0)
        distances, term_ids = self._accepted[states[matched]].T
        return matched, term_ids, distances

    def _insert(self, term: str, max_edits: int) -> int:
        node = 0
        for symbol in self._symbols[[ord(char) for char in term]].tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budget.append(0)
            self._budget[node] = max(self._budget[node], max_edits)
        return node

    def _reset(self) -> None:
        self._states, self._numbers = [], {}
        self._table = np.full((2, self._symbols.max() + 1), _UNKNOWN, np.int32)
        self._accepted = np.full((2, 2), -1, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        width = self._table.shape[1]
        cells = states.astype(np.int64) * width + symbols
        next_states = self._table.take(cells)
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for cell in np.unique(cells[cache_misses]).tolist():
            state, symbol = divmod(cell, width)
            next_state = self._state_of(self._moves(self._states[state], symbol))
            self._table[state, symbol] = next_state
        next_states[cache_misses] = self._table.take(cells[cache_misses])
        return next_states

    def _moves(self, state: bytes, symbol: int) -> Iterable[tuple[int, int]]:
        """Yield (node, cost) for consuming a symbol as a match, substitution, insertion or suffix."""
        for node, cost in np.frombuffer(state, np.int32).reshape(-1, 2).tolist():
            if (child := self._children[node].get(symbol)) is not None:
                yield child, cost
            if self._any_ending and node in self._term_at:
                yield node, cost
            if cost < self._budget[node]:
                yield from (
                    (target, cost + 1)
                    for target in (node, *self._children[node].values())
                )

    def _state_of(self, positions: Iterable[tuple[int, int]]) -> int:
        """Get or create the state id for these positions and all those reachable by deletions."""
        pending, min_costs = list(positions), {}
        while pending:
            node, cost = pending.pop()
            if cost < min_costs.get(node, self._budget[node] + 1):
                min_costs[node] = cost
                if cost < self._budget[node]:
                    pending += [
                        (child, cost + 1) for child in self._children[node].values()
                    ]
        state = np.array(sorted(min_costs.items()), np.int32).tobytes()
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            terminal_nodes = min_costs.keys() & self._term_at.keys()
            candidates = (
                (min_costs[node], *self._term_at[node]) for node in terminal_nodes
            )
            matches = [
                (cost, term)
                for cost, term, max_edits in candidates
                if cost <= max_edits
            ]
            self._accepted[state_id] = min(matches, default=(-1, -1))
        return state_id
