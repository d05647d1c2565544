"""A generalised suffix automaton that matches any substring of a set of token sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Finds substrings of the indexed items in a token stream, in time linear in the stream length.

    Each state represents the substrings that share the same end positions in the items. Its suffix
    link points to the state of their longest suffix with a larger set of end positions.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        """Index the items. Item ``i`` matches on any ``window_sizes[i]`` consecutive tokens."""
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for tokens in items:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)
        self._shortest_window = min(window_sizes, default=1)
        self._windows = self._mark_windows(items, window_sizes)
        # For each state, the nearest state with windows on its suffix link chain, including itself.
        self._marked = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            marked_ancestor = self._marked[self._link[state]]
            self._marked[state] = state if state in self._windows else marked_ancestor

    def quotations(
        self, tokens: Iterable[int]
    ) -> Iterator[tuple[int, int, frozenset[int]]]:
        """Yield each matching window's start, stop and the indices of the items containing it."""
        for stop, state, match_length in self.longest_matches(
            tokens, self._shortest_window
        ):
            state = self._marked[state]
            while state != _ROOT:
                for window_size, item_indices in self._windows[state].items():
                    if window_size <= match_length:
                        yield stop - window_size, stop, item_indices
                state = self._marked[self._link[state]]

    def longest_matches(
        self, tokens: Iterable[int], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the stop, state and length of each longest match that reaches ``min_length``."""
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        state = match_length = 0
        for stop, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if state := transitions[state].get(token, _ROOT):
                match_length += 1
                if match_length >= min_length:
                    yield stop, state, match_length

    def _extend(self, last_state: int, token: int) -> int:
        """Extend the automaton by one token from ``last_state`` and return the resulting state."""
        if token in self._next[last_state]:
            return self._solid_successor(last_state, token)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_successor(state, token)
        return new_state

    def _solid_successor(self, state: int, token: int) -> int:
        """Return the successor whose longest substring is one token longer, cloning if needed."""
        successor = self._next[state][token]
        length = self._longest[state] + 1
        if self._longest[successor] == length:
            return successor
        clone = self._add_state(
            dict(self._next[successor]), self._link[successor], length
        )
        self._link[successor] = clone
        while state >= 0 and self._next[state].get(token) == successor:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1

    def _mark_windows(
        self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> dict[int, dict[int, frozenset[int]]]:
        """Map each state that represents a window to ``{window size: matching item indices}``."""
        windows_by_state = defaultdict(lambda: defaultdict(set))
        for item_index, (tokens, window_size) in enumerate(
            zip(items, window_sizes, strict=True)
        ):
            state = _ROOT
            for stop, token in enumerate(tokens, 1):
                state = self._next[state][token]
                while self._longest[self._link[state]] >= window_size:
                    state = self._link[state]
                if stop >= window_size:
                    windows_by_state[state][window_size].add(item_index)
        return {
            state: {
                window_size: frozenset(indices)
                for window_size, indices in by_size.items()
            }
            for state, by_size in windows_by_state.items()
        }
