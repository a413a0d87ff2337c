"""Suffix automaton over sequences, with the number of places of every substring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """All substrings of several sequences, each counted as often as its sequence occurs."""

    def __init__(self, sequences: Sequence[tuple[Sequence, int]]) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.places = [0]
        for number, (sequence, count) in enumerate(sequences):
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol, count)
            self._extend(last, (number,), 0)  # a mark of its own: no substring runs on into the next sequence
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def _state(self, following: dict, link: int, length: int, places: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append(places)
        return len(self.link) - 1

    def _extend(self, last: int, symbol: object, count: int) -> int:
        """Add one symbol after state ``last`` and return the state of the longer prefix."""
        known = self.next[last].get(symbol)
        if known is not None and self.length[known] == self.length[last] + 1:
            self.places[known] += count
            return known
        if known is not None:
            state = self._split(last, known, symbol)
            self.places[state] += count
            return state
        state = self._state({}, 0, self.length[last] + 1, count)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][symbol]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, known, symbol)
        return state

    def _split(self, last: int, known: int, symbol: object) -> int:
        """Give the shorter substrings of state ``known`` a state of their own."""
        state = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1, 0)
        self.link[known] = state
        while last >= 0 and self.next[last].get(symbol) == known:
            self.next[last][symbol] = state
            last = self.link[last]
        return state

    def matching_statistics(self, sequence: Sequence, places: int = 1) -> Iterator[int]:
        """At each symbol, the length of the longest substring ending there that has enough places."""
        state = matched = 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while state and self.places[state] < places:
                state = self.link[state]
                matched = self.length[state]
            yield matched
