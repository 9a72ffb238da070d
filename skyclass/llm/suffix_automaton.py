"""A generalized suffix automaton for matching the substrings of multiple sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """State 0 is the empty string. ``ends[state]`` is the state's endpos set, as (sequence index, end) pairs."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        prefixes = []
        for seq_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, seq_idx, end))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, seq_idx, end in prefixes:
            while state > 0:
                self.ends[state].append((seq_idx, end))
                state = self.link[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each position, if at least ``min_length``."""
        transitions = self.moves
        link = self.link
        max_lengths = self.longest
        vocabulary = self.moves[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = link[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(sequence, end, length)`` wherever a suffix of the match, at least ``min_length`` long, occurs."""
        seen = set()
        while state > 0 and length >= min_length:
            yield from (
                (seq_idx, end, length)
                for seq_idx, end in self.ends[state]
                if (seq_idx, end) not in seen
            )
            seen.update(self.ends[state])
            state = self.link[state]
            length = self.longest[state]

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self.moves[last_state]:
            return self._solid(last_state, token)
        new_state = self._add({}, 0, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid(state, token)
        return new_state

    def _solid(self, state: int, token: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict, link: int, max_length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1
