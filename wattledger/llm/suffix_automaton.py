"""A generalised suffix automaton (Blumer et al., 1987) for matching n-grams from many word sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class WindowAutomaton:
    """Accepts every contiguous word sequence in any item, using at most two states per word.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window_size: int
    ):
        self.moves: list[dict[bytes, int]] = [{}]
        self.fallback = [-1]
        self.longest = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.windows = self._mark_windows(items, window_size)

    def find(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, set]]:
        """Yield ``(start, end, item_ids)`` for each occurrence of a window in ``words``."""
        transitions = self.moves
        suffix_links = self.fallback
        max_lengths = self.longest
        windows = self.windows
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in transitions[0]:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length = match_length + 1
            for length, item_ids in windows[state]:
                if length <= match_length:
                    yield end - length, end, item_ids

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.fallback[state]
        if state >= 0:
            self.fallback[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.fallback[target], self.longest[state] + 1
        )
        self.fallback[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.fallback[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.fallback.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _mark_windows(
        self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window_size: int
    ) -> list[tuple]:
        """Return, for each state, ``(length, item_ids)`` for every window ending at it or along its suffix links."""
        direct_matches: dict[int, dict[int, set]] = {}
        for item_id, words in items:
            state, length = 0, min(window_size, len(words))
            for end, word in enumerate(words, 1):
                state = self.moves[state][word]
                while self.longest[self.fallback[state]] >= length:
                    state = self.fallback[state]
                if end >= length:
                    direct_matches.setdefault(state, {}).setdefault(length, set()).add(
                        item_id
                    )
        windows: list[tuple] = [()] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            windows[state] = windows[self.fallback[state]] + tuple(
                direct_matches.get(state, {}).items()
            )
        return windows
