"""Generalised suffix automaton over word sequences, with matching statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class WordAutomaton:
    """Recognises every run of consecutive words of the given sequences.

    Each state stands for a set of runs that end at the same places.
    ``length`` is a state's longest run; ``link`` leads to the state of the
    longest suffix that ends in more places.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]) -> None:
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        self._whole: dict[int, list[tuple[int, int]]] = {}
        self._marked: list[int] | None = None

    def _add(self, length: int, link: int, step: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.step) - 1

    def _split(self, before: int, word: bytes, state: int) -> int:
        """Give the runs of ``state`` that ``before`` + ``word`` covers a state of their own."""
        clone = self._add(self.length[before] + 1, self.link[state], dict(self.step[state]))
        self.link[state] = clone
        while before >= 0 and self.step[before].get(word) == state:
            self.step[before][word] = clone
            before = self.link[before]
        return clone

    def _target(self, before: int, word: bytes) -> int:
        state = self.step[before][word]
        return state if self.length[state] == self.length[before] + 1 \
            else self._split(before, word, state)

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._target(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._target(last, word)
        return new

    def ends(self, sequence: Sequence[bytes]) -> Iterator[int]:
        """Yield the state reached after each word of one of the automaton's own sequences."""
        state = 0
        for word in sequence:
            state = self.step[state][word]
            yield state

    def mark(self, number: int, phrase: Sequence[bytes]) -> None:
        """Report ``number`` wherever the whole ``phrase`` (one of the sequences) ends."""
        *_, state = self.ends(phrase)
        self._whole.setdefault(state, []).append((len(phrase), number))
        self._marked = None

    def _nearest_marked(self) -> list[int]:
        """For each state, itself or its nearest suffix that holds a marked phrase, else 0."""
        near = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            near[state] = state if state in self._whole else near[self.link[state]]
        return near

    def marked_at(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, number) of the marked phrases that end where a match stands."""
        near = self._marked
        state = near[state]
        while state:
            for n, number in self._whole[state]:
                if n <= length:
                    yield n, number
            state = near[self.link[state]]

    def matches(self, text: Sequence[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """Stream a text and yield (position, state, length) of its matching statistics.

        The length is that of the longest run ending at the position that some
        sequence holds too. Positions are left out when the length is below
        ``least`` and no marked phrase can end there.
        """
        if self._marked is None:
            self._marked = self._nearest_marked()
        step, link, length, marked = self.step, self.link, self.length, self._marked
        state = n = 0
        for position, word in enumerate(text):
            if word in step[state]:
                n += 1
            elif state:
                state = link[state]
                while state and word not in step[state]:
                    state = link[state]
                n = length[state] + 1
                if word not in step[state]:
                    state = n = 0
                    continue
            else:
                continue
            state = step[state][word]
            if n >= least or marked[state]:
                yield position, state, n
