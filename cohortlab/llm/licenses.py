"""License scan: phrases and license texts found by streaming documents through an automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortlab.llm.automaton import WordAutomaton
from cohortlab.llm.license_texts import NOTICES, PHRASES, Notice
from cohortlab.llm.texts import per_text, words


class Span(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) that follow a license text, and the share of it met."""

    label: str
    start: int
    end: int
    coverage: float


class LicenseScanner:
    """Finds phrases exactly and license texts approximately.

    Matches of at least ``min_match`` words with a license text are chained
    when they come in the text's order and at most ``max_gap`` words apart. A
    chain that covers ``min_coverage`` of the license text is a span, unless a
    word stands inside the license's name. Of spans that overlap, the one that
    follows its license in the most words stays.
    """

    def __init__(self, notices: Sequence[Notice] = NOTICES,
                 phrases: Mapping[str, str] = PHRASES, min_match: int = 4,
                 max_gap: int = 40, min_coverage: float = 0.6) -> None:
        self.notices = [(n.label, words(n.text.encode())) for n in notices]
        self.names = [self._places_of(words(n.name.encode()), words(n.text.encode())) for n in notices]
        self.phrases = [(label, words(text.encode())) for text, label in phrases.items()]
        self.min_match, self.max_gap, self.min_coverage = min_match, max_gap, min_coverage
        self.automaton = WordAutomaton([w for _, w in self.notices + self.phrases])
        for number, (_, phrase) in enumerate(self.phrases):
            self.automaton.mark(number, phrase)
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, notice) in enumerate(self.notices):
            for position, state in enumerate(self.automaton.ends(notice)):
                while self.automaton.length[state] >= min_match:
                    self.places[state].append((number, position + 1))
                    state = self.automaton.link[state]

    @staticmethod
    def _places_of(name: list[bytes], notice: list[bytes]) -> list[tuple[int, int]]:
        """Start and end of a name wherever a notice holds it; an empty name stands at its start."""
        return [(k, k + len(name)) for k in range(len(notice)) if notice[k:k + len(name)] == name] if name else [(0, 0)]

    def scan(self, text: Sequence[bytes]) -> tuple[list[tuple[int, str]], list[Span], float]:
        """Return phrase places (start, label), license spans, and the best coverage met."""
        phrases, runs = [], []
        for position, state, length in self.automaton.matches(text, self.min_match):
            for n, number in self.automaton.marked_at(state, length):
                phrases.append((position + 1 - n, self.phrases[number][0]))
            if length >= self.min_match:
                if runs and runs[-1][0] == position and runs[-1][2] == length - 1:
                    runs.pop()  # the match goes on
                runs.append((position + 1, state, length))
        spans, best = self._chain(runs)
        return phrases, spans, best

    def _chain(self, runs: list[tuple[int, int, int]]) -> tuple[list[Span], float]:
        open_chains: dict[int, tuple[int, int, int, int, bool]] = {}
        found, best = [], 0.0

        def named(number: int, place: int, length: int) -> bool:
            return any(place - length <= start and end <= place for start, end in self.names[number]) or self.names[number] == [(0, 0)]

        def close(number: int) -> None:
            nonlocal best
            start, end, _, covered, whole_name = open_chains.pop(number)
            label, notice = self.notices[number]
            coverage = covered / len(notice)
            if whole_name:
                best = max(best, coverage)
                if coverage >= self.min_coverage:
                    found.append((covered, Span(label, start, end, coverage)))

        for end, state, length in runs:
            ends: dict[int, list[int]] = defaultdict(list)
            for number, place in self.places[state]:
                ends[number].append(place)
            for number, places in ends.items():
                if number in open_chains:
                    start, last, met, covered, whole_name = open_chains[number]
                    later = [p for p in places if p > met]
                    if later and end - length - last <= self.max_gap:
                        place = min(later)
                        new = min(length, place - met, end - last)
                        open_chains[number] = (start, end, place, covered + new, whole_name or named(number, place, length))
                        continue
                    close(number)
                place = min(places)
                open_chains[number] = (end - length, end, place, length, named(number, place, length))
        for number in list(open_chains):
            close(number)
        spans: list[Span] = []
        for _, span in sorted(found, key=lambda f: (-f[0], -f[1].coverage, f[1])):
            if all(span.end <= s.start or s.end <= span.start for s in spans):
                spans.append(span)
        return sorted(spans, key=lambda s: (s.start, s.end, s.label)), best


def scan_licenses(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None,
                  scanner: LicenseScanner | None = None) -> DataFrame:
    """Add each text's license phrases and license spans; positions count words from 0.

    Adds ``n_words``, ``phrases`` (start and label of every place), ``spans``
    (label, start, end, coverage) and ``score``: 1 where a phrase stands, else
    the largest share of a license text that the document follows. Null and
    empty texts have no words, no findings and score 0. Rows are kept as they
    are, repeated ones too.
    """
    scanner = scanner or LicenseScanner()

    def start():
        def work(texts):
            found = []
            for value in texts:
                text_words = words(value)
                phrases, spans, best = scanner.scan(text_words)
                found.append((len(text_words), [dict(start=s, label=x) for s, x in phrases],
                              [s._asdict() for s in spans], 1.0 if phrases else min(best, 1.0)))
            return list(zip(*found, strict=True)) or [[]] * 4
        return work

    return per_text(docs, text, "n_words long, phrases array<struct<start: long, label: string>>, "
                    "spans array<struct<label: string, start: long, end: long, coverage: double>>, "
                    "score double", start, keep)
