"""Benchmark decontamination: passages of test items found by an automaton of all items."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.automaton import WordAutomaton
from cohortlab.llm.texts import Workspace, fold, per_text, words

#: Item words that one automaton holds at most (about 100 MB in a worker).
MAX_PART_WORDS = 200_000

#: A word, as :func:`cohortlab.llm.texts.words` takes it, for Spark's own functions.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RANGES = "array<struct<start: long, end: long>>"


class ItemMatcher:
    """Finds runs of ``window`` item words, and whole items that are shorter."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self.window = window
        self.names = [name for name, _ in items]
        sequences = [words(text) for _, text in items]
        self.automaton = WordAutomaton(sequences)
        self.items: dict[int, set[int]] = {}
        for number, sequence in enumerate(sequences):
            if 0 < len(sequence) < window:
                self.automaton.mark(number, sequence)
                continue
            for end, state in enumerate(self.automaton.ends(sequence), 1):
                if end >= window:
                    self.items.setdefault(self._window_state(state), set()).add(number)

    def _window_state(self, state: int) -> int:
        """Return the state that holds the last ``window`` words of a match."""
        link, length = self.automaton.link, self.automaton.length
        while length[link[state]] >= self.window:
            state = link[state]
        return state

    def find(self, text: Sequence[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Return the covered word ranges (start, end), in order of their ends, and the items met."""
        ranges, states, met = [], set(), set()
        for position, state, length in self.automaton.matches(text, self.window):
            reach = 0
            if length >= self.window:
                reach = self.window
                states.add(state)
            for n, number in self.automaton.marked_at(state, length):
                reach = max(reach, n)
                met.add(number)
            if reach:
                ranges.append((position + 1 - reach, position + 1))
        for state in {self._window_state(s) for s in states}:
            met |= self.items[state]
        return ranges, {self.names[number] for number in met}


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join ranges that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def cut_words(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """Remove word ranges from a text, each with what stands between its words."""
    places = [m.span() for m in re.finditer(rb"\S+", fold(text))]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _item_parts(items: DataFrame, item_id: str, item_text: str, window: int,
                part_words: int) -> tuple[DataFrame, int]:
    """Deal the items (``name``, ``item``) into parts of at most ``part_words`` words; return them and their number.

    A longer item is cut into pieces that overlap by ``window`` - 1 words, so
    that each of its windows stands in one of them.
    """
    step = max(part_words // 4, 1)
    named = items.select(F.col(item_id).cast("string").alias("name"),
                         F.regexp_extract_all(F.col(item_text), F.lit(WORD), F.lit(0)).alias("words")) \
        .filter("size(words) > 0").distinct()
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(step))
    pieces = Workspace(items.sparkSession).store(
        named.select("name", "words", F.explode(starts).alias("at"))
        .select("name", F.slice("words", F.col("at") + 1, step + window - 1).alias("words"))
        .select("name", F.size("words").alias("n"), F.array_join("words", " ").alias("item")))
    n_parts = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // part_words)
    while n_parts:
        parts = pieces.withColumn("part", F.pmod(F.xxhash64("name", "item"), F.lit(n_parts)))
        largest = parts.groupBy("part").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
        if largest <= max(part_words, step + window - 1):
            return parts, n_parts
        n_parts *= 2
    return pieces.withColumn("part", F.lit(0)), 0


def _searcher(parts: DataFrame, part: int, window: int):
    """Return the function that a task calls once for its own search through one part of the items."""
    shared = parts.sparkSession.sparkContext.broadcast(
        [(r.name, r.item.encode()) for r in parts.filter(F.col("part") == part).collect()])

    def start():
        matcher = ItemMatcher(shared.value, window)

        def search(texts):
            """Yield each text's number of words, merged hit ranges and names of items met."""
            for value in texts:
                text_words = words(value)
                ranges, met = matcher.find(text_words)
                yield len(text_words), merge_ranges(ranges), sorted(met - {None})
        return search
    return start


def _find(docs: DataFrame, text: str, searcher, keep: Sequence[str] | None) -> DataFrame:
    def start():
        search = searcher()

        def work(texts):
            found = list(search(texts))
            return [[n for n, _, _ in found],
                    [[dict(start=a, end=b) for a, b in ranges] for _, ranges, _ in found],
                    [names for _, _, names in found]]
        return work

    return per_text(docs, text, f"n_words long, hits {RANGES}, items array<string>", start, keep)


def _find_in_parts(docs: DataFrame, text: str, parts: DataFrame, n_parts: int, window: int,
                   keep: Sequence[str] | None) -> DataFrame:
    """Search for one part of the items after the other; each part's hits are stored and then merged by row."""
    workspace = Workspace(docs.sparkSession)
    rows = workspace.store(docs.withColumn("__row", F.monotonically_increasing_id()))
    hits = [workspace.store(_find(rows, text, _searcher(parts, part, window), ["__row"]).filter("size(hits) > 0"))
            for part in range(n_parts)]
    merged = reduce(DataFrame.union, hits).groupBy("__row").agg(
        F.flatten(F.collect_list("hits")).alias("__hits"), F.flatten(F.collect_list("items")).alias("__items"))
    merge = F.udf(lambda ranges: merge_ranges([(r["start"], r["end"]) for r in ranges]), RANGES)
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "hits", "items")]
    return rows.join(merged.withColumn("__hits", merge("__hits")), "__row", "left").select(
        *[F.col(f"`{c}`") for c in kept],
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("__hits", F.array().cast(RANGES)).alias("hits"),
        F.array_sort(F.array_distinct(F.coalesce("__items", F.array().cast("array<string>")))).alias("items"))


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 10,
                       keep: Sequence[str] | None = None,
                       part_words: int = MAX_PART_WORDS) -> DataFrame:
    """Mark the words of each text that repeat ``window`` consecutive words of a test item.

    An item with fewer words counts where it stands whole. Adds ``n_words``,
    ``hits`` (merged word ranges, end exclusive) and ``items`` (sorted distinct
    ids, as strings, of the items met). Null and empty texts have no words. An
    item without id marks words but is not named; empty items match nothing.

    The items are searched for in parts of at most ``part_words`` words, one
    after the other, so neither a task nor the driver holds more than one part.
    """
    parts, n_parts = _item_parts(items, item_id, item_text, window, part_words)
    if n_parts > 1:
        return _find_in_parts(docs, text, parts, n_parts, window, keep)
    return _find(docs, text, _searcher(parts, 0, window), keep)


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10,
                  max_coverage: float = 0.5, part_words: int = MAX_PART_WORDS) -> DataFrame:
    """Cut passages of test items out of the texts and drop texts that mostly consist of them.

    A passage goes when it repeats ``window`` consecutive words of an item; a
    document goes when more than ``max_coverage`` of its words are hit. All
    other rows stay, with the input's columns; null and empty texts stay as they are.
    """
    parts, n_parts = _item_parts(items, item_id, item_text, window, part_words)
    if n_parts > 1:
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
        found = _find_in_parts(rows, "text", parts, n_parts, window, None)
        n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
        cut = F.udf(lambda value, ranges: cut_words(value.encode(), [(r["start"], r["end"]) for r in ranges]).decode()
                    if ranges else value)
        return found.filter(n_hit <= max_coverage * F.col("n_words")).select(
            *[cut("text", "hits").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
    searcher = _searcher(parts, 0, window)

    def start():
        search = searcher()

        def work(texts):
            cut, mostly = [], []
            for value, (n_words, ranges, _) in zip(texts, search(texts), strict=True):
                cut.append(cut_words(value, ranges) if ranges else value)
                mostly.append(sum(b - a for a, b in ranges) > max_coverage * n_words)
            return [cut, mostly]
        return work

    found = per_text(docs, text, f"`{text}` string, __contaminated boolean", start)
    return found.filter("not __contaminated").select(*[F.col(f"`{c}`") for c in docs.columns])
