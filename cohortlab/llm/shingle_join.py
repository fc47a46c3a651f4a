"""Jaccard join of documents on word shingles, by T-occurrence search in inverted lists.

Texts that can be linked are first brought together: their sets of shingles
agree on at least one of a number of segments, so only neighbourhoods of sets
that share segments are searched.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import blake2b
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.texts import Workspace, per_text
from cohortlab.operators.joins import sized_broadcast

#: An odd number whose powers tell a shingle's places apart.
_PLACES = 0x9E3779B97F4A7C15
#: Cost of probing a long list against merging it, which sets how many lists are long.
PROBE_COST = 0.0085
#: Sets of a neighbourhood searched together; more in neighbourhoods of over a thousand.
SEARCHED_TOGETHER = 64
#: Shingles of a large neighbourhood that are counted together.
COUNTED_TOGETHER = 1 << 20
#: Tables of two numbers a row are broadcast up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 2_000_000


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that sums of them no longer follow from sums of their parts."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Return the distinct hashes of a text's word shingles, sorted.

    A-Z count as lower case. A text with fewer words is one shingle; one
    without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    whole = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        whole += hashes[k:len(words) - size + 1 + k] * np.uint64(pow(_PLACES, k + 1, 1 << 64))
    return np.unique(_mix(whole))


@cache
def _size_class(n: int, percent: int) -> tuple[int, int]:
    """Return a size's class and the largest size in it; linked sets are at most one class apart."""
    number, low = 0, 1
    while (above := low * 100 // percent + 1) <= n:
        number, low = number + 1, above
    return number, above - 1


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Return keys of which two sets share one if their similarity reaches ``percent``.

    Shingles fall into segments by their hash. Linked sets differ in few
    shingles, fewer than there are segments, so some segments agree. As agreeing
    empty segments say nothing, there are more segments to allow for those, and
    a set with even more empty ones has a key that all such sets share. A set
    has keys for pairs in which it is the smaller and for those in which it is
    the larger one.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    number, most = _size_class(len(shingles), percent)
    sizes = [(number, most)]
    if number:
        smaller = 1
        for _ in range(number - 1):
            smaller = smaller * 100 // percent + 1
        sizes.append(_size_class(smaller, percent))
    keys = []
    for number, most in sizes:
        differ = most * (100 - percent) // percent
        spare = 2 + differ // 16
        count = differ + 1 + spare
        segment = shingles % np.uint64(count)
        order = np.argsort(segment, kind="stable")
        first = np.flatnonzero(np.diff(segment[order].astype(np.int64), prepend=-1))
        content = np.add.reduceat(shingles[order], first)
        keys.append(_mix(content + (segment[order][first] * np.uint64(1000) + np.uint64(number)) * np.uint64(_PLACES)))
        if count - len(first) > spare:
            keys.append(_mix(np.array([number], np.uint64)))
    return np.unique(np.concatenate(keys)).view(np.int64)


class InvertedLists:
    """Lists the sets that hold each shingle, and finds those that share enough with a query."""

    def __init__(self, sets: Sequence[list[int]], percent: int) -> None:
        self.sizes, self.percent = [len(s) for s in sets], percent
        self.lists: dict[int, list[int]] = {}
        for number, shingles in enumerate(sets):
            for s in shingles:
                self.lists.setdefault(s, []).append(number)

    def search(self, query: list[int], known: Sequence[bool] | None = None) -> Iterator[int]:
        """Yield the sets whose Jaccard similarity with the query reaches the percentage.

        The longest lists are set aside. Merging the short ones counts each
        set's occurrences; sets with enough of them are looked up in the long
        lists until the overlap is reached or out of reach. Sets for which
        ``known`` is true at that time are left out.
        """
        n, percent = len(query), self.percent
        lists = sorted((self.lists[s] for s in query if s in self.lists), key=len)
        least = -(-percent * n // 100)
        if not n or len(lists) < least:
            return
        aside = min(least - 1, int(least / (PROBE_COST * log(len(lists[-1])) + 1)))
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        for number, places in groupby(heapq.merge(*short)):
            found = sum(1 for _ in places)
            if found < least - aside or known and known[number]:
                continue
            needed = -(-percent * (n + self.sizes[number]) // (100 + percent))
            for left, ids in zip(range(len(long), 0, -1), long, strict=True):
                if found + left < needed:
                    break
                at = bisect_left(ids, number)
                found += at < len(ids) and ids[at] == number
            if found >= needed:
                yield number


def _links(percent: int):
    """Return the search of one block: links that connect its sets as all links would."""
    def search(table: pa.Table) -> pa.Table:
        ids, sides = table.column("set_id").to_pylist(), table.column("side").to_pylist()
        sets = [a.as_py() for a in table.column("shingles")]
        listed = [k for k, side in enumerate(sides) if side < 2]
        index = InvertedLists([sets[k] for k in listed], percent)
        group = {k: [k] for k in range(len(ids))}
        joined: list[tuple[str, str]] = []
        for k, side in enumerate(sides):
            if side == 1:
                continue
            known = [group[other] is group[k] for other in listed]
            for place in index.search(sets[k], known):
                other = listed[place]
                if group[other] is not group[k]:
                    joined.append((ids[k], ids[other]))
                    small, large = sorted((group[k], group[other]), key=len)
                    large.extend(small)
                    group.update(dict.fromkeys(small, large))
                    known = None
        return pa.table({"a": pa.array([a for a, _ in joined], pa.string()), "b": pa.array([b for _, b in joined], pa.string())})
    return search


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each set's shingles over its hood's ranges, one row for each range that gets some."""
    for batch in batches:
        rows = []
        for hood, set_id, ranges, shingles in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
            values = shingles.values.to_numpy(zero_copy_only=False)
            number = values.view(np.uint64) % np.uint64(ranges)
            order = np.argsort(number, kind="stable")
            first = np.flatnonzero(np.diff(number[order].astype(np.int64), prepend=-1))
            rows += [(hood, int(number[part[0]]), set_id, values[part]) for part in np.split(order, first[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4,
                                            (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())), strict=True)],
            names=["hood", "range", "set_id", "shingles"])


def _count_alone(table: pa.Table) -> pa.Table:
    """Count each set's shingles that no other set of the table has."""
    shingles = table.column("shingles").combine_chunks()
    owner = np.repeat(np.arange(len(shingles)), shingles.value_lengths().to_numpy(zero_copy_only=False))
    _, which, sets = np.unique(shingles.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
    alone = np.bincount(owner, sets[which] == 1, len(shingles)).astype(np.int64)
    return pa.table({"set_id": table.column("set_id"), "alone": pa.array(alone)})


def _can_link(sets: DataFrame, percent: int) -> DataFrame:
    """Drop sets of which so many shingles are in no other set of their hood that no link is left.

    A set is in one hood. Its shingles are counted in ranges, so that a hood of any size fits its tasks.
    """
    total = sets.groupBy("hood").agg(F.ceil(F.sum(F.size("shingles")) / COUNTED_TOGETHER).alias("ranges"))
    dealt = sets.join(total, "hood").select("hood", "set_id", "ranges", "shingles") \
        .mapInArrow(_deal, "hood long, range long, set_id string, shingles array<long>")
    alone = dealt.groupBy("hood", "range").applyInArrow(_count_alone, "set_id string, alone long") \
        .groupBy("set_id").agg(F.sum("alone").alias("alone"))
    return sets.join(alone, "set_id").filter((F.size("shingles") - F.col("alone")) * 100 >= F.size("shingles") * percent) \
        .select(*sets.columns)


def link_sets(sets: DataFrame, percent: int, workspace: Workspace) -> DataFrame:
    """Return links (a, b) that connect all sets as far as their similarity reaches ``percent``.

    ``sets`` hold ``hood``, ``set_id`` and ``shingles``; only sets of one hood are
    compared. Of large hoods, sets that cannot have a link go first. Then these
    hoods are cut into parts, and each pair of parts is searched by a group of
    its own, so that no task gets a whole one.
    """
    def sized(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hood").agg(F.count("*").alias("n")).filter("n > 1")

    large = sized_broadcast(workspace.store(sized(sets).filter(F.col("n") > SEARCHED_TOGETHER).select("hood")), BROADCAST_ROWS)
    linkable = workspace.store(_can_link(sets.join(large, "hood", "left_semi").select(*sets.columns), percent))
    sets = sets.join(large, "hood", "left_anti").select(*sets.columns).union(linkable)
    sizes = workspace.store(sized(sets))
    parts = F.ceil(F.col("n") / F.greatest(F.lit(SEARCHED_TOGETHER), 2 * F.sqrt("n"))).cast("int")
    dealt = sets.join(sizes, "hood").withColumn("parts", parts) \
        .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    # sides: 0 is listed and asks (a part with itself), 1 is listed, 2 asks
    blocks = dealt.select("hood", "set_id", "shingles", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")) \
        .select("hood", "set_id", "shingles", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side"))
    return blocks.groupBy("hood", "low", "high").applyInArrow(_links(percent), "a string, b string")


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, percent: int = 85,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``: the least id that links between similar texts lead to.

    Two texts are linked when ``percent`` of all distinct shingles in either are
    in both. Texts with equal sets are one set. Texts without words are linked
    with nothing. Rows without id belong to components but do not name them.
    Every row stays; a result column replaces an input column of the same name.
    """
    workspace = Workspace(docs.sparkSession)
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_shingles", "component_id")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{doc_id}`").alias("id"),
                       F.col(f"`{text}`").alias("body"), F.xxhash64(f"`{doc_id}`", f"`{text}`").alias("hash"))

    def digest(shingles: np.ndarray) -> str | None:
        return blake2b(shingles.tobytes(), digest_size=16).hexdigest() if len(shingles) else None

    def measure(texts):
        found = [shingle_set(t, shingle) for t in texts]
        return [[len(s) for s in found], [digest(s) for s in found]]

    def find_keys():
        seen = set()  # a task gives the keys of equal sets once

        def keys_of(texts):
            found = []
            for shingles in (shingle_set(t, shingle) for t in texts):
                set_id = digest(shingles)
                found.append((set_id, None if set_id in seen else segment_keys(shingles, percent)))
                seen.add(set_id)
            return list(zip(*found)) or [[], []]
        return keys_of

    def read_sets(texts):
        found = [shingle_set(t, shingle) for t in texts]
        return [[digest(s) for s in found], [s.view(np.int64) for s in found]]

    marked = workspace.store(per_text(rows, "body", "n_shingles long, set_id string", lambda: measure, ["row", "id", "hash"]))
    sets = workspace.store(marked.filter("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("least"), F.min("hash").alias("hash")))
    # The keys take more room than the texts' other measures, so they are shuffled once and never stored.
    keyed = per_text(rows, "body", "set_id string, keys array<long>", find_keys, []) \
        .select(F.xxhash64("set_id").alias("a"), F.explode("keys").alias("key"))
    met = keyed.select("a", F.min("a").over(Window.partitionBy("key")).alias("b"))
    hoods = connected_components(met, workspace).select("node", F.col("component").alias("hood"))

    # one text of each set that shares a key, for its shingles
    near = workspace.store(sets.join(hoods, F.xxhash64("set_id") == F.col("node")).select("hash", "hood"))
    bodies = rows.select("hash", "body").join(sized_broadcast(near, BROADCAST_ROWS), "hash").dropDuplicates(["hash"])
    members = workspace.store(per_text(bodies, "body", "set_id string, shingles array<long>", lambda: read_sets, ["hood"]))
    links = workspace.store(link_sets(members, percent, workspace))

    linked = connected_components(links, workspace)
    named = workspace.store(sets.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component")))
    smallest = workspace.store(named.groupBy("component").agg(F.min("least").alias("component_id")))
    names = workspace.store(named.join(smallest, "component").select("set_id", "component_id"))
    return marked.join(names, "set_id", "left").select(
        "row.*", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
