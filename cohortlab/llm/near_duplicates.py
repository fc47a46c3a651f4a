"""Near-duplicate documents: SimHash fingerprints linked within a small bit distance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.texts import Workspace, per_text

BITS = 64
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Return the SimHash of a text's word shingles as a signed 64-bit number.

    A bit is set when more than half of the shingles' XXH64 hashes have it. A
    text with fewer words is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    counts = np.zeros(BITS, np.int64)
    while block := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, BLOCK)]:
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    over_half = 2 * counts > len(words) - shingle + 1
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def add_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3,
                    keep: Sequence[str] | None = None) -> DataFrame:
    """Add each text's ``fingerprint``; null and empty texts have fingerprint 0."""
    return per_text(docs, text, "fingerprint long",
                    lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]], keep)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


class Ring:
    """Segments of a fingerprint on a ring, with the differences a chain of them may have.

    If two fingerprints differ in at most ``max_bits`` of their bits, then from
    some segment on every chain of k consecutive segments differs in at most
    k * max_bits / segments of them. Chains whose budget is below one bit must
    be equal, so they serve as the key under which fingerprints meet; longer
    chains prune the candidates before the whole fingerprints are compared.
    """

    def __init__(self, max_bits: int, segments: int | None = None) -> None:
        self.max_bits = max_bits
        self.segments = segments or 2 * max_bits + 1
        if self.segments <= max_bits:
            raise ValueError("there must be more segments than differing bits")
        edges = [BITS * k // self.segments for k in range(self.segments + 1)]
        self.parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]

    def chain(self, start: int, length: int) -> int:
        """Return the bits of ``length`` segments from ``start`` on, as a signed mask."""
        return _signed(sum(self.parts[(start + k) % self.segments] for k in range(length)))

    def budget(self, length: int) -> int:
        return length * self.max_bits // self.segments

    def keys(self, value: Column) -> Column:
        """Return one (start, part) for each segment: its longest chain that must be equal."""
        equal = max(k for k in range(1, self.segments + 1) if not self.budget(k))
        return F.array(*[F.struct(F.lit(s).alias("start"),
                                  value.bitwiseAND(F.lit(self.chain(s, equal))).alias("part"))
                         for s in range(self.segments)])

    def within_budgets(self, start: Column, a: Column, b: Column) -> Column:
        """Test the chains from ``start`` on, the last of which is the whole fingerprint."""
        differ = a.bitwiseXOR(b)

        def chains(s: int) -> Column:
            return reduce(Column.__and__, [
                F.bit_count(differ.bitwiseAND(F.lit(self.chain(s, k)))) <= self.budget(k)
                for k in range(1, self.segments + 1) if self.budget(k)])

        return reduce(Column.__or__, [(start == s) & chains(s) for s in range(self.segments)])


def link_fingerprints(values: DataFrame, max_bits: int, workspace: Workspace,
                      dense: int = 50, segments: int | None = None) -> DataFrame:
    """Return links (a, b) that join all distinct fingerprints within ``max_bits`` bits.

    Fingerprints that share a key of the ring are compared pair by pair. Where
    more than ``dense`` share one, each of them lists the values within half the
    distance instead: two fingerprints are within ``max_bits`` exactly if their
    lists meet, and few can meet in one value. Such links lead to one of those
    that meet, so their number stays in proportion to the fingerprints.
    """
    if max_bits == 0:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    ring = Ring(max_bits, segments)
    keyed = values.select("fingerprint", F.explode(ring.keys(F.col("fingerprint"))).alias("key")) \
        .select("fingerprint", "key.*")
    company = workspace.store(keyed.groupBy("start", "part").agg(F.count("*").alias("n")).filter("n > 1"))
    met = workspace.store(keyed.join(company, ["start", "part"]))

    few = met.filter(F.col("n") <= dense)
    left = few.select("start", "part", F.col("fingerprint").alias("a"))
    right = few.select("start", "part", F.col("fingerprint").alias("b"))
    pairs = left.join(right, ["start", "part"]).filter(
        (F.col("a") < F.col("b")) & ring.within_budgets(F.col("start"), F.col("a"), F.col("b"))) \
        .select("a", "b")

    flips = [_signed(sum(1 << bit for bit in bits))
             for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    around = met.filter(F.col("n") > dense).select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.transform(
            F.array(*map(F.lit, flips)), lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("value"))
    meeting = around.groupBy("value").agg(F.collect_set("fingerprint").alias("all")).filter("size(all) > 1")
    through = meeting.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).filter("a <> b")
    return pairs.union(through).distinct()


def add_component(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                  max_bits: int = 2, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, ``root`` and ``component_id``: the least id that near copies lead to.

    Links join texts whose fingerprints differ in at most ``max_bits`` bits;
    components follow chains of links. Equal texts, and all texts without words,
    share a fingerprint. Rows without id belong to components but do not name
    them; a component of such rows alone has a null id, and only its ``root``, a
    fingerprint, tells it apart. Every row is kept.
    """
    workspace = Workspace(docs.sparkSession)
    marked = workspace.store(add_fingerprint(docs, text, shingle, keep))
    named = marked.groupBy("fingerprint").agg(F.min(f"`{doc_id}`").alias("least"))
    links = link_fingerprints(named, max_bits, workspace)
    linked = workspace.store(connected_components(links, workspace))
    named = workspace.store(named.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    smallest = workspace.store(named.groupBy("component").agg(F.min("least").alias("component_id")))
    names = workspace.store(named.join(smallest, "component").select(
        "fingerprint", F.col("component").alias("root"), "component_id"))
    return marked.drop("root", "component_id").join(names, "fingerprint")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each component of near copies: the one with the least id.

    Of repeated rows with that id one stays. A component whose rows all lack an
    id keeps one of them. The columns are the input's. Rows are told apart by a
    digest of id and text, so that texts are shuffled once, for the last step.
    """
    workspace = Workspace(docs.sparkSession)
    digest = F.md5(F.concat(F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit("")), F.lit("\n"),
                            F.coalesce(f"`{text}`", F.lit(""))))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       digest.alias("digest")).dropDuplicates(["digest"])
    slim = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("body"),
                       digest.alias("digest"))
    found = add_component(slim, "id", "body", shingle, max_bits, keep=["id", "digest"])
    nameless = F.when(F.col("component_id").isNull(), F.col("root"))
    chosen = found.groupBy("component_id", nameless.alias("nameless")) \
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("least"))
    chosen = workspace.store(chosen.select(F.col("least.digest").alias("digest")))
    return rows.join(chosen, "digest", "left_semi").select("row.*")
