"""Merkle manifest of a dataset: one tree per source under a common root, with proofs for rows.

Runs of up to 16 consecutive nodes are hashed into their parent until one node
remains. Digests are hexadecimal SHA-256 text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.texts import Workspace

RUN = 16
#: Leaves that one partition proves together: two levels of a tree.
BLOCK = RUN * RUN


def row_digest(values: Sequence[Column]) -> Column:
    """Hash a row's values in order: ``-`` for null, else the length in bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def number_rows(df: DataFrame, order: Sequence[str], name: str, workspace: Workspace) -> DataFrame:
    """Add each row's rank from 0 over the whole table, sorted in ranges by many tasks."""
    ranged = workspace.store(df.repartitionByRange(*order).sortWithinPartitions(*order)
                             .withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", 33)
    sizes = ranged.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = workspace.store(sizes.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    return ranged.join(F.broadcast(before), part == F.col("__part")) \
        .withColumn(name, F.col("__before") + F.col("__at") - F.shiftleft(part, 33)).drop("__at", "__part", "__before")


def _levels(leaves: DataFrame, workspace: Workspace) -> list[DataFrame]:
    """Hash trees level by level; rows hold tree, place, digest, and the size of their level."""
    levels = [leaves]
    while levels[-1].filter("size > 1").limit(1).count():
        runs = levels[-1].filter("size > 1").groupBy("tree", F.floor(F.col("place") / RUN).alias("place")) \
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"), F.first("size").alias("size"))
        levels.append(workspace.store(runs.select(
            "tree", "place", F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
            F.ceil(F.col("size") / RUN).alias("size"))))
    return levels


class Manifest(NamedTuple):
    """A dataset's trees as stored tables.

    ``leaves`` are the input rows with ``tree`` (their source's number), ``place``
    in it and ``size`` (its leaves). ``nodes`` hold every digest by tree, level
    and place; tree -1 stands over the roots of all others. ``trees`` is their number, ``root`` their common root.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def build_manifest(rows: DataFrame, source: str = "source", key: str = "doc_id", digest: str = "leaf") -> Manifest:
    """Build the trees over rows that hold a digest each, by source and in the order of their keys.

    Null sources and keys come first; rows with equal keys are ordered by
    digest. Without rows there is no root. ``tree``, ``place`` and ``size``
    replace input columns of these names.
    """
    workspace = Workspace(rows.sparkSession)
    named = rows.drop("tree", "place", "size")
    ranked = number_rows(workspace.store(named), [source, key, digest], "place", workspace)
    groups = ranked.groupBy(F.col(source).alias("__source")).agg(F.min("place").alias("__first"), F.count("*").alias("size"))
    groups = workspace.store(number_rows(workspace.store(groups), ["__first"], "tree", workspace))
    leaves = workspace.store(ranked.join(groups, F.col(source).eqNullSafe(F.col("__source")))
                             .withColumn("place", F.col("place") - F.col("__first")).drop("__source", "__first"))
    levels = _levels(leaves.select("tree", "place", F.col(digest).alias("digest"), "size"), workspace)
    trees = groups.count()
    roots = [n.filter("size = 1") for n in levels]
    top = roots[0]
    for more in roots[1:]:
        top = top.union(more)
    upper = _levels(workspace.store(top.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                               F.lit(trees).cast("long").alias("size"))), workspace)
    nodes = None
    for tree in (levels, upper):
        for level, table in enumerate(tree):
            found = table.select("tree", F.lit(level).alias("level"), "place", "digest")
            nodes = found if nodes is None else nodes.union(found)
    root = upper[-1].filter("size = 1").first()
    return Manifest(leaves, nodes, trees, root and root.digest)


def _climb(tree: int, size: int, trees: int) -> Iterator[tuple[int, int, int]]:
    """Yield (tree, level, nodes) for the levels from a tree's leaves up to the common root."""
    for number, nodes in ((tree, size), (-1, trees)):
        level = 0
        while nodes > 1:
            yield number, level, nodes
            nodes, level = -(-nodes // RUN), level + 1


def missing_nodes(tree: int, size: int, trees: int, places: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the fewest nodes (tree, level, place) from which, with the given leaves, all their paths follow."""
    known = set(places)
    for number, level, nodes in _climb(tree, size, trees):
        if number < 0 and level == 0:
            known = {tree}
        runs = {place // RUN for place in known}
        yield from ((number, level, place) for run in sorted(runs)
                    for place in range(run * RUN, min(run * RUN + RUN, nodes)) if place not in known)
        known = runs


def expand_proofs(tree: int, size: int, trees: int, leaves: dict[int, str],
                  fetched: dict[tuple[int, int, int], str]) -> dict[int, list[str]]:
    """Return each leaf's proof: for each level, the digests of the other nodes in its run, joined.

    Nodes between the leaves and the fetched ones are derived once for all.
    """
    known, above = dict(leaves), {place: place for place in leaves}
    proofs: dict[int, list[str]] = {place: [] for place in leaves}
    for number, level, nodes in _climb(tree, size, trees):
        if number < 0 and level == 0:
            known, above = {tree: next(iter(known.values()))}, dict.fromkeys(above, tree)
        runs = {}
        for run in {place // RUN for place in known}:
            places = range(run * RUN, min(run * RUN + RUN, nodes))
            runs[run] = [known[p] if p in known else fetched[number, level, p] for p in places]
        others = {p: "".join(runs[p // RUN][:p % RUN] + runs[p // RUN][p % RUN + 1:]) for p in known}
        for leaf, place in above.items():
            proofs[leaf].append(others[place])
            above[leaf] = place // RUN
        known = {run: sha256("".join(digests).encode()).hexdigest() for run, digests in runs.items()}
    return proofs


def fold_proof(digest: str, tree: int, place: int, size: int, trees: int, proof: Sequence[str]) -> str:
    """Return the common root that follows from a leaf's digest, its place and its proof."""
    for (number, level, _), others in zip(_climb(tree, size, trees), proof, strict=True):
        at = 64 * ((tree if number < 0 and level == 0 else place) % RUN)
        place = (tree if number < 0 and level == 0 else place) // RUN
        digest = sha256(f"{others[:at]}{digest}{others[at:]}".encode()).hexdigest()
    return digest


def prove_rows(rows: DataFrame, manifest: Manifest, digest: str = "leaf", claimed: str | None = None) -> DataFrame:
    """Add ``proof`` and ``folded_root`` to rows of a manifest's leaves, all of them or any part.

    Rows are proven in blocks of neighbouring leaves. Each block works out which
    nodes it lacks, all blocks fetch theirs in one join, and the proofs of a
    block's rows are expanded from them. ``folded_root`` follows from the digest
    in column ``claimed`` (the leaf's own by default); it equals the manifest's
    root exactly if that digest is the leaf's.
    """
    trees = manifest.trees
    workspace = Workspace(rows.sparkSession)
    at = F.floor(F.col("place") / BLOCK)
    rows = rows.withColumn("__block", at)
    slim = rows.select("tree", "__block", "place", "size")

    def missing(table: pa.Table) -> pa.Table:
        tree, block, size = (table.column(c)[0].as_py() for c in ("tree", "__block", "size"))
        found = list(missing_nodes(tree, size, trees, table.column("place").to_pylist()))
        return pa.table({"owner": pa.array([tree] * len(found), pa.int64()), "__block": pa.array([block] * len(found), pa.int64()),
                         **{name: pa.array([f[k] for f in found], pa.int64()) for k, name in
                            enumerate(("tree", "level", "place"))}})

    wanted = workspace.store(slim.groupBy("tree", "__block").applyInArrow(
        missing, "owner long, __block long, tree long, level long, place long"))
    fetched = workspace.store(wanted.join(manifest.nodes, ["tree", "level", "place"]))
    kept = [f for f in rows.schema.fields if f.name not in ("proof", "folded_root", "__block")]
    names = [f.name for f in kept]

    def prove(table: pa.Table, nodes: pa.Table) -> pa.Table:
        places, digests = table.column("place").to_pylist(), table.column(digest).to_pylist()
        tree, size = table.column("tree")[0].as_py(), table.column("size")[0].as_py()
        known = dict(zip(zip(*(nodes.column(c).to_pylist() for c in ("tree", "level", "place")), strict=True),
                         nodes.column("digest").to_pylist(), strict=True))
        proofs = expand_proofs(tree, size, trees, dict(zip(places, digests, strict=True)), known)
        roots = [fold_proof(d, tree, p, size, trees, proofs[p])
                 for p, d in zip(places, table.column(claimed or digest).to_pylist(), strict=True)]
        return table.select(names).append_column("proof", pa.array([proofs[p] for p in places], pa.list_(pa.string()))) \
            .append_column("folded_root", pa.array(roots, pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.groupBy("tree", "__block").cogroup(fetched.groupBy("owner", "__block")).applyInArrow(
        prove, f"{schema}, proof array<string>, folded_root string")
