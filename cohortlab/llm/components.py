"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import Workspace

#: Edges that a task gets, as far as there are as many, and nodes whose paths it shortens together.
EDGES_TOGETHER = 1 << 18


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link all nodes that a task's edges connect to the least of them, some edges at a time."""
    least: dict = {}

    def root(node):
        while (above := least.setdefault(node, node)) != node:
            least[node] = node = least[above]
        return node

    def links() -> pa.RecordBatch:
        found = [(node, root(node)) for node in list(least)]
        found = [pair for pair in found if pair[0] != pair[1]]
        least.clear()
        return pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], kind) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        kind = batch.column(0).type
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((root(a), root(b)))
            least[high] = low
        if len(least) >= EDGES_TOGETHER:
            yield links()
    if least:
        yield links()


def _to_least_neighbour(edges: DataFrame, workspace: Workspace, both_ways: bool, tasks: int) -> DataFrame:
    """Link each node's neighbours (and itself) to the least of them.

    ``edges`` go from a larger to a smaller node. With ``both_ways`` the larger
    neighbours of every node are relinked, otherwise the smaller ones. The
    minima are stored first, so that both sides of the join are shuffled for it
    and Spark can split the rows of a node with very many neighbours.
    """
    if both_ways:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        around = around.filter("b > a")
    else:
        around = edges
        least = around.groupBy("a").agg(F.min("b").alias("least"))
    moved = around.join(workspace.store(least.coalesce(tasks)), "a").select(F.col("b"), "least")
    if not both_ways:
        moved = moved.union(least.select(F.col("a").alias("b"), "least"))
    return moved.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().coalesce(tasks)


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (node, component) for every node of the edges (a, b); a component is its least node.

    Alternates three steps until nothing changes: shorten the paths within each
    task's edges, link every node's larger neighbours to its least neighbour,
    then its smaller ones. The number of steps grows with the logarithm of the
    longest chain, and no step has more edges than the first. Each step is a
    stored table, in as few files as its edges need.
    """
    edges = workspace.store(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = edges.count() // EDGES_TOGETHER + 1
    state = None
    while True:
        edges = workspace.store(edges.coalesce(tasks).mapInArrow(_shorten, edges.schema))
        edges = workspace.store(_to_least_neighbour(edges, workspace, True, tasks))
        edges = workspace.store(_to_least_neighbour(edges, workspace, False, tasks))
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
