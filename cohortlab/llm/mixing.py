"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.texts import Workspace

#: Ranges of sampling keys in each doubling of the key. None holds over 1/1000 of a source.
RANGES = 256


def source_targets(sizes: DataFrame, weight: Column, max_epochs: int = 3) -> DataFrame:
    """Share the total size out by weight, no source above ``max_epochs`` times its size.

    ``sizes`` has one row per source with ``source`` and ``source_size``;
    ``weight`` may also use ``place``, the source's place by code point from 0,
    null last. What a source cannot take goes to the others by weight, until
    none is above its limit. Adds ``target``.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    so_far = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    sources = sizes.withColumn("place", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    sources = sources.withColumn("weight", weight.cast("double")) \
        .withColumn("limit", (max_epochs * F.col("source_size")).cast("double"))
    # If all sources before this one reach their limits, the others get so much for each unit of weight.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("rate", left / open_weight)
    fits = F.col("rate") * F.col("weight") <= F.col("limit")
    rate = F.min_by(F.when(fits, F.col("rate")), F.when(fits, F.col("limit") / F.col("weight"))).over(everything)
    return sources.select("source", "source_size", F.least("limit", F.coalesce(rate, F.lit(0.0)) * F.col("weight"))
                          .alias("target"))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
                quality: Column | None = None, weight: Column | None = None,
                max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Say how many copies of each document a mix takes, so that sources meet their targets.

    A source's documents are all taken as often as its target holds it whole.
    The rest of the target goes to a weighted sample: each document draws an
    exponential key divided by its ``quality``, and documents come in order of
    their keys while at least half of the next one fits. Then one document more,
    or one less, closes most of the gap that is left. Keys depend on ``seed``,
    id and size alone: reruns agree, and equal rows come in any order.

    Returns the columns of ``docs`` with ``size``, ``source_size``, ``target``
    and ``copies``. A null size counts as 0, a null quality as 1, and null
    sources form one source, the last. Weights are equal unless given
    (see ``source_targets``). Texts that only serve to compute ``size`` are
    better left out of the result with a later ``select``.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in added]
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 12) + 0.5) / 2.0**52
    quality = F.lit(1.0) if quality is None else F.greatest(F.coalesce(quality, F.lit(1.0)), F.lit(1e-9))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                       F.col(f"`{source}`").alias("source"), F.col(f"`{doc_id}`").alias("id"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"), quality.alias("quality"))
    workspace = Workspace(docs.sparkSession)
    rows = workspace.store(rows.select("row", "source", "id", "size", (-F.log(uniform) / F.col("quality")).alias("key"))
                           .withColumn("range", F.floor(F.log2("key") * RANGES))
                           .withColumn("at", F.monotonically_increasing_id()))

    ranges = workspace.store(rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, F.lit(1) if weight is None else weight, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before"))
    plan = workspace.store(before.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
                           .select("r.source", "range", "before", "source_size", "target"))

    placed = rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                                  & (F.col("d.range") == F.col("p.range"))) \
        .select("d.*", "before", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "id", "size", "at") \
        .rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    placed = workspace.store(placed.withColumn("epochs", epochs).withColumn(
        "extra", ((middle <= F.col("target") - F.col("epochs") * F.col("source_size"))
                  & (F.col("epochs") < max_epochs)).cast("int")))

    gaps = placed.groupBy("source").agg(
        (F.first("target") - F.sum((F.col("epochs") + F.col("extra")) * F.col("size"))).alias("gap"))
    gaps = workspace.store(gaps.filter("gap <> 0"))
    change = F.signum("gap").cast("int")
    left = F.abs(F.abs("gap") - F.col("size"))
    swap = placed.alias("d").join(gaps.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source"))) \
        .filter((F.col("extra") == F.when(change > 0, 0).otherwise(1)) & (F.col("epochs") < max_epochs)
                & (left < F.abs("gap"))) \
        .groupBy("d.source").agg(F.min(F.struct(left.alias("left"), F.col("key"), F.col("at"), change.alias("change")))
                                 .alias("best"))
    swap = workspace.store(swap.select(F.col("best.at").alias("at"), F.col("best.change").alias("change")))
    return placed.join(swap, "at", "left").withColumn(
        "copies", F.col("epochs") + F.col("extra") + F.coalesce("change", F.lit(0))) \
        .select("row.*", "size", "source_size", "target", "copies")
