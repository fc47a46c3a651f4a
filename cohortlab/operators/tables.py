"""Table operators with the study's missing-value rules, as the cohort build uses them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_pairs(a: str, b: str) -> Column:
    """Aggregate: the number of distinct (a, b) pairs; all pairs with a NULL side count as one."""
    known = F.col(a).isNotNull() & F.col(b).isNotNull()
    return (F.size(F.collect_set(F.when(known, F.struct(a, b))))
            + F.max(F.when(known, 0).otherwise(1))).cast("long")


def strict_max(column: str) -> Column:
    """Aggregate: the largest value, or NULL when any value is NULL."""
    return F.when(F.count(column) == F.count(F.lit(1)), F.max(column))


def keep_groups_where(df: DataFrame, key: str, column: str, value) -> DataFrame:
    """All rows of groups whose smallest ``column`` equals ``value``."""
    w = Window.partitionBy(key)
    return (df.withColumn("_group_min", F.min(column).over(w))
            .where(F.col("_group_min") == F.lit(value)).drop("_group_min"))


def union_fill(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by name; columns absent from a frame become NULL."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def repeat_rows(df: DataFrame, counts: Column, value: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row once per unit of a count, tagging the copy with a value.

    ``counts`` is an array of ``struct(value, n)``: the row is emitted ``n``
    times with ``value`` in column ``value``, for each struct in turn. Copies
    are generated in blocks of at most ``chunk`` rows, so a row repeated a
    billion times never builds a billion-element array in one task's memory.
    """
    pair = F.explode(counts).alias("_pair")
    n = F.col("_pair.n").cast("long")
    blocks = F.when(n > 0, F.sequence(F.lit(0).cast("long"),
                                      F.ceil(n / F.lit(chunk)).cast("long") - 1))
    blocked = (df.select("*", pair)
               .select("*", F.explode(blocks).alias("_block")))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_block") * chunk)
    out = blocked.select("*", F.explode(F.array_repeat(F.col("_pair.value"), size.cast("int")))
                         .alias(value))
    return out.drop("_pair", "_block")
