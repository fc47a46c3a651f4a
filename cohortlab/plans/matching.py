"""Effect of a condition, by comparing those who have it with otherwise similar ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.models.lasso import score_logistic
from cohortlab.models.logistic import fit_logistic
from cohortlab.session import reliable_checkpoint


def nearest_untreated(chances: DataFrame) -> DataFrame:
    """Add ``below`` and ``above``: the nearest chances on either side at which there are untreated rows.

    ``chances`` has one row per ``chance``, with the number of rows that are
    ``untreated``. The chances are sorted in ranges; within a range the
    neighbours come from a window, and where it has none, from the nearest
    range that has any. A chance with untreated rows is its own neighbour.
    """
    ranged = reliable_checkpoint(chances.repartitionByRange("chance").withColumn("part", F.spark_partition_id()))
    has = F.when(F.col("untreated") > 0, F.col("chance"))
    parts = ranged.groupBy("part").agg(F.min(has).alias("first"), F.max(has).alias("last"))
    order = Window.orderBy("part")  # one row for each range
    edges = parts.select("part", F.last("last", True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.first("first", True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    inside = Window.partitionBy("part").orderBy("chance")
    return ranged.withColumn("below", F.last(has, True).over(inside.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("above", F.first(has, True).over(inside.rowsBetween(0, Window.unboundedFollowing))) \
        .join(F.broadcast(edges), "part") \
        .withColumns({"below": F.coalesce("below", "before"), "above": F.coalesce("above", "after")}) \
        .drop("part", "before", "after")


def matched_effect(rows: DataFrame, treatment: str, outcome: str, features: Sequence[str]) -> DataFrame:
    """Compare treated rows with the untreated ones whose chance of treatment lies nearest.

    The chance comes from a logistic regression of ``treatment`` (0/1) on the
    features. Untreated rows that lie equally near are averaged, and may serve
    for many treated ones. Returns, for the outcome and each feature, the plain
    mean of both groups, the mean over the comparisons, and the difference
    between treated and matched rows; all that needs an empty group is NULL.
    """
    measures = [outcome, *features]
    rows = reliable_checkpoint(rows.select(treatment, *measures))
    treated = F.col(treatment) == 1
    counts = rows.agg(F.count_if(treated).alias("treated"), F.count_if(~treated).alias("untreated")).first()
    coef = [0.0] * (len(features) + 1)
    if counts.treated and counts.untreated:
        coef = fit_logistic(rows, features, treatment).coef[0].tolist()
    scored = score_logistic(rows, dict(zip(["intercept", *features], coef)), "chance")
    chances = reliable_checkpoint(scored.groupBy("chance").agg(
        F.count_if(treated).alias("treated"), F.count_if(~treated).alias("untreated"),
        *[F.sum(F.when(treated, F.col(m)).cast("double")).alias(f"treated_{m}") for m in measures],
        *[F.sum(F.when(~treated, F.col(m)).cast("double")).alias(f"untreated_{m}") for m in measures]))

    asked = nearest_untreated(chances.select("chance", "treated", "untreated")).where("treated > 0")
    near = F.when(F.col("above").isNull() | (F.col("chance") - F.col("below") < F.col("above") - F.col("chance")), F.array("below")) \
        .when(F.col("below").isNull() | (F.col("chance") - F.col("below") > F.col("above") - F.col("chance")), F.array("above")) \
        .otherwise(F.array_distinct(F.array("below", "above")))
    pool = chances.select(F.col("chance").alias("near"), F.col("untreated").alias("n"), *[f"untreated_{m}" for m in measures])
    comparisons = asked.select("chance", "treated", F.explode(near).alias("near")).join(pool, "near").groupBy("chance").agg(
        F.first("treated").alias("treated"), *[(F.sum(f"untreated_{m}") / F.sum("n")).alias(m) for m in measures])
    plain = chances.agg(*[(F.sum(f"{side}_{m}") / F.sum(side)).alias(f"{side}_{m}")
                          for side in ("treated", "untreated") for m in measures])
    matched = comparisons.agg(*[(F.sum(F.col(m) * F.col("treated")) / F.sum("treated")).alias(f"matched_{m}") for m in measures])
    whole = plain.join(F.broadcast(matched))  # one row each
    table = reduce(DataFrame.union, [whole.select(F.lit(m).alias("measure"), F.col(f"treated_{m}").alias("treated"),
                                                  F.col(f"untreated_{m}").alias("untreated"),
                                                  F.col(f"matched_{m}").alias("matched")) for m in measures])
    return table.withColumn("difference", F.col("treated") - F.col("matched"))
