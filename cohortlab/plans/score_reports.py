"""Reports on fitted graduation models: by school, by student group and side by side.

They take rows that already carry the probability ``prob``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.evaluation import auc_by_group

AUDITED_ATTRIBUTES = ("gen", "eth", "any_pov", "any_shlt", "any_iep", "any_ell")


def school_effects(scored: DataFrame) -> DataFrame:
    """Graduates of each school beside the number that its students' features predict.

    Students without a school form a group of their own.
    """
    return scored.groupBy("split", "mod_sch").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(F.col("graduate") == 1).alias("graduates"),
        F.sum("prob").alias("expected"),
    ).withColumn("difference", F.col("graduates") - F.col("expected"))


def score_audit_by_group(scored: DataFrame,
                         attributes: Sequence[str] = AUDITED_ATTRIBUTES) -> DataFrame:
    """Graduation rate, mean probability and AUC for each value of each attribute."""
    values = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("int").alias("value")) for a in attributes]))
    rows = scored.select(values.alias("g"), "graduate", "prob").select("g.*", "graduate", "prob")
    rates = rows.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(F.col("graduate") == 1).alias("graduates"),
        F.avg("prob").alias("mean_prob"))
    areas = auc_by_group(rows, ["attribute", "value"], "prob", "graduate").alias("a")
    same = (F.col("r.attribute") == F.col("a.attribute")) & F.col("r.value").eqNullSafe(F.col("a.value"))
    return rates.alias("r").join(areas, same).select(
        "r.attribute", "r.value", "students", "graduates",
        (F.col("graduates") / F.col("students")).alias("grad_rate"), "mean_prob", "auc")


def compare_models(scored: DataFrame, scores: dict[str, Column],
                   without_probability: Sequence[str] = ()) -> DataFrame:
    """AUC and Brier score of several models on the same rows, one row per model.

    ``scores`` maps a model's name to its score column. The Brier score is NULL
    for models in ``without_probability``, whose scores only rank.
    """
    stacked = scored.select("graduate", F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), score.alias("score"))
        for name, score in scores.items()])).alias("s")).select("s.*", "graduate")
    brier = stacked.where(~F.col("model").isin(*without_probability)).groupBy("model").agg(
        F.avg(F.pow(F.col("score") - F.col("graduate"), 2)).alias("brier"))
    areas = auc_by_group(stacked, ["model"], "score", "graduate")
    models = scored.sparkSession.createDataFrame([(name,) for name in scores], "model string")
    return models.join(areas, "model", "left").join(brier, "model", "left").select(
        "model", "auc", "brier", F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).alias("n_neg"))
