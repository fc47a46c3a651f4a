"""Yearly school summaries that merge: any span of years is answered without the student rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch sizes: 2^14 registers err by 0.8%, 800 kept values by under half a percent of the rows.
STUDENT_REGISTERS = 14
ABSENCE_VALUES = 800


def summarize_years(clean: DataFrame) -> DataFrame:
    """One summary per June school and year: rows, and sketches of the students and of their days absent."""
    return clean.where(F.col("dbnjun").isNotNull()).groupBy("dbnjun", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("ranycsid", STUDENT_REGISTERS).alias("students"),
        F.count("abstot").alias("known"), F.kll_sketch_agg_double("abstot", ABSENCE_VALUES).alias("absences"))


def answer_spans(summaries: DataFrame) -> DataFrame:
    """Every span between two years that occur: rows, distinct students and absence quantiles per school.

    A student present in several years of a span counts once. Schools without
    rows in a span are left out. Quantiles are NULL without a known absence.
    """
    years = summaries.select("year").distinct()
    spans = years.select(F.col("year").alias("first_year")).join(
        years.select(F.col("year").alias("last_year")), F.col("first_year") <= F.col("last_year"))
    merged = summaries.join(F.broadcast(spans), F.col("year").between(F.col("first_year"), F.col("last_year"))) \
        .groupBy("dbnjun", "first_year", "last_year").agg(
            F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students"),
            F.sum("known").alias("known"), F.kll_merge_agg_double("absences").alias("absences"))

    def quantile(share: float):
        return F.when(F.col("known") > 0, F.kll_sketch_get_quantile_double("absences", F.lit(share)))

    return merged.select("dbnjun", "first_year", "last_year", "rows", "students",
                         quantile(0.5).alias("abs_median"), quantile(0.9).alias("abs_p90"))
