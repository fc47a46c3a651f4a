"""Data-quality reports over the raw extracts, as sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import pad_single_digit, trim_space
from cohortlab.functions.dates import birth_year
from cohortlab.operators.joins import sized_broadcast

STUDENT = "ranycsid"


def birth_year_from_dob(student_years_raw: DataFrame) -> DataFrame:
    """Birth year of each distinct non-null birth-date text (NULL when invalid)."""
    texts = student_years_raw.select("dob").where(F.col("dob").isNotNull()).distinct()
    return texts.select("dob", birth_year("dob").alias("birth_year"))


def extract_quality_report(student_years_raw: DataFrame, schools: DataFrame) -> DataFrame:
    """Dirty-row counts per extract year.

    Every flag but one is a property of the row alone: identical rows are
    collapsed with a multiplicity (combined map-side, so a heavily repeated
    row or key costs one partial row per task), flagged, and summed per
    extract year with that multiplicity. Corrected pairs come from each
    pair's set of extract years (bounded by the number of extracts), built by
    one (student, year) aggregate that is also combined map-side.
    """
    cols = student_years_raw.columns
    known = sized_broadcast(schools.select(F.upper(trim_space("dbn")).alias("_known")).distinct())
    rows = student_years_raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rows = (rows
            .join(known.withColumnRenamed("_known", "_oct"),
                  F.upper(trim_space(F.col("dbnoct"))) == F.col("_oct"), "left")
            .join(known.withColumnRenamed("_known", "_jun"),
                  F.upper(trim_space(F.col("dbnjun"))) == F.col("_jun"), "left"))
    grade = pad_single_digit(trim_space(F.col("doeglvoct")))
    bad_grade = F.coalesce(~grade.rlike(r"^[0-9]{2}$"), F.lit(True))
    bad_dob = birth_year("dob").isNull()
    unknown = ((F.col("dbnoct").isNotNull() & F.col("_oct").isNull())
               | (F.col("dbnjun").isNotNull() & F.col("_jun").isNull()))
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    per_file = rows.groupBy("file_year").agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
        weighted(F.col("file_year") > F.col("year")).alias("late_rows"),
        weighted(bad_grade).alias("bad_grade_rows"),
        weighted(bad_dob).alias("bad_dob_rows"),
        weighted(unknown).alias("unknown_school_rows"))
    # A pair appears in at most one row per extract year, so its set of
    # extract years is small whatever the number of rows; every year after
    # the first is a correction of the pair.
    pairs = student_years_raw.groupBy(STUDENT, "year").agg(
        F.collect_set("file_year").alias("_files"))
    corrected = (pairs.select(F.explode(F.array_remove("_files", F.array_min("_files")))
                              .alias("file_year"))
                 .groupBy("file_year").agg(F.count(F.lit(1)).alias("corrected_pairs")))
    return (per_file.join(corrected, "file_year", "left")
            .select("file_year", "rows", "exact_repeats", "late_rows",
                    F.coalesce("corrected_pairs", F.lit(0)).cast("long").alias("corrected_pairs"),
                    "bad_grade_rows", "bad_dob_rows", "unknown_school_rows"))
