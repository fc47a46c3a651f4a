"""Model frames: complete-case lasso frames and the all-binary forest frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, StudyConfig
from cohortlab.functions.columns import binarize_numeric
from cohortlab.operators.features import standardize
from cohortlab.plans.cohort import split_column
from cohortlab.sources.tables import SCHOOL_MEASURES

STUDENT = "ranycsid"

# The 14 student features of the lasso, in frame order.
LASSO_FEATURES = (
    "av_per_miss", "mn_num_sus", "num_schools", "hlang", "bplace", "gen", "eth",
    "any_pov", "any_shlt", "any_iep", "any_ell", "any_mvd", "age_diff", "any_repeats",
)
# The mixed model's student features: the lasso's without birthplace.
MIXED_STUDENT_FEATURES = tuple(f for f in LASSO_FEATURES if f != "bplace")
# School measures standardised over student rows before the mixed model.
SCALED_SCHOOL_MEASURES = ("sch_pop", "sch_ela", "sch_mth", "sch_princ_yrs")
# The 13 binary features of the forests, in formula order.
FOREST_FEATURES = (
    "days_miss", "num_sus", "num_sch", "hlang", "bplace", "gen", "eth_bin",
    "any_pov", "any_shlt", "any_iep", "any_ell", "age_diff", "any_repeats",
)


def binary_language(cfg: StudyConfig = DEFAULT):
    """0 for English ("NO" exactly), 1 otherwise (unknown "CE" included)."""
    return F.when(F.col("hlang") == cfg.english_language, 0).otherwise(1).cast("int")


def binary_birthplace(cfg: StudyConfig = DEFAULT):
    """0 when the code is at most "88" in byte order, else 1; compared as text."""
    return F.when(F.col("bplace") <= F.lit(cfg.domestic_birthplace_max), 0) \
        .otherwise(1).cast("int")


def binarize_codes(cfg: StudyConfig = DEFAULT) -> dict[str, Column]:
    """Binary language (1 = not English) and birthplace (1 = after "88" as text)."""
    return {"hlang": binary_language(cfg), "bplace": binary_birthplace(cfg)}


def _complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(columns))


def coded_students(features: DataFrame, cfg: StudyConfig = DEFAULT, carry: Sequence[str] = ()) -> DataFrame:
    """All students with the lasso's features, binary language and birthplace, and their split."""
    coded = features.withColumns({**binarize_codes(cfg), "split": split_column(cfg)})
    return coded.select(STUDENT, "split", "graduate", "frsh", *LASSO_FEATURES, *carry)


def lasso_frame(features: DataFrame, cfg: StudyConfig = DEFAULT,
                carry: Sequence[str] = ()) -> DataFrame:
    """Complete-case student frame with binary language and birthplace, split by cohort.

    Columns in ``carry`` are passed along and may be NULL.
    """
    out = _complete(coded_students(features, cfg, carry), ["graduate", "frsh", *LASSO_FEATURES])
    return out.where(F.col("split").isin("train", "test")).drop("frsh")


def standardized_school_measures(school_rows: DataFrame,
                                 columns: Sequence[str] = SCALED_SCHOOL_MEASURES) -> DataFrame:
    """Z-scores of school measures over student rows (sample deviation)."""
    scaled = standardize(school_rows, columns, prefix="z_")
    return scaled.select(STUDENT, *[f"z_{c}" for c in columns])


def mixed_frame(school_rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Complete-case student-and-school frame with four scaled school measures.

    Scaling is fitted on every student row before any row is dropped or
    split, as the study does.
    """
    scaled = standardize(school_rows, SCALED_SCHOOL_MEASURES)
    coded = scaled.withColumns({**binarize_codes(cfg), "split": split_column(cfg)})
    required = ["graduate", *LASSO_FEATURES, "mod_sch", "frsh", *SCHOOL_MEASURES]
    kept = _complete(coded, required).where(F.col("split").isin("train", "test"))
    return kept.select(STUDENT, "split", "graduate", *MIXED_STUDENT_FEATURES,
                       "mod_sch", *SCHOOL_MEASURES)


def forest_frame(college_rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """All-binary forest frame with both labels; repeated rows kept, NULLs kept."""
    split = (F.when(F.col("frsh") < cfg.test_cohort, "train")
             .when(F.col("frsh") == cfg.test_cohort, "test"))
    out = college_rows.select(
        STUDENT, split.alias("split"), F.col("graduate").cast("int").alias("graduate"),
        F.col("college").cast("int").alias("college"),
        binarize_numeric(F.col("mn_days_miss") >= 10).alias("days_miss"),
        binarize_numeric(F.col("mn_num_sus") > 0).alias("num_sus"),
        binarize_numeric(F.col("num_schools") > 1).alias("num_sch"),
        *[col.alias(name) for name, col in binarize_codes(cfg).items()],
        F.col("gen").cast("int").alias("gen"),
        binarize_numeric(F.col("eth").isin(3, 4)).alias("eth_bin"),
        "any_pov", "any_shlt", "any_iep", "any_ell",
        binarize_numeric(F.col("age_diff") != 0).alias("age_diff"), "any_repeats")
    return out.where(F.col("split").isNotNull())
