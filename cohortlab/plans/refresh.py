"""A stored student feature table that yearly extracts keep up to date.

A student's features depend on that student's own rows only, so an extract
changes no features but those of its students. Only these are computed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, StudyConfig
from cohortlab.plans import cleaning, cohort
from cohortlab.session import reliable_checkpoint
from cohortlab.sources.sinks import write_table
from cohortlab.sources.versions import current_version, publish_version

STUDENT = "ranycsid"


def features_of(student_years: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Feature rows of the students in raw extract rows."""
    clean = cleaning.clean_student_years(student_years).clean
    return cohort.student_features(cohort.eligible_student_years(clean, cfg), cfg)


def publish_features(spark: SparkSession, table_root: str, features: DataFrame) -> None:
    """Write the features as a new version of the table and make it current."""
    version = f"v-{uuid.uuid4().hex}"
    write_table(features, f"{table_root}/{version}")
    publish_version(spark, table_root, version)


def read_features(spark: SparkSession, table_root: str) -> DataFrame:
    """The current version of the stored feature table."""
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no feature table at {table_root}")
    return spark.read.parquet(f"{table_root}/{version}")


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Students whose feature row is new, gone or changed, two NULLs counting as equal."""
    def rows(features: DataFrame, name: str) -> DataFrame:
        return features.select(STUDENT, F.struct(*cohort.FEATURE_COLUMNS).alias(name))

    change = (F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    return (rows(before, "before").join(rows(after, "after"), STUDENT, "full")
            .select(STUDENT, change.alias("change"), F.col("before.graduate").alias("graduate_before"),
                    F.col("after.graduate").alias("graduate_after"))
            .where(F.col("change").isNotNull()))


def refresh_features(spark: SparkSession, table_root: str, student_years: DataFrame,
                     extract_year: int, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Bring the stored table up to the extract of ``extract_year`` and return what changed.

    ``student_years`` holds that extract and the earlier ones. Refreshing again
    with the same extract changes nothing.
    """
    arrived = student_years.where(F.col("file_year") <= extract_year)
    students = arrived.where(F.col("file_year") == extract_year).select(STUDENT).distinct()
    stored = read_features(spark, table_root)
    fresh = reliable_checkpoint(features_of(arrived.join(students, STUDENT, "left_semi"), cfg))
    publish_features(spark, table_root,
                     stored.join(students, STUDENT, "left_anti").unionByName(fresh))
    return feature_changes(stored.join(students, STUDENT, "left_semi"), fresh)
