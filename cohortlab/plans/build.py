"""Lazy assembly of the study's tables from one input folder.

:class:`StudyBuild` names each intermediate table once; every job takes the
frames it needs from it. Nothing is computed until a job asks for a frame,
and Spark plans each job as one query over the raw tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, StudyConfig
from cohortlab.plans import cleaning, cohort, frames
from cohortlab.sources.sinks import write_table
from cohortlab.sources.tables import StudyTables, load_study_tables
from cohortlab.sources.versions import publish_version


class StudyBuild:
    def __init__(self, spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT,
                 tables: StudyTables | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self._tables = tables

    @cached_property
    def tables(self) -> StudyTables:
        return self._tables or load_study_tables(self.spark, self.data_dir)

    @cached_property
    def clean_result(self) -> cleaning.CleanResult:
        return cleaning.clean_student_years(self.tables.student_years)

    @property
    def clean(self) -> DataFrame:
        return self.clean_result.clean

    @cached_property
    def eligible(self) -> DataFrame:
        return cohort.eligible_student_years(self.clean, self.cfg)

    @cached_property
    def panel(self) -> DataFrame:
        return cohort.student_panel(self.eligible, self.cfg)

    @cached_property
    def features(self) -> DataFrame:
        return cohort.student_features(self.eligible, self.cfg)

    @cached_property
    def profiles(self) -> DataFrame:
        return cleaning.school_profiles(self.tables.schools)

    @cached_property
    def school_rows(self) -> DataFrame:
        return cohort.student_school(self.features, self.profiles)

    @cached_property
    def college_clean(self) -> DataFrame:
        return cleaning.clean_college_records(self.tables.college_records)

    @cached_property
    def college_rows(self) -> DataFrame:
        return cohort.student_college(self.school_rows, self.college_clean,
                                      self.tables.excluded_students, self.cfg)

    @cached_property
    def lasso_frame(self) -> DataFrame:
        return frames.lasso_frame(self.features, self.cfg)

    @cached_property
    def mixed_frame(self) -> DataFrame:
        return frames.mixed_frame(self.school_rows, self.cfg)

    @cached_property
    def forest_frame(self) -> DataFrame:
        return frames.forest_frame(self.college_rows, self.cfg)


def write_study_tables(build: StudyBuild, out_dir: str) -> DataFrame:
    """Write the study's tables as a new version under ``out_dir`` and count each as stored.

    The quarantined rows lie beside them. Each stored table is what the next
    ones are built from, so the extracts are cleaned once.
    """
    spark, version = build.spark, f"v-{uuid.uuid4().hex}"
    stored = {}

    def store(name: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = f"{out_dir}/{version}/{name}"
        write_table(rows, path, partition_by)
        stored[name] = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        return stored[name]

    clean = store("clean_student_years", build.clean, ["year"])
    quarantine = cleaning.quarantine_beside(build.tables.student_years, clean)
    write_table(quarantine, f"{out_dir}/{version}/quarantined_students")
    build.clean_result = cleaning.CleanResult(clean, quarantine)
    build.college_clean = store("clean_college_records", build.college_clean)
    build.profiles = store("school_profiles", build.profiles)
    store("student_panel", build.panel)
    build.features = store("student_features", build.features)
    build.school_rows = store("student_school", build.school_rows)
    store("student_college", build.college_rows)
    publish_version(spark, out_dir, version)

    def counted(name: str, rows: DataFrame) -> DataFrame:
        students = F.count_distinct("ranycsid") if "ranycsid" in rows.columns else F.lit(None).cast("long")
        return rows.agg(F.count(F.lit(1)).alias("rows"), students.alias("students")).select(
            F.lit(name).alias("table"), "rows", "students")

    return reduce(DataFrame.union, [counted(name, rows) for name, rows in stored.items()])
