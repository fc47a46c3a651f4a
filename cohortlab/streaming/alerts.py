"""Early warnings: alerts on students, raised as the yearly extracts arrive."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, StudyConfig
from cohortlab.plans import cleaning
from cohortlab.plans.cohort import year_measures
from cohortlab.sources.sinks import write_table
from cohortlab.sources.tables import STUDENT_YEARS
from cohortlab.sources.versions import current_version, publish_version

ALERTS = "ranycsid string, alert string, file_year int, year int, dbnjun string"


def _shown_signs(rows: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Reduce student-year rows to what the alerts need, with a fingerprint of the whole row.

    ``signs``: in grade 9 or 10, two of many days missed, a suspension and a
    move within the year. ``may_vanish``: enrolled below the last grade.
    """
    signs = sum((F.coalesce(sign.cast("int"), F.lit(0)) for sign in
                 (F.col("missed") >= 10, F.col("sustot") > 0, F.col("mvd_mid") == 1)), F.lit(0))
    # A hash passes over NULLs, so it also gets where they are; two of 64 bits tell all rows apart.
    whole = [F.col(c) for c in cleaning.STUDENT_COLUMNS] + [F.col(c).isNull() for c in cleaning.STUDENT_COLUMNS]
    return year_measures(rows, cfg).select(
        "ranycsid", "year", "file_year", "dbnjun", "known_from",
        F.coalesce((signs >= 2) & F.col("doeglvoct").isin("09", "10"), F.lit(False)).alias("signs"),
        F.coalesce((F.col("agddcatjun") == 1) & F.col("doeglvoct").isin("09", "10", "11"), F.lit(False)).alias("may_vanish"),
        *[F.xxhash64(F.lit(k), *whole).alias(f"hash{k}") for k in (0, 1)])


def student_alerts(stored: cleaning.CleanResult | None, extracts: DataFrame, years: Sequence[int],
                   cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The first alerts that the ``extracts`` of ``years`` raise, taken in rising order on top of the ``stored`` table.

    After each extract, a student's known rows are those that cleaning all
    extracts so far would keep. ``signs``: the first known year that shows
    signs counts. ``vanished``: the last known row is of the year before the
    extract, and the student was to go on.

    All extracts are followed in one pass: a row is known from its extract on,
    until a later extract has the same school year again. One shuffle by
    student, of few columns, serves every step.
    """
    rows = cleaning.normalize_extract(extracts).withColumn("known_from", F.col("file_year"))
    if stored:
        state = stored.clean.unionByName(stored.quarantine.drop("reason"))
        rows = rows.unionByName(state.withColumn("known_from", F.lit(min(years))))
    pair = ["ranycsid", "year"]
    later = Window.partitionBy(*pair).orderBy("file_year").rowsBetween(1, Window.unboundedFollowing)
    versions = cleaning.deal_by_student(_shown_signs(rows, cfg)).groupBy(*pair, "file_year").agg(
        *[F.max(c).alias(c) for c in ("dbnjun", "signs", "may_vanish")], F.min("known_from").alias("known_from"),
        ((F.min("hash0") != F.max("hash0")) | (F.min("hash1") != F.max("hash1"))).alias("differs")) \
        .withColumn("known_until", F.min("known_from").over(later))
    row = F.struct("year", "dbnjun")
    known = versions.withColumn("extract", F.explode(F.filter(F.array(*[F.lit(y) for y in years]), lambda y: (
        y >= F.col("known_from")) & (F.col("known_until").isNull() | (y < F.col("known_until"))))))
    after = known.groupBy("ranycsid", "extract").agg(
        F.max("differs").alias("conflict"), F.min(F.when(F.col("signs"), row)).alias("signs"),
        F.max(F.struct("year", "dbnjun", "may_vanish")).alias("last")).where(~F.col("conflict"))
    gone = F.col("last.may_vanish") & (F.col("last.year") == F.col("extract") - 1)
    first = after.groupBy("ranycsid").agg(
        F.min(F.when(F.col("signs").isNotNull(), F.struct("extract", "signs.*"))).alias("signs"),
        F.min(F.when(gone, F.struct("extract", "last.year", "last.dbnjun"))).alias("vanished"))
    return first.select("ranycsid", F.explode(F.create_map(F.lit("signs"), "signs", F.lit("vanished"), "vanished")).alias("alert", "row")) \
        .where(F.col("row").isNotNull()).select("ranycsid", "alert", F.col("row.extract").alias("file_year"), "row.year", "row.dbnjun")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far under ``root``."""
    parts = (current_version(spark, f"{root}/alerts") or "").splitlines()
    if not parts:
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(*[f"{root}/alerts/{part}" for part in parts])


def raise_alerts(spark: SparkSession, root: str, extracts: DataFrame) -> None:
    """Store the alerts that are new with these extracts, then merge the extracts into the stored clean table.

    Both are published by a pointer once written. After a stop in between, the
    same extracts meet the same table again, and alerts already published are
    not raised again.
    """
    years = [row.file_year for row in extracts.select("file_year").distinct().orderBy("file_year").collect()
             if row.file_year is not None]  # one value per extract
    if not years:
        return
    students, label = f"{root}/students", f"extract{years[-1]}"
    stored = cleaning.read_clean_table(spark, students) if current_version(spark, students) else None
    new = student_alerts(stored, extracts, years).join(read_alerts(spark, root), ["ranycsid", "alert"], "left_anti")
    part = f"{label}-{uuid.uuid4().hex[:12]}"
    write_table(new, f"{root}/alerts/{part}")
    earlier = current_version(spark, f"{root}/alerts")
    publish_version(spark, f"{root}/alerts", "\n".join(filter(None, [earlier, part])))
    if stored:
        cleaning.merge_extract_into_table(spark, students, extracts, label)
    else:
        cleaning.publish_clean_table(spark, students, cleaning.clean_student_years(extracts), label)


def watch_extracts(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Read the extracts that are new at ``source`` as a stream, and return all alerts so far.

    Extracts that arrived together raise the alerts that they would one after
    another, the oldest first. The stream's progress, the clean table and the
    alerts lie under ``root``, so that the next call goes on where this one
    ended or stopped.
    """
    stream = spark.readStream.schema(STUDENT_YEARS).parquet(source)
    stream.writeStream.foreachBatch(lambda batch, _: raise_alerts(spark, root, batch)) \
        .option("checkpointLocation", f"{root}/stream").trigger(availableNow=True).start().awaitTermination()
    return read_alerts(spark, root)
