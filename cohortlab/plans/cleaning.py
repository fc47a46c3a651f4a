"""Cleaning of the raw extracts.

``clean_student_years`` turns stacked yearly extracts into one row per
(student, year): exact repeats collapse, the latest extract of a pair wins,
and a student whose latest extract holds two different rows for one pair is
quarantined as a whole. The rows are shuffled once, by student, which also
serves the per-student steps that follow.

``merge_extract`` upserts one new extract into a clean table plus its
quarantine, giving the same result as cleaning all extracts at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import normalize_code, pad_single_digit, to_number
from cohortlab.operators.joins import sized_broadcast
from cohortlab.session import reliable_checkpoint
from cohortlab.sources import tables
from cohortlab.sources.sinks import write_table
from cohortlab.sources.versions import current_version, folders, publish_version

KEY = ("ranycsid", "year")
STUDENT = "ranycsid"
CODE_COLUMNS = ("doeglvoct", "dbnoct", "dbnjun", "hlang", "bplace")
STUDENT_COLUMNS = tuple(f.name for f in tables.STUDENT_YEARS.fields)
#: Groups in which students are counted to find those with very many rows.
STUDENT_GROUPS = 1 << 16
#: Rows of a group from which on exact repeats are dropped before the shuffle.
MANY_ROWS = 200_000
#: Rows that one task gets of the shuffle by student, on average; it sorts them in about 200 MB.
ROWS_PER_TASK = 1 << 18


@dataclass(frozen=True)
class CleanResult:
    """Clean rows, one per (ranycsid, year), and the quarantined students' rows."""

    clean: DataFrame
    quarantine: DataFrame


def normalize_extract(raw: DataFrame) -> DataFrame:
    """Trim and upper-case the code columns, blank to NULL, pad one-digit grades."""
    cols = []
    for name in STUDENT_COLUMNS:
        if name == "doeglvoct":
            cols.append(pad_single_digit(normalize_code(name)).alias(name))
        elif name in CODE_COLUMNS:
            cols.append(normalize_code(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def _measured(rows: DataFrame, many: int) -> tuple[DataFrame, int]:
    """Drop exact repeats where one student may hold very many rows; also return how many rows came in.

    No task then gets all repeats. Students are counted in a fixed number of
    groups, and only groups of over ``many`` rows are treated.
    """
    group = F.pmod(F.xxhash64(STUDENT), F.lit(STUDENT_GROUPS))
    total, crowded = rows.groupBy(group.alias("group")).count().agg(
        F.sum("count"), F.collect_list(F.when(F.col("count") > many, F.col("group")))).first()
    if crowded:
        rows = rows.where(~group.isin(crowded)).unionByName(rows.where(group.isin(crowded)).distinct())
    return rows, total or 0


def deal_by_student(rows: DataFrame, many: int = MANY_ROWS) -> DataFrame:
    """Shuffle rows by student to as many tasks as can sort their share in memory.

    Where students have over ``many`` rows, exact repeats are dropped before. The
    key is never NULL in the extracts; stating it keeps the inferred not-null
    filter of later joins on both sides, so they share one shuffle.
    """
    rows, total = _measured(rows.where(F.col(STUDENT).isNotNull()), many)
    return rows.repartition(max(total // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism), STUDENT)


def _resolve(rows: DataFrame) -> CleanResult:
    """Latest-extract resolution over normalised rows that were shuffled by student.

    That shuffle serves every step. Per (student, year), the largest
    (extract year, row) pair is the latest extract's largest row, and the
    smallest (-extract year, row) pair is its smallest row. When the two
    rows differ (compared column by column, NULLs equal), the latest extract
    holds two different rows and the student is quarantined.
    """
    row = F.struct(*[F.col(c) for c in STUDENT_COLUMNS])
    pairs = rows.groupBy(*KEY).agg(
        F.max(F.struct(F.col("file_year").alias("fy"), row.alias("r"))).alias("hi"),
        F.min(F.struct((-F.col("file_year")).alias("fy"), row.alias("r"))).alias("lo"))
    pairs = pairs.select(*KEY, "hi", (~F.col("hi.r").eqNullSafe(F.col("lo.r"))).alias("_differs"))
    clean = (pairs.withColumn("_conflict", F.max("_differs").over(Window.partitionBy(STUDENT)))
             .where(~F.col("_conflict"))
             .select(*KEY, *[f"hi.r.{c}" for c in STUDENT_COLUMNS if c not in KEY]))
    # One row per quarantined student, with the latest extract of each school year.
    latest = F.struct("year", F.col("hi.fy").alias("file_year"))
    conflicted = pairs.groupBy(STUDENT).agg(
        F.max("_differs").alias("_conflict"), F.min(F.when(F.col("_differs"), F.col("year"))).alias("_conflict_year"),
        F.collect_list(F.when(F.col("year").isNotNull() & F.col("hi.fy").isNotNull(), latest)).alias("_latest")) \
        .where(F.col("_conflict"))
    quarantine = (rows.join(conflicted, STUDENT)
                  .where(F.array_contains("_latest", F.struct("year", "file_year")))
                  .select(*STUDENT_COLUMNS,
                          F.concat(F.lit("different rows for school year "),
                                   F.col("_conflict_year").cast("string"),
                                   F.lit(" in its latest extract")).alias("reason"))
                  .distinct())
    return CleanResult(clean=clean, quarantine=quarantine)


def clean_student_years(raw: DataFrame, many: int = MANY_ROWS) -> CleanResult:
    """One clean row per (ranycsid, year) from the stacked extracts.

    ``raw`` must carry the declared student-year schema (see
    :func:`cohortlab.sources.tables.read_table`). Where students have over
    ``many`` rows, exact repeats are dropped before the shuffle.
    """
    return _resolve(deal_by_student(normalize_extract(raw.select(*STUDENT_COLUMNS)), many))


def quarantine_beside(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """The quarantine of ``raw``, whose clean rows are already stored as ``clean``.

    A student is clean or quarantined as a whole, so only the extract rows of
    students without a clean row are shuffled and resolved again.
    """
    held = raw.select(STUDENT).distinct().join(clean.select(STUDENT).distinct(), STUDENT, "left_anti")
    students = sized_broadcast(reliable_checkpoint(held), 1 << 20)
    return clean_student_years(raw.join(students, STUDENT, "left_semi")).quarantine


def merge_extract(existing: CleanResult, extract: DataFrame) -> CleanResult:
    """Upsert one extract into a clean table and its quarantine.

    The latest-extract rule only needs, per pair, the rows of its latest
    extract; the clean table and the quarantine keep exactly those. So the
    union of both with the new extract resolves to the same result as a run
    over every extract, and applying the same extract twice changes nothing.
    """
    state = existing.clean.unionByName(existing.quarantine.drop("reason"))
    incoming, _ = _measured(normalize_extract(extract.select(*STUDENT_COLUMNS)), MANY_ROWS)
    return _resolve(state.unionByName(incoming).where(F.col(STUDENT).isNotNull()).repartition(STUDENT))


def write_clean(result: CleanResult, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the clean table partitioned by year and the quarantine beside it."""
    write_table(result.clean, f"{out_dir}/clean", ("year",), mode)
    write_table(result.quarantine, f"{out_dir}/quarantine", (), mode)


def read_clean_table(spark: SparkSession, table_root: str) -> CleanResult:
    """Read the current version of a stored clean table."""
    current = current_version(spark, table_root)
    if current is None:
        raise FileNotFoundError(f"no clean table at {table_root}")
    version, *parts = current.splitlines()
    base = f"{table_root}/clean"
    if parts:
        clean = (spark.read.schema(tables.STUDENT_YEARS).option("basePath", base)
                 .parquet(*[f"{base}/{part}" for part in parts]))
    else:
        clean = spark.createDataFrame([], tables.STUDENT_YEARS)
    quarantine = spark.read.parquet(f"{table_root}/quarantine/{version}")
    return CleanResult(clean=clean.select(*STUDENT_COLUMNS), quarantine=quarantine)


def publish_clean_table(spark: SparkSession, table_root: str, result: CleanResult,
                        label: str, unchanged: Sequence[str] = ()) -> str:
    """Write ``result`` as a new version of the table and make it current.

    The clean rows lie in one folder for each school year and version. The
    published pointer lists the folders that make up the table: those written
    now and the ``unchanged`` ones of earlier versions. Only the pointer makes
    a version visible, so a job stopped half-way leaves the previous version
    in place and a rerun starts from it again.
    """
    version = f"v-{label}-{uuid.uuid4().hex[:12]}"
    write_table(result.quarantine, f"{table_root}/quarantine/{version}")
    write_table(result.clean.withColumn("version", F.lit(version)), f"{table_root}/clean",
                ("year", "version"), "append")
    written = [f"{year}/version={version}" for year in folders(spark, f"{table_root}/clean")
               if f"version={version}" in folders(spark, f"{table_root}/clean/{year}")]
    publish_version(spark, table_root, "\n".join([version, *sorted([*unchanged, *written])]))
    return version


def merge_extract_into_table(spark: SparkSession, table_root: str,
                             extract: DataFrame, label: str) -> str:
    """Merge one extract into the stored table under ``table_root``.

    Only students of the extract are resolved again, and only the school years
    that change are written: those in the extract, and those of students who
    enter or leave the quarantine. The merge is idempotent, so rerunning it
    after a stop (before or after the pointer publish) leaves the table as
    after one run.
    """
    old = read_clean_table(spark, table_root)
    # Few students go to the stored rows, which then need no shuffle to be told apart.
    students = sized_broadcast(reliable_checkpoint(extract.select(STUDENT).distinct()))

    def of_extract(rows: DataFrame) -> DataFrame:
        return rows.join(students, STUDENT, "left_semi")

    def of_others(rows: DataFrame) -> DataFrame:
        return rows.join(students, STUDENT, "left_anti")

    merged = merge_extract(CleanResult(of_extract(old.clean), of_extract(old.quarantine)), extract)
    clean, quarantine = reliable_checkpoint(merged.clean), reliable_checkpoint(merged.quarantine)
    entering = old.clean.join(quarantine.select(STUDENT).distinct(), STUDENT, "left_semi")
    leaving = clean.join(old.quarantine.select(STUDENT).distinct(), STUDENT, "left_semi")
    changed = extract.select("year").union(entering.select("year")).union(leaving.select("year"))
    years = [row.year for row in changed.distinct().collect()]  # one value per school year
    parts = current_version(spark, table_root).splitlines()[1:]
    rewritten = tuple(f"year={year}/" for year in years)
    result = CleanResult(
        clean=of_others(old.clean).unionByName(clean).where(F.col("year").isin(years)),
        quarantine=of_others(old.quarantine).unionByName(quarantine))
    return publish_clean_table(spark, table_root, result, label,
                               [part for part in parts if not part.startswith(rewritten)])


def clean_college_records(raw: DataFrame) -> DataFrame:
    """Distinct college matches; NULLs compare equal, every distinct row is kept.

    The distinct hashes on every column and combines exact repeats map-side,
    so a student with very many records is spread over tasks.
    """
    cols = [f.name for f in tables.COLLEGE_RECORDS.fields]
    return raw.select(*cols).distinct()


def school_profiles(raw: DataFrame) -> DataFrame:
    """Typed school table: the text measures parsed as plain decimal numbers."""
    cols = [F.col("dbn"), F.col("sch_name")]
    for name in tables.SCHOOL_DOUBLE_MEASURES_HEAD:
        cols.append(F.col(name))
    for name in tables.SCHOOL_TEXT_MEASURES:
        cols.append(to_number(name).alias(name))
    for name in tables.SCHOOL_DOUBLE_MEASURES_TAIL:
        cols.append(F.col(name))
    return raw.select(*cols)


__all__ = [
    "CleanResult", "normalize_extract", "clean_student_years", "quarantine_beside", "merge_extract",
    "write_clean", "read_clean_table", "publish_clean_table",
    "merge_extract_into_table", "clean_college_records", "school_profiles",
]
