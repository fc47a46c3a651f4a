"""Declared schemas of the four raw tables and a checked reader.

Inputs are read with their declared schema: a missing or mistyped column is
an error, never a silent NULL column. Only the declared columns are kept, so
an extra column in a new extract cannot leak into a model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


STUDENT_YEARS = _schema(
    ("ranycsid", _S), ("year", _I), ("doeglvoct", _S), ("dbnoct", _S),
    ("dbnjun", _S), ("agddcatoct", _I), ("agddcatjun", _I), ("abstot", _D),
    ("sustot", _D), ("sustotdays", _D), ("anypov", _I), ("sthflg", _I),
    ("shlflg", _I), ("iepspdbio", _I), ("lepbio", _I), ("gencat", _I),
    ("ethcat", _I), ("hlang", _S), ("bplace", _S), ("dob", _S),
    ("elassc", _D), ("mthssc", _D), ("file_year", _I),
)

COLLEGE_RECORDS = _schema(
    ("ranycsid", _S), ("year", _I), ("nscstafal", _S), ("nscnamfal", _S),
    ("nscstrfal", _S), ("nscstaspr", _S), ("nscnamspr", _S), ("nscstrspr", _I),
    ("nscanyfal", _S), ("nsc4yrfal", _S), ("nsc2yrfal", _S), ("nscanyspr", _S),
    ("nsc4yrspr", _S), ("nsc2yrspr", _S),
)

# Text survey and outcome rates of the school profile, in source order.
SCHOOL_TEXT_MEASURES = (
    "sch_princ_yrs", "sch_rig_instr", "sch_coll_teach", "sch_support_env",
    "sch_eff_lead", "sch_fam_inv", "sch_trust", "sch_teach_3plus", "sch_st_att",
    "sch_abs_18plus", "sch_tch_att", "sch_coll_3sem", "sch_grad",
)
# Numeric school measures delivered as doubles.
SCHOOL_DOUBLE_MEASURES_HEAD = ("sch_pop", "sch_ela", "sch_mth")
SCHOOL_DOUBLE_MEASURES_TAIL = (
    "sch_ell", "sch_iep", "sch_contained", "sch_eni", "sch_tmp_hous", "sch_hra",
    "sch_eth_aapi", "sch_eth_bl", "sch_eth_his", "sch_eth_wh",
)
SCHOOL_MEASURES = (SCHOOL_DOUBLE_MEASURES_HEAD + SCHOOL_TEXT_MEASURES
                   + SCHOOL_DOUBLE_MEASURES_TAIL)

SCHOOLS = _schema(
    ("dbn", _S), ("sch_name", _S),
    *[(c, _D) for c in SCHOOL_DOUBLE_MEASURES_HEAD],
    *[(c, _S) for c in SCHOOL_TEXT_MEASURES],
    *[(c, _D) for c in SCHOOL_DOUBLE_MEASURES_TAIL],
)

EXCLUDED_STUDENTS = _schema(("ranycsid", _S), ("reason", _S))

SCHEMAS: dict[str, T.StructType] = {
    "student_years": STUDENT_YEARS,
    "college_records": COLLEGE_RECORDS,
    "schools": SCHOOLS,
    "excluded_students": EXCLUDED_STUDENTS,
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or delivers it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name.lower(): f.dataType for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    mistyped = [f"{f.name}: {have[f.name].simpleString()} (declared {f.dataType.simpleString()})"
                for f in declared.fields
                if f.name in have and have[f.name] != f.dataType]
    if missing or mistyped:
        raise SchemaMismatch(
            f"{name}: missing columns {missing}; mistyped columns {mistyped}")


def conform(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Check ``df`` against ``declared`` and keep the declared columns in order."""
    # Renaming only where needed lets several uses of a table within one query share their shuffles.
    names = [c.lower() for c in df.columns]
    lowered = df if df.columns == names else df.toDF(*names)
    check_schema(lowered.schema, declared, name)
    return lowered.select(*[f.name for f in declared.fields])


def spread(df: DataFrame, idle_share: int = 4) -> DataFrame:
    """Spread a scan that would leave most of the cluster's cores idle.

    A large extract delivered as one file with a single row group is read by
    one task, and every sort and partial aggregate stacked on that scan then
    runs in that one task. A scan with at most ``1 / idle_share`` as many
    splits as there are cores is spread round-robin over the default
    parallelism; a scan with more splits (the normal case for a large table)
    is left alone, so it never pays a shuffle for a small gain.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * idle_share <= cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one parquet table and check it against its declared schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name], name)


@dataclass(frozen=True)
class StudyTables:
    """The raw inputs of the study, read lazily from one folder."""

    student_years: DataFrame
    schools: DataFrame
    college_records: DataFrame
    excluded_students: DataFrame


def load_study_tables(spark: SparkSession, data_dir: str) -> StudyTables:
    """Read the four raw tables ``<data_dir>/<name>.parquet`` with schema checks."""
    base = data_dir.rstrip("/")
    read = {n: read_table(spark, f"{base}/{n}.parquet", n) for n in SCHEMAS}
    read["student_years"] = spread(read["student_years"])
    return StudyTables(**read)
