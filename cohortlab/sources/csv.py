"""Headed CSV sources: one file, or one file per period stacked by name.

The yearly extracts can arrive as CSV with columns in any order and with
columns missing in some years. Each file is read as text and cast by name to
the declared schema, so a multi-file read never aligns columns by position.
Fields that are empty or exactly ``NA`` are missing, and all other text is kept
as it is, with its white space, quotes and line breaks. Text that does not
parse as the declared type becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.tables import union_fill

MISSING_MARKERS = ("", "NA")


def _typed(column: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.when(~column.isin(*MISSING_MARKERS), column)
    return F.trim(column).try_cast(data_type)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             line_breaks: bool = True) -> DataFrame:
    """Read one headed CSV file into the declared schema.

    Header names are matched case-insensitively; declared columns absent from
    the file become NULL columns of the declared type. Spark would read all
    files of a folder in the column order of one, so a path with several files
    raises an error: read them one by one (see ``scan_period_files``).

    A file whose quoted fields may hold line breaks is read by one task. Turn
    ``line_breaks`` off for very large files without them, which many tasks
    can then read.
    """
    if len(spark.read.text(path).inputFiles()) > 1:
        raise ValueError(f"{path} holds several files, whose columns may differ in order")
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "PERMISSIVE").option("escape", '"')
           .option("multiLine", line_breaks).csv(path))
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            cols.append(_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def scan_period_files(spark: SparkSession, path_pattern: str,
                      periods: Iterable[int], schema: T.StructType,
                      line_breaks: bool = True) -> DataFrame:
    """Read one file per period from ``path_pattern.format(period=p)`` and stack them.

    Each period is read on its own and the results are unioned by name, with
    columns missing from a period filled with NULL.
    """
    frames = [scan_csv(spark, path_pattern.format(period=p), schema, line_breaks)
              for p in periods]
    if not frames:
        raise ValueError("no periods given")
    return union_fill(frames)
