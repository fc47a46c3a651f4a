"""Helpers to compare a job's DataFrame with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("student_years", "schools", "college_records", "excluded_students")


def duckdb_rows(sql: str, data_dir: str, tables=TABLES):
    """Run ``sql`` in DuckDB with the raw tables of ``data_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, data_dir: str, digits: int = 9) -> list[str]:
    """Differences between the job's rows and the SQL's rows (empty when equal)."""
    cols, expected = duckdb_rows(sql, data_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} sql {cols}")
        return problems
    got = as_multiset([tuple(r) for r in df.collect()], digits)
    want = as_multiset(expected, digits)
    if got != want:
        extra = got - want
        missing = want - got
        problems.append(f"rows differ: {sum(extra.values())} extra, {sum(missing.values())} "
                        f"missing; e.g. extra {list(extra)[:3]} missing {list(missing)[:3]}")
    return problems
