"""Generic table operators on a small made-up panel with NULLs and ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlab.operators import tables as ops


def _panel(spark):
    rows = [("a", 2013, 9, "X", "X", 1), ("a", 2014, 10, "X", "Y", None),
            ("a", 2014, 10, "X", "Y", None), ("b", 2014, 9, None, "Y", 2),
            ("b", 2015, 9, "Y", "Y", 3), ("c", 2015, 10, "Z", "Z", 2)]
    return spark.createDataFrame(rows, "id string, year int, grade int, f string, s string, st int")


def test_aggregates_treat_null_by_their_rules(spark):
    got = _panel(spark).groupBy("id").agg(ops.distinct_pairs("f", "s"), ops.strict_max("st")).collect()
    assert sorted(map(tuple, got)) == [("a", 2, None), ("b", 2, 3), ("c", 1, 2)]


def test_groups_are_kept_whole(spark):
    kept = ops.keep_groups_where(_panel(spark), "id", "grade", 9)
    assert sorted(r[0] for r in kept.select("id").collect()) == ["a", "a", "a", "b", "b"]


def test_union_fills_absent_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted(map(tuple, ops.union_fill([a, b]).collect())) == [(1, "x"), (2, None)]


def test_repeat_rows_matches_brute_force_across_block_edges(spark):
    counts = [("a", 0, 0), ("b", 1, 0), ("c", 0, 3), ("d", 7, 8), ("e", 16, 1), ("f", None, 2)]
    df = spark.createDataFrame(counts, "id string, yes long, unknown long")
    spec = F.array(F.struct(F.lit(1).alias("value"), F.col("yes").alias("n")),
                   F.struct(F.lit(0).alias("value"), F.col("unknown").alias("n")))
    got = ops.repeat_rows(df, spec, "flag", chunk=4)
    assert set(got.columns) == {"id", "yes", "unknown", "flag"}
    tally = {}
    for r in got.collect():
        tally[(r["id"], r["flag"])] = tally.get((r["id"], r["flag"]), 0) + 1
    expected = {}
    for rid, yes, unknown in counts:
        for flag, n in ((1, yes), (0, unknown)):
            if n:
                expected[(rid, flag)] = n
    assert tally == expected
