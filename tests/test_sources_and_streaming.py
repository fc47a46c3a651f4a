"""CSV period files, schema checks and the streaming extract merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.plans import cleaning
from cohortlab.sources import csv as csv_source
from cohortlab.sources.tables import STUDENT_YEARS, SchemaMismatch, conform, read_table, spread
from cohortlab.streaming.extracts import ingest_extracts, start_table


def test_period_files_stack_by_name(spark, scratch_dir):
    a = os.path.join(scratch_dir, "y2013.csv")
    b = os.path.join(scratch_dir, "y2014.csv")
    with open(a, "w") as fh:
        fh.write("RANYCSID,YEAR,DOEGLVOCT,ABSTOT\nS1,2013,09,4\nS2,2013,NA,\n")
    with open(b, "w") as fh:  # columns reordered, one column missing, bad number
        fh.write("ABSTOT,YEAR,RANYCSID\nx,2014,S1\n")
    df = csv_source.scan_period_files(spark, os.path.join(scratch_dir, "y{period}.csv"),
                                      [2013, 2014], STUDENT_YEARS)
    rows = sorted((r["ranycsid"], r["year"], r["doeglvoct"], r["abstot"]) for r in df.collect())
    assert rows == [("S1", 2013, "09", 4.0), ("S1", 2014, None, None), ("S2", 2013, None, None)]


def test_missing_or_mistyped_columns_fail(spark):
    bad = spark.createDataFrame([("S1", "2013")], "ranycsid string, year string")
    with pytest.raises(SchemaMismatch):
        conform(bad, STUDENT_YEARS, "student_years")


def test_stream_merges_extracts_like_one_run(spark, odd_dir, scratch_dir):
    raw = read_table(spark, f"{odd_dir}/student_years.parquet", "student_years")
    years = sorted(r[0] for r in raw.select("file_year").distinct().collect())
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "table")
    start_table(spark, root, raw.where(F.col("file_year") == years[0]))
    for y in years[1:]:
        raw.where(F.col("file_year") == y).write.mode("append").parquet(landing)
    query = ingest_extracts(spark, landing, root, os.path.join(scratch_dir, "stream"),
                            available_now=True)
    query.awaitTermination(600)
    stored = cleaning.read_clean_table(spark, root).clean
    expected = cleaning.clean_student_years(raw).clean
    assert sorted(map(tuple, stored.select(*cleaning.STUDENT_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


def test_spread_splits_a_one_split_scan_only(spark):
    cores = spark.sparkContext.defaultParallelism
    thin = spark.range(100).coalesce(1)
    spread_thin = spread(thin)
    assert spread_thin.rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread_thin.collect()) == list(range(100))
    wide = spark.range(0, 100, 1, cores)
    assert spread(wide) is wide


def test_csv_folder_with_several_files_is_an_error(spark, scratch_dir):
    for name, text in (("a.csv", "x,y\n1,2\n"), ("b.csv", "y,x\n4,3\n")):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
    with pytest.raises(ValueError):
        csv_source.scan_csv(spark, scratch_dir, schema)
    assert tuple(csv_source.scan_csv(spark, os.path.join(scratch_dir, "b.csv"), schema).first()) == (3, 4)


def test_csv_text_is_kept_as_it_is(spark, scratch_dir):
    """The odd texts are made up for the test."""
    texts = [' padded ', 'a,b', 'say "hi"', 'two\nlines', 'two\r\nlines', 'back\\slash', ' NA ', 'é']
    with open(os.path.join(scratch_dir, "a.csv"), "w", newline="", encoding="utf-8") as f:
        f.write("n,x\n" + "".join('{},"{}"\n'.format(i, t.replace('"', '""')) for i, t in enumerate(texts)))
        f.write('98,NA\n99,""\n')
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("n", T.IntegerType())])
    got = csv_source.scan_csv(spark, os.path.join(scratch_dir, "a.csv"), schema).orderBy("n").collect()
    assert [r.x for r in got] == [*texts, None, None]
