"""Scalar column functions on hand-picked values, odd ones included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlab.functions import columns, dates
from cohortlab.functions.columns import (binarize_numeric, capped, capped_rate, changed_flag,
                                         div_round_half_even, normalize_code,
                                         pad_single_digit, positive_flags, recode_binary,
                                         share_of_year, to_number)
from cohortlab.functions.dates import birth_year
from cohortlab.operators import joins
from cohortlab.operators.features import standardize


def _eval(spark, values, expr, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_birth_year_rules(spark):
    texts = ["06/15/1999", "6/5/2001", "02/29/2000", "02/29/1900", "02/29/04", "12/31/68",
             "01/01/69", "00/00/0000", "13/45/2001", "UNKNOWN", "", " 3/4/1998 ", "4/31/2001",
             "1/1/199", None]
    got = _eval(spark, texts, birth_year(F.col("t")), "t string")
    assert got == [1999, 2001, 2000, None, 2004, 2068, 1969, None, None, None, None, 1998,
                   None, None, None]


def test_codes_are_trimmed_upper_cased_and_padded(spark):
    got = _eval(spark, ["9", " 10 ", "no ", "", "   ", None, "IN"],
                pad_single_digit(normalize_code("t")), "t string")
    assert got == ["09", "10", "NO", None, None, None, "IN"]


def test_to_number_accepts_plain_decimals_only(spark):
    got = _eval(spark, ["0.74", " 0.5", "N/A", "", "1e3", "NaN", "12", ".5", "-1.25", None],
                to_number("t"), "t string")
    assert got == [0.74, 0.5, None, None, None, None, 12.0, 0.5, -1.25, None]


def test_half_even_division_is_exact(spark):
    df = spark.createDataFrame([(9, 2), (11, 2), (5, 2), (7, 3), (8, 3), (0, 4), (2, 4)],
                               "n long, d long")
    got = [r[0] for r in df.select(div_round_half_even(F.col("n"), F.col("d"))).collect()]
    assert got == [4, 6, 2, 2, 3, 0, 0]


def test_share_of_year_rounds_half_even_and_caps(spark):
    got = _eval(spark, [91.0, 182.0, 400.0, None, 1.0], share_of_year("t", 182), "t double")
    assert got == [0.5, 1.0, 1.0, None, 0.01]


def test_null_keeping_recodes(spark):
    df = spark.createDataFrame([(2, "A", "A"), (1, "A", "B"), (None, None, "B")],
                               "g int, a string, b string")
    rows = df.select(recode_binary(F.col("g") == 2, 0, 1).alias("gen"),
                     changed_flag("a", "b").alias("moved"),
                     capped(F.col("g").cast("double"), 1.5).alias("c")).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 1.5), (1, 1, 1.0), (None, None, None)]


def test_capped_rate_rounds_half_even_and_caps(spark):
    got = _eval(spark, [1.0, 3.0, 9.0, None, 0.0], capped_rate("t", 8.0, 2, 1.0), "t double")
    assert got == [0.12, 0.38, 1.0, None, 0.0]


def test_binarize_numeric_keeps_unknown(spark):
    got = _eval(spark, [0, 3, None, -2], binarize_numeric(F.col("t") != 0), "t int")
    assert got == [0, 1, None, 1]


def test_positive_flags_name_each_flag(spark):
    df = spark.createDataFrame([(2, 0), (0, None), (None, 5)], "a int, b int")
    got = df.select(*positive_flags({"any_a": "a", "any_b": "b"})).collect()
    assert [tuple(r) for r in got] == [(1, 0), (0, None), (None, 1)]


def test_standardize_uses_the_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    got = [r["x"] for r in standardize(df, ["x"]).collect()]
    assert got[:3] == [-1.0, 0.0, 1.0] and got[3] is None
    got = standardize(df, ["x"], prefix="z_").columns
    assert got == ["x", "z_x"]


def test_white_space_of_any_kind_is_trimmed(spark):
    row = spark.createDataFrame([("\t0.5\n", " \t3/4/1998\r\n", "\t9 ")], "n string, d string, g string").select(
        columns.to_number("n"), dates.birth_year("d"), columns.normalize_code("g")).first()
    assert tuple(row) == (0.5, 1998, "9")


def test_natural_join_keeps_right_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k int, x string")
    right = spark.createDataFrame([(None, "c"), (2, "d")], "k int, y string")
    found = joins.join_natural_null_safe(left, right, "right").select("k", "x", "y").collect()
    assert sorted(map(tuple, found), key=str) == [(2, None, "d"), (None, "b", "c")]
