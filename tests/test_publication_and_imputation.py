"""Hidden counts against linear algebra, and pooled fits against known effects, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.models import imputation, logistic
from cohortlab.plans import disclosure


def _follows(rows, hidden, entry):
    """Say whether the hidden entry is a combination of the table's sums, by the rank of its equations."""
    at = {e: k for k, e in enumerate(hidden)}
    equations = []
    for s in {r[0] for r in rows}:
        equations.append([0.0] * len(at))
        for e, k in at.items():
            equations[-1][k] = (e[0] == s) * (-1.0 if e[1] == "all" else 1.0)
    for g in {r[1] for r in rows}:
        equations.append([0.0] * len(at))
        for e, k in at.items():
            equations[-1][k] = (e[1] == g) * (-1.0 if e[0] == "all" else 1.0)
    unit = [0.0] * len(at)
    unit[at[entry]] = 1.0
    return np.linalg.matrix_rank(equations) == np.linalg.matrix_rank([*equations, unit])


@pytest.mark.parametrize("seed", range(6))
def test_small_counts_cannot_be_worked_out_and_no_more_is_hidden_than_needed(spark, seed):
    rng = random.Random(seed)
    counts = {(s, g): rng.choice([0, 2, 5, 6, 9]) for s in [None, *"abcdefgh"[:2 + 2 * (seed % 4)]] for g in (1, 2, 5)[:1 + seed % 3]}
    students = [(s, g, rng.randint(0, 1)) for (s, g), n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(students, "mod_sch string, eth int, graduate int")
    true = {}
    for s, g, y in students:
        for e in ((s, g), (s, "all"), ("all", g), ("all", "all")):
            n, up = true.get(e, (0, 0))
            true[e] = n + 1, up + y
    found = {}
    for r in disclosure.releasable_outcomes(df, largest_small=5).collect():
        e = ("all" if r.level in ("group", "total") else r.mod_sch, "all" if r.level in ("school", "total") else r.eth)
        assert e not in found
        found[e] = (r.students, r.graduates)
    assert set(found) == set(true)
    hidden = [e for e, v in found.items() if v == (None, None)]
    small = [e for e, (n, _) in true.items() if n <= 5]
    assert all(v == true[e] for e, v in found.items() if e not in hidden)
    assert set(small) <= set(hidden)
    assert not any(_follows(true, hidden, e) for e in small)
    for extra in set(hidden) - set(small):
        fewer = [e for e in hidden if e != extra]
        assert any(_follows(true, fewer, e) for e in small)


def test_nothing_is_released_without_students(spark):
    assert disclosure.releasable_outcomes(spark.createDataFrame([], "mod_sch string, eth int, graduate int")).count() == 0


def _people(n, seed):
    """Rows (id, a, b, c, y) in which c depends on b, and y on all three."""
    rng = np.random.default_rng(seed)
    a = rng.random(n)
    b = (rng.random(n) < 0.4).astype(int)
    c = (rng.random(n) < np.where(b, 0.8, 0.2)).astype(int)
    y = (rng.random(n) < 1 / (1 + np.exp(0.5 - a - b + 1.5 * c))).astype(int)
    return [(str(k), float(p), int(q), int(r), int(s)) for k, (p, q, r, s) in enumerate(zip(a, b, c, y))]


SCHEMA = "id string, a double, b int, c int, y int"


def test_pooled_fit_without_unknown_values_is_a_single_fit(spark):
    df = spark.createDataFrame(_people(500, 1), SCHEMA)
    fit = logistic.fit_logistic(df, ["a", "b", "c"], "y")
    got = imputation.pooled_logistic(df, ["a", "b", "c"], "y", "id").collect()
    assert [r.term for r in got] == ["intercept", "a", "b", "c"]
    assert np.allclose([r.coef for r in got], fit.coef[0])
    assert np.allclose([r.se for r in got], np.sqrt(np.diag(fit.covariance[0])))
    assert [r.unknown for r in got] == [0] * 4


def test_unknown_values_are_drawn_from_what_the_row_suggests(spark):
    people = _people(6000, 2)
    df = spark.createDataFrame(people, SCHEMA)
    # Unknown more often for those with b = 1, so that filling by the overall share would be wrong.
    gone = F.pmod(F.xxhash64("id"), F.lit(10)) < F.when(F.col("b") == 1, 6).otherwise(1)
    holes = df.withColumn("c", F.when(~gone, F.col("c"))).withColumn("b", F.when(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10)) > 0, F.col("b")))
    filled = imputation.filled_copies(holes, ["a", "b", "c"], "y", "id", ["b", "c"], copies=8)
    assert filled.where("b not in (0, 1) or c not in (0, 1)").count() == 0
    shares = {r["copy"]: (r.b, r.c) for r in filled.groupBy("copy").agg(F.avg("b").alias("b"), F.avg("c").alias("c")).collect()}
    true = np.mean([p[2:4] for p in people], axis=0)
    assert len(shares) == 8 and np.abs(np.mean(list(shares.values()), axis=0) - true).max() < 0.02
    got = imputation.pooled_logistic(holes, ["a", "b", "c"], "y", "id").collect()
    whole = logistic.fit_logistic(df, ["a", "b", "c"], "y")
    errors = np.sqrt(np.diag(whole.covariance[0]))
    assert all(abs(r.coef - c) < 3 * r.se for r, c in zip(got, whole.coef[0]))
    assert got[3].se > 1.05 * errors[3] and got[3].unknown > 1500
    again = imputation.pooled_logistic(holes.repartition(3), ["a", "b", "c"], "y", "id").collect()
    assert np.allclose([r.coef for r in got], [r.coef for r in again])


def test_one_outcome_alone_gives_no_coefficients(spark):
    df = spark.createDataFrame(_people(50, 3), SCHEMA).withColumn("y", F.lit(1)).withColumn("c", F.lit(None).cast("int"))
    for rows, n in ((df, 50), (df.limit(0), 0)):
        got = imputation.pooled_logistic(rows, ["a", "b", "c"], "y", "id").collect()
        assert [(r.coef, r.se) for r in got] == [(None, None)] * 4 and got[3].unknown == n


def test_rows_without_unknown_values_are_stored_once_for_all_copies(spark):
    holes = spark.createDataFrame(_people(400, 4), SCHEMA).withColumn("c", F.when(F.col("id") % 8 > 0, F.col("c")))
    stored = imputation._filled_rows(holes, ["a", "b", "c"], "y", "id", ["c"], 6)
    assert {r["copy"]: r["count"] for r in stored.groupBy("copy").count().collect()} == {None: 350, **dict.fromkeys(range(6), 50)}
    shared = logistic.fit_logistic(stored, ["a", "b", "c"], "y", "copy", 6)
    copies = imputation.filled_copies(holes, ["a", "b", "c"], "y", "id", ["c"], 6)
    assert copies.count() == 2400
    each = logistic.fit_logistic(copies, ["a", "b", "c"], "y", "copy", 6)
    assert np.allclose(shared.coef, each.coef) and np.allclose(shared.covariance, each.covariance)
