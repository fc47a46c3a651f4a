"""Reports on fitted models, against brute force on made-up scores and on their laws."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlab import jobs
from cohortlab.plans import score_reports


def _auc(rows):
    pos, neg = [s for s, y in rows if y == 1], [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))


def test_models_are_compared_on_hand_values(spark):
    df = spark.createDataFrame([(1, 0.9, 0.5), (0, 0.1, 0.5)], "graduate int, a double, b double")
    scores = {"a": F.col("a"), "b": F.col("b")}
    got = {r.model: tuple(r)[1:] for r in score_reports.compare_models(df, scores, ["b"]).collect()}
    assert got == {"a": (1.0, pytest.approx(0.01), 1, 1), "b": (0.5, None, 1, 1)}
    empty = score_reports.compare_models(df.where("a > 1"), scores, ["b"]).collect()
    assert sorted(map(tuple, empty)) == [("a", None, None, 0, 0), ("b", None, None, 0, 0)]


def test_school_effects_keep_every_student(spark, odd_dir):
    rows = jobs.school_effects(spark, odd_dir).collect()
    assert sum(r.students for r in rows) == jobs.lasso_frame(spark, odd_dir).count()
    train = [r for r in rows if r.split == "train"]
    assert sum(r.expected for r in train) == pytest.approx(sum(r.graduates for r in train), rel=1e-3)


def test_audit_covers_all_test_students_for_each_attribute(spark, odd_dir):
    rows = jobs.score_audit_by_group(spark, odd_dir).collect()
    n = jobs.lasso_frame(spark, odd_dir).where("split = 'test'").count()
    for attribute in score_reports.AUDITED_ATTRIBUTES:
        assert sum(r.students for r in rows if r.attribute == attribute) == n


def test_every_enrolled_student_gets_a_probability(spark, odd_dir):
    got = jobs.score_enrolled_students(spark, odd_dir)
    high_school = jobs.clean_student_years(spark, odd_dir).where("doeglvoct in ('09', '10', '11', '12')")
    entrants = high_school.groupBy("ranycsid").agg(F.min("doeglvoct").alias("first")).where("first = '09'")
    now = high_school.where("year = 2019 and agddcatjun = 1 and doeglvoct < '12'").join(entrants, "ranycsid")
    assert {tuple(r) for r in got.select("ranycsid", "grade", "dbnjun").collect()} == \
        {(r.ranycsid, int(r.doeglvoct), r.dbnjun) for r in now.collect()}
    assert got.where("prob is null or prob < 0 or prob > 1").count() == 0


def test_students_are_scored_from_one_cleaning_of_the_extracts(spark, odd_dir, monkeypatch):
    plans, store = [], jobs.reliable_checkpoint

    def plan(rows):
        rows.collect()
        plans.append(rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return rows

    monkeypatch.setattr(jobs, "reliable_checkpoint", lambda rows: store(plan(rows)))
    plan(jobs.score_enrolled_students(spark, odd_dir))
    assert len(re.findall(r"- Exchange hashpartitioning\(ranycsid#\d+, \d+\)", "".join(plans))) == 1


def test_models_are_compared_on_the_same_students(spark, odd_dir):
    rows = jobs.model_comparison(spark, odd_dir).collect()
    assert sorted(r.model for r in rows) == ["attendance", "forest", "l1_logistic", "mixed"]
    assert len({(r.n_pos, r.n_neg) for r in rows}) == 1 and rows[0].n_pos > 0
    assert all(0 <= r.auc <= 1 for r in rows)
