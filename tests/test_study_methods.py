"""Matching, score reasons, year spans and early warnings, against brute force on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.models import logistic
from cohortlab.plans import cleaning, matching, reports, spans
from cohortlab.sources.tables import STUDENT_YEARS
from cohortlab.streaming import alerts


def _student_years(spark, rows):
    """Student-year rows from the columns given; the rest is NULL."""
    return spark.createDataFrame([[row.get(f.name) for f in STUDENT_YEARS.fields] for row in rows], STUDENT_YEARS)


def test_logistic_fit_solves_its_equations_for_each_copy(spark):
    rng = np.random.default_rng(1)
    rows = [(k, float(a), float(b), int(rng.random() < 1 / (1 + np.exp(1 - a - k * b))))
            for k in (0, 1) for a, b in rng.normal(size=(400, 2))]
    df = spark.createDataFrame(rows, "copy int, a double, b double, y int")
    fit = logistic.fit_logistic(df, ["a", "b"], "y", "copy", 2)
    for k in (0, 1):
        x = np.array([(1, a, b) for c, a, b, _ in rows if c == k])
        y = np.array([y for c, _, _, y in rows if c == k])
        p = 1 / (1 + np.exp(-x @ fit.coef[k]))
        assert np.abs(x.T @ (y - p)).max() < 1e-4
        assert np.allclose(np.linalg.inv((x.T * (p * (1 - p))) @ x), fit.covariance[k], rtol=1e-3)


def test_matched_effect_equals_nearest_neighbours_of_each_row(spark):
    rng = random.Random(4)
    rows = [(rng.random() < 0.3, rng.randint(0, 1), rng.randint(0, 12), rng.randint(0, 3)) for _ in range(400)]
    df = spark.createDataFrame([(int(t), *r) for t, *r in rows], "t int, y int, a int, b int")
    got = {r.measure: r for r in matching.matched_effect(df, "t", "y", ["a", "b"]).collect()}
    coef = logistic.fit_logistic(df, ["a", "b"], "t").coef[0]
    chance = [float(coef @ (1, a, b)) for _, _, a, b in rows]
    chance = [1 / (1 + np.exp(-c)) for c in chance]
    matched = []
    for (t, *_), c in zip(rows, chance):
        if t:
            least = min(abs(c - d) for (u, *_), d in zip(rows, chance) if not u)
            near = [r[1:] for r, d in zip(rows, chance) if not r[0] and abs(abs(c - d) - least) < 1e-12]
            matched.append(np.mean(near, axis=0))
    for k, name in enumerate(("y", "a", "b")):
        assert got[name].matched == pytest.approx(np.mean(matched, axis=0)[k])
        assert got[name].treated == pytest.approx(np.mean([r[k + 1] for r in rows if r[0]]))
        assert got[name].difference == pytest.approx(got[name].treated - got[name].matched)
    nobody = matching.matched_effect(df.where("t = 0"), "t", "y", ["a", "b"]).collect()
    assert [(r.treated, r.matched, r.difference) for r in nobody] == [(None, None, None)] * 3
    assert all(r.untreated is not None for r in nobody)


def test_spans_answer_as_the_rows_would(spark):
    rng = random.Random(6)
    rows = [{"ranycsid": f"S{s}", "year": y, "dbnjun": rng.choice(["A", "A", "B", None]), "file_year": y,
             "abstot": rng.choice([None, float(rng.randint(0, 90))])} for s in range(3000) for y in (2014, 2016, 2017) if rng.random() < 0.6]
    rows.append({"ranycsid": "S1", "year": 2017, "dbnjun": "C", "file_year": 2017})
    got = {(r.dbnjun, r.first_year, r.last_year): r for r in
           spans.answer_spans(spans.summarize_years(_student_years(spark, rows))).collect()}
    assert len(got) == 2 * 6 + 3
    for (school, first, last), r in got.items():
        inside = [x for x in rows if x["dbnjun"] == school and first <= x["year"] <= last]
        students, known = {x["ranycsid"] for x in inside}, [x["abstot"] for x in inside if x.get("abstot") is not None]
        assert r.rows == len(inside) and abs(r.students - len(students)) <= 0.05 * len(students)
        for share, value in ((0.5, r.abs_median), (0.9, r.abs_p90)):
            if not known:
                assert value is None
                continue
            assert sum(a < value for a in known) <= (share + 0.02) * len(known)
            assert sum(a <= value for a in known) >= (share - 0.02) * len(known)


def test_chances_of_a_small_class(spark):
    """Four enter; one graduates in year 2, one leaves in year 1, one is still enrolled in year 1, one moves in year 2."""
    def career(student, *status, shelter=None):
        return [{"ranycsid": student, "year": 2015 + k, "doeglvoct": "09" if k == 0 else "10", "agddcatjun": s,
                 "shlflg": shelter if k == 0 else 1} for k, s in enumerate(status)]

    rows = career("a", 1, 2) + career("b", 5) + career("c", 1) + career("d", 1, 4) + career("e", None, shelter=1)
    got = {(r.shelter, r.nth_year): tuple(r)[2:] for r in reports.graduation_chances(_student_years(spark, rows)).collect()}
    assert got == {(0, 1): (4, 0, 0, 1, 0, 0, 0.25, 0.75), (0, 2): (2, 1, 1, 0, 0.375, 0.375, 0.25, 0),
                   (1, 1): (1, 0, 0, 0, 0, 0, 0, 1)}


def test_warnings_survive_a_stop_and_are_raised_once(spark, scratch_dir, monkeypatch):
    def row(student, year, file_year=None, grade="09", **more):
        return {"ranycsid": student, "year": year, "doeglvoct": grade, "file_year": file_year or year, "dbnjun": "A",
                "dbnoct": "A", "agddcatjun": 1, "abstot": 0.0, "sustot": 0.0, "sustotdays": 0.0, **more}

    first = [row("absent", 2015, abstot=40.0, sustot=1.0), row("gone", 2015), row("fine", 2015), row("late", 2015)]
    second = [row("absent", 2016, abstot=50.0, sustot=2.0), row("fine", 2016, grade="10"), row("late", 2015, 2016, sustot=1.0, abstot=30.0)]
    source, root = f"{scratch_dir}/extracts", f"{scratch_dir}/warnings"
    _student_years(spark, first).write.parquet(source)
    assert {tuple(r) for r in alerts.watch_extracts(spark, source, root).collect()} == {("absent", "signs", 2015, 2015, "A")}
    _student_years(spark, second).write.mode("append").parquet(source)

    publish = alerts.publish_version

    def stop(*_):
        raise OSError("stopped before the alerts were published")

    monkeypatch.setattr(alerts, "publish_version", stop)
    with pytest.raises(Exception):
        alerts.watch_extracts(spark, source, root)
    monkeypatch.setattr(alerts, "publish_version", publish)
    wanted = [("absent", "signs", 2015, 2015, "A"), ("gone", "vanished", 2016, 2015, "A"), ("late", "signs", 2016, 2015, "A"),
              ("late", "vanished", 2016, 2015, "A")]
    for _ in range(2):
        assert sorted(tuple(r) for r in alerts.watch_extracts(spark, source, root).collect()) == wanted
    clean = cleaning.read_clean_table(spark, f"{root}/students").clean
    assert clean.count() == 6 and clean.where(F.col("ranycsid") == "late").first().sustot == 1


def test_extracts_that_arrive_together_raise_the_alerts_of_single_ones(spark, scratch_dir):
    """The students are made up for the test; later extracts correct, repeat and contradict earlier rows."""
    pick = random.Random(8)
    rows = [{"ranycsid": f"s{k}", "year": year, "file_year": extract, "doeglvoct": pick.choice(["9", "10", "11", "12"]),
             "dbnjun": pick.choice("AB"), "dbnoct": "A", "agddcatjun": pick.choice([1, 1, 2, None]),
             "abstot": pick.choice([0.0, 12.0]), "sustot": pick.choice([0.0, 1.0, None])}
            for k in range(60) for extract in (2014, 2015, 2016) for year in range(2013, extract + 1)
            for _ in range(pick.choice([0, 1, 1, 1, 1, 1, 2])) if year == extract or pick.random() < 0.3]
    together, apart = f"{scratch_dir}/together", f"{scratch_dir}/apart"
    _student_years(spark, rows).write.parquet(f"{together}/source")
    found = alerts.watch_extracts(spark, f"{together}/source", f"{together}/root").collect()
    for extract in (2014, 2015, 2016):
        _student_years(spark, [r for r in rows if r["file_year"] == extract]).write.mode("append").parquet(f"{apart}/source")
        singly = alerts.watch_extracts(spark, f"{apart}/source", f"{apart}/root").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, singly))
    assert {(r.alert, r.file_year) for r in found} >= {(a, y) for a in ("signs", "vanished") for y in (2015, 2016)}
    # The stored table is written once for all of them.
    assert len(os.listdir(f"{together}/root/students/quarantine")) == 1
