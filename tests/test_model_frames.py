"""The model frames and school reports on hand-worked rows, and jobs without any student.

Each made-up student breaks one rule of a frame.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab import jobs
from cohortlab.plans import frames, reports
from cohortlab.sources.tables import SCHOOL_MEASURES, read_table

STUDENT = {"graduate": 1, "frsh": 2013, "av_per_miss": 0.1, "mn_num_sus": 0.0, "num_schools": 1, "hlang": "NO", "bplace": "33",
           "gen": 1, "eth": 3, "any_pov": 1, "any_shlt": 0, "any_iep": 0, "any_ell": 0, "any_mvd": 0, "age_diff": 0,
           "any_repeats": 0, "mn_days_miss": 10.0, "mod_sch": "X", "college": 1, "final_status": 2, **{m: 0.5 for m in SCHOOL_MEASURES}}
TYPES = {str: "string", int: "int", float: "double"}


def _rows(spark, **students):
    """One row per student: the usual values, with those given in their place."""
    schema = "ranycsid string, " + ", ".join(f"{c} {TYPES[type(v)]}" for c, v in STUDENT.items())
    return spark.createDataFrame([(name, *{**STUDENT, **own}.values()) for name, own in students.items()], schema)


def test_lasso_frame_codes_and_drops(spark):
    rows = _rows(spark, plain={}, french={"hlang": "FR", "bplace": "A1"}, unknown_codes={"hlang": None, "bplace": None},
                 second={"frsh": 2014}, test={"frsh": 2015}, later={"frsh": 2016}, no_gender={"gen": None}, no_outcome={"graduate": None})
    got = {r.ranycsid: (r.split, r.hlang, r.bplace) for r in frames.lasso_frame(rows).collect()}
    assert got == {"plain": ("train", 0, 0), "french": ("train", 1, 1), "unknown_codes": ("train", 1, 1),
                   "second": ("train", 0, 0), "test": ("test", 0, 0)}


def test_mixed_frame_scales_over_all_students_before_dropping(spark):
    rows = _rows(spark, a={"sch_pop": 100.0}, b={"sch_pop": 300.0, "gen": None}, c={"sch_pop": 200.0, "frsh": 2015},
                 no_school={"mod_sch": None, "sch_pop": None}, no_measure={"sch_ela": None, "sch_pop": None})
    # equal scores have no spread to scale by, so give them some
    rows = rows.withColumns({m: F.when(F.col(m).isNotNull(), F.col(m) + F.ascii("ranycsid") / 1000)
                             for m in ("sch_ela", "sch_mth", "sch_princ_yrs")})
    got = {r.ranycsid: (r.split, round(r.sch_pop, 6)) for r in frames.mixed_frame(rows).collect()}
    assert got == {"a": ("train", -1.0), "c": ("test", 0.0)}


def test_forest_frame_is_binary_and_keeps_repeats_and_unknowns(spark):
    rows = _rows(spark, often={"mn_days_miss": 10.0, "mn_num_sus": 0.5, "num_schools": 2, "age_diff": -1},
                 seldom={"mn_days_miss": 9.9, "eth": 5, "gen": None, "college": 0}, test={"frsh": 2015}, later={"frsh": 2016})
    got = frames.forest_frame(rows.union(rows.where("ranycsid = 'test'"))).collect()
    assert sorted(r.ranycsid for r in got) == ["often", "seldom", "test", "test"]
    by_name = {r.ranycsid: r for r in got}
    shown = ("split", "days_miss", "num_sus", "num_sch", "eth_bin", "age_diff", "gen", "college")
    assert [by_name["often"][c] for c in shown] == ["train", 1, 1, 1, 1, 1, 1, 1]
    assert [by_name["seldom"][c] for c in shown] == ["train", 0, 0, 0, 0, 0, None, 0]


def test_school_rates_count_schools_with_over_thirty_students(spark):
    big = {f"b{k}": {"mod_sch": "BIG", "final_status": 2 if k < 8 else 3, "sch_pop": 310.0, "sch_grad": 0.75} for k in range(31)}
    small = {f"s{k}": {"mod_sch": "SMALL"} for k in range(30)}
    got = [tuple(r) for r in reports.school_outcome_rates(_rows(spark, **big, **small)).collect()]
    assert got == [("BIG", 31, 8, 310.0, 0.75, pytest.approx(0.1), pytest.approx(8 / 31))]


@pytest.fixture(scope="module")
def no_students(spark, tmp_path_factory):
    """A folder of tables without a student year."""
    import os
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    folder = str(tmp_path_factory.mktemp("none"))
    for name in ("student_years", "schools", "college_records", "excluded_students"):
        rows = read_table(spark, f"{root}/sf0.001/{name}.parquet", name)
        (rows.limit(0) if name == "student_years" else rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_models_without_students(spark, no_students):
    compared = jobs.model_comparison(spark, no_students).collect()
    assert sorted(r.model for r in compared) == ["attendance", "forest", "l1_logistic", "mixed"]
    assert all((r.auc, r.brier, r.n_pos, r.n_neg) == (None, None, 0, 0) for r in compared)
    for job in (jobs.school_effects, jobs.score_audit_by_group, jobs.score_enrolled_students, jobs.score_reasons,
                jobs.graduation_chances, jobs.school_span_summaries, jobs.early_warnings):
        assert job(spark, no_students).count() == 0
    assert {r.sheltered for r in jobs.shelter_effect(spark, no_students).collect()} == {None}
    with pytest.raises(ValueError, match="no training rows"):
        jobs.lasso_study(spark, no_students)
