"""The school join, the college records and the reports on them, on hand-worked rows.

All students, schools and records are made up; each breaks one rule.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import joins
from cohortlab.plans import cleaning, cohort, reports
from cohortlab.sources.tables import COLLEGE_RECORDS, SCHOOL_MEASURES


def _wide(rows, columns):
    """The rows with every missing one of ``columns`` added as NULL."""
    return rows.select("*", *[F.lit(None).cast("string").alias(c) for c in columns if c not in rows.columns])


def test_college_rows_follow_grades_exclusions_and_unknown_records(spark):
    students = [("none", 4), ("yes", 4), ("no", 4), ("unknown", 4), ("mixed", 4), ("one_grade", 1), ("one_unknown", 1),
                ("listed", 4), ("no_grades", None)]
    school_rows = _wide(spark.createDataFrame(students, "ranycsid string, comp_grades int"), cohort.STUDENT_SCHOOL_COLUMNS)
    records = [("yes", 2), ("yes", 3), ("no", 0), ("unknown", None), ("mixed", 2), ("mixed", None), ("one_grade", 2),
               ("one_unknown", 2), ("one_unknown", None), ("listed", 2), ("no_grades", 2), ("stranger", 2), (None, 2)]
    college = spark.createDataFrame(records, "ranycsid string, nscstrspr int")
    listed = spark.createDataFrame([("listed",), ("listed",), (None,)], "ranycsid string")
    above = cohort.DEFAULT.college_enrolled_above
    filtered = cohort.DEFAULT.college_filter_comp_grades
    expected = []
    for name, grades in students:
        own = [status for who, status in records if who == name]
        outcomes = [0 if s is None else 1 for s in own if s is None or s > above] if own else [0]
        if name != "listed":
            expected += [(name, o) for o in outcomes if o == 0 or (grades is not None and grades != filtered)]
    got = cohort.student_college(school_rows, college, listed).select("ranycsid", "college").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_college_repeats_count_once_and_unknowns_are_equal(spark):
    names = [f.name for f in COLLEGE_RECORDS.fields]
    full = spark.createDataFrame([[None] * len(names)] * 3, COLLEGE_RECORDS)
    rows = full.withColumn("ranycsid", F.lit("a").cast(COLLEGE_RECORDS["ranycsid"].dataType))
    assert cleaning.clean_college_records(rows.union(full)).count() == 2


def test_students_keep_their_row_without_a_known_school(spark):
    features = _wide(spark.createDataFrame([("a", "X"), ("b", "?"), ("c", None)], "ranycsid string, mod_sch string"),
                     cohort.FEATURE_COLUMNS)
    schools = _wide(spark.createDataFrame([("X", "Made-up High"), (None, "Nowhere")], "dbn string, sch_name string"),
                    SCHOOL_MEASURES)
    for most in (100, 1):  # broadcast, and too many schools for that
        got = cohort.student_school(features, schools, most).select("ranycsid", "sch_name").collect()
        assert sorted(map(tuple, got)) == [("a", "Made-up High"), ("b", None), ("c", None)]


def test_outcomes_are_counted_by_labelled_group_in_report_order(spark):
    rows = spark.createDataFrame([(5, 1), (5, 1), (5, 0), (3, None), (2, 0), (1, 1), (None, 1)], "ethcat int, graduate int")
    got = {tuple(r) for r in reports.outcome_by_ethnicity(rows).collect()}
    assert got == {("White", 1, "Graduated", 1, 2), ("White", 1, "Didn't Finish", 2, 1),
                   ("Hispanic", 4, None, None, 1), ("Asian or Pacific Islander", 2, "Didn't Finish", 2, 1)}


def test_college_rates_count_students_not_records(spark):
    rows = [("a", "X", 2013, 1, 1), ("a", "X", 2013, 1, 0), ("b", "X", 2013, 1, 0), ("c", "X", 2013, 0, 0), ("d", None, 2014, 0, 1)]
    df = spark.createDataFrame(rows, "ranycsid string, mod_sch string, frsh int, graduate int, college int")
    by_cohort = {tuple(r) for r in reports.college_by_cohort(df).collect()}
    assert by_cohort == {(2013, 1, 2, 1, 0.5), (2013, 0, 1, 0, 0.0), (2014, 0, 1, 1, 1.0)}
    by_school = {r.mod_sch: (r.students, r.enrolled, r.graduates, r.rate) for r in reports.college_rate_by_school(df).collect()}
    assert by_school == {"X": (3, 1, 2, pytest.approx(1 / 3)), None: (1, 1, 0, 1.0)}


def test_levels_are_numbered_in_byte_order(spark):
    df = spark.createDataFrame([("b", "1"), ("B", "1"), ("é", None), ("b", "1")], "x string, y string")
    got = sorted(tuple(r) for r in reports.categorical_levels(df, ("x", "y")).collect())
    assert got == [("x", "B", 1, 1), ("x", "b", 2, 2), ("x", "é", 3, 1), ("y", "1", 1, 3)]


def test_cohorts_split_by_entry_year(spark):
    df = spark.createDataFrame([("a", 2013, 1), ("b", 2014, 0), ("c", 2015, 1), ("d", 2016, 1), ("e", None, 0)],
                               "ranycsid string, frsh int, graduate int")
    assert {r.ranycsid: r.split for r in cohort.cohort_split(df).collect()} == \
        {"a": "train", "b": "train", "c": "test", "d": "none", "e": "none"}


def test_school_codes_match_whatever_space_surrounds_them(spark):
    schools = spark.createDataFrame([("\t01m001 ",)], "dbn string")
    clean = spark.createDataFrame([("a", "01M001", "99X999"), ("a", "99X999\t", None), ("b", None, "99x999")],
                                  "ranycsid string, dbnoct string, dbnjun string")
    assert [tuple(r) for r in reports.unmatched_school_codes(clean, schools).collect()] == [("99X999", 1, 2, 2)]


def test_keyed_joins_name_clashes_and_keep_unlisted_rows(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "x", 7), (1, "y", 8), (None, "z", 9)], "k int, v string, w int")
    got = joins.join_keyed_suffix(left, right, "k")
    assert got.columns == ["k", "v_x", "v_y", "w"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "a", "x", 7), (1, "a", "y", 8), (2, "b", None, None), (None, "c", None, None)]
    for most in (100, 0):
        assert sorted(r.v for r in joins.exclude_keys(left, right, "k", most).collect()) == ["b", "c"]
