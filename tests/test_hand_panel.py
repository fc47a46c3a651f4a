"""The cohort build on a small hand-worked panel (made-up students A-I).

Each student exercises one rule: rounding ties, capped shares, unknown
schools, the horizon, held-back students, unknown final status, entry age
and unreadable birth dates.
"""

from __future__ import annotations

from cohortlab.plans import cleaning, cohort
from cohortlab.sources.tables import STUDENT_YEARS

# id, year, grade, fall school, spring school, June status, absences,
# suspensions, suspended days, poverty flag, birth date
PANEL = [
    ("A", 2013, "09", "X", "X", 1, 4, 0, 0, 1, "06/15/1999"),
    ("A", 2014, "10", "X", "X", 1, 10, 1, 3, 0, "06/15/1999"),
    ("A", 2015, "11", "X", "X", 1, 90, 0, 0, 1, "06/15/1999"),
    ("A", 2016, "12", "Y", "Y", 2, 90, 0, 0, 1, "06/15/1999"),
    ("B", 2014, "09", "X", "Y", 1, 200, 0, 0, 1, "06/15/1999"),
    ("B", 2015, "09", "Y", None, 1, 20, None, None, 1, "06/15/1999"),
    ("B", 2016, "10", "Y", "Y", 3, 0, 0, 0, 1, "06/15/1999"),
    ("C", 2015, "09", "X", "Y", 3, 60, None, None, 1, "06/15/2001"),
    ("D", 2016, "09", "X", "X", 1, 18, 0, 0, 0, "06/15/1996"),
    ("D", 2017, "09", "X", "X", 4, 50, 0, 0, 1, "06/15/1996"),
    ("E", 2013, "10", "X", "X", 2, 0, 0, 0, 1, "06/15/1998"),
    ("F", 2013, "09", "X", "X", 4, 0, 0, 0, 1, "06/15/1999"),
    ("G", 2013, "09", "X", "X", 1, 0, 0, 0, 1, "06/15/1999"),
    ("G", 2014, "10", "X", "X", None, 0, 0, 0, 1, "06/15/1999"),
    ("H", 2013, "09", "X", "X", 3, 0, 0, 0, 1, "06/15/1992"),
    ("I", 2013, "09", "X", "X", 3, 0, 0, 0, 1, "junk"),
]

EXPECTED = {
    # comp_grades, final_sch, mod_sch, graduate, any_pov, any_mvd, num_schools,
    # mn_days_miss, av_per_miss, mn_num_sus, frsh, age_diff, any_repeats
    "A": (4, "Y", "X", 1, 0, 0, 1, 8.0, 0.04, 0.0, 2013, 0, 0),
    "B": (2, "Y", "Y", 0, 1, None, 3, 100.0, 0.5, 0.0, 2014, 1, 1),
    "C": (1, "Y", "Y", 0, 1, 1, 1, 0.0, 0.0, 0.0, 2015, 0, 0),
    "D": (1, "X", "X", 0, 0, 0, 1, 18.0, 0.1, 0.0, 2016, 6, 0),
}


def _raw(spark):
    rows = []
    for (sid, year, grade, fall, spring, status, absent, sus, sus_days, pov, dob) in PANEL:
        rows.append((sid, year, grade, fall, spring, 1, status,
                     None if absent is None else float(absent),
                     None if sus is None else float(sus),
                     None if sus_days is None else float(sus_days),
                     pov, 1, None, 0, 0, 1, 3, "NO", "33", dob, None, None, year))
    return spark.createDataFrame(rows, STUDENT_YEARS)


def test_features_of_hand_panel(spark):
    clean = cleaning.clean_student_years(_raw(spark)).clean
    features = cohort.student_features(cohort.eligible_student_years(clean))
    cols = ["comp_grades", "final_sch", "mod_sch", "graduate", "any_pov", "any_mvd",
            "num_schools", "mn_days_miss", "av_per_miss", "mn_num_sus", "frsh", "age_diff",
            "any_repeats"]
    got = {r["ranycsid"]: tuple(r[c] for c in cols) for r in features.collect()}
    assert got == EXPECTED


def test_panel_keeps_only_early_rows_of_kept_students(spark):
    clean = cleaning.clean_student_years(_raw(spark)).clean
    panel = cohort.student_panel(cohort.eligible_student_years(clean))
    got = sorted((r["ranycsid"], r["year"]) for r in panel.collect())
    assert got == [("A", 2013), ("A", 2014), ("B", 2014), ("B", 2015), ("B", 2016),
                   ("C", 2015), ("D", 2016)]
