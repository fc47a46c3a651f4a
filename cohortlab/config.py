"""Study constants in one place.

Every operator takes column names and thresholds as arguments; the cohort
build reads its defaults from :class:`StudyConfig` so one object describes the
study (school-year length, graduation horizon, status codes, cohorts).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudyConfig:
    # Length of the school year in days; the share of the year missed divides by it.
    school_days: int = 182
    # Last school year with an observed outcome; rows that cannot reach the
    # final grade by then are dropped.
    horizon_year: int = 2019
    final_grade: int = 12
    # Grades kept as high school, as the extracts write them after cleaning.
    high_school_grades: tuple[str, ...] = ("09", "10", "11", "12")
    entry_grade: int = 9
    # Early grades whose rows provide the predictors.
    early_grades: tuple[int, ...] = (9, 10)
    # Age at which a student is expected to enter grade 9, and the largest
    # accepted gap (exclusive) between entry age and that expectation.
    entry_age: int = 14
    max_age_gap: int = 7
    # June status codes.
    enrolled_status: int = 1
    graduated_status: int = 2
    moved_status: int = 4
    # Freshman cohorts for model training and testing.
    train_cohorts: tuple[int, ...] = (2013, 2014)
    test_cohort: int = 2015
    # Defaults for unknown demographics.
    unknown_ethnicity: int = 6
    unknown_language: str = "CE"
    unknown_birthplace: str = "ZZ"
    # Home-language code for English and the largest domestic birthplace code
    # (compared as text).
    english_language: str = "NO"
    domestic_birthplace_max: str = "88"
    # Share of the school year missed at or above which a student-year counts
    # as chronically absent (missing a tenth or more of the days).
    chronic_absence_share: float = 0.10
    # Reports keep schools with more than this many cohort students.
    min_school_students: int = 30
    # A spring college status above this value means enrolled.
    college_enrolled_above: int = 1
    # Number of grades after which a college match is discarded when the
    # student is not a grade-level completer (see student_college).
    college_filter_comp_grades: int = 2
    extra: dict = field(default_factory=dict)


DEFAULT = StudyConfig()
