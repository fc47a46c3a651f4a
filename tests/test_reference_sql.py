"""Every job with reference SQL returns the same rows as DuckDB on the test tables."""

from __future__ import annotations

import pytest

from cohortlab import jobs, testing
from cohortlab.plans.reference_sql import available, reference_sql


@pytest.mark.parametrize("name", available())
def test_matches_reference_small(spark, sf_small, name):
    problems = testing.compare(getattr(jobs, name)(spark, sf_small), reference_sql(name), sf_small)
    assert not problems, problems


@pytest.mark.parametrize("name", ["clean_student_years", "student_features", "student_college",
                                  "extract_quality_report", "school_transfers",
                                  "demographic_conflicts", "lasso_frame", "mixed_frame",
                                  "attendance_auc", "cohort_funnel",
                                  "chronic_absence_by_school_year", "grade_retention_by_year"])
def test_matches_reference_on_dirty_tables(spark, odd_dir, name):
    problems = testing.compare(getattr(jobs, name)(spark, odd_dir), reference_sql(name), odd_dir)
    assert not problems, problems
