"""The written study tables and the feature table that extracts refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlab import jobs
from cohortlab.plans import cleaning, refresh
from cohortlab.sources.tables import read_table
from cohortlab.sources.versions import current_version


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_study_tables_are_written_and_counted(spark, odd_dir, scratch_dir):
    first = _rows(jobs.build_study_tables(spark, odd_dir, scratch_dir))
    version = current_version(spark, scratch_dir)
    for name, rows, students in first:
        expected = getattr(jobs, name)(spark, odd_dir)
        stored = spark.read.parquet(f"{scratch_dir}/{version}/{name}").select(*expected.columns)
        assert _rows(stored) == _rows(expected) and stored.count() == rows
        if name != "school_profiles":
            assert stored.select("ranycsid").distinct().count() == students
    held = spark.read.parquet(f"{scratch_dir}/{version}/quarantined_students")
    assert _rows(held) == _rows(jobs.quarantined_students(spark, odd_dir)) != []
    assert len(first) == 7
    assert _rows(jobs.build_study_tables(spark, odd_dir, scratch_dir)) == first
    assert current_version(spark, scratch_dir) != version


def test_only_students_without_a_clean_row_are_cleaned_again_for_the_quarantine(spark, odd_dir, monkeypatch):
    raw = read_table(spark, f"{odd_dir}/student_years.parquet", "student_years")
    expected = cleaning.clean_student_years(raw)
    cleaned, clean = [], cleaning.clean_student_years
    monkeypatch.setattr(cleaning, "clean_student_years", lambda rows: (cleaned.append(rows), clean(rows))[1])
    assert _rows(cleaning.quarantine_beside(raw, expected.clean)) == _rows(expected.quarantine)
    held = {r.ranycsid for r in expected.quarantine.collect()}
    assert {r.ranycsid for rows in cleaned for r in rows.collect()} == held


def test_a_refresh_equals_a_full_build_and_lists_each_change(spark, odd_dir, scratch_dir):
    root = f"{scratch_dir}/features"
    raw = read_table(spark, f"{odd_dir}/student_years.parquet", "student_years")
    before = {r.ranycsid: r for r in refresh.features_of(raw.where("file_year < 2019")).collect()}
    after = {r.ranycsid: r for r in refresh.features_of(raw).collect()}
    changes = jobs.refresh_student_features(spark, odd_dir, 2019, root).collect()

    def graduate(rows, student):
        return rows[student].graduate if student in rows else None

    def change(student):
        return "new" if student not in before else "gone" if student not in after else "changed"

    expected = {(s, change(s), graduate(before, s), graduate(after, s))
                for s in before.keys() | after.keys() if before.get(s) != after.get(s)}
    assert {tuple(r) for r in changes} == expected and len(changes) == len(expected) > 0
    assert _rows(refresh.read_features(spark, root)) == sorted(map(tuple, after.values()), key=repr)
    assert jobs.refresh_student_features(spark, odd_dir, 2019, root).count() == 0
    assert refresh.read_features(spark, root).agg(F.count("*")).first()[0] == len(after)
