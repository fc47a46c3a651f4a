"""Laws of the extract cleaning and of the incremental merge."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from cohortlab import jobs
from cohortlab.plans import cleaning, cohort
from cohortlab.sources import versions
from cohortlab.sources.tables import STUDENT_YEARS, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _raw(spark, folder):
    return read_table(spark, f"{folder}/student_years.parquet", "student_years")


def test_clean_is_idempotent_and_keyed(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    clean = cleaning.clean_student_years(raw).clean
    assert clean.groupBy("ranycsid", "year").count().where("count > 1").count() == 0
    again = cleaning.clean_student_years(clean).clean
    assert _rows(again) == _rows(clean)


def test_row_order_does_not_matter(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    shuffled = raw.orderBy(F.rand(5)).repartition(7)
    assert _rows(cleaning.clean_student_years(shuffled).clean) == \
        _rows(cleaning.clean_student_years(raw).clean)


def test_tasks_that_sort_students_grow_with_the_rows(spark, odd_dir, monkeypatch):
    raw = _raw(spark, odd_dir)
    wanted = _rows(cleaning.clean_student_years(raw).clean)
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", raw.count() // 19)
    clean = cleaning.clean_student_years(raw).clean
    assert clean.rdd.getNumPartitions() >= 19
    assert _rows(clean) == wanted


def test_quarantine_takes_whole_students(spark, odd_dir):
    result = cleaning.clean_student_years(_raw(spark, odd_dir))
    q_students = {r[0] for r in result.quarantine.select("ranycsid").distinct().collect()}
    c_students = {r[0] for r in result.clean.select("ranycsid").distinct().collect()}
    assert q_students and not (q_students & c_students)
    assert result.quarantine.where(F.col("reason").isNull()).count() == 0


def test_merging_extracts_one_by_one_equals_one_run(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    years = sorted(r[0] for r in raw.select("file_year").distinct().collect())
    state = cleaning.clean_student_years(raw.where(F.col("file_year") == years[0]))
    for year in years[1:]:
        state = cleaning.merge_extract(state, raw.where(F.col("file_year") == year))
        state = cleaning.CleanResult(state.clean.checkpoint(), state.quarantine.checkpoint())
    full = cleaning.clean_student_years(raw)
    assert _rows(state.clean) == _rows(full.clean)
    assert _rows(state.quarantine) == _rows(full.quarantine)


def test_applying_an_extract_twice_changes_nothing(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    last = raw.agg(F.max("file_year")).first()[0]
    base = cleaning.clean_student_years(raw.where(F.col("file_year") < last))
    extract = raw.where(F.col("file_year") == last)
    once = cleaning.merge_extract(base, extract)
    twice = cleaning.merge_extract(once, extract)
    assert _rows(twice.clean) == _rows(once.clean)


def test_stored_table_survives_rerun(spark, odd_dir, scratch_dir):
    raw = _raw(spark, odd_dir)
    last = raw.agg(F.max("file_year")).first()[0]
    root = f"{scratch_dir}/clean_table"
    cleaning.publish_clean_table(spark, root, cleaning.clean_student_years(
        raw.where(F.col("file_year") < last)), "base")
    extract = raw.where(F.col("file_year") == last)
    cleaning.merge_extract_into_table(spark, root, extract, "latest")
    cleaning.merge_extract_into_table(spark, root, extract, "latest-rerun")
    stored = cleaning.read_clean_table(spark, root)
    assert _rows(stored.clean.select(*cleaning.STUDENT_COLUMNS)) == \
        _rows(cleaning.clean_student_years(raw).clean)
    # Every publish leaves its pointer in place; the newest one is read.
    pointers = sorted(os.listdir(f"{root}/{versions.POINTERS}"))
    published = [n for n in pointers if not n.startswith(("_", "."))]
    assert [n.split("-")[0] for n in published] == [f"{i:020d}" for i in (1, 2, 3)]
    with open(f"{root}/{versions.POINTERS}/{published[-1]}") as fh:
        assert fh.read().startswith("v-latest-rerun-")


def test_clean_tables_are_written(spark, odd_dir, scratch_dir):
    jobs.write_clean_tables(spark, odd_dir, f"{scratch_dir}/out")

    def stored(name):
        return spark.read.parquet(f"{scratch_dir}/out/{name}")

    clean = jobs.clean_student_years(spark, odd_dir)
    assert _rows(stored("student_years/clean").select(clean.columns)) == _rows(clean)
    assert any(n.startswith("year=") for n in os.listdir(f"{scratch_dir}/out/student_years/clean"))
    assert stored("student_years/quarantine").where("reason is null").count() == 0
    assert _rows(stored("college_records")) == _rows(jobs.clean_college_records(spark, odd_dir))
    assert _rows(stored("schools")) == _rows(jobs.school_profiles(spark, odd_dir))


def test_a_merge_writes_only_the_years_that_change(spark, odd_dir, scratch_dir):
    rows = _raw(spark, odd_dir).where("year < 2016")
    root = f"{scratch_dir}/clean_table"
    cleaning.publish_clean_table(spark, root, cleaning.clean_student_years(rows), "base")
    row = cleaning.read_clean_table(spark, root).clean.where("year = 2014").first().asDict()
    correction = spark.createDataFrame([{**row, "abstot": 77.0, "file_year": 2020}], STUDENT_YEARS)
    cleaning.merge_extract_into_table(spark, root, correction, "correction")
    written = {year: len(os.listdir(f"{root}/clean/{year}"))
               for year in os.listdir(f"{root}/clean") if year.startswith("year=")}
    assert written == {"year=2013": 1, "year=2014": 2, "year=2015": 1}
    expected = cleaning.clean_student_years(rows.unionByName(correction)).clean
    assert _rows(cleaning.read_clean_table(spark, root).clean) == _rows(expected)


def test_students_enter_and_leave_the_stored_quarantine(spark, odd_dir, scratch_dir):
    rows = _raw(spark, odd_dir).where("year < 2016")
    root = f"{scratch_dir}/clean_table"
    before = cleaning.clean_student_years(rows)
    cleaning.publish_clean_table(spark, root, before, "base")
    two_years = before.clean.groupBy("ranycsid").count().where("count > 1").orderBy("ranycsid").first()[0]
    one = before.clean.where(F.col("ranycsid") == two_years).orderBy("year").limit(1)
    conflict = one.union(one.withColumn("abstot", F.lit(99.0))).withColumn("file_year", F.lit(2020))
    held = before.quarantine.orderBy("ranycsid", "year").first()
    settled = (before.quarantine.where(F.col("ranycsid") == held.ranycsid).drop("reason")
               .dropDuplicates(["year"]).withColumn("file_year", F.lit(2020)))
    extract = conflict.unionByName(settled).collect()
    extract = spark.createDataFrame(extract, STUDENT_YEARS)
    cleaning.merge_extract_into_table(spark, root, extract, "mixed")
    stored, expected = cleaning.read_clean_table(spark, root), cleaning.merge_extract(before, extract)
    assert _rows(stored.clean) == _rows(expected.clean)
    assert _rows(stored.quarantine) == _rows(expected.quarantine)
    assert stored.clean.where(F.col("ranycsid") == two_years).count() == 0
    assert stored.clean.where(F.col("ranycsid") == held.ranycsid).count() > 0


def test_rows_are_shuffled_once_for_cleaning_and_the_cohort(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    result = cleaning.clean_student_years(raw)
    for rows in (cohort.student_features(cohort.eligible_student_years(result.clean)), result.quarantine):
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert len(re.findall(r"- Exchange hashpartitioning\(ranycsid#\d+, \d+\)", plan)) == 1


def test_repeats_of_a_student_with_very_many_rows_change_nothing(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    expected = cleaning.clean_student_years(raw)
    for row in (expected.clean.first(), expected.quarantine.drop("reason").first()):
        repeated = raw.unionByName(spark.createDataFrame([row] * 500, STUDENT_YEARS))
        found = cleaning.clean_student_years(repeated, many=400)
        assert _rows(found.clean) == _rows(expected.clean)
        assert _rows(found.quarantine) == _rows(expected.quarantine)


def test_a_small_extract_merges_without_a_shuffle_of_the_stored_rows(spark, scratch_dir, monkeypatch):
    """The students are made up for the test."""
    names = [f.name for f in STUDENT_YEARS.fields]

    def rows(file_year, students):
        known = {"year": 2014, "file_year": file_year, "abstot": float(file_year)}
        return spark.createDataFrame([[{**known, "ranycsid": s}.get(n) for n in names] for s in students], STUDENT_YEARS)

    monkeypatch.setattr(cleaning, "merge_extract", lambda old, extract, merge=cleaning.merge_extract: (
        plans.append(old.clean._jdf.queryExecution().executedPlan().toString()), merge(old, extract))[1])
    plans, root, bound = [], f"{scratch_dir}/clean_table", "spark.sql.autoBroadcastJoinThreshold"
    cleaning.publish_clean_table(spark, root, cleaning.clean_student_years(rows(2014, "abc")), "base")
    before = spark.conf.get(bound)
    spark.conf.set(bound, "-1")  # as if Spark could not tell how few students there are
    try:
        cleaning.merge_extract_into_table(spark, root, rows(2015, "bd"), "small")
    finally:
        spark.conf.set(bound, before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    clean = cleaning.read_clean_table(spark, root).clean
    assert {(r.ranycsid, r.abstot) for r in clean.collect()} == {("a", 2014.0), ("b", 2015.0), ("c", 2014.0), ("d", 2015.0)}
