"""The cohort build: eligible student-years, the early-grade panel, one feature
row per student, and the school and college joins.

Every per-student step is a window or aggregate keyed by ``ranycsid``, so after
cleaning one shuffle by student serves all of them. Schools join by
a size-checked broadcast; college records join on the student key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, StudyConfig
from cohortlab.functions.columns import (changed_flag, days_missed, div_round_half_even,
                                         positive_flags, recode_binary, round_half_even,
                                         share_of_year,
                                         to_hundredths, fill_empty_mean)
from cohortlab.functions.dates import birth_year
from cohortlab.operators.joins import exclude_keys, join_dimension
from cohortlab.operators.tables import distinct_pairs, keep_groups_where, repeat_rows, strict_max
from cohortlab.sources.tables import SCHOOL_MEASURES

STUDENT = "ranycsid"


def _student_window():
    return Window.partitionBy(STUDENT)

ELIGIBLE_COLUMNS = (
    "ranycsid", "year", "dbnoct", "dbnjun", "agddcatoct", "agddcatjun", "abstot",
    "sustot", "sustotdays", "anypov", "sthflg", "shlflg", "iepspdbio", "lepbio",
    "gencat", "ethcat", "hlang", "bplace", "dob", "file_year", "grade",
    "comp_grades", "final_sch", "final_status", "graduate",
)

PANEL_COLUMNS = (
    "ranycsid", "year", "grade", "frsh", "birth_yr", "age_diff", "gen", "ethcat",
    "hlang", "bplace", "shlt", "anypov", "iepspdbio", "lepbio", "sustot", "missed",
    "per_missed", "mvd_mid", "dbnoct", "dbnjun", "comp_grades", "final_sch",
    "final_status", "graduate",
)

FEATURE_COLUMNS = (
    "ranycsid", "year", "grade", "mod_sch", "final_sch", "hlang", "bplace", "frsh",
    "age_diff", "gen", "eth", "final_status", "graduate", "any_pov", "any_shlt",
    "any_iep", "any_ell", "any_mvd", "any_repeats", "comp_grades", "num_schools",
    "mn_days_miss", "av_per_miss", "mn_num_sus",
)

SCHOOL_COLUMNS = ("sch_name",) + SCHOOL_MEASURES
STUDENT_SCHOOL_COLUMNS = FEATURE_COLUMNS + SCHOOL_COLUMNS


def year_measures(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Row-level days missed, capped share of the year and mid-year move flag."""
    missed = days_missed("abstot", "sustotdays")
    return clean.withColumns({
        "missed": missed,
        "per_missed": share_of_year(missed, cfg.school_days),
        "mvd_mid": changed_flag("dbnoct", "dbnjun")})


def high_school_rows(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows with a high-school grade, with the grade as a number."""
    return (clean.where(F.col("doeglvoct").isin(*cfg.high_school_grades))
            .withColumn("grade", F.col("doeglvoct").cast("int")))


def within_horizon(rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows from which the final grade is reachable by the horizon year.

    The test is per row: a held-back student loses the later rows only.
    """
    return rows.where(F.col("year") + F.lit(cfg.final_grade) - F.col("grade")
                      <= F.lit(cfg.horizon_year))


def entered_at_entry_grade(rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """All rows of students whose smallest remaining grade is the entry grade."""
    return keep_groups_where(rows, STUDENT, "grade", cfg.entry_grade)


def with_final_status(rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Attach grades completed, the latest spring school and status, and the outcome.

    ``max_by`` keeps the latest row's value even when it is NULL, so a student
    whose last status is unknown stays unknown instead of taking an older one.
    """
    w = _student_window()
    final_status = F.max_by("agddcatjun", "year").over(w)
    return rows.withColumns({
        "comp_grades": F.size(F.collect_set("grade").over(w)).cast("long"),
        "final_sch": F.max_by("dbnjun", "year").over(w),
        "final_status": final_status,
        "graduate": recode_binary(final_status == cfg.graduated_status)})


def known_final_status(rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Drop students whose final status is unknown or moved away."""
    return rows.where(F.col("final_status").isNotNull()
                      & (F.col("final_status") != cfg.moved_status))


def eligible_student_years(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """High-school rows of grade-9 entrants who can finish by the horizon and
    have a known final status other than moved away."""
    rows = entered_at_entry_grade(within_horizon(high_school_rows(clean, cfg), cfg), cfg)
    return known_final_status(with_final_status(rows, cfg), cfg).select(*ELIGIBLE_COLUMNS)


def _early_rows(eligible: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Grade 9-10 rows with row measures, entry year and entry-age gap."""
    return derive_measures(eligible.where(F.col("grade").isin(*cfg.early_grades)), cfg)


def derive_measures(rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Row measures of the panel: days missed and their capped share of the
    year, the mid-year move flag, binary gender, shelter flag, birth year,
    entry year (smallest year of the student) and entry-age gap."""
    missed = days_missed("abstot", "sustotdays")
    born = birth_year("dob")
    frsh = F.min("year").over(_student_window())
    return rows.withColumns({
        "missed": missed,
        "per_missed": share_of_year(missed, cfg.school_days),
        "mvd_mid": changed_flag("dbnoct", "dbnjun"),
        "gen": recode_binary(F.col("gencat") == 2, 0, 1),
        "shlt": F.coalesce(F.col("shlflg"), F.lit(0)),
        "birth_yr": born,
        "frsh": frsh,
        "age_diff": (frsh - born - F.lit(cfg.entry_age)).cast("int")})


def _age_ok(cfg: StudyConfig):
    return F.col("age_diff").isNotNull() & (F.col("age_diff") < cfg.max_age_gap)


def student_panel(eligible: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The grade 9-10 panel, without rows whose entry-age gap is unknown or too large."""
    return _early_rows(eligible, cfg).where(_age_ok(cfg)).select(*PANEL_COLUMNS)


def student_features(eligible: DataFrame, cfg: StudyConfig = DEFAULT, any_age: bool = False,
                     carry: Sequence[str] = ()) -> DataFrame:
    """One feature row per student of the panel.

    ``any_age`` keeps students whose entry age is unknown or high. Columns in
    ``carry`` must be the same in all rows of a student and are passed along.

    A single aggregate keyed by student: the summaries over all early rows
    (moves, school pairs, means) and the values of the latest row that passes
    the age filter come out of the same pass. ``max_by`` skips rows whose
    ordering value is NULL, which is how rows failing the filter are ignored.
    """
    rows = _early_rows(eligible, cfg).withColumn("_kept", F.lit(True) if any_age else _age_ok(cfg))
    kept_year = F.when(F.col("_kept"), F.col("year"))
    latest = F.struct(
        "year", "grade", "frsh", "age_diff", "gen", "final_sch", "final_status",
        "graduate", "comp_grades", F.col("dbnjun").alias("mod_sch"), "ethcat",
        "hlang", "bplace", "anypov", "iepspdbio", "lepbio", "shlt")
    agg = rows.groupBy(STUDENT).agg(
        F.max_by(latest, kept_year).alias("r"),
        F.count(kept_year).alias("_kept_rows"),
        F.size(F.collect_set(F.when(F.col("_kept"), F.col("grade")))).alias("_kept_grades"),
        strict_max("mvd_mid").alias("any_mvd"),
        distinct_pairs("dbnoct", "dbnjun").alias("num_schools"),
        F.avg("missed").alias("_mean_missed"),
        F.avg("sustot").alias("_mean_sus"),
        F.sum(to_hundredths("per_missed")).alias("_share_sum"),
        F.count("per_missed").alias("_share_n"),
        *[F.first(c).alias(c) for c in carry],
    ).where(F.col("_kept_rows") > 0)
    av_per_miss = F.when(
        F.col("_share_n") > 0,
        div_round_half_even(F.col("_share_sum"), F.col("_share_n")) / F.lit(100.0))

    def r(name: str):
        return F.col(f"r.{name}")

    return agg.select(
        STUDENT, r("year").alias("year"), r("grade").alias("grade"),
        r("mod_sch").alias("mod_sch"), r("final_sch").alias("final_sch"),
        F.coalesce(r("hlang"), F.lit(cfg.unknown_language)).alias("hlang"),
        F.coalesce(r("bplace"), F.lit(cfg.unknown_birthplace)).alias("bplace"),
        r("frsh").alias("frsh"), r("age_diff").alias("age_diff"), r("gen").alias("gen"),
        F.coalesce(r("ethcat"), F.lit(cfg.unknown_ethnicity)).alias("eth"),
        r("final_status").alias("final_status"), r("graduate").alias("graduate"),
        *positive_flags({"any_pov": r("anypov")}),
        F.when(r("shlt") > 0, 1).otherwise(0).alias("any_shlt"),
        *positive_flags({"any_iep": r("iepspdbio"), "any_ell": r("lepbio")}),
        F.col("any_mvd").cast("int").alias("any_mvd"),
        F.when(F.col("_kept_grades") < F.col("_kept_rows"), 1).otherwise(0).alias("any_repeats"),
        r("comp_grades").alias("comp_grades"), F.col("num_schools"),
        fill_empty_mean(round_half_even("_mean_missed")).alias("mn_days_miss"),
        fill_empty_mean(av_per_miss).alias("av_per_miss"),
        fill_empty_mean(round_half_even("_mean_sus")).alias("mn_num_sus"), *carry,
    )


def enrolled_students(clean: DataFrame, year: int, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Feature rows of the grade-9 entrants who end school year ``year`` still in high school.

    They cover all grade 9-10 rows of a student, whatever the entry age or
    cohort. ``current`` holds the grade and June school of ``year``.
    """
    w = _student_window()
    still_there = ((F.col("year") == year) & (F.col("agddcatjun") == cfg.enrolled_status)
                   & (F.col("grade") < cfg.final_grade))
    rows = high_school_rows(clean, cfg).withColumn(
        "current", F.max(F.when(still_there, F.struct("grade", "dbnjun"))).over(w))
    rows = entered_at_entry_grade(rows.where(F.col("current").isNotNull()), cfg)
    return student_features(with_final_status(rows, cfg), cfg, any_age=True, carry=["current"])


def student_school(features: DataFrame, profiles: DataFrame,
                   max_broadcast_rows: int = 100_000) -> DataFrame:
    """Each feature row with the profile of its early-grade school (NULLs if none)."""
    dim = profiles.withColumnRenamed("dbn", "mod_sch")
    joined = join_dimension(features, dim, "mod_sch", max_broadcast_rows=max_broadcast_rows)
    return joined.select(*STUDENT_SCHOOL_COLUMNS)


def student_college(school_rows: DataFrame, college: DataFrame, excluded: DataFrame,
                    cfg: StudyConfig = DEFAULT) -> DataFrame:
    """School-enriched feature rows paired with every college record of the student.

    ``college`` is the de-duplicated record table. A college-0 row always
    goes; a college-1 row goes for students with exactly
    ``cfg.college_filter_comp_grades`` grades; listed students go; the
    remaining unknowns become 0.

    Records are first counted per student and status (combined map-side), so
    the join is one row per student on both sides whatever the number of
    records; the rows are then repeated once per kept record.
    """
    status = F.col("nscstrspr")
    counts = college.groupBy(STUDENT).agg(
        F.count_if(status > cfg.college_enrolled_above).alias("_n_yes"),
        F.count_if(status.isNull()).alias("_n_unknown"),
        F.count(F.lit(1)).alias("_n_records"))
    paired = exclude_keys(school_rows, excluded, STUDENT).join(counts, STUDENT, "left")
    yes = F.when(F.col("comp_grades") != cfg.college_filter_comp_grades,
                 F.col("_n_yes")).otherwise(F.lit(0))
    def copies(value: int, n: Column) -> Column:
        return F.struct(F.lit(value).alias("value"), n.cast("long").alias("n"))

    counts = F.when(F.col("_n_records").isNull(), F.array(copies(0, F.lit(1)))).otherwise(
        F.array(copies(1, yes), copies(0, F.col("_n_unknown"))))
    return repeat_rows(paired.select(*STUDENT_SCHOOL_COLUMNS, counts.alias("_counts")),
                       F.col("_counts"), "college").drop("_counts")


def split_column(cfg: StudyConfig = DEFAULT):
    """"train" for the training cohorts, "test" for the test cohort, else "none"."""
    return (F.when(F.col("frsh").isin(*cfg.train_cohorts), "train")
            .when(F.col("frsh") == cfg.test_cohort, "test").otherwise("none"))


def cohort_split(features: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Training cohorts, test cohort or neither, by freshman year."""
    return features.select(STUDENT, "frsh", split_column(cfg).alias("split"), "graduate")


def cohort_funnel(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows and students kept after each filter of the build, per entry year.

    One pass: every clean row gets a flag per stage from conditional
    aggregates over one window by student (each stage's window statistic
    only looks at the rows the previous stage kept), the flagged rows are
    stacked with one ``explode`` and counted. All of it runs inside a single
    hash partitioning by student. A student's entry year at a stage is the
    smallest year among that stage's rows; the feature stage holds one row
    per student, at its latest panel year.
    """
    w = _student_window()
    hs = F.col("doeglvoct").isin(*cfg.high_school_grades)
    grade = F.when(hs, F.col("doeglvoct").cast("int"))
    horizon = hs & (F.col("year") + F.lit(cfg.final_grade) - grade <= F.lit(cfg.horizon_year))
    flagged = clean.select(STUDENT, "year", "agddcatjun", "dob", grade.alias("grade"),
                           hs.alias("_hs"), horizon.alias("_horizon"))
    flagged = flagged.withColumn(
        "_entry", F.col("_horizon")
        & (F.min(F.when(F.col("_horizon"), F.col("grade"))).over(w) == cfg.entry_grade))
    final_status = F.max_by("agddcatjun", F.when(F.col("_entry"), F.col("year"))).over(w)
    flagged = flagged.withColumn(
        "_eligible", F.col("_entry") & final_status.isNotNull()
        & (final_status != cfg.moved_status))
    early = F.col("_eligible") & F.col("grade").isin(*cfg.early_grades)
    frsh = F.min(F.when(early, F.col("year"))).over(w)
    age_diff = (frsh - birth_year("dob") - F.lit(cfg.entry_age)).cast("int")
    flagged = flagged.withColumn(
        "_panel", F.coalesce(early & age_diff.isNotNull() & (age_diff < cfg.max_age_gap),
                             F.lit(False)))
    flagged = flagged.withColumn(
        "_features", F.col("_panel")
        & (F.col("year") == F.max(F.when(F.col("_panel"), F.col("year"))).over(w)))
    stages = [("clean", F.lit(True)), ("high_school", F.col("_hs")),
              ("horizon", F.col("_horizon")), ("grade9_entry", F.col("_entry")),
              ("final_status", F.col("_eligible")), ("panel", F.col("_panel")),
              ("features", F.col("_features"))]
    entries = F.array(*[F.struct(F.lit(name).alias("stage"), F.lit(order).alias("stage_order"),
                                 F.coalesce(flag, F.lit(False)).alias("kept"))
                        for order, (name, flag) in enumerate(stages, start=1)])
    stacked = (flagged.select(STUDENT, "year", F.explode(entries).alias("s"))
               .where(F.col("s.kept"))
               .select("s.stage", "s.stage_order", STUDENT, "year"))
    per_student = stacked.groupBy("stage", "stage_order", STUDENT).agg(
        F.min("year").alias("entry_year"), F.count(F.lit(1)).alias("rows"))
    return per_student.groupBy("stage", "stage_order", "entry_year").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("students"))
