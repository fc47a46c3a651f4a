"""Report tables over the clean records and the cohort build.

Each report is one or two aggregates. Counts by school use partial
(map-side) aggregation, so a school holding a large share of all rows costs
one pre-aggregated row per task rather than a hot reducer. Distinct counts
of students are avoided where the grain already makes rows unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, StudyConfig
from cohortlab.functions.columns import map_codes, order_categories, trim_space
from cohortlab.operators.joins import sized_broadcast
from cohortlab.plans.cohort import year_measures

STUDENT = "ranycsid"


def days_missed_per_year(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Days missed, capped share of the year and mid-year move per clean row."""
    return year_measures(clean, cfg).select(STUDENT, "year", "missed", "per_missed", "mvd_mid")


def student_timeline(clean: DataFrame) -> DataFrame:
    """Span of each student's record across all grades."""
    agg = clean.groupBy(STUDENT).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.size(F.collect_set("doeglvoct")).cast("long").alias("n_grades"),
        F.size(F.array_union(F.collect_set("dbnoct"), F.collect_set("dbnjun")))
        .cast("long").alias("n_schools"),
        F.max_by("agddcatjun", "year").alias("last_status"))
    return agg.select(STUDENT, "first_year", "last_year", "n_years", "n_grades",
                      "n_schools", "last_status",
                      (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years"))
                      .cast("int").alias("gaps"))


def school_transfers(clean: DataFrame) -> DataFrame:
    """Moves between schools within a year (fall to spring) and between
    consecutive years (spring to next fall), per (kind, from, to).

    One pass over the clean rows: the next year's fall school comes from a
    window inside the student partitioning, and both kinds of move are
    emitted from the same row.
    """
    w = Window.partitionBy(STUDENT).orderBy("year")
    nxt = clean.select(STUDENT, "year", "dbnoct", "dbnjun",
                       F.lead("year").over(w).alias("_next_year"),
                       F.lead("dbnoct").over(w).alias("_next_fall"))
    within = F.when(F.col("dbnoct").isNotNull() & F.col("dbnjun").isNotNull()
                    & (F.col("dbnoct") != F.col("dbnjun")),
                    F.struct(F.lit("within").alias("kind"), F.col("dbnoct").alias("from_dbn"),
                             F.col("dbnjun").alias("to_dbn")))
    between = F.when((F.col("_next_year") == F.col("year") + 1)
                     & F.col("dbnjun").isNotNull() & F.col("_next_fall").isNotNull()
                     & (F.col("dbnjun") != F.col("_next_fall")),
                     F.struct(F.lit("between").alias("kind"), F.col("dbnjun").alias("from_dbn"),
                              F.col("_next_fall").alias("to_dbn")))
    moves = (nxt.select(STUDENT, F.explode(F.array(within, between)).alias("m"))
             .where(F.col("m").isNotNull())
             .select(STUDENT, "m.kind", "m.from_dbn", "m.to_dbn"))
    # Two-level aggregate: the first level (key, student) spreads a hot
    # school pair over many reducers before the per-pair totals.
    per_student = moves.groupBy("kind", "from_dbn", "to_dbn", STUDENT).agg(
        F.count(F.lit(1)).alias("n"))
    return per_student.groupBy("kind", "from_dbn", "to_dbn").agg(
        F.sum("n").cast("long").alias("moves"), F.count(F.lit(1)).alias("students"))


def attendance_by_grade_year(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean absences and share of the year missed per school year and grade."""
    rows = year_measures(clean.where(F.col("doeglvoct").isin(*cfg.high_school_grades)), cfg)
    return rows.groupBy("year", "doeglvoct").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("abstot").alias("mean_abstot"),
        F.avg("per_missed").alias("mean_per_missed"))


def spring_status_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per school year and June status.

    The clean table holds one row per (student, year), so inside a
    (year, status) group rows and distinct students coincide; the count is
    taken once instead of paying for a distinct aggregate.
    """
    return (clean.groupBy("year", "agddcatjun").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("students", F.col("rows")))


def suspensions_by_school_year(clean: DataFrame) -> DataFrame:
    """Suspension counts and days per June school and year."""
    return (clean.where(F.col("dbnjun").isNotNull())
            .groupBy("dbnjun", "year").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("sustot") > 0).alias("suspended"),
                F.coalesce(F.sum("sustot"), F.lit(0.0)).alias("total_sus"),
                F.coalesce(F.sum("sustotdays"), F.lit(0.0)).alias("total_days")))


def demographic_conflicts(clean: DataFrame) -> DataFrame:
    """Students whose demographics disagree across their clean rows."""
    cols = ("gencat", "ethcat", "dob", "hlang", "bplace")
    agg = clean.groupBy(STUDENT).agg(
        *[F.size(F.collect_set(c)).cast("long").alias(f"n_{c}") for c in cols],
        F.count(F.lit(1)).alias("years"))
    cond = None
    for c in cols:
        term = F.col(f"n_{c}") > 1
        cond = term if cond is None else cond | term
    return agg.where(cond)


def school_cohort_counts(features: DataFrame) -> DataFrame:
    """Eligible students and graduates per early-grade school and cohort."""
    return (features.groupBy("mod_sch", "frsh").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("graduate") == 1).alias("graduates"))
        .withColumn("grad_rate", F.col("graduates") / F.col("students")))


def graduation_by_risk_flags(features: DataFrame) -> DataFrame:
    """Graduation counts and rate per combination of the four risk flags."""
    return (features.groupBy("any_shlt", "any_pov", "any_iep", "any_ell").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("graduate") == 1).alias("graduates"))
        .withColumn("grad_rate", F.col("graduates") / F.col("students")))


def school_outcome_rates(school_rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per school with enough cohort students: size, share of enrolment,
    graduates and cohort graduation rate beside the school's overall rate."""
    agg = (school_rows.where(F.col("sch_pop").isNotNull())
           .groupBy("mod_sch").agg(
               F.count(F.lit(1)).alias("tot_hmls"),
               F.count_if(F.col("final_status") == cfg.graduated_status).alias("tot_grad"),
               F.max("sch_pop").alias("sch_pop"), F.max("sch_grad").alias("sch_grad")))
    return (agg.where(F.col("tot_hmls") > cfg.min_school_students)
            .select("mod_sch", "tot_hmls", "tot_grad", "sch_pop", "sch_grad",
                    F.try_divide(F.col("tot_hmls").cast("double"), F.col("sch_pop"))
                    .alias("hmls_per"),
                    (F.col("tot_grad") / F.col("tot_hmls")).alias("hmls_grad_per")))


# Ethnicity codes of the four reported groups, with their labels in report order.
ETHNIC_GROUPS = [(5, "White"), (2, "Asian or Pacific Islander"), (4, "Black"), (3, "Hispanic")]
# Outcome labels in report order.
OUTCOMES = [(1, "Graduated"), (0, "Didn't Finish")]


def outcome_by_group(rows: DataFrame, group: str, groups, outcome: str, outcomes,
                     name: str = "group") -> DataFrame:
    """Rows per labelled group and outcome, each label with its report order.

    ``groups`` and ``outcomes`` are ``(code, label)`` pairs in report order;
    rows whose group code is not listed are left out.
    """
    labelled = (rows.where(F.col(group).isin(*[c for c, _ in groups]))
                .select(map_codes(group, groups).alias(name),
                        map_codes(outcome, outcomes).alias("outcome")))
    counted = labelled.groupBy(name, "outcome").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        name, order_categories(name, [n for _, n in groups]).alias(f"{name}_order"),
        "outcome", order_categories("outcome", [n for _, n in outcomes]).alias("outcome_order"),
        "n_rows")


def outcome_by_ethnicity(panel: DataFrame) -> DataFrame:
    """Early-grade rows (not students) per ethnic group and outcome."""
    return outcome_by_group(panel, "ethcat", ETHNIC_GROUPS, "graduate", OUTCOMES, "eth")


def _enrolled_students(college_rows: DataFrame, *keys: str) -> DataFrame:
    """One row per student with ``enrolled`` = any college row equal to 1."""
    return college_rows.groupBy(STUDENT, *keys).agg(
        F.max(F.when(F.col("college") == 1, 1).otherwise(0)).alias("enrolled"))


def college_by_cohort(college_rows: DataFrame) -> DataFrame:
    """College enrolment per freshman cohort and graduation outcome, by student."""
    students = _enrolled_students(college_rows, "frsh", "graduate")
    return (students.groupBy("frsh", "graduate").agg(
        F.count(F.lit(1)).alias("students"), F.sum("enrolled").cast("long").alias("enrolled"))
        .withColumn("rate", F.col("enrolled") / F.col("students")))


def college_rate_by_school(college_rows: DataFrame) -> DataFrame:
    """College enrolment per early-grade school, by student."""
    students = _enrolled_students(college_rows, "mod_sch", "graduate")
    return (students.groupBy("mod_sch").agg(
        F.count(F.lit(1)).alias("students"), F.sum("enrolled").cast("long").alias("enrolled"),
        F.count_if(F.col("graduate") == 1).alias("graduates"))
        .withColumn("rate", F.col("enrolled") / F.col("students")))


def categorical_levels(features: DataFrame,
                       columns=("hlang", "bplace", "mod_sch", "final_sch")) -> DataFrame:
    """Level numbers of the text features in byte order, with student counts.

    The frame is unpivoted and counted first, so the ranking window only sees
    one row per distinct value.
    """
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns
    ])).alias("cv")).select("cv.column", "cv.value").where(F.col("value").isNotNull())
    counted = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_students"))
    w = Window.partitionBy("column").orderBy("value")
    return counted.select("column", "value", F.row_number().over(w).cast("int").alias("level"),
                          "n_students")


def unmatched_school_codes(clean: DataFrame, schools: DataFrame) -> DataFrame:
    """School codes used by clean rows that the school table lacks."""
    known = schools.select(F.upper(trim_space("dbn")).alias("dbn")).distinct()
    codes = clean.select(STUDENT, F.explode(F.array(
        F.struct(F.lit(1).alias("fall"), F.col("dbnoct").alias("dbn")),
        F.struct(F.lit(0).alias("fall"), F.col("dbnjun").alias("dbn")))).alias("c"))
    codes = (codes.select(STUDENT, "c.fall", F.upper(trim_space("c.dbn")).alias("dbn"))
             .where(F.col("dbn").isNotNull()))
    # Known schools, including the largest ones, leave before any shuffle.
    unknown = codes.join(sized_broadcast(known), "dbn", "left_anti")
    per_student = unknown.groupBy("dbn", STUDENT).agg(
        F.count_if(F.col("fall") == 1).alias("f"), F.count_if(F.col("fall") == 0).alias("s"))
    return per_student.groupBy("dbn").agg(
        F.sum("f").cast("long").alias("fall_rows"), F.sum("s").cast("long").alias("spring_rows"),
        F.count(F.lit(1)).alias("students"))


def orphan_college_records(college_raw: DataFrame, student_years_raw: DataFrame) -> DataFrame:
    """Students with college records who never appear in the student extracts."""
    cols = college_raw.columns
    distinct_records = college_raw.select(*cols).distinct()
    known = student_years_raw.select(STUDENT).distinct()
    orphans = distinct_records.join(known, STUDENT, "left_anti")
    return orphans.groupBy(STUDENT).agg(
        F.count(F.lit(1)).alias("college_rows"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))


def chronic_absence_by_school_year(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per June school and year: students with a known share of the year
    missed, how many missed at least ``cfg.chronic_absence_share`` of it, and
    their rate.

    Clean rows are one per (student, year), so rows count students. The
    aggregate is combined map-side, so a school holding a large share of the
    rows becomes one partial row per task.
    """
    rows = year_measures(clean, cfg).where(F.col("per_missed").isNotNull())
    chronic = F.col("missed") >= F.lit(cfg.chronic_absence_share) * F.lit(cfg.school_days)
    agg = rows.groupBy(F.col("dbnjun").alias("school"), "year").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(chronic).cast("long").alias("chronic"))
    return agg.withColumn("chronic_rate", F.col("chronic") / F.col("students"))


def grade_retention_by_year(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per school year and high-school grade: students in that grade and how
    many were in the same grade the school year before (held back).

    The previous high-school row of a student comes from ``lag`` over the
    student's rows ordered by year; after cleaning a student has at most one
    row per year, so each window partition is small.
    """
    hs = (clean.where(F.col("doeglvoct").isin(*cfg.high_school_grades))
          .select(STUDENT, "year", F.col("doeglvoct").cast("int").alias("grade")))
    w = Window.partitionBy(STUDENT).orderBy("year")
    held = ((F.lag("year").over(w) == F.col("year") - 1)
            & (F.lag("grade").over(w) == F.col("grade")))
    flagged = hs.withColumn("_held", F.coalesce(held, F.lit(False)))
    agg = flagged.groupBy("year", "grade").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if("_held").cast("long").alias("retained"))
    return agg.withColumn("retention_rate", F.col("retained") / F.col("students"))


def high_school_careers(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each student who entered in the lowest high-school grade: entry year, last
    year, final status, and whether in a shelter in the entry year."""
    hs = clean.where(F.col("doeglvoct").isin(*cfg.high_school_grades))
    return hs.groupBy(STUDENT).agg(
        F.min(F.col("doeglvoct").cast("int")).alias("lowest"), F.min("year").alias("entry_year"),
        F.max("year").alias("last_year"), F.max_by("agddcatjun", "year").alias("status"),
        F.min_by("shlflg", "year").alias("_flag")) \
        .where(F.col("lowest") == min(map(int, cfg.high_school_grades))) \
        .withColumn("nth_year", F.col("last_year") - F.col("entry_year") + 1) \
        .withColumn("shelter", F.coalesce((F.col("_flag") > 0).cast("int"), F.lit(0))).drop("_flag", "lowest")


def time_to_graduation(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per entry year and last year in high school: students by final status, and
    the cumulative graduation rate of the entry year.

    Counts students who entered in the lowest high-school grade. Students who
    moved away or whose final status is unknown are left out of the rate.
    """
    students = high_school_careers(clean, cfg)

    def count(condition):
        return F.count_if(condition).cast("long")

    status = F.col("status")
    per_year = students.groupBy("entry_year", "nth_year").agg(
        F.count(F.lit(1)).alias("students"), count(status == 2).alias("graduated"), count(status == 4).alias("moved"),
        count(status == 1).alias("enrolled"), count(F.coalesce(~status.isin(1, 2, 4), F.lit(True))).alias("other"),
        count(status != 4).alias("_rated"))
    entry = Window.partitionBy("entry_year")
    so_far = entry.orderBy("nth_year").rowsBetween(Window.unboundedPreceding, 0)
    rated = F.sum("_rated").over(entry)
    return per_year.withColumn("cum_grad_rate", F.when(
        rated > 0, F.sum("graduated").over(so_far) / rated)).drop("_rated")


def graduation_chances(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Chances to have graduated, moved away or left by each year after entry, with and without shelter.

    Students still enrolled, or whose final status is unknown, count among those
    at risk up to their last year and say nothing about later ones (Aalen-Johansen
    estimate). The four chances of a year add up to 1.
    """
    students = high_school_careers(clean, cfg)
    status = F.col("status")
    per_year = students.groupBy("shelter", "nth_year").agg(
        F.count(F.lit(1)).alias("_students"), F.count_if(status == 2).alias("graduated"),
        F.count_if(status == 4).alias("moved"), F.count_if(~status.isin(1, 2, 4)).alias("gone"))
    years = Window.partitionBy("shelter").orderBy("nth_year")  # a few years each
    so_far = years.rowsBetween(Window.unboundedPreceding, 0)
    outcomes = ("graduated", "moved", "gone")
    left = sum((F.col(c) for c in outcomes), F.lit(0))
    stay = per_year.withColumn("at_risk", F.sum("_students").over(years.rowsBetween(0, Window.unboundedFollowing))) \
        .withColumn("p_enrolled", F.product(1 - left / F.col("at_risk")).over(so_far)) \
        .withColumn("_before", F.lag("p_enrolled", 1, 1.0).over(years))
    return stay.select("shelter", "nth_year", "at_risk", *outcomes, *[
        F.sum(F.col(c) / F.col("at_risk") * F.col("_before")).over(so_far).alias(f"p_{c}")
        for c in outcomes], "p_enrolled")
