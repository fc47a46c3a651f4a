"""Runnable jobs: each takes a session and the folder of the raw tables.

Every job reads ``student_years``, ``schools``, ``college_records`` and
``excluded_students`` (as needed) from ``<data_dir>/<name>.parquet`` and
returns a DataFrame; nothing is collected here except bounded model state.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT
from cohortlab.models import forest, imputation, lasso, mixed, reasons
from cohortlab.models import pattern_forest as pf
from cohortlab.operators import evaluation
from cohortlab.plans import cleaning, cohort, disclosure, frames, matching, quality, refresh, reports, score_reports, spans
from cohortlab.plans.build import StudyBuild, write_study_tables
from cohortlab.session import checkpoint_dir, reliable_checkpoint
from cohortlab.sources.sinks import write_table
from cohortlab.sources.tables import SCHOOL_MEASURES
from cohortlab.sources.versions import current_version
from cohortlab.streaming import alerts


def _build(spark: SparkSession, data_dir: str) -> StudyBuild:
    return StudyBuild(spark, data_dir)


# Cleaning and typing of the raw extracts ---------------------------------------

def clean_student_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per (student, year)."""
    return _build(spark, data_dir).clean


def latest_extract_year(student_years: DataFrame) -> int:
    """The largest extract year present (one aggregated value)."""
    return student_years.agg(F.max("file_year")).first()[0]


def merge_extract_into_panel(spark: SparkSession, data_dir: str, extract_year: int | None = None,
                             table_root: str | None = None) -> DataFrame:
    """Merge one extract (the latest by default) into the stored clean table and return the table.

    Only the school years that the extract changes are written. Without a table
    at ``table_root`` (by default a new folder in the shared checkpoint folder),
    the earlier extracts make one first. The quarantined rows lie beside it.
    """
    raw = _build(spark, data_dir).tables.student_years
    year = extract_year if extract_year is not None else latest_extract_year(raw)
    root = table_root or f"{checkpoint_dir(spark)}/student-years-{uuid.uuid4().hex}"
    if current_version(spark, root) is None:
        earlier = cleaning.clean_student_years(raw.where(F.col("file_year") < year))
        cleaning.publish_clean_table(spark, root, earlier, "earlier")
    cleaning.merge_extract_into_table(spark, root, raw.where(F.col("file_year") == year), f"extract{year}")
    return cleaning.read_clean_table(spark, root).clean


def early_warnings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Alerts on students who fall off track or vanish, raised extract by extract from a stream.

    ``root`` keeps the stream's progress and results between calls; by default
    a new folder in the shared checkpoint folder.
    """
    # As a pattern the path may name a single file, which a stream's source otherwise may not be.
    return alerts.watch_extracts(spark, f"{data_dir.rstrip('/')}/student_years.parque[t]",
                                 root or f"{checkpoint_dir(spark)}/warnings-{uuid.uuid4().hex}")


def clean_college_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).college_clean


def school_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).profiles


def write_clean_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the clean tables under ``out_dir``, which must not hold them yet.

    ``student_years`` holds ``clean``, partitioned by year, and ``quarantine``;
    ``college_records`` and ``schools`` lie beside it.
    """
    b = _build(spark, data_dir)
    cleaning.write_clean(b.clean_result, f"{out_dir}/student_years")
    write_table(b.college_clean, f"{out_dir}/college_records", (), "errorifexists")
    write_table(b.profiles, f"{out_dir}/schools", (), "errorifexists")


def build_study_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every table of the study and return the rows and students of each.

    Each run writes a new version under ``out_dir`` (by default in the shared
    checkpoint folder) and makes it the current one once all tables are there.
    Later tables are built from the stored earlier ones.
    """
    return write_study_tables(_build(spark, data_dir), out_dir or f"{checkpoint_dir(spark)}/study_tables")


def refresh_student_features(spark: SparkSession, data_dir: str,
                             extract_year: int = DEFAULT.horizon_year,
                             table_root: str | None = None) -> DataFrame:
    """Fold one extract into the stored feature table and list the students it changes.

    Without a table at ``table_root`` (by default a new folder in the shared
    checkpoint folder), the earlier extracts make one first.
    """
    student_years = _build(spark, data_dir).tables.student_years
    root = table_root or f"{checkpoint_dir(spark)}/features-{uuid.uuid4().hex}"
    if current_version(spark, root) is None:
        earlier = student_years.where(F.col("file_year") < extract_year)
        refresh.publish_features(spark, root, refresh.features_of(earlier))
    return refresh.refresh_features(spark, root, student_years, extract_year)


# Cohort build ------------------------------------------------------------------

def eligible_student_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).eligible


def student_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).panel


def student_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).features


def student_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).school_rows


def student_college(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).college_rows


def cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return cohort.cohort_split(b.features, b.cfg)


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return cohort.cohort_funnel(b.clean, b.cfg)


# Model frames ------------------------------------------------------------------

def lasso_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).lasso_frame


def _scaled_frame_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """School-enriched student rows, materialised once.

    Standardising needs one pass for the means and deviations and another
    to apply them; both read the checkpoint instead of rebuilding the cohort
    from the raw extracts twice.
    """
    return reliable_checkpoint(_build(spark, data_dir).school_rows)


def mixed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.mixed_frame(_scaled_frame_source(spark, data_dir))


def forest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).forest_frame


def standardized_school_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.standardized_school_measures(_scaled_frame_source(spark, data_dir))


def categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.categorical_levels(_build(spark, data_dir).features)


# Reports -----------------------------------------------------------------------

def chronic_absence_by_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronically absent students (a tenth or more of the year missed) per
    June school and year."""
    b = _build(spark, data_dir)
    return reports.chronic_absence_by_school_year(b.clean, b.cfg)


def grade_retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students held back in their high-school grade, per school year and grade."""
    b = _build(spark, data_dir)
    return reports.grade_retention_by_year(b.clean, b.cfg)


def time_to_graduation(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which year after entry students graduate, move away or are last seen."""
    b = _build(spark, data_dir)
    return reports.time_to_graduation(b.clean, b.cfg)


def graduation_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances to have graduated, moved away or left by each year after entry."""
    b = _build(spark, data_dir)
    return reports.graduation_chances(b.clean, b.cfg)


def school_span_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Students and absence of every school over every span of years.

    Stores one summary per school and year under ``out_dir`` (by default a new
    folder in the shared checkpoint folder) and answers all spans from those.
    """
    path = out_dir or f"{checkpoint_dir(spark)}/school-years-{uuid.uuid4().hex}"
    summaries = spans.summarize_years(_build(spark, data_dir).clean)
    write_table(summaries, path, (), "errorifexists")
    return spans.answer_spans(spark.read.schema(summaries.schema).parquet(path))


def shelter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduation of students in a shelter beside that of otherwise similar students."""
    others = [f for f in frames.LASSO_FEATURES if f != "any_shlt"]
    return matching.matched_effect(_build(spark, data_dir).lasso_frame, "any_shlt", "graduate", others) \
        .withColumnsRenamed({"treated": "sheltered", "untreated": "unsheltered"})


def releasable_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students and graduates by school and ethnic group, without what would reveal a small group."""
    return disclosure.releasable_outcomes(_build(spark, data_dir).features)


def imputed_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of graduation on all training students, whose unknown values are filled 20 times."""
    b = _build(spark, data_dir)
    rows = frames.coded_students(b.features, b.cfg).where(F.col("split") == "train")
    return imputation.pooled_logistic(reliable_checkpoint(rows), frames.LASSO_FEATURES, "graduate", "ranycsid")


def days_missed_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.days_missed_per_year(_build(spark, data_dir).clean)


def student_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_timeline(_build(spark, data_dir).clean)


def school_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.school_transfers(_build(spark, data_dir).clean)


def attendance_by_grade_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attendance_by_grade_year(_build(spark, data_dir).clean)


def spring_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spring_status_counts(_build(spark, data_dir).clean)


def suspensions_by_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.suspensions_by_school_year(_build(spark, data_dir).clean)


def demographic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demographic_conflicts(_build(spark, data_dir).clean)


def school_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.school_cohort_counts(_build(spark, data_dir).features)


def graduation_by_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.graduation_by_risk_flags(_build(spark, data_dir).features)


def school_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.school_outcome_rates(_build(spark, data_dir).school_rows)


def outcome_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outcome_by_ethnicity(_build(spark, data_dir).panel)


def college_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.college_by_cohort(_build(spark, data_dir).college_rows)


def college_rate_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.college_rate_by_school(_build(spark, data_dir).college_rows)


def unmatched_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return reports.unmatched_school_codes(b.clean, b.tables.schools)


def orphan_college_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _build(spark, data_dir).tables
    return reports.orphan_college_records(t.college_records, t.student_years)


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _build(spark, data_dir).tables
    return quality.extract_quality_report(t.student_years, t.schools)


def birth_year_from_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.birth_year_from_dob(_build(spark, data_dir).tables.student_years)


# Discrimination of attendance alone ------------------------------------------------

def _attendance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _build(spark, data_dir).lasso_frame
    return frame.where(F.col("split") == "test").select(
        (F.lit(1.0) - F.col("av_per_miss")).alias("score"), "graduate")


def attendance_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of attendance as a graduation score on the test cohort."""
    return evaluation.roc_points(_attendance_scores(spark, data_dir), "score", "graduate")


def attendance_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of attendance as a graduation score on the test cohort."""
    return evaluation.auc(_attendance_scores(spark, data_dir), "score", "graduate")


# Cross-validated lasso ------------------------------------------------------------

def _lasso_fit(spark: SparkSession, data_dir: str, cross_validate: bool = True):
    # The frame is materialised once: the fit, the row counts and the test
    # scoring all read it instead of rebuilding the cohort.
    frame = reliable_checkpoint(_build(spark, data_dir).lasso_frame)
    train = frame.where(F.col("split") == "train")
    return lasso.fit_lasso(train, frames.LASSO_FEATURES, "graduate", "ranycsid",
                           cross_validate=cross_validate), frame


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (original scale) at each of the 100 penalties of the path."""
    fit, _ = _lasso_fit(spark, data_dir, cross_validate=False)
    names = ("intercept",) + fit.features
    rows = [(step + 1, float(fit.lambdas[step]), names[j], float(fit.path[step, j]))
            for step in range(len(fit.lambdas)) for j in range(len(names))]
    return spark.createDataFrame(rows, "step int, lambda double, term string, coef double")


def lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-fold binomial deviance per penalty: mean, standard error, nonzero slopes."""
    fit, _ = _lasso_fit(spark, data_dir)
    best, one_se = fit.best_index(), fit.one_se_index()
    rows = [(i + 1, float(fit.lambdas[i]), float(fit.cv_mean[i]), float(fit.cv_se[i]),
             int(fit.nonzero[i]), i == best, i == one_se) for i in range(len(fit.lambdas))]
    return spark.createDataFrame(
        rows, "step int, lambda double, cv_mean double, cv_se double, n_nonzero int, "
              "is_min boolean, is_1se boolean")


def lasso_selected_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonzero coefficients (intercept included) at the one-standard-error penalty."""
    fit, _ = _lasso_fit(spark, data_dir)
    i = lasso.select_lambda_1se(fit)
    rows = [(term, float(coef), float(fit.lambdas[i]))
            for term, coef in lasso.nonzero_coefficients(fit, i).items()]
    return spark.createDataFrame(rows, "term string, coef double, lambda double")


def _lasso_scores(spark: SparkSession, data_dir: str):
    fit, frame = _lasso_fit(spark, data_dir)
    coefs = fit.coefficients(lasso.select_lambda_1se(fit))
    test = frame.where(F.col("split") == "test")
    scored = lasso.score_logistic(test, coefs).select(
        "ranycsid", (F.lit(1.0) - F.col("av_per_miss")).alias("att"), "prob", "graduate")
    return fit, coefs, frame, scored


def lasso_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-cohort AUC of the cross-validated lasso and its selected term count."""
    _, coefs, frame, scored = _lasso_scores(spark, data_dir)
    counts = frame.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                       F.count_if(F.col("split") == "test").alias("n_test")).first()
    n_terms = sum(1 for v in coefs.values() if abs(v) > 0)
    return evaluation.auc(scored, "prob", "graduate").select(
        "auc", F.lit(n_terms).cast("int").alias("n_terms"),
        F.lit(counts["n_train"]).cast("long").alias("n_train"),
        F.lit(counts["n_test"]).cast("long").alias("n_test"))


def score_vs_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance, lasso graduation probability and outcome per test student."""
    return _lasso_scores(spark, data_dir)[3]


# Forest study ---------------------------------------------------------------------

FOREST_TUNE_MTRY = tuple(range(2, 14))
FOREST_TUNE_NODE_SIZES = (5, 10)
FOREST_RESAMPLES = 25


#: The four flags that can be unknown for a student have a state of their own for it.
FOREST_SPACE = pf.FeatureSpace(frames.FOREST_FEATURES, ("gen", "any_pov", "any_iep", "any_ell"))


def _forest_inputs(spark: SparkSession, data_dir: str, label: str = "graduate"):
    frame = reliable_checkpoint(_build(spark, data_dir).forest_frame)
    train = frame.where(F.col("split") == "train")
    test = frame.where(F.col("split") == "test")
    return train, test


def forest_fit(spark: SparkSession, data_dir: str, label: str = "graduate") -> DataFrame:
    """The 250-tree probability forest: one row per tree with its size."""
    train, _ = _forest_inputs(spark, data_dir, label)
    fit = _pattern_forest(spark, train, label)
    rows = [(i + 1, int(n), int(d), 1.0) for i, (n, d) in enumerate(zip(fit.nodes, fit.depth))]
    return spark.createDataFrame(rows, "tree int, num_nodes int, depth int, weight double")


def forest_test_scores(spark: SparkSession, data_dir: str, label: str = "graduate") -> DataFrame:
    """Forest probability of the label for each test row."""
    train, test = _forest_inputs(spark, data_dir, label)
    fit = _pattern_forest(spark, train, label)
    return forest.pattern_scores(fit, test, FOREST_SPACE).select(
        "ranycsid", F.col(label).alias("label"), "prob")


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raises or lowers a test student's graduation probability in the forest."""
    train, test = _forest_inputs(spark, data_dir)
    cells = _cells(train, "graduate")
    students = test.select("ranycsid", *frames.FOREST_FEATURES).distinct()
    if not len(cells.n):
        return reasons.no_reasons(students, "ranycsid")
    fit = _pattern_forest(spark, train, "graduate", cells=cells)
    return reasons.score_reasons(students, fit, FOREST_SPACE, cells, "ranycsid")


def impurity_importance(spark: SparkSession, data_dir: str,
                        label: str = "graduate") -> DataFrame:
    """The 13 features ranked by the forest's total Gini decrease."""
    train, _ = _forest_inputs(spark, data_dir, label)
    fit = _pattern_forest(spark, train, label)
    return forest.ranked(fit.impurity.tolist(), frames.FOREST_FEATURES, spark)


def _cells(train, label):
    return pf.Cells.from_frame(pf.pattern_cells(train, FOREST_SPACE, label))


def _pattern_forest(spark, train, label, mtry=2, min_node=10, cells=None):
    cells = cells or _cells(train, label)
    spec = pf.ForestSpec(n_trees=250, mtry=mtry, min_node=min_node)
    return pf.fit_forest(spark, cells, FOREST_SPACE, spec)


def permutation_importance(spark: SparkSession, data_dir: str,
                           label: str = "graduate") -> DataFrame:
    """The 13 features ranked by the mean rise in out-of-bag Brier when permuted."""
    train, _ = _forest_inputs(spark, data_dir, label)
    fit = _pattern_forest(spark, train, label)
    return forest.ranked(fit.permutation.tolist(), frames.FOREST_FEATURES, spark)


def oob_error(spark: SparkSession, data_dir: str, label: str = "graduate") -> DataFrame:
    """Root of the out-of-bag Brier score of the 250-tree forest."""
    train, _ = _forest_inputs(spark, data_dir, label)
    fit = _pattern_forest(spark, train, label)
    n = pf.complete_rows(train, FOREST_SPACE, label).count()
    return spark.createDataFrame(
        [(label, float(np.sqrt(fit.oob_brier)), fit.spec.n_trees, n)],
        "label string, oob_root_brier double, n_trees int, n_train long")


def bootstrap_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 bootstrap resamples of the training rows: in-bag count per row and resample."""
    train, _ = _forest_inputs(spark, data_dir)
    rows = pf.resample_counts(train, "ranycsid", FOREST_RESAMPLES)
    return rows.select("resample", "ranycsid", *frames.FOREST_FEATURES, "graduate", "college",
                       "in_bag", (F.col("in_bag") == 0).alias("held_out"))


def _tuned_on(spark, train, label):
    """Tune on resamples of the training rows and refit the best setting on all of them."""
    cells = _cells(train, label)
    summary = forest.tuning_summary(pf.tune_forest(
        spark, cells, FOREST_SPACE, FOREST_TUNE_MTRY, FOREST_TUNE_NODE_SIZES, 250, FOREST_RESAMPLES))
    best = summary[summary["selected"]].iloc[0]
    fit = _pattern_forest(spark, train, label, int(best["mtry"]), int(best["min_node"]), cells)
    return fit, summary


def forest_tune(spark: SparkSession, data_dir: str, label: str = "graduate") -> DataFrame:
    """Accuracy and kappa per (candidates per split, node size) over 25 resamples.

    The best setting is refitted on all training rows; its row carries that
    forest's out-of-bag error.
    """
    train, _ = _forest_inputs(spark, data_dir, label)
    fit, summary = _tuned_on(spark, train, label)
    error = F.when(F.col("selected"), F.lit(float(np.sqrt(fit.oob_brier))))
    return spark.createDataFrame(summary.astype({"mtry": int, "min_node": int})) \
        .withColumn("refit_oob_root_brier", error)


def scaled_importance(spark: SparkSession, data_dir: str, label: str = "graduate") -> DataFrame:
    """The tuned forest's permutation importances rescaled to 0-100."""
    train, _ = _forest_inputs(spark, data_dir, label)
    fit, _ = _tuned_on(spark, train, label)
    return forest.ranked(forest.scaled_importance(fit.permutation).tolist(),
                         frames.FOREST_FEATURES, spark, "scaled")


def predict_class(spark: SparkSession, data_dir: str, label: str = "graduate") -> DataFrame:
    """Majority-vote class of the tuned forest for each test row."""
    train, test = _forest_inputs(spark, data_dir, label)
    fit, _ = _tuned_on(spark, train, label)
    scored = forest.pattern_scores(fit, test, FOREST_SPACE)
    return scored.select("ranycsid", F.col(label).alias("label"),
                         F.col("vote_class").alias("predicted"))


def confusion_statistics(spark: SparkSession, data_dir: str, label: str = "graduate") -> DataFrame:
    """Confusion counts and statistics of the tuned forest on the test rows,
    with class 0 as the positive class."""
    predicted = predict_class(spark, data_dir, label).where(F.col("predicted").isNotNull())
    return evaluation.confusion_statistics(predicted, "predicted", "label", positive=0)


def importance_comparison(spark: SparkSession, data_dir: str,
                          label: str = "graduate") -> DataFrame:
    """Impurity and permutation importance ranks of the 13 features side by side."""
    train, _ = _forest_inputs(spark, data_dir, label)
    fit = _pattern_forest(spark, train, label)
    imp = forest.ranked(fit.impurity.tolist(), frames.FOREST_FEATURES, spark).select(
        "feature", F.col("importance").alias("impurity"), F.col("rank").alias("impurity_rank"))
    perm = forest.ranked(fit.permutation.tolist(), frames.FOREST_FEATURES, spark).select(
        "feature", F.col("importance").alias("permutation"),
        F.col("rank").alias("permutation_rank"))
    return imp.join(perm, "feature").orderBy("impurity_rank").limit(13)


def _forest_study(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    train, test = _forest_inputs(spark, data_dir, label)
    untuned = _pattern_forest(spark, train, label)
    rows = pf.complete_rows(test, FOREST_SPACE, label)
    scored = forest.pattern_scores(untuned, rows, FOREST_SPACE)
    area = evaluation.auc(scored, "prob", label).first()
    fit, summary = _tuned_on(spark, train, label)
    best = summary[summary["selected"]].iloc[0]
    predicted = forest.pattern_scores(fit, rows, FOREST_SPACE)
    stats = evaluation.confusion_statistics(predicted, "vote_class", label, positive=0).first()
    feats = frames.FOREST_FEATURES

    def importances(values) -> dict[str, float]:
        return dict(zip(feats, map(float, values)))

    row = (label, float(area["auc"]) if area["auc"] is not None else None,
           float(np.sqrt(untuned.oob_brier)),
           importances(untuned.impurity), importances(untuned.permutation),
           int(best["mtry"]), int(best["min_node"]), float(best["accuracy"]),
           float(best["kappa"]), stats["accuracy"], stats["kappa"],
           stats["sensitivity"], stats["specificity"], int(rows.count()))
    return spark.createDataFrame([row], (
        "label string, test_auc double, oob_root_brier double, impurity_importance map<string, double>, "
        "permutation_importance map<string, double>, tuned_mtry int, tuned_min_node int, "
        "tuning_accuracy double, tuning_kappa double, test_accuracy double, test_kappa double, "
        "test_sensitivity double, test_specificity double, n_test long"))


def forest_study_graduation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest study with high-school graduation as the label."""
    return _forest_study(spark, data_dir, "graduate")


def forest_study_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest study with college enrolment as the label."""
    return _forest_study(spark, data_dir, "college")


# Mixed lasso with school intercepts ---------------------------------------------

MIXED_PENALTY = 40.0
MIXED_FEATURES = frames.MIXED_STUDENT_FEATURES + SCHOOL_MEASURES


def _mixed(spark: SparkSession, data_dir: str):
    frame = reliable_checkpoint(frames.mixed_frame(_scaled_frame_source(spark, data_dir)))
    train = frame.where(F.col("split") == "train")
    fit = mixed.fit_mixed_lasso(train, MIXED_FEATURES, "graduate", "mod_sch", MIXED_PENALTY)
    return fit, frame


def mixed_lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed effects, school-effect spread and fit summary of the mixed lasso."""
    fit, _ = _mixed(spark, data_dir)
    rows = [("fixed", term, coef) for term, coef in mixed.mixed_coefficients(fit).items()]
    rows += [("variance", "site_sd", float(np.sqrt(fit.sigma2))),
             ("summary", "sites", float(len(fit.sites))),
             ("summary", "iterations", float(fit.iterations)),
             ("summary", "objective", fit.objective),
             ("summary", "converged", float(fit.converged))]
    return spark.createDataFrame(rows, "kind string, term string, value double")


def _mixed_scored(spark: SparkSession, data_dir: str):
    fit, frame = _mixed(spark, data_dir)
    test = frame.where(F.col("split") == "test")
    scored = mixed.score_mixed(test, fit, "mod_sch").select(
        "ranycsid", "mod_sch", "site_effect", "prob", "graduate")
    return fit, frame, scored


def mixed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test students scored with fixed effects plus their school's intercept."""
    return _mixed_scored(spark, data_dir)[2]


def mixed_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed effects of the mixed lasso beside its test-cohort AUC."""
    fit, frame, scored = _mixed_scored(spark, data_dir)
    area = evaluation.auc(scored, "prob", "graduate").first()
    rows = [(term, coef, area["auc"], int(area["n_pos"] + area["n_neg"]))
            for term, coef in mixed.mixed_coefficients(fit).items()]
    return spark.createDataFrame(rows, "term string, coef double, test_auc double, n_test long")


def quarantined_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held back from the clean table, with the reason, for review."""
    return _build(spark, data_dir).clean_result.quarantine


# Reports on the fitted models -----------------------------------------------------

def _selected_lasso(train: DataFrame) -> dict[str, float] | None:
    """Coefficients of the cross-validated lasso at its selected penalty; None without training rows."""
    if train.isEmpty():
        return None
    fit = lasso.fit_lasso(train, frames.LASSO_FEATURES, "graduate", "ranycsid")
    return fit.coefficients(lasso.select_lambda_1se(fit))


def _with_chance(rows: DataFrame, coefs: dict[str, float] | None) -> DataFrame:
    """Add the probability ``prob``, which is NULL without a model."""
    return lasso.score_logistic(rows, coefs) if coefs else rows.withColumn("prob", F.lit(None).cast("double"))


def school_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduates per school beside the number predicted from the students' own features."""
    b = _build(spark, data_dir)
    frame = reliable_checkpoint(frames.lasso_frame(b.features, b.cfg, carry=["mod_sch"]))
    coefs = _selected_lasso(frame.where(F.col("split") == "train"))
    return score_reports.school_effects(_with_chance(frame, coefs))


def score_audit_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and calibration of the lasso's probabilities for each group of test students."""
    frame = reliable_checkpoint(_build(spark, data_dir).lasso_frame)
    coefs = _selected_lasso(frame.where(F.col("split") == "train"))
    test = frame.where(F.col("split") == "test")
    return score_reports.score_audit_by_group(_with_chance(test, coefs))


def score_enrolled_students(spark: SparkSession, data_dir: str,
                            year: int = DEFAULT.horizon_year) -> DataFrame:
    """Graduation probability of every student still in high school at the end of ``year``.

    The model is fitted on the finished training cohorts; a feature unknown
    for a student takes its mean over them.
    """
    b = _build(spark, data_dir)
    finished = b.lasso_frame.where(F.col("split") == "train")
    enrolled = cohort.enrolled_students(b.clean, year, b.cfg).withColumns(frames.binarize_codes(b.cfg)) \
        .select("ranycsid", "current", "frsh", *frames.LASSO_FEATURES)
    # Stored together, both come from one cleaning of the extracts.
    students = reliable_checkpoint(finished.unionByName(enrolled, allowMissingColumns=True))
    train = students.where(F.col("split").isNotNull()).drop("current", "frsh")
    coefs = _selected_lasso(train)
    means = train.agg(*[F.avg(f).alias(f) for f in frames.LASSO_FEATURES]).first().asDict()
    known = students.where(F.col("split").isNull()).withColumns({
        f: F.coalesce(F.col(f).cast("double"), F.lit(means[f])) for f in frames.LASSO_FEATURES})
    return _with_chance(known, coefs).select(
        "ranycsid", "current.grade", "current.dbnjun", "frsh", "av_per_miss", "prob")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance, lasso, mixed lasso and forest on the test students that all of them can score.

    Where a model has no training rows, that is nobody.
    """
    b = _build(spark, data_dir)
    b.school_rows = reliable_checkpoint(b.school_rows)
    students = reliable_checkpoint(frames.lasso_frame(b.school_rows, b.cfg))
    mixed_rows = reliable_checkpoint(b.mixed_frame)
    forest_rows = reliable_checkpoint(b.forest_frame)
    scores = {"attendance": F.lit(1.0) - F.col("av_per_miss"), "l1_logistic": F.col("l1_logistic"),
              "mixed": F.col("mixed"), "forest": F.col("forest")}
    if any(rows.where(F.col("split") == "train").isEmpty() for rows in (students, mixed_rows, forest_rows)):
        nobody = spark.createDataFrame([], ", ".join(f"{c} double" for c in ("graduate", "av_per_miss", *list(scores)[1:])))
        return score_reports.compare_models(nobody, scores, ["attendance"])
    coefs = _selected_lasso(students.where(F.col("split") == "train"))
    mixed_fit = mixed.fit_mixed_lasso(mixed_rows.where(F.col("split") == "train"), MIXED_FEATURES,
                                      "graduate", "mod_sch", MIXED_PENALTY)
    forest_model = _pattern_forest(spark, forest_rows.where(F.col("split") == "train"), "graduate")

    def test(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("split") == "test")

    # A student with several college records has several equal rows in the forest's frame.
    by_forest = forest.pattern_scores(
        forest_model, test(forest_rows).select("ranycsid", *frames.FOREST_FEATURES).distinct(), FOREST_SPACE)
    by_mixed = mixed.score_mixed(test(mixed_rows), mixed_fit, "mod_sch")
    scored = (_with_chance(test(students), coefs)
              .select("ranycsid", "graduate", "av_per_miss", F.col("prob").alias("l1_logistic"))
              .join(by_mixed.select("ranycsid", F.col("prob").alias("mixed")), "ranycsid")
              .join(by_forest.select("ranycsid", F.col("prob").alias("forest")), "ranycsid"))
    return score_reports.compare_models(reliable_checkpoint(scored), scores, ["attendance"])
