"""Lasso optimality, agreement with MLlib, forest and mixed-model recovery
of planted effects, all on small made-up data built here."""

from __future__ import annotations

import tracemalloc
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cohortlab import jobs
from cohortlab.models import lasso, mixed

FEATURES = ("x1", "x2", "x3", "x4")


@pytest.fixture(scope="module")
def logistic_frame(spark):
    rng = np.random.default_rng(1)
    n = 3000
    x = rng.normal(size=(n, 4)) * np.array([1.0, 2.0, 0.5, 1.0])
    eta = 0.3 + 1.2 * x[:, 0] - 0.4 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    pdf = pd.DataFrame(x, columns=list(FEATURES))
    pdf["y"] = y
    pdf["key"] = [f"k{i}" for i in range(n)]
    return spark.createDataFrame(pdf), pdf


def test_lasso_all_zero_at_lambda_max_and_matches_mllib(spark, logistic_frame):
    df, _ = logistic_frame
    fit = lasso.fit_lasso(df, FEATURES, "y", "key", steps=20, cross_validate=False)
    assert np.allclose(fit.path[0, 1:], 0.0)
    k = 10
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="f").transform(
        df.selectExpr("*", "cast(y as double) as yy"))
    ref = LogisticRegression(featuresCol="f", labelCol="yy", regParam=float(fit.lambdas[k]),
                             elasticNetParam=1.0, tol=1e-12, maxIter=500).fit(data)
    ours = fit.path[k]
    assert abs(ours[0] - ref.intercept) < 1e-3
    assert np.allclose(ours[1:], ref.coefficients.toArray(), atol=1e-3)


def test_lasso_solution_meets_optimality_conditions(spark, logistic_frame):
    df, pdf = logistic_frame
    fit = lasso.fit_lasso(df, FEATURES, "y", "key", steps=15, cross_validate=False)
    x = pdf[list(FEATURES)].to_numpy()
    mean, std = x.mean(0), x.std(0)
    z = (x - mean) / std
    for k in (5, 10):
        b = fit.path[k]
        prob = 1 / (1 + np.exp(-(b[0] + x @ b[1:])))
        grad = z.T @ (pdf["y"].to_numpy() - prob) / len(prob)
        slopes_std = b[1:] * std
        lam = fit.lambdas[k]
        for g, s in zip(grad, slopes_std):
            if s != 0:
                assert abs(g - lam * np.sign(s)) < 1e-4
            else:
                assert abs(g) <= lam + 1e-4


def test_cross_validation_picks_a_sparse_model(spark, logistic_frame):
    df, _ = logistic_frame
    fit = lasso.fit_lasso(df, FEATURES, "y", "key", steps=20, n_folds=5)
    chosen = fit.coefficients(fit.one_se_index())
    assert chosen["x1"] > 0.5 and chosen["x2"] < -0.1
    assert np.all(fit.cv_se > 0)


def test_mixed_lasso_recovers_site_effects(spark):
    rng = np.random.default_rng(4)
    sites = [f"s{i}" for i in range(30)]
    effect = dict(zip(sites, rng.normal(scale=1.0, size=30)))
    rows = []
    for i in range(6000):
        s = sites[i % 30]
        x = rng.normal()
        eta = -0.2 + 0.8 * x + effect[s]
        rows.append((s, float(x), float(rng.normal()), int(rng.random() < 1 / (1 + np.exp(-eta)))))
    df = spark.createDataFrame(rows, "site string, x double, noise double, y int")
    fit = mixed.fit_mixed_lasso(df, ("x", "noise"), "y", "site", lam=5.0)
    est = dict(zip(fit.sites, fit.site_effect))
    truth = np.array([effect[s] for s in fit.sites])
    got = np.array([est[s] for s in fit.sites])
    assert np.corrcoef(truth, got)[0, 1] > 0.8
    assert abs(fit.coefficients()["x"] - 0.8) < 0.2
    assert abs(fit.coefficients()["noise"]) < 0.1


def _hand_fit():
    # Three penalties, largest first; the best CV loss is at index 2 and the
    # loss at index 1 lies within one standard error of it.
    fit = lasso.LassoFit(("a", "b"), np.array([0.3, 0.2, 0.1]),
                         np.array([[0.5, 0.0, 0.0], [0.4, 0.0, 1.5], [0.3, -0.2, 2.0]]))
    fit.cv_mean = np.array([1.0, 0.82, 0.80])
    fit.cv_se = np.array([0.05, 0.05, 0.03])
    return fit


def test_one_se_rule_and_nonzero_terms():
    fit = _hand_fit()
    assert lasso.select_lambda_1se(fit) == 1
    assert lasso.nonzero_coefficients(fit, 1) == {"intercept": 0.4, "b": 1.5}
    assert lasso.nonzero_coefficients(fit, 0) == {"intercept": 0.5}


def test_logistic_and_mixed_scores_match_hand_values(spark):
    rows = spark.createDataFrame([(1, 0.0, 1.0, "S1"), (2, 1.0, 0.0, "S2"), (3, 2.0, 2.0, None)],
                                 "id int, a double, b double, site string")
    coefs = {"intercept": 0.4, "a": 0.0, "b": 1.5}
    got = {r["id"]: r["prob"] for r in lasso.score_logistic(rows, coefs).collect()}
    expect = {1: 1 / (1 + np.exp(-(0.4 + 1.5))), 2: 1 / (1 + np.exp(-0.4)),
              3: 1 / (1 + np.exp(-(0.4 + 3.0)))}
    assert all(abs(got[k] - expect[k]) < 1e-12 for k in expect)
    fit = mixed.MixedFit(("a", "b"), 40.0, 0.4, np.array([0.0, 1.5]), ["S1"],
                         np.array([-0.7]), 0.5, 3, 0.0)
    assert mixed.mixed_coefficients(fit) == {"intercept": 0.4, "a": 0.0, "b": 1.5}
    scored = {r["id"]: (r["site_effect"], r["prob"])
              for r in mixed.score_mixed(rows, fit, "site").collect()}
    assert scored[1][0] == -0.7 and abs(scored[1][1] - 1 / (1 + np.exp(-(0.4 + 1.5 - 0.7)))) < 1e-12
    assert scored[2][0] == 0.0 and abs(scored[2][1] - expect[2]) < 1e-12
    assert scored[3][0] == 0.0 and abs(scored[3][1] - expect[3]) < 1e-12


def test_forest_jobs_score_every_test_row(spark, sf_small):
    test = jobs.forest_frame(spark, sf_small).where("split = 'test'")
    scored = jobs.forest_test_scores(spark, sf_small)
    assert scored.count() == test.count()
    assert scored.where("prob is null or prob < 0 or prob > 1").count() == 0
    trees = jobs.forest_fit(spark, sf_small)
    assert trees.count() == 250
    ranks = jobs.importance_comparison(spark, sf_small).collect()
    assert sorted(r.impurity_rank for r in ranks) == list(range(1, 14))


def test_tuned_forest_jobs(spark, sf_small, monkeypatch):
    monkeypatch.setattr(jobs, "FOREST_TUNE_MTRY", (2, 13))
    monkeypatch.setattr(jobs, "FOREST_RESAMPLES", 3)
    test = jobs.forest_frame(spark, sf_small).where("split = 'test'").count()
    grid = jobs.forest_tune(spark, sf_small).collect()
    assert len(grid) == 4 and all(r.resamples == 3 and 0 < r.accuracy < 1 for r in grid)
    best = max(grid, key=lambda r: r.accuracy)
    assert [r.selected for r in grid].count(True) == 1 and best.selected
    assert 0 < best.refit_oob_root_brier < 1
    classes = jobs.predict_class(spark, sf_small)
    assert classes.count() == test and classes.where("predicted is null or predicted not in (0, 1)").count() == 0
    scaled = [r.scaled for r in jobs.scaled_importance(spark, sf_small).orderBy("rank").collect()]
    assert len(scaled) == 13 and scaled[0] == 100 and scaled[-1] == 0 and scaled == sorted(scaled, reverse=True)
    stats = jobs.confusion_statistics(spark, sf_small).first()
    assert 0 <= stats.accuracy <= 1
    study = jobs.forest_study_college(spark, sf_small).first()
    assert study.n_test == test and len(study.impurity_importance) == len(study.permutation_importance) == 13


def test_lasso_and_mixed_jobs(spark, sf_small):
    path = jobs.lasso_path(spark, sf_small)
    assert path.agg(F.count_distinct("step")).first()[0] == 100
    steps = jobs.lasso_cv(spark, sf_small).collect()
    assert len(steps) == 100 and sum(r.is_1se for r in steps) == sum(r.is_min for r in steps) == 1
    scores = jobs.mixed_scores(spark, sf_small)
    assert scores.count() > 0 and scores.where("prob is null or prob <= 0 or prob >= 1").count() == 0
    summary = {r.term: r.value for r in jobs.mixed_lasso_fit(spark, sf_small).collect()}
    assert summary["converged"] == 1 and summary["site_sd"] > 0


def test_a_fit_that_does_not_settle_is_an_error(logistic_frame, monkeypatch):
    monkeypatch.setattr(lasso, "fit_models", partial(lasso.fit_models, max_iter=1))
    with pytest.raises(RuntimeError, match="did not settle"):
        lasso.fit_lasso(logistic_frame[0], FEATURES, "y", "key", steps=5, cross_validate=False)
