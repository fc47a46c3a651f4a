"""Cross-validated L1 logistic regression: path, cross-validation, selection, scoring.

The model frame is checkpointed once; folds come from a hash of the student
key, so a student's rows always share a fold and refits are reproducible.
Per-fold standardisation and the penalty grid come from one grouped
aggregate of first and second moments; every path point of every fold is
then fitted together by :mod:`cohortlab.models.glm`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.models.glm import ModelSet, fit_models, model_sums
from cohortlab.session import reliable_checkpoint

FOLD = "_fold"


def with_folds(frame: DataFrame, key: str, n_folds: int, seed: int = 17) -> DataFrame:
    """Fold number 0..n_folds-1 from a hash of ``key``."""
    return frame.withColumn(FOLD, F.pmod(F.xxhash64(F.col(key), F.lit(seed)),
                                         F.lit(n_folds)).cast("int"))


@dataclass
class Moments:
    """Row count, label sum and feature moments per fold, plus the totals."""

    n: np.ndarray        # folds
    sy: np.ndarray       # folds
    sx: np.ndarray       # folds x p
    sxx: np.ndarray      # folds x p
    sxy: np.ndarray      # folds x p

    def training(self, fold: int):
        """n, label sum and feature moments of the rows outside ``fold`` (-1: all)."""
        keep = np.arange(len(self.n)) != fold
        return (self.n[keep].sum(), self.sy[keep].sum(), self.sx[keep].sum(0),
                self.sxx[keep].sum(0), self.sxy[keep].sum(0))


def fold_moments(frame: DataFrame, features: Sequence[str], label: str,
                 n_folds: int) -> Moments:
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("sy")]
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.sum(x).alias(f"sx{i}"), F.sum(x * x).alias(f"sxx{i}"),
                 F.sum(x * F.col(label)).alias(f"sxy{i}")]
    rows = {r[FOLD]: r for r in frame.groupBy(FOLD).agg(*aggs).collect()}
    p = len(features)
    m = Moments(np.zeros(n_folds), np.zeros(n_folds), np.zeros((n_folds, p)),
                np.zeros((n_folds, p)), np.zeros((n_folds, p)))
    for k, r in rows.items():
        m.n[k], m.sy[k] = r["n"], r["sy"]
        m.sx[k] = [r[f"sx{i}"] for i in range(p)]
        m.sxx[k] = [r[f"sxx{i}"] for i in range(p)]
        m.sxy[k] = [r[f"sxy{i}"] for i in range(p)]
    return m


def _standardisation(moments: Moments, fold: int):
    n, sy, sx, sxx, sxy = moments.training(fold)
    mean = sx / n
    std = np.sqrt(np.maximum(sxx / n - mean ** 2, 0.0))
    return n, sy, mean, std, sxy


def lambda_max(moments: Moments) -> float:
    """Smallest penalty at which every standardised slope is zero (all rows)."""
    n, sy, mean, std, sxy = _standardisation(moments, -1)
    ybar = sy / n
    grad = np.abs(sxy / n - mean * ybar)
    ok = std > 0
    return float(np.max(grad[ok] / std[ok])) if ok.any() else 0.0


def lambda_grid(lmax: float, steps: int = 100, min_ratio: float = 1e-4) -> np.ndarray:
    """``steps`` penalties log-spaced from ``lmax`` down to ``min_ratio * lmax``."""
    return np.exp(np.linspace(np.log(lmax), np.log(lmax * min_ratio), steps))


def _start(moments: Moments, folds: Sequence[int], lams: np.ndarray) -> ModelSet:
    fold_ids, lam_ids, means, stds, ns, betas = [], [], [], [], [], []
    p = moments.sx.shape[1]
    for f in folds:
        n, sy, mean, std, _ = _standardisation(moments, f)
        ybar = min(max(sy / n, 1e-6), 1 - 1e-6)
        for lam in lams:
            fold_ids.append(f)
            lam_ids.append(lam)
            means.append(mean)
            stds.append(std)
            ns.append(n)
            betas.append(np.r_[np.log(ybar / (1 - ybar)), np.zeros(p)])
    return ModelSet(np.array(fold_ids), np.array(lam_ids), np.array(means), np.array(stds),
                    np.array(ns, dtype=float), np.array(betas))


@dataclass
class LassoFit:
    features: tuple[str, ...]
    lambdas: np.ndarray
    path: np.ndarray                 # steps x (p+1), original scale, full data
    cv_mean: np.ndarray | None = None
    cv_se: np.ndarray | None = None
    nonzero: np.ndarray | None = None

    def best_index(self) -> int:
        return int(np.argmin(self.cv_mean))

    def one_se_index(self) -> int:
        """Largest penalty whose CV loss is within one standard error of the minimum."""
        best = self.best_index()
        limit = self.cv_mean[best] + self.cv_se[best]
        ok = np.where(self.cv_mean <= limit)[0]
        return int(ok.min())  # penalties decrease with the index

    def coefficients(self, index: int) -> dict[str, float]:
        names = ("intercept",) + self.features
        return dict(zip(names, self.path[index].tolist()))


def prepare(frame: DataFrame, features: Sequence[str], label: str, key: str,
            n_folds: int) -> DataFrame:
    """Model columns with a fold number, checkpointed for the many passes."""
    cols = [F.col(key)] + [F.col(f).cast("double").alias(f) for f in features] + \
        [F.col(label).cast("double").alias(label)]
    return reliable_checkpoint(with_folds(frame.select(*cols), key, n_folds))


def fit_lasso(frame: DataFrame, features: Sequence[str], label: str, key: str,
              n_folds: int = 10, steps: int = 100, min_ratio: float = 1e-4,
              cross_validate: bool = True) -> LassoFit:
    """Fit the full-data path and, optionally, every fold's path on the same grid."""
    data = prepare(frame, features, label, key, n_folds)
    if data.isEmpty():
        raise ValueError("there are no training rows")
    moments = fold_moments(data, features, label, n_folds)
    lams = lambda_grid(lambda_max(moments), steps, min_ratio)
    folds = [-1] + (list(range(n_folds)) if cross_validate else [])
    models = fit_models(data, features, label, FOLD, _start(moments, folds, lams))
    raw = models.raw_coefficients()
    full = models.fold == -1
    fit = LassoFit(tuple(features), lams, raw[full])
    fit.nonzero = (np.abs(raw[full][:, 1:]) > 0).sum(axis=1)
    if cross_validate:
        held = ~full
        sums = model_sums(data, features, label, FOLD, models.fold[held], raw[held], "holdout")
        dev = (sums[:, 0] / np.maximum(sums[:, 1], 1)).reshape(n_folds, steps)
        weights = sums[:, 1].reshape(n_folds, steps)[:, 0]
        mean = (dev * weights[:, None]).sum(0) / weights.sum()
        var = ((dev - mean) ** 2 * weights[:, None]).sum(0) / weights.sum() / (n_folds - 1)
        fit.cv_mean, fit.cv_se = mean, np.sqrt(var)
    return fit


def linear_score(coefficients: dict[str, float]) -> Column:
    """Intercept plus the weighted features, as a column expression."""
    expr = F.lit(float(coefficients["intercept"]))
    for name, value in coefficients.items():
        if name != "intercept" and value != 0.0:
            expr = expr + F.col(name).cast("double") * F.lit(float(value))
    return expr


def probability(coefficients: dict[str, float]) -> Column:
    """Logistic probability of the positive class."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(coefficients)))


def select_lambda_1se(fit: LassoFit) -> int:
    """Index of the largest penalty whose CV loss is within one standard error
    of the smallest CV loss."""
    return fit.one_se_index()


def nonzero_coefficients(fit: LassoFit, index: int) -> dict[str, float]:
    """The terms (intercept included) with a nonzero coefficient at ``index``."""
    return {term: coef for term, coef in fit.coefficients(index).items() if abs(coef) > 0}


def score_logistic(rows: DataFrame, coefficients: dict[str, float],
                   out: str = "prob") -> DataFrame:
    """``rows`` with the logistic probability of the positive class in ``out``."""
    return rows.withColumn(out, probability(coefficients))
