"""Plain logistic regression by Newton steps, for one or several copies of the rows at once.

Each step is one pass: tasks add up the information matrix, the score and the
log-likelihood of each copy, so only coefficient-sized arrays reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortlab.models.glm import _BLOB_SCHEMA, BLOCK_ROWS, _blob_batch, tree_sum


class LogisticFit(NamedTuple):
    """Coefficients (copies x terms, intercept first) and their covariance matrices."""

    coef: np.ndarray
    covariance: np.ndarray


def weighted_squares(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``x.T @ diag(w) @ x`` for each column w of ``weights``, with the products of terms formed once."""
    terms = x.shape[1]
    first, second = np.triu_indices(terms)
    found = np.empty((weights.shape[1], terms, terms))
    found[:, first, second] = found[:, second, first] = weights.T @ (x[:, first] * x[:, second])
    return found


def _sums(rows: DataFrame, features: Sequence[str], label: str, copy: str | None, coef: np.ndarray) -> tuple:
    copies, terms = coef.shape

    def run(batches):
        total = np.zeros((copies, terms * terms + terms + 1))
        for batch in batches:
            x, y = (np.column_stack([np.ones(batch.num_rows), *[
                batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in names]]) for names in (features, [label]))
            which = batch.column(copy).fill_null(-1).to_numpy() if copy else np.zeros(batch.num_rows, int)
            shared = np.flatnonzero(which < 0)
            for part in (shared[at:at + BLOCK_ROWS] for at in range(0, len(shared), BLOCK_ROWS)):
                xk, yk = x[part], y[part, 1:]
                eta = xk @ coef.T
                p = 0.5 * (1 + np.tanh(eta / 2))
                total += np.column_stack([weighted_squares(xk, p * (1 - p)).reshape(copies, -1), (yk - p).T @ xk,
                                          (yk * eta - np.logaddexp(0, eta)).sum(axis=0)])
            for k in np.unique(which[which >= 0]):
                xk, yk = x[which == k], y[which == k, 1]
                eta = xk @ coef[k]
                p = 0.5 * (1 + np.tanh(eta / 2))
                total[k] += np.concatenate([((xk * (p * (1 - p))[:, None]).T @ xk).ravel(), xk.T @ (yk - p),
                                            [(yk * eta - np.logaddexp(0, eta)).sum()]])
        yield _blob_batch(total)

    total = tree_sum(rows.select(*features, label, *([copy] if copy else [])).mapInArrow(run, _BLOB_SCHEMA))
    if total is None:
        total = np.zeros((copies, terms * terms + terms + 1))
    return total[:, :terms * terms].reshape(copies, terms, terms), total[:, terms * terms:-1], total[:, -1]


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str, copy: str | None = None, copies: int = 1,
                 max_steps: int = 50, tol: float = 1e-10) -> LogisticFit:
    """Fit ``label`` (0/1) on the features, without penalty, for each value 0, 1... of column ``copy``.

    Rows where ``copy`` is NULL belong to every copy.
    A step that lowers a log-likelihood is halved. Features that depend on
    others get the smallest coefficients that fit. Where the features tell
    the labels apart without error, the fit stops once it hardly improves.
    The rows are read once per step, so store them first.
    """
    coef = step = np.zeros((copies, len(features) + 1))
    best = np.full(copies, -np.inf)
    for _ in range(max_steps):
        information, score, value = _sums(rows, features, label, copy, coef + step)
        worse = value < best - tol * abs(best)
        gain = np.where(worse, np.inf, value - best)
        coef, best = np.where(worse[:, None], coef, coef + step), np.where(worse, best, value)
        if worse.any():
            step = np.where(worse[:, None], step / 2, 0)
            continue
        inverse = np.linalg.pinv(information, rcond=1e-12, hermitian=True)
        if (gain <= tol * np.maximum(1, abs(value))).all():
            break
        step = np.einsum("kij,kj->ki", inverse, score)
    return LogisticFit(coef, inverse)
