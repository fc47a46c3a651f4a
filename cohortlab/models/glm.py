"""Batched L1-penalised logistic regression by proximal Newton steps.

Many models are fitted together: every (fold, penalty) pair of a
cross-validated lasso path is one model. Each iteration is ONE pass over the
data: a ``mapInArrow`` task computes, for every model, the weighted Gram
matrix and score vector of its rows (a few hundred numbers per model), the
partial arrays are summed in a bounded tree, and the driver solves each model's penalised quadratic
by coordinate descent on the small feature-by-feature system. Only
coefficient-sized arrays cross the network, whatever the number of rows.

Objective of one model on its rows:
    - mean log-likelihood + lambda * sum_j |beta_j|
with features centred and divided by their population standard deviation
over the model's own training rows; the intercept is not penalised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


#: Rows that a pass works on at a time; its arrays hold a number for each row and model.
BLOCK_ROWS = 256


@dataclass
class ModelSet:
    """Models fitted together.

    ``fold[m]`` is the held-out fold of model m (-1: trained on all rows);
    ``lam[m]`` its penalty; ``mean``/``std`` (M x p) the standardisation of
    its training rows; ``beta`` (M x (p+1)) its coefficients on the
    standardised scale, intercept first.
    """

    fold: np.ndarray
    lam: np.ndarray
    mean: np.ndarray
    std: np.ndarray
    n: np.ndarray
    beta: np.ndarray

    @property
    def size(self) -> int:
        return len(self.fold)

    def raw_coefficients(self) -> np.ndarray:
        """Coefficients on the original feature scale, intercept first (M x (p+1))."""
        slopes = self.beta[:, 1:] / self.std
        intercept = self.beta[:, 0] - (slopes * self.mean).sum(axis=1)
        return np.column_stack([intercept, slopes])


def _pass_function(features: Sequence[str], label: str, fold_col: str,
                   folds: np.ndarray, coefs: np.ndarray, mode: str):
    """Per-partition partial sums for every model, as one Arrow batch per partition.

    mode "newton": weighted Gram (upper triangle), score vector and
    log-likelihood over each model's training rows.
    mode "holdout": deviance and row count over each model's held-out rows.
    """
    p1 = coefs.shape[1]
    iu = np.triu_indices(p1)
    block = BLOCK_ROWS

    def run(batches):
        acc = None
        for batch in (b.slice(at, block) for b in batches for at in range(0, b.num_rows, block)):
            cols = [batch.column(f).to_numpy(zero_copy_only=False).astype(np.float64)
                    for f in features]
            x = np.column_stack([np.ones(batch.num_rows)] + cols)
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.float64)
            fold = batch.column(fold_col).to_numpy(zero_copy_only=False).astype(np.int64)
            eta = x @ coefs.T                                   # n x M
            prob = 1.0 / (1.0 + np.exp(-eta))
            if mode == "newton":
                mask = (fold[:, None] != folds[None, :]).astype(np.float64)
                w = prob * (1.0 - prob) * mask
                resid = (y[:, None] - prob) * mask
                pair = (x[:, iu[0]] * x[:, iu[1]])              # n x P
                gram = pair.T @ w                               # P x M
                score = x.T @ (w * eta + resid)                 # p1 x M
                loglik = (mask * (y[:, None] * eta - np.logaddexp(0.0, eta))).sum(axis=0)
                part = np.vstack([gram, score, loglik[None, :]])
            else:
                mask = (fold[:, None] == folds[None, :]).astype(np.float64)
                pc = np.clip(prob, 1e-5, 1 - 1e-5)
                dev = -2.0 * (y[:, None] * np.log(pc) + (1 - y[:, None]) * np.log(1 - pc))
                part = np.vstack([(dev * mask).sum(axis=0), mask.sum(axis=0)])
            acc = part if acc is None else acc + part
        if acc is None:
            return
        yield _blob_batch(np.ascontiguousarray(acc.T))

    width = (len(iu[0]) + p1 + 1) if mode == "newton" else 2
    return run, width


_BLOB_SCHEMA = T.StructType([T.StructField("shape0", T.IntegerType()),
                             T.StructField("shape1", T.IntegerType()),
                             T.StructField("blob", T.BinaryType())])


def _blob_batch(arr: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "shape0": pa.array([arr.shape[0]], pa.int32()),
        "shape1": pa.array([arr.shape[1]], pa.int32()),
        "blob": pa.array([arr.astype(np.float64).tobytes()], pa.binary())})


def _sum_blobs(batches):
    """Sum every partial-sum array of a partition into one."""
    total = None
    for batch in batches:
        for s0, s1, blob in zip(batch.column("shape0").to_pylist(),
                                batch.column("shape1").to_pylist(),
                                batch.column("blob").to_pylist()):
            arr = np.frombuffer(blob, dtype=np.float64).reshape(s0, s1)
            total = arr.copy() if total is None else total + arr
    if total is not None:
        yield _blob_batch(total)


def tree_sum(parts: DataFrame, fan_in: int = 64) -> np.ndarray | None:
    """Sum per-partition arrays with a bounded number reaching the driver.

    While more than ``fan_in`` partial arrays exist they are summed inside
    Spark tasks, ``fan_in`` at a time, so the driver receives at most
    ``fan_in`` arrays however many partitions the data has.
    """
    n = parts.rdd.getNumPartitions()
    while n > fan_in:
        n = max(1, -(-n // fan_in))
        parts = parts.repartition(n).mapInArrow(_sum_blobs, _BLOB_SCHEMA)
    total = None
    for row in parts.collect():
        arr = np.frombuffer(row["blob"], dtype=np.float64).reshape(row["shape0"], row["shape1"])
        total = arr.copy() if total is None else total + arr
    return total


def model_sums(frame: DataFrame, features: Sequence[str], label: str, fold_col: str,
               folds: np.ndarray, coefs: np.ndarray, mode: str) -> np.ndarray:
    """Sum the per-model partial sums over all partitions (M x width)."""
    fn, width = _pass_function(features, label, fold_col, folds, coefs, mode)
    total = tree_sum(frame.mapInArrow(fn, _BLOB_SCHEMA))
    return np.zeros((len(folds), width)) if total is None else total


def _standard_system(sums: np.ndarray, models: ModelSet, p1: int):
    """Gram and score of each model in its standardised coordinates, per row."""
    iu = np.triu_indices(p1)
    n_pairs = len(iu[0])
    m = models.size
    gram = np.zeros((m, p1, p1))
    gram[:, iu[0], iu[1]] = sums[:, :n_pairs]
    gram[:, iu[1], iu[0]] = sums[:, :n_pairs]
    score = sums[:, n_pairs:n_pairs + p1]
    loglik = sums[:, n_pairs + p1]
    # Affine map from the raw design (1, x) to the standardised one.
    t = np.zeros((m, p1, p1))
    t[:, 0, 0] = 1.0
    t[:, 1:, 0] = -models.mean / models.std
    idx = np.arange(1, p1)
    t[:, idx, idx] = 1.0 / models.std
    n = models.n[:, None, None]
    h = np.einsum("mij,mjk,mlk->mil", t, gram, t) / n
    c = np.einsum("mij,mj->mi", t, score) / models.n[:, None]
    return h, c, loglik


def _coordinate_descent(h, c, beta, lam, active, sweeps=500, tol=1e-12):
    """Minimise 0.5 b'Hb - c'b + lam * sum_{j>=1} |b_j| for every model at once."""
    b = beta.copy()
    p1 = b.shape[1]
    diag = np.einsum("mjj->mj", h)
    diag = np.where(diag > 0, diag, 1.0)
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(p1):
            r = c[:, j] - np.einsum("mk,mk->m", h[:, j, :], b) + h[:, j, j] * b[:, j]
            if j == 0:
                new = r / diag[:, 0]
            else:
                new = np.sign(r) * np.maximum(np.abs(r) - lam, 0.0) / diag[:, j]
                new = np.where(active[:, j], new, 0.0)
            biggest = max(biggest, float(np.max(np.abs(new - b[:, j]) * np.sqrt(diag[:, j]))))
            b[:, j] = new
        if biggest < tol:
            break
    return b


def fit_models(frame: DataFrame, features: Sequence[str], label: str, fold_col: str,
               models: ModelSet, max_iter: int = 40, tol: float = 1e-9) -> ModelSet:
    """Proximal Newton iterations until every model's objective settles.

    A step that raises a model's objective is halved on the next pass. Raises
    ``RuntimeError`` if some model has not settled after ``max_iter`` passes.
    """
    p1 = len(features) + 1
    active = np.column_stack([np.ones(models.size, bool), models.std > 0])
    safe = ModelSet(models.fold, models.lam, models.mean,
                    np.where(models.std > 0, models.std, 1.0), models.n, models.beta.copy())
    prev_obj = np.full(models.size, np.inf)
    prev_beta = safe.beta.copy()
    settled = np.zeros(models.size, bool)
    for _ in range(max_iter):
        sums = model_sums(frame, features, label, fold_col, safe.fold,
                          safe.raw_coefficients(), "newton")
        h, c, loglik = _standard_system(sums, safe, p1)
        obj = -loglik / safe.n + safe.lam * np.abs(safe.beta[:, 1:]).sum(axis=1)
        worse = obj > prev_obj + 1e-12 * np.maximum(1.0, np.abs(prev_obj))
        if np.any(worse):
            safe.beta[worse] = 0.5 * (safe.beta[worse] + prev_beta[worse])
            continue
        settled = np.abs(prev_obj - obj) <= tol * np.maximum(1.0, np.abs(obj))
        if np.all(settled):
            break
        prev_obj, prev_beta = obj, safe.beta.copy()
        safe.beta = _coordinate_descent(h, c, safe.beta, safe.lam, active)
    else:
        raise RuntimeError(f"{int((~settled).sum())} of {models.size} models did not settle in {max_iter} passes")
    safe.std = models.std
    safe.beta[:, 1:] = np.where(models.std > 0, safe.beta[:, 1:], 0.0)
    return safe
