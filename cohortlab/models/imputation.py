"""Logistic regression with unknown 0/1 features, which are filled several times over.

Each copy of the rows fills an unknown value by a draw from its distribution
given the row's other features and the label. How far the copies' fits lie
apart then shows what not knowing the values costs. Rows that know everything
are the same in every copy, so they are stored and summed once for all copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.models.glm import _BLOB_SCHEMA, BLOCK_ROWS, _blob_batch, tree_sum
from cohortlab.models.logistic import fit_logistic, weighted_squares
from cohortlab.session import reliable_checkpoint

#: Times that a row's unknown values are drawn in turn, each given the latest of the others.
SWEEPS = 5
#: Newton steps of the models that the values are drawn from.
ROUNDS = 10
#: Rows with unknown values that are filled at a time, in all copies.
FILLED_ROWS = 1024
#: Precision of the normal prior of those models' coefficients; it keeps them finite on few rows.
PRIOR = 0.25


def _uniform(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Return a number in [0, 1) for each of ``numbers`` and each key (numbers x keys), always the same for both."""
    x = keys.view(np.uint64) + (numbers.astype(np.uint64)[:, None] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def _fill(x: np.ndarray, keys: np.ndarray, targets: Sequence[int], models: np.ndarray) -> np.ndarray:
    """Return all copies (copies x rows x terms) of rows whose unknown values are NaN.

    ``models`` (copies x targets x terms) gives each target's log-odds from the other terms.
    """
    full = np.repeat(np.nan_to_num(x)[None], len(models), axis=0)
    holes = [np.flatnonzero(np.isnan(x[:, j])) for j in targets]
    numbers = np.arange(len(models))
    for _ in range(SWEEPS):
        for k, (j, rows) in enumerate(zip(targets, holes)):
            odds = (full[:, rows] @ models[:, k, :, None])[..., 0]
            full[:, rows, j] = _uniform(keys[rows], numbers) < 0.5 * (1 + np.tanh(odds / 2))
            numbers = numbers + len(models)
    return full


def _blocks(batches, names: Sequence[str]):
    """Yield (terms with an intercept, keys, whether all values are known) for a bounded number of rows at a time."""
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in names]
        x, keys = np.column_stack([np.ones(batch.num_rows), *columns]), batch.column("key").to_numpy()
        gaps = np.isnan(x).any(axis=1)
        for rows, size in ((np.flatnonzero(~gaps), BLOCK_ROWS), (np.flatnonzero(gaps), FILLED_ROWS)):
            for part in (rows[at:at + size] for at in range(0, len(rows), size)):
                yield x[part], keys[part], size == BLOCK_ROWS


def _learn(rows: DataFrame, names: Sequence[str], targets: Sequence[int], copies: int) -> np.ndarray:
    """Fit each target on the other terms, over the rows that know it, in every copy.

    A copy draws its models around the fitted ones, as far off as their errors allow.
    """
    terms = len(names) + 1
    noise = np.random.default_rng(0).normal(size=(copies, len(targets), terms))
    fitted = drawn = np.zeros((copies, len(targets), terms))
    own = np.zeros((len(targets), terms), bool)
    own[np.arange(len(targets)), targets] = True
    for _ in range(ROUNDS):
        def sums(batches, fitted=fitted, drawn=drawn):
            total = np.zeros((copies, len(targets), terms, terms + 1))
            for x, keys, whole in _blocks(batches, names):
                if whole:
                    p = 0.5 * (1 + np.tanh(x @ fitted.reshape(-1, terms).T / 2))
                    total[..., :-1] += weighted_squares(x, p * (1 - p)).reshape(copies, -1, terms, terms)
                    total[..., -1] += ((np.tile(x[:, targets], copies) - p).T @ x).reshape(copies, -1, terms)
                    continue
                known = ~np.isnan(x[:, targets])
                y = np.nan_to_num(x[:, targets])
                for copy, full in enumerate(_fill(x, keys, targets, drawn)):
                    p = 0.5 * (1 + np.tanh(full @ fitted[copy].T / 2))
                    weighted = full.T[None] * (known * p * (1 - p)).T[:, None]
                    total[copy, :, :, :-1] += weighted @ full
                    total[copy, :, :, -1] += (known * (y - p)).T @ full
            yield _blob_batch(total.reshape(copies, -1))

        total = tree_sum(rows.mapInArrow(sums, _BLOB_SCHEMA)).reshape(copies, len(targets), terms, terms + 1)
        information, score = total[..., :-1] + PRIOR * np.eye(terms), total[..., -1] - PRIOR * fitted
        information = np.where(own[:, :, None] | own[:, None], np.eye(terms), information)
        step = np.linalg.solve(information, np.where(own, 0, score)[..., None])[..., 0]
        fitted = fitted + step
        spread = np.linalg.cholesky(np.linalg.inv(information))
        drawn = np.where(own, 0, fitted + (spread @ noise[..., None])[..., 0])
    return drawn


def _filled_rows(rows: DataFrame, features: Sequence[str], label: str, key: str,
                 unknown: Sequence[str], copies: int) -> DataFrame:
    """Fill the rows as :func:`filled_copies` does, but return rows without NULL once, with a NULL ``copy``."""
    names = [*features, label]
    rows = reliable_checkpoint(rows.select(*[F.col(c).cast("double").alias(c) for c in names],
                                           F.xxhash64(key).alias("key")))
    targets = [names.index(c) + 1 for c in unknown]
    models = _learn(rows, names, targets, copies) if targets else np.zeros((copies, 0, len(names) + 1))
    schema = T.StructType([T.StructField("copy", T.IntegerType()), *[T.StructField(c, T.DoubleType()) for c in names]])

    def run(batches):
        for x, keys, whole in _blocks(batches, names):
            for copy, full in enumerate([x] if whole else _fill(x, keys, targets, models)):
                number = pa.array([None if whole else copy] * len(x), pa.int32())
                yield pa.RecordBatch.from_arrays([number, *map(pa.array, full.T[1:])], names=schema.names)

    return rows.mapInArrow(run, schema)


def filled_copies(rows: DataFrame, features: Sequence[str], label: str, key: str,
                  unknown: Sequence[str], copies: int = 20) -> DataFrame:
    """Return ``copies`` copies of the rows, numbered by ``copy``, without NULL features.

    Only the features in ``unknown``, all 0/1, may be NULL. Known values stay.
    The draws depend on the row's ``key``, not on its place, so reruns agree.
    """
    filled = _filled_rows(rows, features, label, key, unknown, copies)
    numbers = F.when(F.col("copy").isNull(), F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array("copy"))
    return filled.select(F.explode(numbers).alias("copy"), *features, label)


def pooled_logistic(rows: DataFrame, features: Sequence[str], label: str, key: str, copies: int = 20) -> DataFrame:
    """Fit ``label`` on the features in every filled copy and pool the fits, one row per term.

    ``se`` joins the fits' own errors with the spread between them. ``unknown``
    counts the rows that lack the feature. Rows without both labels give NULL
    for ``coef`` and ``se``.
    """
    counts = rows.agg(F.count_if(F.col(label) == 1).alias("yes"), F.count_if(F.col(label) == 0).alias("no"),
                      *[F.count_if(F.col(f).isNull()).alias(f"unknown_{f}") for f in features]).first()
    unknown = [0, *[counts[f"unknown_{f}"] for f in features]]
    coef = se = [None] * len(unknown)
    if counts.yes and counts.no:
        filled = reliable_checkpoint(_filled_rows(
            rows, features, label, key, [f for f, n in zip(features, unknown[1:]) if n], copies))
        fit = fit_logistic(filled, features, label, "copy", copies)
        within = np.diagonal(fit.covariance, axis1=1, axis2=2).mean(axis=0)
        between = fit.coef.var(axis=0, ddof=1)
        coef, se = fit.coef.mean(axis=0).tolist(), np.sqrt(within + (1 + 1 / copies) * between).tolist()
    return rows.sparkSession.createDataFrame(list(zip(["intercept", *features], coef, se, unknown)),
                                             "term string, coef double, se double, unknown long")
