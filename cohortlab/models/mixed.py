"""L1-penalised logistic regression with a normal random intercept per site.

Maximises  loglik(beta, b) - sum_s b_s^2 / (2 sigma^2) - lambda * sum_j |beta_j|
(lambda on the summed log-likelihood, slopes on standardised features, the
intercept unpenalised) by penalised Newton steps on (beta, b) jointly.

Each iteration is one pass over the rows: a ``mapInArrow`` task adds up the
fixed-effect Gram matrix and score and, per site, the weight total, the
weighted feature sums and the residual total; the partial arrays are summed
in a bounded tree. The site block of the Newton system is diagonal, so the
driver eliminates it (a Schur complement) and solves a features-by-features
lasso problem by coordinate descent; the site intercepts follow in closed
form and ``sigma^2`` settles where it equals the mean of ``b^2`` plus its
posterior variance. Site statistics are as many as there are sites, which the school
table bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.models.glm import _BLOB_SCHEMA, _blob_batch, _coordinate_descent, tree_sum
from cohortlab.operators.joins import sized_broadcast
from cohortlab.session import reliable_checkpoint


@dataclass
class MixedFit:
    features: tuple[str, ...]
    lam: float
    intercept: float
    coef: np.ndarray          # original feature scale
    sites: list[str]
    site_effect: np.ndarray
    sigma2: float
    iterations: int
    objective: float
    converged: bool = True

    def coefficients(self) -> dict[str, float]:
        out = {"intercept": float(self.intercept)}
        out.update({f: float(c) for f, c in zip(self.features, self.coef)})
        return out

    def site_table(self, spark) -> DataFrame:
        rows = [(s, float(b)) for s, b in zip(self.sites, self.site_effect)]
        return spark.createDataFrame(rows, "site string, site_effect double")


def _pass(features, label, group, sites, mean, std, beta, b):
    p1 = len(features) + 1
    iu = np.triu_indices(p1)
    order = np.argsort(sites)
    sorted_sites = np.asarray(sites, dtype=object)[order]
    n_sites = len(sites)

    def run(batches):
        glob = np.zeros(len(iu[0]) + p1 + 1)
        per_site = np.zeros((n_sites, p1 + 2))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False).astype(float)
                                 for f in features])
            x = np.column_stack([np.ones(batch.num_rows), (x - mean) / std])
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(float)
            g = np.asarray(batch.column(group).to_pylist(), dtype=object)
            pos = np.searchsorted(sorted_sites, g)
            idx = order[np.clip(pos, 0, n_sites - 1)]
            eta = x @ beta + b[idx]
            prob = 1.0 / (1.0 + np.exp(-eta))
            w = prob * (1.0 - prob)
            r = y - prob
            glob[:len(iu[0])] += ((x[:, iu[0]] * x[:, iu[1]]) * w[:, None]).sum(axis=0)
            glob[len(iu[0]):len(iu[0]) + p1] += x.T @ r
            glob[-1] += (y * eta - np.logaddexp(0.0, eta)).sum()
            np.add.at(per_site[:, 0], idx, w)
            np.add.at(per_site[:, 1], idx, r)
            np.add.at(per_site[:, 2:], idx, x * w[:, None])
        yield _blob_batch(np.concatenate([glob, per_site.ravel()])[None, :])

    return run


def fit_mixed_lasso(frame: DataFrame, features: Sequence[str], label: str, group: str,
                    lam: float, max_iter: int = 30, tol: float = 1e-9, max_outer: int = 30,
                    sigma_tol: float = 1e-3, max_groups: int = 100_000) -> MixedFit:
    """Fit on ``frame`` (rows with complete features, label and group).

    Every task holds an effect for each group, so more than ``max_groups``
    groups raise an error.
    """
    cols = [F.col(f).cast("double").alias(f) for f in features]
    data = reliable_checkpoint(frame.select(F.col(group), *cols,
                                            F.col(label).cast("double").alias(label)))
    stats = data.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                     *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
                     F.avg(label).alias("ybar")).first()
    if stats["ybar"] is None:
        raise ValueError("there are no training rows")
    p = len(features)
    mean = np.array([stats[f"m{i}"] for i in range(p)], dtype=float)
    std = np.array([stats[f"s{i}"] or 0.0 for i in range(p)], dtype=float)
    active = np.r_[True, std > 0]
    std = np.where(std > 0, std, 1.0)
    sites = sorted(r[group] for r in data.select(group).distinct().limit(max_groups + 1).collect())
    if len(sites) > max_groups:
        raise ValueError(f"{group} has more than {max_groups} values")
    n_sites = len(sites)
    p1 = p + 1
    iu = np.triu_indices(p1)
    ybar = min(max(stats["ybar"], 1e-6), 1 - 1e-6)
    beta = np.r_[np.log(ybar / (1 - ybar)), np.zeros(p)]
    b = np.zeros(n_sites)
    sigma2 = 1.0
    obj = np.inf
    passes = 0
    settled = inner_settled = False

    def one_pass(beta, b):
        total = tree_sum(data.mapInArrow(_pass(features, label, group, sites, mean, std,
                                               beta, b), _BLOB_SCHEMA))[0]
        n_pairs = len(iu[0])
        gram = np.zeros((p1, p1))
        gram[iu] = total[:n_pairs]
        gram[(iu[1], iu[0])] = total[:n_pairs]
        score = total[n_pairs:n_pairs + p1]
        loglik = total[n_pairs + p1]
        site = total[n_pairs + p1 + 1:].reshape(n_sites, p1 + 2)
        return gram, score, loglik, site

    # Outer loop: the school-effect variance; inner loop: penalised Newton
    # steps on (beta, b) for that variance, each step one pass over the rows.
    for _ in range(max_outer):
        prev = (np.inf, beta.copy(), b.copy())
        inner_settled = False
        for _ in range(max_iter):
            gram, score, loglik, site = one_pass(beta, b)
            passes += 1
            obj = -loglik + (b ** 2).sum() / (2 * sigma2) + lam * np.abs(beta[1:]).sum()
            if obj > prev[0] + 1e-10 * max(1.0, abs(prev[0])):
                beta, b = 0.5 * (beta + prev[1]), 0.5 * (b + prev[2])
                continue
            if abs(prev[0] - obj) <= tol * max(1.0, abs(obj)):
                inner_settled = True
                break
            prev = (obj, beta.copy(), b.copy())
            w_s, r_s, h_s = site[:, 0], site[:, 1], site[:, 2:]
            h_bb = w_s + 1.0 / sigma2
            g_b = -r_s + b / sigma2
            a = gram - (h_s.T / h_bb) @ h_s
            c = -score - (h_s.T / h_bb) @ g_b
            # The step d minimises 0.5 d'Ad + c'd + lam|beta + d|; solve for beta + d.
            target = a @ beta - c
            new_beta = _coordinate_descent(a[None], target[None], beta[None], np.array([lam]),
                                           active[None], sweeps=2000)[0]
            b = b - (g_b + h_s @ (new_beta - beta)) / h_bb
            beta = new_beta
        w_s = site[:, 0]
        # Where the variance equals mean(b^2 + posterior variance) it also solves this
        # form, which gets there in fewer steps when sites differ little.
        explained = (w_s / (w_s + 1.0 / sigma2)).sum()
        new_sigma2 = max(float((b ** 2).sum() / max(explained, 1e-12)), 1e-8)
        settled = abs(np.sqrt(new_sigma2) - np.sqrt(sigma2)) <= sigma_tol * np.sqrt(sigma2)
        sigma2 = new_sigma2
        if settled:
            break
    it = passes
    slopes = beta[1:] / std
    intercept = beta[0] - (slopes * mean).sum()
    return MixedFit(tuple(features), lam, float(intercept), slopes, sites, b, sigma2, it,
                    float(obj), bool(settled and inner_settled))


def mixed_probability(fit: MixedFit, site_effect: Column | None = None) -> Column:
    """Probability with the fixed effects plus a site effect column (0 when NULL)."""
    eta = F.lit(fit.intercept)
    for f, c in zip(fit.features, fit.coef):
        if c != 0.0:
            eta = eta + F.col(f).cast("double") * F.lit(float(c))
    if site_effect is not None:
        eta = eta + F.coalesce(site_effect, F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def mixed_coefficients(fit: MixedFit) -> dict[str, float]:
    """Fixed effects of the mixed model: intercept and slopes on the original scale."""
    return fit.coefficients()


def score_mixed(rows: DataFrame, fit: MixedFit, group: str, out: str = "prob") -> DataFrame:
    """``rows`` with their group's intercept (0 for a group unseen in training)
    in ``site_effect`` and the mixed model's probability in ``out``.

    The per-group intercepts are one row per training group; they are
    broadcast only when their count is within the broadcast bound.
    """
    sites = sized_broadcast(fit.site_table(rows.sparkSession).withColumnRenamed("site", group))
    joined = rows.join(sites, group, "left")
    return joined.withColumns({
        "site_effect": F.coalesce("site_effect", F.lit(0.0)),
        out: mixed_probability(fit, F.col("site_effect"))})
