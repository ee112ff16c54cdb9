"""Naive Bayes classifiers: Bernoulli without smoothing, and Gaussian with full or diagonal covariance.

Fitting is one grouped aggregate over the training rows.  The fitted model has k x d
(or k x d x d) numbers; it is collected, factored once on the driver, and turned
into constant Column expressions, so scoring is a plain projection with no join
and no Python in the row path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import quadratic_form_const
from quarry.operators.blocks import Block
from quarry.operators.moments import class_counts, narrow_moments

LOG_2PI = math.log(2.0 * math.pi)


def _ln(p: float) -> float:
    return math.log(p) if p > 0 else float("-inf")


def bernoulli_fit(df: DataFrame, features: str, label: str, d: int) -> DataFrame:
    """``label, feature, n_class, prior, theta``: share of class rows with feature exactly 1.

    Any value other than 1 counts as 0; no smoothing.
    """
    ones = [F.sum(F.when(F.col(features)[j] == 1.0, 1).otherwise(0)).alias(f"_o{j}") for j in range(d)]
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"), *ones)
    priors = class_counts(df, label).select(label, "prior")
    stacked = ", ".join(f"{j}, _o{j}" for j in range(d))
    long = per_class.selectExpr(label, "n_class", f"stack({d}, {stacked}) as (feature, n_ones)")
    return long.join(priors, label).select(
        label,
        F.col("feature").cast("int").alias("feature"),
        "n_class",
        "prior",
        (F.col("n_ones") / F.col("n_class")).alias("theta"),
    )


def bernoulli_model(fit: DataFrame, label: str) -> dict:
    """Collect a Bernoulli fit into ``{label: (prior, [theta_j])}``."""
    model: dict = {}
    for r in fit.collect():
        prior, thetas = model.setdefault(r[label], (r["prior"], {}))
        thetas[r["feature"]] = r["theta"]
    return {c: (p, [t[j] for j in sorted(t)]) for c, (p, t) in model.items()}


def bernoulli_score(features: str, prior: float | None, thetas: Sequence[float]) -> Column:
    """``ln prior + sum_j (ln theta_j if x_j = 1 else ln(1 - theta_j))``; ln 0 is -inf.

    Each term is chosen with ``when`` and never multiplied by x, so 0 * -inf never occurs.
    """
    out = F.lit(_ln(prior) if prior is not None else 0.0)
    for j, t in enumerate(thetas):
        out = out + F.when(F.col(features)[j] == 1.0, F.lit(_ln(t))).otherwise(F.lit(_ln(1.0 - t)))
    return out


def argmax_label(scores: dict, prefer: str = "low") -> Column:
    """Label with the largest score; ties go to the lowest (``prefer='low'``) or highest label."""
    # structs compare field by field: the largest score wins, then the preferred label
    sign = 1 if prefer == "high" else -1
    cands = [F.struct(s.alias("s"), F.lit(sign * lab).alias("k"), F.lit(lab).alias("label")) for lab, s in scores.items()]
    return F.array_max(F.array(*cands))["label"]


def gaussian_fit(df: DataFrame, features: str, label: str, d: int, full: bool = True) -> DataFrame:
    """Prior, mean and population covariance (``full``) or variances per class."""
    return narrow_moments(df, features, d, label, full=full)


def _checked_inverse(cov: np.ndarray, cls) -> tuple[np.ndarray, float]:
    sign, logdet = np.linalg.slogdet(cov)
    if sign <= 0 or np.linalg.matrix_rank(cov) < cov.shape[0]:
        raise ValueError(f"covariance of class {cls} is singular")
    return np.linalg.inv(cov), logdet


def gaussian_terms(fit: DataFrame, label: str) -> dict:
    """``{label: (prior, mean, precision, log det)}`` from a full-covariance fit; singular fails."""
    out = {}
    for r in fit.collect():
        cov = np.array(r["cov"], dtype=np.float64)
        precision, logdet = _checked_inverse(cov, r[label])
        out[r[label]] = (r["prior"], np.array(r["mean"]), precision, logdet)
    return out


def mahalanobis_sq(features: str, mean, precision) -> Column:
    """Squared Mahalanobis distance of the feature vector to a class."""
    return quadratic_form_const(features, mean, precision)


def gaussian_log_density(features: str, mean, precision, logdet: float) -> Column:
    """``-(d ln 2pi + ln det cov + D^2) / 2``."""
    d = len(mean)
    return -(F.lit(d * LOG_2PI + logdet) + mahalanobis_sq(features, mean, precision)) / 2.0


def diagonal_terms(fit: DataFrame, label: str) -> dict:
    """``{label: (prior, mean, variance)}`` from a diagonal fit; a zero variance fails."""
    out = {}
    for r in fit.collect():
        var = np.array(r["variance"], dtype=np.float64)
        if np.any(var <= 0):
            raise ValueError(f"class {r[label]} has a zero variance")
        out[r[label]] = (r["prior"], np.array(r["mean"]), var)
    return out


def diagonal_log_density(features: str, mean, var) -> Column:
    """``-sum_j (ln(2 pi var_j) + (x_j - mean_j)^2 / var_j) / 2``."""
    out = F.lit(0.0)
    for j in range(len(mean)):
        diff = F.col(features)[j] - F.lit(float(mean[j]))
        out = out + F.lit(math.log(2.0 * math.pi * var[j])) + diff * diff / F.lit(float(var[j]))
    return -out / 2.0


def two_class_posterior(logp_neg: Column, logp_pos: Column) -> Column:
    """``exp(l1) / (exp(l0) + exp(l1))`` evaluated as a logistic of the difference (no underflow)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(logp_neg - logp_pos))


# ------------------------------------------------------------------- all models at once, for cross-validation

MODELS = ["bernoulli_bayes_map", "bernoulli_bayes_ml", "gaussian_bayes_map", "gaussian_bayes_ml", "gaussian_bayes_diag"]


def class_sums(block: Block, folds: int) -> np.ndarray:
    """Per fold and class 0 or 1: sums of products of ``(1, x)``, and below them how often each feature is 1."""
    x, label, fold = block["x"], block["label"][:, 0], block["fold"][:, 0]
    out = np.zeros((folds, 2, x.shape[1] + 2, x.shape[1] + 1))
    for f in range(folds):
        for c in (0, 1):
            some = x[(fold == f) & (label == c)]
            wide = np.concatenate([np.ones((len(some), 1)), some], axis=1)
            out[f, c, :-1] = wide.T @ wide
            out[f, c, -1, 1:] = (some == 1).sum(axis=0)
    return out


def models_of(sums: np.ndarray) -> list[tuple]:
    """``(prior, share of ones, mean, precision, log det, variance)`` per class, None for a class without rows.

    Fails on a singular covariance or a zero variance, as the single models do.
    """
    total = sums[:, 0, 0].sum()
    out = []
    for c, s in enumerate(sums):
        n = s[0, 0]
        if not n:
            out.append(None)
            continue
        mean = s[0, 1:] / n
        cov = s[1:-1, 1:] / n - np.outer(mean, mean)
        if (np.diag(cov) <= 0).any():
            raise ValueError(f"class {c} has a zero variance")
        out.append((n / total, s[-1, 1:] / n, mean, *_checked_inverse(cov, c), np.diag(cov)))
    return out


def _scores(x: np.ndarray, model: tuple | None) -> np.ndarray:
    """Scores of one class under each of ``MODELS``."""
    if model is None:
        return np.full((len(MODELS), len(x)), -np.inf)
    prior, ones, mean, precision, logdet, var = model
    likelihood = sum((np.where(x[:, j] == 1, _ln(t), _ln(1 - t)) for j, t in enumerate(ones)), np.zeros(len(x)))
    apart = x - mean
    full = -(len(mean) * LOG_2PI + logdet + ((apart @ precision) * apart).sum(axis=1)) / 2
    diagonal = -(np.log(2 * np.pi * var) + apart**2 / var).sum(axis=1) / 2
    log_prior = math.log(prior)
    return np.stack([log_prior + likelihood, likelihood, log_prior + full, full, log_prior + diagonal])


def outcomes(block: Block, models: list[list]) -> np.ndarray:
    """``tp, fp, tn, fn`` of each of ``MODELS`` for class 1, each row labelled by its fold's models."""
    out = np.zeros((len(MODELS), 4))
    for f, (zero, one) in enumerate(models):
        some = block["fold"][:, 0] == f
        low, high = _scores(block["x"][some], zero), _scores(block["x"][some], one)
        # Equal scores are class 0 for the Bernoulli models and class 1 for the Gaussian ones.
        told = np.concatenate([high[:2] > low[:2], high[2:] >= low[2:]])
        label = block["label"][some, 0] == 1
        out += np.stack([(told & label).sum(axis=1), (told & ~label).sum(axis=1), (~told & ~label).sum(axis=1), (~told & label).sum(axis=1)], axis=1)
    return out
