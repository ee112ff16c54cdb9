"""Linear models on the shared Gram pass: ridge regression and full-batch momentum descent.

One pass over the rows gives ``X'X`` and ``X'y`` (``moments.gram_sums``).  Everything
after that -- solving for any number of penalties, or running any number of descent
epochs -- works on d x d arrays on the driver, so extra settings cost no extra scans.
For vectors too wide for a d x d array, the descent adds up one gradient of d numbers per epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import dot, literal_vector
from quarry.operators.blocks import Block, packed
from quarry.operators.moments import gram_matrices, gram_sums


def with_bias(features: str | Column) -> Column:
    """Prepend a constant 1 to a feature vector."""
    c = F.col(features) if isinstance(features, str) else features
    return F.array_prepend(c, F.lit(1.0))


def normal_equations(df: DataFrame, features: str, target: Column, d: int) -> tuple[float, np.ndarray, np.ndarray]:
    """``(m, X'X, X'y)`` with a bias column first: one distributed pass, (d+2)^2 numbers back."""
    z = F.concat(with_bias(features), F.array(target.cast("double")))
    rows = gram_sums(df, z, d + 2).collect()
    m, _, zz = gram_matrices(rows, d + 2)[None]
    return m, zz[: d + 1, : d + 1], zz[: d + 1, d + 1]


def ridge_solve(xtx: np.ndarray, xty: np.ndarray, lam: float) -> np.ndarray:
    """``(X'X + lam I)^-1 X'y``; the bias is penalised like every other weight."""
    return np.linalg.solve(xtx + lam * np.eye(xtx.shape[0]), xty)


def momentum_descent(
    xtx: np.ndarray, xty: np.ndarray, m: float, lr: float, momentum: float, epochs: int = 100
) -> np.ndarray:
    """Full-batch least squares descent from zero: ``step = momentum*step + lr*(X'y - X'X w)/m``."""
    w = np.zeros(xtx.shape[0])
    step = np.zeros_like(w)
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(epochs):
            g = (xty - xtx @ w) / m
            step = momentum * step + lr * g
            w = w + step
    return w


def momentum_descent_wide(
    rows: DataFrame, features: str, target: Column, expand: Callable[[np.ndarray], np.ndarray], lr: float, momentum: float, epochs: int = 100
) -> np.ndarray:
    """The descent of :func:`momentum_descent` on ``expand(features)``, a row of any width per row.

    ``expand`` takes a matrix with a row per record to the matrix of features.  It runs in the tasks, on a
    few hundred records at a time, so the wide rows are never stored.
    """
    with packed(rows, x=F.col(features), y=target.cast("double")) as blocks:

        def gradient(block: Block) -> np.ndarray:
            total = 0
            for i in range(0, len(block["x"]), 256):
                x = expand(block["x"][i : i + 256])
                total = total + np.append((block["y"][i : i + 256, 0] - (x @ w if w is not None else 0)) @ x, len(x))
            return total

        w, step = None, 0.0
        for _ in range(epochs):
            found = blocks.total(gradient)
            if not found.ndim:
                raise ValueError("no rows to learn from")
            step = momentum * step + lr * found[:-1] / found[-1]
            w = step if w is None else w + step
    return w


def linear_score(features: str, weights: Sequence[float]) -> Column:
    """``w0 + sum_k w_k x_{k-1}`` for constant weights with the bias first."""
    return F.lit(float(weights[0])) + dot(features, literal_vector(weights[1:]))
