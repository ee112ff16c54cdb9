"""Linear soft-margin SVM for vectors of any length: exact fit, multipliers, dual objective, weights.

The fit minimises ``|w|^2 / 2 + C * sum max(0, 1 - y (w.x + b))`` over all rows by the method of
multipliers.  A round finds, by Newton steps, the line for which the multipliers ``a`` and their updates
``clip(a + s (1 - y (w.x + b)), 0, C)`` fit together, and takes the updates over, with a larger s each time.
About seven rounds reach the optimum and each row's multiplier.

The multipliers follow from the lines of the rounds before.  So a pass works them out again from these few
lines, and nothing is stored with the rows.  Every pass returns sums of the model's size and serves all bounds C at once.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import dot, literal_vector
from quarry.operators.blocks import Block, Blocks, packed

#: Step lengths tried in one pass.
STEPS = 3.0 ** -np.arange(20)
#: Up to this many features, Newton steps are solved from the full matrix; beyond, by conjugate gradients.
DENSE = 2000
#: Margins are settled when no multiplier asks for a change of more than this.
SETTLED = 1e-7
ROUNDS, NEWTON, GRADIENTS = 30, 50, 60


@dataclass(frozen=True)
class Ask:
    """What a fit wants to know of all rows: sums at ``line + step`` and losses at shorter steps.

    With ``turn``, only the product of the second derivatives at ``line`` with it.
    """

    c: float
    s: float
    path: tuple
    line: np.ndarray
    step: np.ndarray
    turn: np.ndarray | None = None


@dataclass(frozen=True)
class Fit:
    """The optimum: ``line`` is the weights and then the bias; ``path`` has each round's line and s."""

    c: float
    line: np.ndarray
    objective: float
    path: tuple = field(repr=False)


def _update(a, margin, s: float, c: float):
    return np.clip(a + s * (1 - margin), 0, c)


def _sums(rows: np.ndarray, ask: Ask, dense: bool) -> np.ndarray:
    """Sums of one block; its rows are ``y (x, 1)``."""
    a = np.zeros(len(rows))
    for line, s in ask.path:
        a = _update(a, rows @ line, s, ask.c)
    margin = rows @ ask.line
    if ask.turn is not None:
        raw = a + ask.s * (1 - margin)
        free = rows[(raw > 0) & (raw < ask.c)]
        return ask.s * (free.T @ (free @ ask.turn))
    change = rows @ ask.step
    losses = []
    for t in STEPS:
        slack = 1 - margin - t * change
        new = np.clip(a + ask.s * slack, 0, ask.c)
        losses.append((new * slack - (new - a) ** 2 / (2 * ask.s)).sum())
    slack = 1 - margin - change
    raw = a + ask.s * slack
    new = np.clip(raw, 0, ask.c)
    free = rows[(raw > 0) & (raw < ask.c)]
    second = ask.s * (free.T @ free).ravel() if dense else []
    open_ = (np.abs(new - a) > SETTLED * ask.s).sum()
    return np.concatenate([losses, [np.maximum(slack, 0).sum(), new.sum(), open_, len(rows)], -(new @ rows), second])


def _minimise(c: float, width: int, dense: bool) -> Generator[Ask, np.ndarray, Fit]:
    """Find the optimum for one bound, asking for sums over all rows."""
    penalty = np.append(np.ones(width), 0.0)
    n_loss, still = len(STEPS), np.zeros(width + 1)
    line, path, s = still, (), c / 10
    for number in range(ROUNDS):
        now = yield Ask(c, s, path, line, still)
        for _ in range(NEWTON):
            n = now[n_loss + 3]
            slope = penalty * line + now[n_loss + 4 : n_loss + 5 + width]
            # The first rounds need no precise line.
            if np.abs(slope).max() <= max(1e-12, 1e-2 * 1e-3**number) * c * n + 1e-10 * c:
                break
            small = 1e-10 * (1 + s * n)
            if dense:
                step = -np.linalg.solve(np.diag(penalty + small) + now[n_loss + 5 + width :].reshape(width + 1, -1), slope)
            else:
                step = yield from _conjugate(Ask(c, s, path, line, still), penalty + small, slope)
            step *= min(1, 10 * (1 + np.linalg.norm(line)) / np.linalg.norm(step))
            new = yield Ask(c, s, path, line, step)
            value = 0.5 * penalty @ line**2 + now[0]
            tried = [0.5 * penalty @ (line + t * step) ** 2 for t in STEPS] + new[:n_loss]
            if min(tried) > value + 1e-13 * abs(value):
                break
            # The full step is taken if it is good enough, as it needs no further pass.
            t = 1.0 if tried[0] <= value + 0.1 * (slope @ step) + 1e-13 * abs(value) else STEPS[np.argmin(tried)]
            line = line + t * step
            now = new if t == 1 else (yield Ask(c, s, path, line, still))
        path = (*path, (line, s))
        hinge, multipliers, open_ = now[n_loss : n_loss + 3]
        primal = 0.5 * penalty @ line**2 + c * hinge
        dual = multipliers - 0.5 * (now[n_loss + 4 : n_loss + 4 + width] ** 2).sum()
        if not open_ and primal - dual <= 1e-9 * primal + 1e-12 * c * n:
            break
        s = min(10 * s, 1e4 * c)
    if primal - dual > 1e-6 * primal + 1e-9 * c * n:
        raise RuntimeError(f"no optimum found for bound {c}: the objective lies between {dual} and {primal}")
    return Fit(c, line, float(primal), path)


def _conjugate(ask: Ask, ridge: np.ndarray, slope: np.ndarray) -> Generator[Ask, np.ndarray, np.ndarray]:
    """Newton step by conjugate gradients, one pass over the rows for each."""
    step, left = np.zeros_like(slope), -slope
    turn, size = left, left @ left
    for _ in range(GRADIENTS):
        image = ridge * turn + (yield replace(ask, turn=turn))
        step = step + size / (turn @ image) * turn
        left = left - size / (turn @ image) * image
        size, before = left @ left, size
        if size <= 1e-12 * (slope @ slope):
            break
        turn = left + size / before * turn
    return step


def fit_linear_svm(rows: DataFrame, features: Column, label: Column, bounds: Sequence[float], dense: int = DENSE) -> dict[float, Fit]:
    """The optimum for every bound C; ``features`` is an array of numbers, ``label`` is +1 or -1.

    Rows with a NULL label or a NULL among their features take no part; all others must have
    equally many features.  A bound that isn't positive is refused with ``ValueError``.
    """
    if any(c <= 0 for c in bounds):
        raise ValueError("the bound C must be positive")
    whole = label.isNotNull() & features.isNotNull() & ~F.exists(features, lambda x: x.isNull())
    signed = F.transform(F.array_append(features.cast("array<double>"), F.lit(1.0)), lambda x: x * label)
    with packed(rows.filter(whole), rows=signed) as blocks:
        first = rows.filter(whole).select(F.size(features)).first()
        width = first[0] if first else 0
        is_dense = width <= dense
        solvers = {float(c): _minimise(float(c), width, is_dense) for c in dict.fromkeys(bounds)}
        asks, fits = {c: next(solver) for c, solver in solvers.items()}, {}
        while asks:
            sums = _pass(blocks, list(asks.values()), is_dense)
            for c, found in zip(list(asks), sums):
                try:
                    asks[c] = solvers[c].send(found)
                except StopIteration as end:
                    fits[c] = end.value
                    del asks[c]
        return {c: fits[c] for c in solvers}


def _pass(blocks: Blocks, asks: list[Ask], dense: bool) -> list[np.ndarray]:
    """Answers to all questions from one pass over the rows."""

    def part(block: Block) -> np.ndarray:
        return np.concatenate([_sums(block["rows"], ask, dense) for ask in asks])

    sizes = []
    for ask in asks:
        k = len(ask.line)
        sizes.append(k if ask.turn is not None else len(STEPS) + 4 + k + (k * k if dense else 0))
    found = blocks.total(part)
    return np.split(np.broadcast_to(found, (sum(sizes),)), np.cumsum(sizes)[:-1])


def svm_score(features: Column, line: np.ndarray) -> Column:
    """``w.x + b`` for a fitted line."""
    return dot(features, literal_vector(line[:-1])) + F.lit(float(line[-1]))


def multiplier(features: Column, label: Column, fit: Fit) -> Column:
    """Each row's multiplier in the optimum, worked out from the lines of the fit's rounds."""
    a = F.lit(0.0)
    for line, s in fit.path:
        raw = a + F.lit(float(s)) * (1 - label * svm_score(features, line))
        a = F.greatest(F.lit(0.0), F.least(F.lit(fit.c), raw))
    return a


def dual_objective(df: DataFrame, alpha: str, x1: str, x2: str, label: str) -> DataFrame:
    """``|sum a y x|^2 / 2 - sum a`` and the residual ``sum a y``, in one linear-time aggregate."""
    a, y = F.col(alpha), F.col(label)
    sums = df.agg(
        F.sum(a * y * F.col(x1)).alias("_u1"),
        F.sum(a * y * F.col(x2)).alias("_u2"),
        F.sum(a).alias("_sa"),
        F.sum(a * y).alias("sum_alpha_label"),
    )
    return sums.select(
        ((F.col("_u1") * F.col("_u1") + F.col("_u2") * F.col("_u2")) / 2.0 - F.col("_sa")).alias("objective"),
        "sum_alpha_label",
    )


def weights_from_alphas(
    df: DataFrame, alpha: str, x1: str, x2: str, label: str, threshold: float = 1e-5, c: float | None = None
) -> DataFrame:
    """``w = sum a y x`` over all rows; bias = mean of ``y - w.x`` over support vectors.

    Support vectors have ``threshold < a`` (and ``a < C`` when C is given).  The bias
    is expanded into sums, so both come from a single aggregate.
    """
    a, y = F.col(alpha), F.col(label)
    sv = a > F.lit(threshold)
    if c is not None:
        sv = sv & (a < F.lit(float(c)))
    s = df.agg(
        F.sum(a * y * F.col(x1)).alias("w1"),
        F.sum(a * y * F.col(x2)).alias("w2"),
        F.count_if(sv).alias("n_support"),
        F.sum(F.when(sv, y)).alias("_sy"),
        F.sum(F.when(sv, F.col(x1))).alias("_s1"),
        F.sum(F.when(sv, F.col(x2))).alias("_s2"),
    )
    bias = F.when(
        F.col("n_support") > 0,
        (F.col("_sy") - F.col("w1") * F.col("_s1") - F.col("w2") * F.col("_s2")) / F.col("n_support"),
    )
    return s.select("w1", "w2", bias.alias("bias"), "n_support")
