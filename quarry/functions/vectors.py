"""Arithmetic on dense vectors stored as ``array<double>`` columns or Python lists of numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_vector(values: Sequence[float]) -> Column:
    """A constant ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product of two array columns of equal length."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def dot_const(a: Column | str, weights: Sequence[float], intercept: float = 0.0) -> Column:
    """``intercept + a . weights`` for constant weights; unrolled so it stays a flat expression."""
    c = _col(a)
    terms = [c[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    out = F.lit(float(intercept))
    for t in terms:
        out = out + t
    return out


def sq_dist_const(a: Column | str, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to a constant point."""
    c = _col(a)
    out = F.lit(0.0)
    for i, v in enumerate(centre):
        d = c[i] - F.lit(float(v))
        out = out + d * d
    return out


def add(a: Column | str, b: Column | str) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x + y)


def scale(a: Column | str, k: float | Column) -> Column:
    kk = k if isinstance(k, Column) else F.lit(float(k))
    return F.transform(_col(a), lambda x: x * kk)


def quadratic_form_const(a: Column | str, centre: Sequence[float], matrix) -> Column:
    """``(a - centre) M (a - centre)'`` for a constant vector and matrix, as one flat expression."""
    c = _col(a)
    d = len(centre)
    diff = [c[i] - F.lit(float(centre[i])) for i in range(d)]
    out = F.lit(0.0)
    for i in range(d):
        inner = F.lit(0.0)
        for j in range(d):
            inner = inner + F.lit(float(matrix[i][j])) * diff[j]
        out = out + diff[i] * inner
    return out
