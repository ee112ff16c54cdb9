"""Low-rank methods: per-class principal components, truncated SVD and SVD imputation.

Principal components work on covariance matrices (d x d, one group per class).
Image methods work on one image at a time: an image is a single row of bytes, so
each task decodes and factors its own images with NumPy and no pixel ever crosses
a shuffle.  A tall table is one matrix with a row per record.  Its best approximation of rank k
projects each row on the k leading eigenvectors of the d x d sum of squares, so one pass adds
up that sum and rows are then treated where they are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.blocks import Block, packed


def fix_sign(v: np.ndarray) -> np.ndarray:
    """Make the entry of largest magnitude positive (the first such entry on a tie)."""
    k = int(np.argmax(np.abs(v)))
    return -v if v[k] < 0 else v


def top_eigen(cov: np.ndarray, k: int, which: str = "largest") -> list[tuple[float, np.ndarray]]:
    """The k largest (or smallest) eigenpairs of a symmetric matrix, sign-fixed."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)
    order = order[::-1] if which == "largest" else order
    return [(float(vals[i]), fix_sign(vecs[:, i])) for i in order[:k]]


def class_pca(cov_cells: DataFrame, label: str, d: int, k: int = 4, which: str = "largest") -> DataFrame:
    """Leading components per class from ``label, i, j, cov`` cells.

    Each group is one class's d x d matrix (d^2 rows, independent of the row count);
    it is solved with ``eigh`` on an executor.  Returns ``label, rank, eigenvalue, component``.
    """
    label_type = cov_cells.schema[label].dataType
    schema = T.StructType(
        [
            T.StructField(label, label_type),
            T.StructField("rank", T.IntegerType()),
            T.StructField("eigenvalue", T.DoubleType()),
            T.StructField("component", T.ArrayType(T.DoubleType())),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        m = np.zeros((d, d))
        m[pdf["i"].to_numpy(), pdf["j"].to_numpy()] = pdf["cov"].to_numpy(dtype=np.float64)
        if pdf["cov"].isna().any():
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        pairs = top_eigen(m, k, which)
        return pd.DataFrame(
            {
                label: [pdf[label].iloc[0]] * len(pairs),
                "rank": np.arange(1, len(pairs) + 1, dtype=np.int32),
                "eigenvalue": [p[0] for p in pairs],
                "component": [p[1].tolist() for p in pairs],
            }
        )

    return cov_cells.groupBy(label).applyInPandas(solve, schema)


def rank_k_approx(x: np.ndarray, rank: int) -> np.ndarray:
    """Best approximation of rank at most ``rank`` in the Frobenius norm (no centring)."""
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    r = min(rank, len(s))
    return (u[:, :r] * s[:r]) @ vt[:r]


def svd_impute(x: np.ndarray, missing: np.ndarray, rank: int, iterations: int, fill: float) -> np.ndarray:
    """Fill ``missing`` cells with ``fill``, then overwrite only them ``iterations`` times
    with the rank-``rank`` approximation of the current matrix.  Observed cells never change."""
    cur = x.astype(np.float64).copy()
    cur[missing] = fill
    for _ in range(iterations):
        est = rank_k_approx(cur, rank)
        cur[missing] = est[missing]
    return cur


def leading_axes(squares: np.ndarray, rank: int) -> np.ndarray:
    """The ``rank`` leading eigenvectors of a d x d sum of squares, as columns."""
    return np.linalg.eigh(squares)[1][:, ::-1][:, :rank]


def _map_vectors(rows: DataFrame, vector: str, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``rows`` with ``change`` applied to the matrix of their vectors; NULL entries are NaN in it."""

    def run(batches):
        for batch in batches:
            x = batch[vector].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
            new = np.asarray(change(x) if len(x) else x, float)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            place = batch.schema.get_field_index(vector)
            yield batch.set_column(place, vector, pa.ListArray.from_arrays(ends, pa.array(new.ravel())))

    fields = [T.StructField(f.name, T.ArrayType(T.DoubleType()) if f.name == vector else f.dataType) for f in rows.schema.fields]
    return rows.mapInArrow(run, T.StructType(fields))


def low_rank_rows(rows: DataFrame, vector: str, rank: int) -> DataFrame:
    """``rows`` with their vectors, all of one length and without NULL, replaced by the best approximation
    of rank at most ``rank`` of the whole table, without centring."""
    with packed(rows, x=F.col(vector)) as blocks:
        squares = blocks.total(lambda b: b["x"].T @ b["x"])
    axes = leading_axes(squares, rank) if squares.ndim else np.zeros((0, 0))
    return _map_vectors(rows, vector, lambda x: x @ axes @ axes.T)


def _refill(x: np.ndarray, mean: float, steps: list[np.ndarray]) -> np.ndarray:
    """Rows after the given steps: NaN entries begin as ``mean``, and each step takes them from its projection."""
    missing = np.isnan(x)
    now = np.where(missing, mean, x)
    for axes in steps:
        now = np.where(missing, now @ axes @ axes.T, x)
    return now


def impute_rows(rows: DataFrame, vector: str, rank: int, iterations: int) -> DataFrame:
    """``rows`` with the NULL entries of their vectors, all of one length, filled in.

    They begin as the mean of all entries that are there, and are then overwritten ``iterations`` times
    from the best approximation of rank at most ``rank`` of the whole current table.  The other
    entries never change.  If no entry is there, all come out as NaN.

    A row's current values follow from the ``d x rank`` axes of the steps so far.  So every pass works them out
    again from the rows as given, and no intermediate table is stored that a lost executor could take along.
    """
    with packed(rows, x=F.col(vector)) as blocks:
        found = blocks.total(lambda b: np.array([np.nansum(b["x"]), np.isfinite(b["x"]).sum()]))
        mean = float(found[0] / found[1]) if found.ndim and found[1] else np.nan
        steps: list[np.ndarray] = []

        def squares(block: Block) -> np.ndarray:
            now = _refill(block["x"], mean, steps)
            return now.T @ now

        while len(steps) < iterations and not np.isnan(mean):
            steps.append(leading_axes(blocks.total(squares), rank))
    return _map_vectors(rows, vector, lambda x: _refill(x, mean, steps))
