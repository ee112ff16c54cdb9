"""Arrow columns of number lists as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of doubles per list, short lists filled with zeros, and which lists are whole.

    A list is whole if it isn't NULL and has no NULL, NaN or infinite component; the others
    come out as zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    whole = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)
    out[~whole] = 0
    return out, whole


def stack(parts: list[np.ndarray]) -> np.ndarray:
    """Matrices under each other, the narrower ones filled with zeros."""
    width = max((p.shape[1] for p in parts), default=0)
    return np.concatenate([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts] or [np.zeros((0, width))])
