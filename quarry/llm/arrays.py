"""Whole Arrow text columns as NumPy arrays: words, hashes and sets without a loop over rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_M = 0xFFFFFFFFFFFFFFFF
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``start, end, data, offsets`` for runs of up to 2,048 rows and ``max_bytes``, or one longer row.

    ``data`` has the UTF-8 bytes of rows ``start`` to ``end`` and ``offsets`` where each begins,
    with the end last.  NULL counts as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    bytes_ = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1)
        end = min(end, n, start + 2048)
        yield start, end, bytes_[ends[start] : ends[end]], ends[start : end + 1] - ends[start]
        start = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    # The polynomial hash is the difference of two running sums, shifted back to power 0.
    power = np.full(len(data) + 1, _BASE, np.uint64)
    power[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(power)[:-1], out=sums[1:])
    power[1:] = pow(_BASE, -1, _M + 1)
    back = np.cumprod(power)
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every white-space separated word with A-Z lower-cased, and where each text's words begin."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(word & (cut[:-1] | np.concatenate([[True], ~word[:-1]])))
    ends = np.flatnonzero(word & (cut[1:] | np.concatenate([~word[1:], [True]]))) + 1
    return span_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text as 48-bit hashes, sorted, and where each set begins.

    A text of fewer words, but not none, has all its words as its one shingle.
    """
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    text = np.repeat(np.arange(len(counts)), counts)
    factor = [np.uint64(pow(_BASE, 2 * i + 3, _M + 1)) for i in range(width)]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    left = np.repeat(at[1:], counts) - np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for i in range(width):
        shingles += np.where(left > i, padded[i : i + len(words)], 0).astype(np.uint64) * factor[i]
    whole = (left >= width) | (np.arange(len(words)) == np.repeat(at[:-1], counts))
    keys = (text[whole].astype(np.uint64) << np.uint64(48)) | (mix(shingles[whole]) >> np.uint64(16))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    begins = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), begins
