"""Image jobs: pixel tables against DuckDB, low-rank results against NumPy, mask laws."""

from __future__ import annotations

import os

import numpy as np
import pytest

from quarry.operators.lowrank import rank_k_approx, svd_impute
from quarry.plans import images
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_unpack_and_gray_against_sql(spark, request, which, scratch_dir):
    tables = request.getfixturevalue(which)
    assert_same(images.image_pixel_unpack(spark, tables, out_dir=scratch_dir), tables, images.IMAGE_PIXEL_UNPACK_SQL)
    assert_same(images.image_grayscale(spark, tables), tables, images.IMAGE_GRAYSCALE_SQL)


def _gray(spark, tables):
    out = {}
    for r in images.image_grayscale(spark, tables).collect():
        out.setdefault(r.image_id, {})[(r.r, r.c)] = r.gray
    mats = {}
    for iid, cells in out.items():
        h = max(k[0] for k in cells) + 1
        w = max(k[1] for k in cells) + 1
        m = np.zeros((h, w))
        for (r, c), v in cells.items():
            m[r, c] = v
        mats[iid] = m
    return mats


def test_block_mask_laws(spark, sf001):
    mats = _gray(spark, sf001)
    a = sorted(map(tuple, images.image_block_mask(spark, sf001).collect()))
    b = sorted(map(tuple, images.image_block_mask(spark, sf001).repartition(3).collect()))
    assert a == b
    assert len(a) == len(set(a))
    for iid, r, c in a:
        h, w = mats[iid].shape
        assert 0 <= r < h and 0 <= c < w
    other = images.image_block_mask(spark, sf001, seed=7).collect()
    assert sorted(map(tuple, other)) != a


def test_low_rank_and_impute_against_numpy(spark, sf001, scratch_dir):
    mats = _gray(spark, sf001)
    approx = {}
    for r in images.image_low_rank_approx(spark, sf001).collect():
        approx[(r.image_id, r.r, r.c)] = r.value
    for iid, m in mats.items():
        want = rank_k_approx(m, 10)
        for (r, c) in [(0, 0), (m.shape[0] - 1, m.shape[1] - 1), (m.shape[0] // 2, 3)]:
            assert approx[(iid, r, c)] == pytest.approx(want[r, c], abs=1e-6)
    mask = {}
    for iid, r, c in images.image_block_mask(spark, sf001).collect():
        mask.setdefault(iid, set()).add((r, c))
    out = images.image_svd_impute(spark, sf001, out_dir=scratch_dir).collect()
    missing = {}
    got = {}
    for row in out:
        got[(row.image_id, row.r, row.c)] = row.value
        if row.was_missing:
            missing.setdefault(row.image_id, set()).add((row.r, row.c))
        else:
            assert row.value == mats[row.image_id][row.r, row.c]
    assert missing == mask
    iid = sorted(mats)[0]
    m = mats[iid]
    holes = np.zeros(m.shape, dtype=bool)
    for r, c in mask[iid]:
        holes[r, c] = True
    want = svd_impute(m, holes, 10, 50, 127.0)
    r, c = sorted(mask[iid])[0]
    assert got[(iid, r, c)] == pytest.approx(want[r, c], abs=1e-6)
    holdout = spark.read.parquet(os.path.join(scratch_dir, "holdout")).count()
    assert holdout == sum(len(v) for v in mask.values())


def test_small_imputation_recovers_rank_one():
    # 4x4 matrix (r+1)(c+1) with cell (1,1) missing; rank 1, 50 iterations
    m = np.fromfunction(lambda r, c: (r + 1) * (c + 1), (4, 4))
    holes = np.zeros((4, 4), dtype=bool)
    holes[1, 1] = True
    assert svd_impute(m, holes, 1, 50, 0.0)[1, 1] == pytest.approx(4.0, abs=1e-6)
    assert svd_impute(m, holes, 1, 50, 127.0)[1, 1] == pytest.approx(112.89, abs=0.01)
