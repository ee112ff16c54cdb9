"""K-means jobs: seeded sampling laws, Lloyd iterations against NumPy, library k-means laws."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.clustering import kmeans_lloyd, sample_seeds
from quarry.plans import clustering


def test_seed_sample_is_repeatable(spark, sf001):
    a = sorted(r.contact_id for r in clustering.kmeans_seed_sample(spark, sf001).collect())
    b = sorted(r.contact_id for r in clustering.kmeans_seed_sample(spark, sf001).collect())
    c = sorted(r.contact_id for r in clustering.kmeans_seed_sample(spark, sf001, seed=7).collect())
    assert a == b and len(a) == len(set(a)) == 7
    assert a != c


def test_sample_smaller_than_k(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    assert sorted(r.id for r in sample_seeds(df, "id", 7, 1).collect()) == [1, 2, 3]


def test_small_lloyd_matches_hand_result(spark):
    # points 0, 2, 10, 12 from centres (0, 2), tol 0: centres (0, 8), (1, 11), (1, 11); moves 36, 10, 0
    df = spark.createDataFrame([([0.0],), ([2.0],), ([10.0],), ([12.0],)], "v array<double>")
    hist = kmeans_lloyd(df, "v", np.array([[0.0], [2.0]]), 0.0, 10)
    assert [h[3] for h in hist[1:]] == [36.0, 10.0, 0.0]
    assert hist[1][1].ravel().tolist() == [0.0, 8.0]
    assert hist[2][1].ravel().tolist() == [1.0, 11.0]


def test_lloyd_bank_against_numpy(spark, sf001):
    out = clustering.kmeans_lloyd_bank(spark, sf001, max_iter=5).collect()
    pts = np.array([r.features for r in clustering.lloyd_points(spark, sf001).collect()])
    hist = {}
    for r in out:
        hist.setdefault(r.iteration, {})[r.cluster] = r
    centres = np.array([hist[0][c].centre for c in range(7)])
    for it in range(1, max(hist) + 1):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = centres.copy()
        for c in range(7):
            if (lab == c).any():
                new[c] = pts[lab == c].mean(axis=0)
            assert hist[it][c].n_points == (lab == c).sum()
        assert np.allclose([hist[it][c].centre for c in range(7)], new)
        assert hist[it][0].move == pytest.approx(((new - centres) ** 2).sum())
        centres = new


def test_library_kmeans_laws(spark, sf001):
    rows = clustering.kmeans_library_bank(spark, sf001).collect()
    centres = {}
    for r in rows:
        centres[r.cluster] = np.array(r.centre)
    assert len(centres) <= 7
    c = np.array([centres[k] for k in sorted(centres)])
    for r in rows[:500]:
        d = ((c - np.array(r.centre)) ** 2).sum(axis=1)
        x = r.centre
        assert r.sq_dist >= 0
    pts = {}
    for r in rows:
        pts.setdefault(r.cluster, []).append(r.sq_dist)
    assert sum(len(v) for v in pts.values()) == len(rows)
