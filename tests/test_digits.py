"""Digit-scan jobs against NumPy on the same joined rows, and the small regression cases."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.linear import momentum_descent, ridge_solve
from quarry.operators.lowrank import fix_sign
from quarry.plans import digits
from tests.oracle import duck

LABELLED_SQL = """
select s.scan_id, s.dataset, l.label, s.pixels from digit_scans s join digit_labels l using (scan_id)
where len(s.pixels) = 256
"""


@pytest.fixture(scope="module")
def rows(sf001):
    data = duck(sf001).sql(LABELLED_SQL).fetchall()
    out = {}
    for ds in ("train", "test"):
        sel = [r for r in data if r[1] == ds]
        out[ds] = (
            np.array([r[0] for r in sel]),
            np.array([r[3] for r in sel], dtype=np.float64),
            np.array([r[2] for r in sel]),
        )
    return out


def test_label_join_matches(spark, sf001, rows, scratch_dir):
    got = digits.digit_label_join(spark, sf001, out_dir=scratch_dir).collect()
    assert sorted(r.scan_id for r in got) == sorted(list(rows["train"][0]) + list(rows["test"][0]))
    counts = dict(spark.read.parquet(f"{scratch_dir}/quarantine_counts").collect())
    assert sum(counts.values()) > 0


def test_gram_and_ridge(spark, sf001, rows):
    _, x, y = rows["train"]
    xb = np.hstack([np.ones((len(x), 1)), x])
    z = np.hstack([xb, y[:, None]])
    zz = z.T @ z
    got = {(r.i, r.j): r.value for r in digits.digit_gram_matrix(spark, sf001).collect()}
    assert len(got) == 257 * 258
    assert got[(0, 0)] == len(x)
    for (i, j), v in list(got.items())[::97]:
        assert v == pytest.approx(zz[i, j], rel=1e-9, abs=1e-9)
    w = np.linalg.solve(xb.T @ xb + 0.1 * np.eye(257), xb.T @ y)
    got_w = np.array([r.weight for r in digits.ridge_weights(spark, sf001).orderBy("index").collect()])
    assert np.allclose(got_w, w, rtol=1e-6, atol=1e-8)
    ids, xt, yt = rows["test"]
    pred = {r.scan_id: r for r in digits.ridge_digit_predictions(spark, sf001).collect()}
    scores = np.hstack([np.ones((len(xt), 1)), xt]) @ w
    for sid, s in zip(ids, scores):
        assert pred[sid].score == pytest.approx(s, rel=1e-6, abs=1e-6)
        assert pred[sid].predicted == (3.0 if s <= 5 else 7.0)


def test_class_covariance_and_pca(spark, sf001, rows):
    _, x, y = rows["train"]
    cov = {}
    for c in (3.0, 7.0):
        cov[c] = np.cov(x[y == c].T, ddof=1)
    got = digits.digit_class_covariance(spark, sf001).where("i < 20 and j < 20").collect()
    for r in got:
        assert r.cov == pytest.approx(cov[r.label][r.i, r.j], rel=1e-6, abs=1e-9)
    pcs = digits.digit_class_pca(spark, sf001).collect()
    assert len(pcs) == 8
    for r in pcs:
        vals, vecs = np.linalg.eigh(cov[r.label])
        k = len(vals) - r.rank
        assert r.eigenvalue == pytest.approx(vals[k], rel=1e-6)
        assert np.allclose(r.component, fix_sign(vecs[:, k]), atol=1e-6)


def test_momentum_matches_numpy(spark, sf001, rows):
    _, x, y = rows["train"]
    xb = np.hstack([np.ones((len(x), 1)), x])
    t = np.where(y == 3.0, 1.0, -1.0)
    w = momentum_descent(xb.T @ xb, xb.T @ t, len(x), 1e-4, 0.8, 100)
    got = np.array([r.weight for r in digits.momentum_descent_digits(spark, sf001).orderBy("index").collect()])
    assert np.allclose(got, w, rtol=1e-6, atol=1e-10)


def _confusion(predicted, actual):
    """True positives, false positives, true negatives and false negatives."""
    pairs = [(predicted, actual), (predicted, ~actual), (~predicted, ~actual), (~predicted, actual)]
    return [int((a & b).sum()) for a, b in pairs]


def test_ridge_counts_match_numpy(spark, sf001, rows):
    _, x, y = rows["train"]
    xb = np.hstack([np.ones((len(x), 1)), x])
    sweep = {(r["lambda"], r.dataset): r for r in digits.ridge_lambda_sweep(spark, sf001).collect()}
    single = {r.dataset: r for r in digits.ridge_digits_evaluate(spark, sf001).collect()}
    assert len(sweep) == 6 and len(single) == 2
    for lam in (0.1, 0.001, 0.035):
        w = np.linalg.solve(xb.T @ xb + lam * np.eye(257), xb.T @ y)
        for ds, (_, xs, ys) in rows.items():
            want = _confusion(np.hstack([np.ones((len(xs), 1)), xs]) @ w <= 5, ys == 3.0)
            tp, fp, tn, fn = want
            for r in [sweep[lam, ds], *([single[ds]] if lam == 0.1 else [])]:
                assert [r.tp, r.fp, r.tn, r.fn] == want
                assert r.balanced_accuracy == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)


def test_momentum_sweep_has_every_setting(spark, sf001):
    mom = digits.momentum_sweep(spark, sf001).collect()
    assert len(mom) == 8
    for r in mom:
        assert r.tp + r.fp + r.tn + r.fn + r.n_nonfinite > 0


def test_small_regressions():
    # x = -1, 1; y = 3, 7; lambda = 2: bias 2.5, slope 1.0
    x = np.array([[1.0, -1.0], [1.0, 1.0]])
    y = np.array([3.0, 7.0])
    assert np.allclose(ridge_solve(x.T @ x, x.T @ y, 2.0), [2.5, 1.0])
    # lr 0.1, momentum 0.5: (0.5, 0.2) after one epoch, (1.2, 0.48) after two
    assert np.allclose(momentum_descent(x.T @ x, x.T @ y, 2, 0.1, 0.5, 1), [0.5, 0.2])
    assert np.allclose(momentum_descent(x.T @ x, x.T @ y, 2, 0.1, 0.5, 2), [1.2, 0.48])
