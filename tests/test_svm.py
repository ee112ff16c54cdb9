"""The soft-margin fit is proved optimal by its own multipliers: their dual value meets the objective."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.svm import fit_linear_svm, multiplier
from quarry.plans import svm
from quarry.sources.tables import read_table


def _objective(x, y, line, c):
    return line[:-1] @ line[:-1] / 2 + c * np.maximum(0, 1 - y * (x @ line[:-1] + line[-1])).sum()


@pytest.fixture(scope="module")
def rows():
    """Made-up points of two overlapping classes with five features, some of them given twice."""
    rng = np.random.default_rng(4)
    y = np.where(np.arange(120) % 3 == 0, 1.0, -1.0)
    x = rng.normal(size=(120, 5)) + 0.6 * y[:, None]
    return np.concatenate([x, x[:20]]), np.concatenate([y, y[:20]])


@pytest.mark.parametrize("dense", [2000, 0])
def test_fit_reaches_the_dual_value(spark, rows, dense):
    x, y = rows
    df = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y)] + [(None, 1.0), ([1.0] * 5, None)], "x array<double>, y double")
    for c, fit in fit_linear_svm(df, F.col("x"), F.col("y"), [0.1, 10.0], dense).items():
        a = np.array([r[0] for r in df.where("x is not null and y is not null").select(multiplier(F.col("x"), F.col("y"), fit)).collect()])
        assert ((a >= 0) & (a <= c)).all() and abs(a @ y) < 1e-4
        dual = a.sum() - ((a * y) @ x) @ ((a * y) @ x) / 2
        assert _objective(x, y, fit.line, c) == pytest.approx(dual, rel=1e-5) == pytest.approx(fit.objective, rel=1e-5)


def test_one_class_and_bad_bounds(spark):
    df = spark.createDataFrame([([1.0, 2.0], 1.0), ([3.0, 1.0], 1.0)], "x array<double>, y double")
    fit = fit_linear_svm(df, F.col("x"), F.col("y"), [1.0])[1.0]
    assert fit.objective == pytest.approx(0, abs=1e-8) and np.allclose(fit.line[:2], 0, atol=1e-6)
    with pytest.raises(ValueError):
        fit_linear_svm(df, F.col("x"), F.col("y"), [1.0, 0.0])


def test_multipliers_lead_back_to_the_line(spark, sf001, scratch_dir):
    found = svm.svm_dual_from_primal(spark, sf001, out_dir=scratch_dir).toPandas()
    points = read_table(spark, sf001, "svm_points").toPandas().merge(found, on="point_id")
    line = svm.svm_train_evaluate(spark, sf001).first()
    ay = points.alpha * points.label
    assert [ay.sum(), (ay * points.x1).sum(), (ay * points.x2).sum()] == pytest.approx([0, line.w1, line.w2], abs=1e-3)
    assert np.allclose(points.margin, points.label * (line.w1 * points.x1 + line.w2 * points.x2 + line.bias))
    assert (points.alpha[points.margin > 1 + 1e-5] == 0).all() and (points.alpha[points.margin < 1 - 1e-5] == svm.BOUND).all()
    objective = _objective(points[["x1", "x2"]].to_numpy(), points.label, np.array([line.w1, line.w2, line.bias]), svm.BOUND)
    assert spark.read.parquet(f"{scratch_dir}/dual_objective").first()[0] == pytest.approx(-objective, rel=1e-6)
    written = spark.read.parquet(f"{scratch_dir}/line").first()
    assert [written.w1, written.w2, written.bias] == pytest.approx([line.w1, line.w2, line.bias], abs=1e-3)
    predicted = np.where(points.x1 * line.w1 + points.x2 * line.w2 + line.bias > 0, 1, -1)
    assert (line.tp, line.fp) == (((predicted == 1) & (points.label == 1)).sum(), ((predicted == 1) & (points.label == -1)).sum())
    scored = svm.svm_point_predictions(spark, sf001).toPandas().merge(points, on="point_id")
    assert np.allclose(scored.score * scored.label_x, scored.margin) and ((scored.score > 0) == (scored.predicted == 1)).all()


def test_sweep_is_optimal_for_every_bound(spark, sf001, scratch_dir):
    points = read_table(spark, sf001, "svm_points").toPandas()
    x, y = points[["x1", "x2"]].to_numpy(), points.label.to_numpy()
    rows = svm.svm_c_sweep(spark, sf001, out_dir=scratch_dir).collect()
    assert sorted(r.c for r in rows) == [1, 5, 10, 15, 50, 100]
    rng = np.random.default_rng(0)
    for r in rows:
        line = np.array([r.w1, r.w2, r.bias])
        best = _objective(x, y, line, r.c)
        # The objective is convex: a line that none nearby improves on is the best of all.
        assert all(_objective(x, y, line + 1e-3 * rng.normal(size=3), r.c) > best for _ in range(200))
    assert {r.c for r in spark.read.parquet(f"{scratch_dir}/refused").collect()} == {-1, 0, -10}


def test_digits_are_told_apart(spark, sf001):
    rows = {r.dataset: r for r in svm.svm_digits_evaluate(spark, sf001).collect()}
    scans = svm.labelled_scans(spark, sf001).toPandas()
    x, y = np.array(scans.pixels.tolist()), np.where(scans.label == 3, 1, -1)
    line = np.array([*rows["train"].weights, rows["train"].bias])
    train = (scans.dataset == "train").to_numpy()
    assert _objective(x[train], y[train], line, svm.BOUND) == pytest.approx(rows["train"].objective)
    for name, r in rows.items():
        positive = (x @ line[:-1] + line[-1] > 0)[scans.dataset == name]
        label = y[scans.dataset == name]
        assert (r.tp, r.fp, r.tn, r.fn) == ((positive & (label > 0)).sum(), (positive & (label < 0)).sum(), (~positive & (label < 0)).sum(), (~positive & (label > 0)).sum())
        assert r.balanced_accuracy > 0.95


def test_slice_takes_its_positions(spark, sf001):
    ids = sorted(r.point_id for r in read_table(spark, sf001, "svm_points").select("point_id").collect())
    assert [(r.position, r.point_id) for r in svm.svm_rows_slice(spark, sf001).orderBy("position").collect()] == list(enumerate(ids, 1))[149:200]
