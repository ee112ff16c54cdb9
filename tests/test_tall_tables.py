"""Methods that pass over a whole table many times, against NumPy on all rows at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import bayes
from quarry.operators.blocks import packed
from quarry.operators.images import mask_cells, repair_holes
from quarry.operators.linear import momentum_descent_wide
from quarry.operators.lowrank import impute_rows, low_rank_rows, svd_impute
from quarry.plans import classifiers, clustering, digits


def _table(spark, x: np.ndarray):
    rows = [(i, [None if np.isnan(v) else float(v) for v in row]) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, "id long, v array<double>").repartition(5)


def _vectors(df) -> np.ndarray:
    return np.array([r.v for r in df.orderBy("id").collect()])


def test_sums_over_many_tasks(spark):
    df = spark.range(1000).repartition(150)
    with packed(df, x=F.col("id"), y=F.array("id", "id")) as blocks:
        assert blocks.total(lambda b: b["x"].sum() + b["y"].sum(axis=0)).tolist() == [999000, 999000]
    with packed(df.limit(0), x=F.col("id")) as blocks:
        assert blocks.total(lambda b: b["x"].sum(axis=0)) == 0


def test_masked_low_rank_table_is_recovered(spark):
    rng = np.random.default_rng(1)
    whole = rng.normal(size=(300, 2)) @ rng.normal(size=(2, 20)) + 5
    damaged = np.where(rng.random(whole.shape) < 0.05, np.nan, whole)
    found = _vectors(impute_rows(_table(spark, damaged), "v", 3, 40))
    there = ~np.isnan(damaged)
    assert np.array_equal(found[there], whole[there]) and np.abs(found - whole).max() < 1e-3
    assert np.allclose(found, svd_impute(damaged, ~there, 3, 40, damaged[there].mean()))
    u, s, v = np.linalg.svd(whole, full_matrices=False)
    assert np.allclose(_vectors(low_rank_rows(_table(spark, whole), "v", 2)), (u[:, :2] * s[:2]) @ v[:2])


def test_tables_without_rows_or_values(spark):
    empty = _table(spark, np.zeros((1, 3))).where("false")
    assert impute_rows(empty, "v", 2, 3).count() == low_rank_rows(empty, "v", 2).count() == 0
    assert np.isnan(_vectors(impute_rows(_table(spark, np.full((2, 3), np.nan)), "v", 2, 3))).all()


def test_scans_keep_their_best_rank(spark, sf0001):
    rows = digits.scan_low_rank_approx(spark, sf0001).collect()
    given = {r.scan_id: r.pixels for r in digits.read_table(spark, sf0001, "digit_scans").collect()}
    x = np.array([given[r.scan_id] for r in rows])
    u, s, v = np.linalg.svd(x, full_matrices=False)
    assert np.allclose([r.pixels for r in rows], (u[:, :10] * s[:10]) @ v[:10])
    assert np.allclose([r.sq_error for r in rows], ((np.array([r.pixels for r in rows]) - x) ** 2).sum(axis=1))


def test_wide_descent_equals_the_narrow_one(spark, sf0001):
    train = digits.labelled_scans(spark, sf0001).where("dataset = 'train'").withColumn("y", 5 - F.col("label"))
    with_one = lambda x: np.concatenate([np.ones((len(x), 1)), x], axis=1)
    m, xtx, xty = digits.normal_equations(train, "pixels", F.col("y"), 256)
    want = digits.momentum_descent(xtx, xty, m, 1e-3, 0.8, 15)
    assert np.allclose(momentum_descent_wide(train, "pixels", F.col("y"), with_one, 1e-3, 0.8, 15), want)


def test_pixel_products():
    x = np.arange(512.0).reshape(2, 256)
    wide = digits.pixel_products(x)
    near = [(p, q) for p in range(256) for q in range(p + 1, 256) if p % 16 == q % 16 or p // 16 == q // 16]
    assert wide.shape == (2, 4097) and wide[1, 257:].tolist() == [x[1, p] * x[1, q] for p, q in near]


def test_folds_are_labelled_by_models_of_the_others(spark, sf001):
    rows = classifiers._train(spark, sf001)
    found = {r.model: (r.tp, r.fp, r.tn, r.fn) for r in classifiers.bayes_cross_validate(spark, sf001, folds=2).collect()}
    want = {}
    for fold in (0, 1):
        train, test = (rows.where((F.col("sample_id") % 2 == fold) == side) for side in (False, True))
        scores = {
            "bernoulli_bayes_ml": (classifiers._bernoulli_scores(bayes.bernoulli_fit(train, "features", "label", 11), False), "low"),
            "gaussian_bayes_diag": (classifiers._gaussian_scores(bayes.gaussian_fit(train, "features", "label", 11, False), True, False), "high"),
        }
        for model, (s, tie) in scores.items():
            pairs = test.select("label", bayes.argmax_label(s, tie)).collect()
            counts = [sum(p == a and y == b for y, p in pairs) for a, b in ((1, 1), (1, 0), (0, 0), (0, 1))]
            want[model] = tuple(np.add(want.get(model, 0), counts))
    assert {m: found[m] for m in want} == want
    assert len(found) == 5 and {sum(c) for c in found.values()} == {rows.count()}


def test_lloyd_costs_fall(spark, sf0001):
    rows = clustering.kmeans_lloyd_cost(spark, sf0001).orderBy("iteration").collect()
    points = np.array([r.features for r in clustering.lloyd_points(spark, sf0001).collect()])
    for r in (rows[0], rows[-1]):
        apart = ((points[:, None, :] - np.array(r.centres)[None]) ** 2).sum(axis=2)
        assert r.cost == pytest.approx(apart.min(axis=1).sum())
    assert [r.iteration for r in rows] == list(range(len(rows))) and rows[-1].cost < rows[0].cost


def test_rare_categories_are_joined_and_frequent_ones_are_not(spark, monkeypatch):
    monkeypatch.setattr(clustering, "FREQUENT", 2)
    rows = spark.createDataFrame([(c,) for c in "aaabbcd"], "job string")
    index = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 3)], "category string, idx long")
    found = clustering.with_index(rows, index, "job").collect()
    assert sorted((r.job, r.job_idx) for r in found) == [*[("a", 0)] * 3, ("b", 1), ("b", 1), ("c", 2), ("d", 3)]


def test_points_are_indexed_without_joins(spark, sf0001):
    plan = clustering.lloyd_points(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_images_with_holes_alone_or_without_pixels(spark):
    frames = spark.createDataFrame(
        [(1, 2, 2, 1, bytes(4)), (2, 0, 5, 1, b""), (3, 1, 3, 1, bytes([10, 0, 30]))], "image_id long, height int, width int, n_channels int, data binary"
    )
    found = {(r.image_id, r.r, r.c): (r.value, r.was_missing) for r in repair_holes(frames).collect()}
    assert all(found[1, r, c] == (None, True) for r in (0, 1) for c in (0, 1)) and len(found) == 7
    assert found[3, 0, 0] == (10, False) and found[3, 0, 1] == (pytest.approx(20), True)
    assert {r.image_id for r in mask_cells(frames, 1).collect()} == {1, 3}
