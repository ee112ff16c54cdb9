"""Bayes classifiers against DuckDB and against NumPy on the same parsed rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from quarry.operators import bayes
from quarry.plans import classifiers as C
from tests.oracle import assert_same, duck

CASES = [
    ("bayes_lines_parse", C.BAYES_LINES_PARSE_SQL),
    ("bernoulli_bayes_fit", C.BERNOULLI_BAYES_FIT_SQL),
    ("bernoulli_bayes_map_predict", C.BERNOULLI_BAYES_MAP_PREDICT_SQL),
    ("bernoulli_bayes_ml_predict", C.BERNOULLI_BAYES_ML_PREDICT_SQL),
    ("gaussian_bayes_diag_fit", C.GAUSSIAN_BAYES_DIAG_FIT_SQL),
    ("gaussian_bayes_diag_predict", C.GAUSSIAN_BAYES_DIAG_PREDICT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_against_sql(spark, request, which, name, sql, scratch_dir):
    tables = request.getfixturevalue(which)
    job = getattr(C, name)
    kwargs = {"out_dir": os.path.join(scratch_dir, name)} if "out_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, tables, **kwargs), tables, sql)


def _parsed(tables):
    rows = duck(tables).sql(C.BAYES_LINES_PARSE_SQL).fetchall()
    train = [(np.array(f), lab) for _, ds, f, lab in rows if ds == "train"]
    test = {sid: np.array(f) for sid, ds, f, _ in rows if ds == "test"}
    return train, test


def _numpy_model(train):
    model = {}
    n = len(train)
    for c in (0, 1):
        x = np.array([f for f, lab in train if lab == c])
        mu = x.mean(axis=0)
        cov = (x - mu).T @ (x - mu) / len(x)
        model[c] = (len(x) / n, mu, cov)
    return model


def test_full_gaussian_against_numpy(spark, sf001):
    train, test = _parsed(sf001)
    model = _numpy_model(train)
    fit = {r.label: r for r in C.gaussian_bayes_fit(spark, sf001).collect()}
    for c, (prior, mu, cov) in model.items():
        assert fit[c].prior == pytest.approx(prior)
        assert np.allclose(fit[c].mean, mu)
        assert np.allclose(np.array(fit[c].cov), cov, atol=1e-9)
    d2 = {(r.sample_id, r.label): r.d2 for r in C.mahalanobis_to_classes(spark, sf001).collect()}
    pred = {r.sample_id: r for r in C.gaussian_bayes_map_predict(spark, sf001).collect()}
    ml = {r.sample_id: r for r in C.gaussian_bayes_ml_predict(spark, sf001).collect()}
    assert len(pred) == len(test) == len(ml)
    for sid, x in test.items():
        logd = {}
        for c, (prior, mu, cov) in model.items():
            diff = x - mu
            want = diff @ np.linalg.solve(cov, diff)
            assert d2[(sid, c)] == pytest.approx(want, rel=1e-6, abs=1e-6)
            logd[c] = -(11 * math.log(2 * math.pi) + np.linalg.slogdet(cov)[1] + want) / 2
        lp = {c: math.log(model[c][0]) + logd[c] for c in (0, 1)}
        assert pred[sid].logp_0 == pytest.approx(lp[0], rel=1e-6)
        assert pred[sid].logp_1 == pytest.approx(lp[1], rel=1e-6)
        assert pred[sid].posterior_1 == pytest.approx(1 / (1 + math.exp(lp[0] - lp[1])), rel=1e-6)
        assert pred[sid].prediction == (1 if lp[1] >= lp[0] else 0)
        assert ml[sid].logd_1 == pytest.approx(logd[1], rel=1e-6)


def test_small_bernoulli_model(spark):
    # class 0: (0,1), (0,0); class 1: (1,1), (1,0), (1,0)
    rows = [([0.0, 1.0], 0), ([0.0, 0.0], 0), ([1.0, 1.0], 1), ([1.0, 0.0], 1), ([1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "features array<double>, label int")
    model = bayes.bernoulli_model(bayes.bernoulli_fit(df, "features", "label", 2), "label")
    assert model[0][0] == pytest.approx(0.4) and model[0][1] == [0.0, 0.5]
    assert model[1][0] == pytest.approx(0.6) and model[1][1] == pytest.approx([1.0, 1 / 3])
    point = spark.createDataFrame([([1.0, 1.0],)], "features array<double>")
    s0 = point.select(bayes.bernoulli_score("features", model[0][0], model[0][1])).first()[0]
    s1 = point.select(bayes.bernoulli_score("features", model[1][0], model[1][1])).first()[0]
    assert s0 == float("-inf")
    assert s1 == pytest.approx(math.log(0.2))


def test_small_gaussian_model(spark):
    rows = [([0.0, 0.0], 0), ([2.0, 1.0], 0), ([1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "features array<double>, label int")
    fit = bayes.gaussian_fit(df, "features", "label", 2).first()
    assert fit.mean == [1.0, 1.0]
    assert np.allclose(fit.cov, [[2 / 3, 1 / 3], [1 / 3, 2 / 3]])
    terms = bayes.gaussian_terms(bayes.gaussian_fit(df, "features", "label", 2), "label")
    _, mu, prec, logdet = terms[0]
    point = spark.createDataFrame([([1.0, 1.0],)], "features array<double>")
    assert point.select(bayes.gaussian_log_density("features", mu, prec, logdet)).first()[0] == pytest.approx(
        -1.288571, abs=1e-6
    )


def test_singular_covariance_fails(spark):
    rows = [([0.0, 0.0], 0), ([1.0, 1.0], 0), ([2.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "features array<double>, label int")
    with pytest.raises(ValueError, match="class 0"):
        bayes.gaussian_terms(bayes.gaussian_fit(df, "features", "label", 2), "label")
