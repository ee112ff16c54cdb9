"""Bernoulli and Gaussian Bayes classifiers over the numeric text matrix of binary features.

Lines are parsed once: trimmed, split on white space and read as doubles.  Training
lines hold 11 features and a trailing 0/1 label; test lines hold the 11 features.
Malformed lines are quarantined with a reason.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bayes
from quarry.operators.blocks import packed
from quarry.operators.evaluation import balanced_accuracy
from quarry.operators.relational import first_failure
from quarry.session import job_dir
from quarry.sources.tables import read_table
from quarry.sources.text import parse_numbers, split_numbers

N_FEATURES = 11
CLASSES = [0, 1]


def parse_bayes_lines(raw: DataFrame, d: int = N_FEATURES) -> DataFrame:
    """Parsed lines with a ``reason`` column (NULL when the line is valid)."""
    nums = parse_numbers(split_numbers(F.col("line")))
    expected = F.when(F.col("dataset") == "train", d + 1).when(F.col("dataset") == "test", d)
    parsed = raw.select("sample_id", "dataset", nums.alias("_nums"))
    checks = [
        ("dataset", expected.isNotNull()),
        ("unreadable token", F.forall("_nums", lambda x: x.isNotNull())),
        ("field count", F.size("_nums") == expected),
    ]
    return parsed.select(
        "sample_id",
        "dataset",
        F.slice("_nums", 1, d).alias("features"),
        F.when(F.col("dataset") == "train", F.get("_nums", F.lit(d)).cast("int")).alias("label"),
        first_failure(checks).alias("reason"),
    )


def bayes_rows(spark: SparkSession, tables_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Valid parsed rows ``sample_id, dataset, features, label``; optionally write the quarantine."""
    parsed = parse_bayes_lines(read_table(spark, tables_dir, "bayes_lines"))
    if quarantine_to:
        parsed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_to)
    return parsed.where(F.col("reason").isNull()).drop("reason")


def bayes_lines_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the numeric text matrix; malformed lines are quarantined with a reason."""
    base = out_dir or job_dir(spark, "bayes_lines_parse", tables_dir)
    return bayes_rows(spark, tables_dir, quarantine_to=f"{base}/quarantine")


def _train(spark, tables_dir):
    return bayes_rows(spark, tables_dir).where(F.col("dataset") == "train")


def _test(spark, tables_dir):
    return bayes_rows(spark, tables_dir).where(F.col("dataset") == "test")


def bernoulli_bayes_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli model without smoothing: priors and per-feature probability of a 1 per class."""
    return bayes.bernoulli_fit(_train(spark, tables_dir), "features", "label", N_FEATURES)


def _bernoulli_scores(fit: DataFrame, with_prior: bool) -> dict[int, Column]:
    model = bayes.bernoulli_model(fit, "label")
    scores = {}
    for c in CLASSES:
        if c in model:
            prior, thetas = model[c]
            scores[c] = bayes.bernoulli_score("features", prior if with_prior else None, thetas)
        else:
            scores[c] = F.lit(float("-inf"))
    return scores


def _bernoulli_predict(spark, tables_dir, with_prior: bool) -> DataFrame:
    scores = _bernoulli_scores(bernoulli_bayes_fit(spark, tables_dir), with_prior)
    return _test(spark, tables_dir).select(
        "sample_id",
        *[scores[c].alias(f"score_{c}") for c in CLASSES],
        bayes.argmax_label(scores, prefer="low").cast("int").alias("prediction"),
    )


def bernoulli_bayes_map_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label test lines by maximum posterior under the Bernoulli model (ties: class 0)."""
    return _bernoulli_predict(spark, tables_dir, with_prior=True)


def bernoulli_bayes_ml_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label test lines by maximum likelihood, ignoring priors (ties: class 0)."""
    return _bernoulli_predict(spark, tables_dir, with_prior=False)


def gaussian_bayes_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior, mean vector and full population covariance per class."""
    return bayes.gaussian_fit(_train(spark, tables_dir), "features", "label", N_FEATURES, full=True)


def gaussian_bayes_diag_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior, means and population variances per class (independent features)."""
    return bayes.gaussian_fit(_train(spark, tables_dir), "features", "label", N_FEATURES, full=False)


def mahalanobis_to_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared Mahalanobis distance of each test sample to each class; a singular covariance fails."""
    terms = bayes.gaussian_terms(gaussian_bayes_fit(spark, tables_dir), "label")
    dist = F.array(
        *[
            F.struct(F.lit(c).cast("int").alias("label"), bayes.mahalanobis_sq("features", m, p).alias("d2"))
            for c, (_, m, p, _) in sorted(terms.items())
        ]
    )
    test = _test(spark, tables_dir)
    return test.select("sample_id", F.explode(dist).alias("_d")).select("sample_id", "_d.label", "_d.d2")


def _gaussian_scores(fit: DataFrame, with_prior: bool, full: bool) -> dict[int, Column]:
    if full:
        terms = bayes.gaussian_terms(fit, "label")
        logd = {c: bayes.gaussian_log_density("features", m, p, ld) for c, (_, m, p, ld) in terms.items()}
    else:
        terms = bayes.diagonal_terms(fit, "label")
        logd = {c: bayes.diagonal_log_density("features", m, v) for c, (_, m, v) in terms.items()}
    scores = {c: (F.lit(math.log(terms[c][0])) + logd[c]) if with_prior else logd[c] for c in terms}
    return {c: scores.get(c, F.lit(float("-inf"))) for c in CLASSES}


def _gaussian_predict(spark, tables_dir, with_prior: bool, full: bool) -> DataFrame:
    fit = gaussian_bayes_fit(spark, tables_dir) if full else gaussian_bayes_diag_fit(spark, tables_dir)
    scores = _gaussian_scores(fit, with_prior, full)
    return _test(spark, tables_dir).select(
        "sample_id",
        scores[0].alias("_s0"),
        scores[1].alias("_s1"),
        bayes.argmax_label(scores, prefer="high").cast("int").alias("prediction"),
    )


def gaussian_bayes_map_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label test samples by posterior under the full-covariance Gaussian model (ties: class 1)."""
    out = _gaussian_predict(spark, tables_dir, with_prior=True, full=True)
    return out.select(
        "sample_id",
        F.col("_s0").alias("logp_0"),
        F.col("_s1").alias("logp_1"),
        bayes.two_class_posterior(F.col("_s0"), F.col("_s1")).alias("posterior_1"),
        "prediction",
    )


def gaussian_bayes_ml_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label test samples by the larger full-covariance log-density, without priors (ties: class 1)."""
    out = _gaussian_predict(spark, tables_dir, with_prior=False, full=True)
    return out.select(
        "sample_id", F.col("_s0").alias("logd_0"), F.col("_s1").alias("logd_1"), "prediction"
    )


def gaussian_bayes_diag_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label test samples by posterior under the diagonal Gaussian model (ties: class 1)."""
    out = _gaussian_predict(spark, tables_dir, with_prior=True, full=False)
    return out.select(
        "sample_id",
        F.col("_s0").alias("logp_0"),
        F.col("_s1").alias("logp_1"),
        bayes.two_class_posterior(F.col("_s0"), F.col("_s1")).alias("posterior_1"),
        "prediction",
    )


def bayes_cross_validate(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Confusion counts of the five Bayes classifiers over all labelled lines, each labelled by a model
    that was fitted on the other folds alone.  A line's fold is its number modulo ``folds``.

    One pass adds up the sums of every fold, from which all models follow; another labels all lines.
    """
    fold = F.pmod("sample_id", F.lit(folds)).cast("double")
    with packed(_train(spark, tables_dir), x=F.col("features"), label=F.col("label").cast("double"), fold=fold) as blocks:
        sums = np.broadcast_to(blocks.total(lambda b: bayes.class_sums(b, folds)), (folds, 2, N_FEATURES + 2, N_FEATURES + 1))
        models = [bayes.models_of(sums.sum(axis=0) - sums[f]) for f in range(folds)] if sums.any() else []
        counts = blocks.total(lambda b: bayes.outcomes(b, models))
    rows = [(m, *map(int, c)) for m, c in zip(bayes.MODELS, counts)] if models else []
    found = spark.createDataFrame(rows, "model string, tp bigint, fp bigint, tn bigint, fn bigint")
    return found.withColumn("balanced_accuracy", balanced_accuracy())


# ----------------------------------------------------------------------------- DuckDB statements

_PARSED_SQL = """
p as (select sample_id, dataset,
             list_transform(regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+'),
                            lambda t: case when regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                      then t::double end) as nums
      from bayes_lines),
v as (select sample_id, dataset, nums[1:11] as features,
             case when dataset = 'train' then cast(nums[12] as int) end as label
      from p
      where ((dataset = 'train' and len(nums) = 12) or (dataset = 'test' and len(nums) = 11))
        and list_bool_and(list_transform(nums, lambda x: x is not null)))
"""

BAYES_LINES_PARSE_SQL = f"with {_PARSED_SQL} select sample_id, dataset, features, label from v"

BERNOULLI_BAYES_FIT_SQL = f"""
with {_PARSED_SQL},
tr as (select * from v where dataset = 'train'),
x as (select label, f.feature - 1 as feature, f.val from tr,
      unnest(list_transform(range(1, 12), lambda i: {{'feature': i, 'val': features[i]}})) as u(f)),
c as (select label, count(*) as n_class from tr group by label)
select x.label, cast(x.feature as int) as feature, c.n_class,
       c.n_class / (select count(*) from tr) as prior,
       count(*) filter (where x.val = 1) / c.n_class as theta
from x join c using (label) group by x.label, x.feature, c.n_class
"""


def _bernoulli_predict_sql(with_prior: bool) -> str:
    prior = "ln(m.prior) + " if with_prior else ""
    return f"""
with {_PARSED_SQL},
tr as (select * from v where dataset = 'train'),
fit as (select label, feature, count(*) over (partition by label) as n_class, theta from (
          select label, i - 1 as feature, avg(case when features[i] = 1 then 1.0 else 0.0 end) as theta
          from tr, range(1, 12) r(i) group by label, i)),
m as (select label, count(*) / (select count(*) from tr) as prior from tr group by label),
te as (select * from v where dataset = 'test'),
s as (select te.sample_id, fit.label,
             sum(case when te.features[fit.feature + 1] = 1
                      then (case when fit.theta > 0 then ln(fit.theta) else '-inf'::double end)
                      else (case when fit.theta < 1 then ln(1 - fit.theta) else '-inf'::double end) end) as ll
      from te, fit group by te.sample_id, fit.label),
w as (select s.sample_id, s.label, {prior}s.ll as score from s join m using (label))
select sample_id,
       max(score) filter (where label = 0) as score_0,
       max(score) filter (where label = 1) as score_1,
       cast(case when max(score) filter (where label = 1) > max(score) filter (where label = 0)
                 then 1 else 0 end as int) as prediction
from w group by sample_id
"""


BERNOULLI_BAYES_MAP_PREDICT_SQL = _bernoulli_predict_sql(True)
BERNOULLI_BAYES_ML_PREDICT_SQL = _bernoulli_predict_sql(False)

_DIAG_FIT = f"""
tr as (select * from v where dataset = 'train'),
x as (select label, i - 1 as j, features[i] as val from tr, range(1, 12) r(i)),
mv as (select label, j, avg(val) as mean, var_pop(val) as var from x group by label, j),
c as (select label, count(*) as n_class, count(*) / (select count(*) from tr) as prior from tr group by label)
"""

GAUSSIAN_BAYES_DIAG_FIT_SQL = f"""
with {_PARSED_SQL}, {_DIAG_FIT}
select c.label, c.n_class, c.prior, list(mean order by j) as mean, list(var order by j) as variance
from c join mv using (label) group by c.label, c.n_class, c.prior
"""

GAUSSIAN_BAYES_DIAG_PREDICT_SQL = f"""
with {_PARSED_SQL}, {_DIAG_FIT},
te as (select * from v where dataset = 'test'),
s as (select te.sample_id, mv.label,
             -sum(ln(2 * pi() * mv.var) + (te.features[mv.j + 1] - mv.mean) ** 2 / mv.var) / 2 as ld
      from te, mv group by te.sample_id, mv.label),
w as (select s.sample_id, s.label, ln(c.prior) + s.ld as lp from s join c using (label))
select sample_id,
       max(lp) filter (where label = 0) as logp_0,
       max(lp) filter (where label = 1) as logp_1,
       exp(max(lp) filter (where label = 1)) / (exp(max(lp) filter (where label = 0))
                                               + exp(max(lp) filter (where label = 1))) as posterior_1,
       cast(case when max(lp) filter (where label = 1) >= max(lp) filter (where label = 0)
                 then 1 else 0 end as int) as prediction
from w group by sample_id
"""
