"""Digit-scan jobs: label join, Gram matrix, class covariances and PCA, ridge and momentum models.

Scans (16x16 pixels, column-major, in [-1, 1]) and their labels live in separate
tables joined on ``scan_id``.  The linear models share one Gram pass over the
labelled training scans; solving and iterating happen on the (257 x 257) result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.mapping import snap_to_label
from quarry.functions.vectors import literal_vector
from quarry.operators.evaluation import balanced_accuracy, confusion_counts, is_finite
from quarry.operators.linear import (
    linear_score,
    momentum_descent,
    momentum_descent_wide,
    normal_equations,
    ridge_solve,
    with_bias,
)
from quarry.operators.lowrank import class_pca, impute_rows, low_rank_rows
from quarry.operators.moments import gram_sums, wide_covariance
from quarry.session import job_dir
from quarry.sources.tables import read_table

N_PIXELS = 256
DIGITS = (3.0, 7.0)
POSITIVE, NEGATIVE = 3.0, 7.0
RIDGE_LAMBDA = 0.1
RANK, REFILLS = 10, 50
# Penalties of the ridge sweep (a repeated value is fitted once).
RIDGE_GRID = [0.1, 0.001, 0.035]
MOMENTUM_LR, MOMENTUM, EPOCHS = 0.0001, 0.8, 100
# (learning rate, momentum) settings of the descent sweep.
MOMENTUM_GRID = [(0.1, 0.5), (0.7, 0.9), (0.0001, 0.8), (0.00001, 0.7)]


def join_labels(scans: DataFrame, labels: DataFrame, d: int = N_PIXELS) -> DataFrame:
    """Full outer join of scans and labels with a ``reason`` for every row that cannot be used."""
    j = scans.alias("s").join(labels.alias("l"), F.col("s.scan_id") == F.col("l.scan_id"), "full_outer")
    reason = (
        F.when(F.col("s.scan_id").isNull(), F.lit("label without scan"))
        .when(F.col("l.scan_id").isNull(), F.lit("scan without label"))
        .when(F.size("s.pixels") != d, F.lit("pixel count"))
    )
    return j.select(
        F.coalesce("s.scan_id", "l.scan_id").alias("scan_id"),
        F.col("s.dataset").alias("dataset"),
        F.col("l.label").alias("label"),
        F.col("s.pixels").alias("pixels"),
        reason.alias("reason"),
    )


def labelled_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans with a label and 256 pixels: ``scan_id, dataset, label, pixels``."""
    scans = read_table(spark, tables_dir, "digit_scans")
    labels = read_table(spark, tables_dir, "digit_labels")
    joined = scans.join(labels, "scan_id").where(F.size("pixels") == N_PIXELS)
    return joined.select("scan_id", "dataset", "label", "pixels")


def digit_label_join(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attach labels to scans; unmatched scans, orphan labels and bad pixel arrays are quarantined.

    The join runs once: its rows are written with their reason, and all else is read from there.
    The quarantine folder holds the rejected rows with their reason, and a second
    folder the number of rejects per reason.
    """
    base = out_dir or job_dir(spark, "digit_label_join", tables_dir)
    joined = join_labels(
        read_table(spark, tables_dir, "digit_scans"), read_table(spark, tables_dir, "digit_labels")
    )
    joined.write.mode("overwrite").parquet(f"{base}/joined")
    joined = spark.read.schema(joined.schema).parquet(f"{base}/joined")
    bad = joined.where(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    bad.groupBy("reason").count().write.mode("overwrite").parquet(f"{base}/quarantine_counts")
    return joined.where(F.col("reason").isNull()).select("scan_id", "dataset", "label", "pixels")


def _train(spark, tables_dir):
    return labelled_scans(spark, tables_dir).where(F.col("dataset") == "train")


def digit_gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of ``z_i z_j`` for ``z = [1, pixels, label]``, i in 0..256 and j in 0..257."""
    z = F.concat(with_bias("pixels"), F.array(F.col("label")))
    sums = gram_sums(_train(spark, tables_dir), z, N_PIXELS + 2).where(F.col("i") >= 0)
    pair = F.struct(F.col("i").alias("i"), F.col("j").alias("j"))
    swapped = F.struct(F.col("j").alias("i"), F.col("i").alias("j"))
    cells = F.when(F.col("i") == F.col("j"), F.array(pair)).otherwise(F.array(pair, swapped))
    out = sums.select("value", F.explode(cells).alias("_ij")).select("_ij.i", "_ij.j", "value")
    return out.where(F.col("i") <= N_PIXELS)


def digit_class_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample covariance (n - 1) of the 256 pixels per digit class; NULL for classes under 2 rows."""
    _, cov = wide_covariance(_train(spark, tables_dir), "pixels", N_PIXELS, "label", ddof=1)
    return cov


def digit_class_pca(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """The k leading eigenpairs of each class's pixel covariance, sign-fixed (largest entry positive)."""
    cov = digit_class_covariance(spark, tables_dir)
    return class_pca(cov, "label", N_PIXELS, k=k)


def _fit(spark, tables_dir):
    return normal_equations(_train(spark, tables_dir), "pixels", F.col("label"), N_PIXELS)


def _weights_frame(spark, w) -> DataFrame:
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(w)],
        T.StructType([T.StructField("index", T.IntegerType()), T.StructField("weight", T.DoubleType())]),
    )


def ridge_weights(spark: SparkSession, tables_dir: str, lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Ridge weights of label on [1, pixels] with the bias penalised; index 0 is the bias."""
    _, xtx, xty = _fit(spark, tables_dir)
    return _weights_frame(spark, ridge_solve(xtx, xty, lam))


def ridge_digit_predictions(spark: SparkSession, tables_dir: str, lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Score labelled test scans with the ridge weights and snap to the nearer digit (tie: 3)."""
    _, xtx, xty = _fit(spark, tables_dir)
    w = ridge_solve(xtx, xty, lam)
    test = labelled_scans(spark, tables_dir).where(F.col("dataset") == "test")
    score = linear_score("pixels", w)
    return test.select(
        "scan_id", score.alias("score"), snap_to_label(score, DIGITS).alias("predicted"), "label"
    )


def ridge_evaluate(scans: DataFrame, lambdas: list[float]) -> DataFrame:
    """Ridge on the training rows of ``scans(dataset, label, pixels)`` for each penalty, evaluated on both splits."""
    train = scans.where(F.col("dataset") == "train")
    _, xtx, xty = normal_equations(train, "pixels", F.col("label"), N_PIXELS)
    fits = [(float(lam), ridge_solve(xtx, xty, lam)) for lam in dict.fromkeys(lambdas)]
    scored = F.array(
        *[F.struct(F.lit(lam).alias("lambda"), linear_score("pixels", w).alias("score")) for lam, w in fits]
    )
    rows = scans.select("dataset", "label", F.explode(scored).alias("_s"))
    preds = rows.select(
        "dataset", "label", F.col("_s.lambda").alias("lambda"), snap_to_label(F.col("_s.score"), DIGITS).alias("predicted")
    )
    counts = confusion_counts(preds, "predicted", "label", POSITIVE, NEGATIVE, by=["lambda", "dataset"])
    return counts.withColumn("balanced_accuracy", balanced_accuracy())


def ridge_digits_evaluate(spark: SparkSession, tables_dir: str, lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Train ridge on training scans, score both splits, report confusion counts and balanced accuracy."""
    out = ridge_evaluate(labelled_scans(spark, tables_dir), [lam])
    return out.select("dataset", "tp", "fp", "tn", "fn", "balanced_accuracy")


def ridge_lambda_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge for every penalty of the grid, each evaluated on both splits, from one Gram pass."""
    return ridge_evaluate(labelled_scans(spark, tables_dir), RIDGE_GRID).select(
        "lambda", "dataset", "tp", "fp", "tn", "fn", "balanced_accuracy"
    )


def _signed(label):
    return F.when(label == POSITIVE, 1.0).when(label == NEGATIVE, -1.0)


def _signed_fit(spark, tables_dir):
    return normal_equations(_train(spark, tables_dir), "pixels", _signed(F.col("label")), N_PIXELS)


def momentum_descent_digits(
    spark: SparkSession,
    tables_dir: str,
    lr: float = MOMENTUM_LR,
    momentum: float = MOMENTUM,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Least-squares weights for digits coded +1 (3) and -1 (7) by full-batch momentum descent."""
    m, xtx, xty = _signed_fit(spark, tables_dir)
    return _weights_frame(spark, momentum_descent(xtx, xty, m, lr, momentum, epochs))


def momentum_sweep(spark: SparkSession, tables_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Momentum descent for every (lr, momentum) of the grid, evaluated on both splits.

    Diverging settings give non-finite scores; those rows are counted apart.
    """
    m, xtx, xty = _signed_fit(spark, tables_dir)
    fits = [(lr, mom, momentum_descent(xtx, xty, m, lr, mom, epochs)) for lr, mom in MOMENTUM_GRID]
    scored = F.array(
        *[
            F.struct(F.lit(float(lr)).alias("lr"), F.lit(float(mom)).alias("momentum"),
                     linear_score("pixels", w).alias("score"))
            for lr, mom, w in fits
        ]
    )
    rows = labelled_scans(spark, tables_dir).select(
        "dataset", _signed(F.col("label")).alias("y"), F.explode(scored).alias("_s")
    )
    s = F.col("_s.score")
    preds = rows.select(
        "dataset", "y", F.col("_s.lr").alias("lr"), F.col("_s.momentum").alias("momentum"),
        F.when(is_finite(s), F.when(s > 0, 1.0).otherwise(-1.0)).alias("predicted"),
    )
    counts = confusion_counts(
        preds, "predicted", "y", 1.0, -1.0, by=["lr", "momentum", "dataset"],
        extra=[F.count_if(F.col("predicted").isNull()).alias("n_nonfinite")],
    )
    return counts.select(
        "lr", "momentum", "dataset", "tp", "fp", "tn", "fn", "n_nonfinite", balanced_accuracy().alias("balanced_accuracy")
    )


def pixel_products(x: np.ndarray) -> np.ndarray:
    """1, the pixels, and the product of each two pixels in one row or column of a 16x16 scan."""
    p, q = np.triu_indices(N_PIXELS, 1)
    near = (p % 16 == q % 16) | (p // 16 == q // 16)
    return np.concatenate([np.ones((len(x), 1)), x, x[:, p[near]] * x[:, q[near]]], axis=1)


def momentum_pixel_products(
    spark: SparkSession, tables_dir: str, lr: float = MOMENTUM_LR, momentum: float = MOMENTUM, epochs: int = EPOCHS
) -> DataFrame:
    """Tell 3s from 7s by momentum descent on pixels and their products, 4,097 features; evaluate both splits."""
    scans = labelled_scans(spark, tables_dir).withColumn("y", _signed(F.col("label"))).where("y is not null")
    w = momentum_descent_wide(scans.where("dataset = 'train'"), "pixels", F.col("y"), pixel_products, lr, momentum, epochs)

    def score(batches):
        for batch in batches:
            for some in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                x = some["pixels"].flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, -1)
                predicted = np.where(pixel_products(x) @ w > 0, 1.0, -1.0)
                yield pa.RecordBatch.from_arrays([some["dataset"], some["y"], pa.array(predicted)], ["dataset", "y", "predicted"])

    scored = scans.select("dataset", "y", "pixels").mapInArrow(score, "dataset string, y double, predicted double")
    counts = confusion_counts(scored, "predicted", "y", 1.0, -1.0, by=["dataset"])
    return counts.select(
        "dataset", literal_vector(w).alias("weights"), "tp", "fp", "tn", "fn", balanced_accuracy().alias("balanced_accuracy")
    )


def scan_low_rank_approx(spark: SparkSession, tables_dir: str, rank: int = RANK) -> DataFrame:
    """Best rank-10 approximation of the table of all scans, with each scan's squared distance from it."""
    scans = read_table(spark, tables_dir, "digit_scans").where(F.size("pixels") == N_PIXELS)
    whole = scans.where(~F.exists("pixels", lambda p: p.isNull())).select("scan_id", "pixels", F.col("pixels").alias("_given"))
    apart = F.zip_with("pixels", "_given", lambda a, b: (a - b) * (a - b))
    return low_rank_rows(whole, "pixels", rank).select(
        "scan_id", "pixels", F.aggregate(apart, F.lit(0.0), lambda s, x: s + x).alias("sq_error")
    )


def restore_pixels(scans: DataFrame, rank: int = RANK, iterations: int = REFILLS) -> DataFrame:
    """Fill the NULL pixels of ``scans(scan_id, pixels)`` from a rank-10 approximation of all scans together."""
    whole = scans.where(F.size("pixels") == N_PIXELS)
    missing = F.size(F.filter("pixels", lambda p: p.isNull())).alias("n_missing")
    return impute_rows(whole.select("scan_id", "pixels", missing), "pixels", rank, iterations)
