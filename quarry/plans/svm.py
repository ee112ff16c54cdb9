"""Soft-margin linear SVM jobs over labelled points in the unit square."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.vectors import literal_vector
from quarry.operators.evaluation import balanced_accuracy, confusion_counts
from quarry.operators.relational import slice_rows
from quarry.operators.svm import (
    Fit,
    dual_objective,
    fit_linear_svm,
    multiplier,
    svm_score,
    weights_from_alphas,
)
from quarry.plans.digits import labelled_scans
from quarry.session import job_dir
from quarry.sources.tables import read_table

BOUND = 10.0
# Bounds of the sweep; the non-positive ones are refused and reported.
BOUND_GRID = [10.0, 1.0, 5.0, 100.0, -1.0, 15.0, 50.0, -10.0, 0.0]


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "svm_points")


def _xy() -> Column:
    return F.array("x1", "x2")


def _fit(df: DataFrame, bounds: list[float]) -> dict[float, Fit]:
    return fit_linear_svm(df, _xy(), F.col("label"), bounds)


def _evaluate(df: DataFrame, fits: dict[float, Fit]) -> DataFrame:
    """Confusion counts of every fitted line over all points, in one pass."""
    scored = F.array(
        *[F.struct(F.lit(c).alias("c"), svm_score(_xy(), fit.line).alias("score")) for c, fit in fits.items()]
    )
    rows = df.select("label", F.explode(scored).alias("_s"))
    preds = rows.select(
        "label", F.col("_s.c").alias("c"), F.when(F.col("_s.score") > 0, 1.0).otherwise(-1.0).alias("predicted")
    )
    counts = confusion_counts(preds, "predicted", "label", 1.0, -1.0, by=["c"])
    spark = df.sparkSession
    lines = spark.createDataFrame(
        [(c, *map(float, fit.line)) for c, fit in fits.items()], "c double, w1 double, w2 double, bias double"
    )
    return counts.join(lines, "c").select(
        "c", "w1", "w2", "bias", "tp", "fp", "tn", "fn", balanced_accuracy().alias("balanced_accuracy")
    )


def svm_train_evaluate(spark: SparkSession, tables_dir: str, c: float = BOUND) -> DataFrame:
    """Fit the soft-margin line with bound ``c`` on all points and report it with its confusion counts."""
    df = points(spark, tables_dir)
    return _evaluate(df, _fit(df, [c])).drop("c")


def svm_point_predictions(spark: SparkSession, tables_dir: str, c: float = BOUND) -> DataFrame:
    """Score every point with the fitted line; predicted +1 when the score is positive."""
    df = points(spark, tables_dir)
    score = svm_score(_xy(), _fit(df, [c])[float(c)].line)
    return df.select(
        "point_id", score.alias("score"), F.when(score > 0, 1.0).otherwise(-1.0).alias("predicted"), "label"
    )


def svm_dual_from_primal(
    spark: SparkSession, tables_dir: str, c: float = BOUND, out_dir: str | None = None
) -> DataFrame:
    """Each point's margin and multiplier in the exact fit.

    Two reports are written beside it from the multipliers alone: ``dual_objective``, which is
    minus the fit's own objective, and ``line``, the weights and bias that they lead back to.
    """
    base = out_dir or job_dir(spark, "svm_dual_from_primal", tables_dir)
    df = points(spark, tables_dir)
    fit = _fit(df, [c])[float(c)]
    label = F.col("label")
    found = df.withColumn("margin", label * svm_score(_xy(), fit.line)).withColumn("alpha", multiplier(_xy(), label, fit))
    dual_objective(found, "alpha", "x1", "x2", "label").write.mode("overwrite").parquet(f"{base}/dual_objective")
    line = weights_from_alphas(found, "alpha", "x1", "x2", "label", threshold=1e-5, c=c - 1e-5)
    line.write.mode("overwrite").parquet(f"{base}/line")
    return found.select("point_id", "margin", "alpha")


def svm_digits_evaluate(spark: SparkSession, tables_dir: str, c: float = BOUND) -> DataFrame:
    """Tell 3s from 7s by a soft-margin fit over all pixels of the training scans; evaluate both splits."""
    scans = labelled_scans(spark, tables_dir).withColumn("y", F.when(F.col("label") == 3.0, 1.0).when(F.col("label") == 7.0, -1.0))
    fit = fit_linear_svm(scans.where("dataset = 'train'"), F.col("pixels"), F.col("y"), [c])[float(c)]
    predicted = F.when(svm_score(F.col("pixels"), fit.line) > 0, 1.0).otherwise(-1.0)
    counts = confusion_counts(scans.withColumn("predicted", predicted), "predicted", "y", 1.0, -1.0, by=["dataset"])
    return counts.select(
        "dataset", literal_vector(fit.line[:-1]).alias("weights"), F.lit(float(fit.line[-1])).alias("bias"),
        F.lit(fit.objective).alias("objective"), "tp", "fp", "tn", "fn", balanced_accuracy().alias("balanced_accuracy"),
    )


def svm_c_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and evaluate the SVM for every positive bound of the grid, all in shared passes.

    Non-positive bounds are refused; they are written to a ``refused`` folder with the reason.
    """
    base = out_dir or job_dir(spark, "svm_c_sweep", tables_dir)
    grid = list(dict.fromkeys(float(c) for c in BOUND_GRID))
    refused = [(c, "bound must be positive") for c in grid if c <= 0]
    spark.createDataFrame(
        refused, T.StructType([T.StructField("c", T.DoubleType()), T.StructField("reason", T.StringType())])
    ).write.mode("overwrite").parquet(f"{base}/refused")
    df = points(spark, tables_dir)
    return _evaluate(df, _fit(df, sorted(c for c in grid if c > 0)))


def svm_rows_slice(spark: SparkSession, tables_dir: str, first: int = 150, last: int = 200) -> DataFrame:
    """Points at positions ``first..last`` (1-based, inclusive) in point_id order."""
    out = slice_rows(points(spark, tables_dir), [F.col("point_id")], first, last)
    return out.select("position", "point_id", "x1", "x2", "label")


SVM_ROWS_SLICE_SQL = """
select * from (select row_number() over (order by point_id) as position, point_id, x1, x2, label
               from svm_points) where position between 150 and 200
"""
