"""K-means jobs over bank contacts: seeded starting centres, reported Lloyd iterations, and the
library k-means with every contact's cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.vectors import literal_vector
from quarry.operators.aggregates import frequency_index
from quarry.operators.clustering import (
    clustering_costs,
    kmeans_lloyd,
    library_kmeans,
    nearest_centre,
    sample_seeds,
)
from quarry.plans.bank import contacts

K = 7
SEED = 42
TOL = 120.0
MAX_ITER = 70
#: Categories whose number is looked up without a join.
FREQUENT = 200
INDEXED = ["job", "marital", "education"]
LIBRARY_COLUMNS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def kmeans_seed_sample(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Exactly k distinct contacts, drawn without replacement and repeatably for the seed."""
    ids = contacts(spark, tables_dir, []).select("contact_id")
    return sample_seeds(ids, "contact_id", k, seed)


def with_index(rows: DataFrame, index: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_idx`` from ``index(category, idx)``, which numbers categories from the most frequent on.

    The most frequent ones, up to ``FREQUENT``, come from a constant map.  Only rows of rare categories are
    joined, so no task gets all rows of a common value.
    """
    name = f"{column}_idx"
    known = {r["category"]: r["idx"] for r in index.where(F.col("idx") < FREQUENT).collect()}
    pairs = [F.lit(x) for pair in known.items() for x in pair]
    found = rows.withColumn(name, F.try_element_at(F.create_map(*pairs), F.col(column)) if pairs else F.lit(None).cast("long"))
    if len(known) < FREQUENT:
        return found.where(F.col(name).isNotNull())
    rare = index.where(F.col("idx") >= FREQUENT).select(F.col("category").alias(column), F.col("idx").alias(name))
    joined = found.where(F.col(name).isNull()).drop(name).join(rare, column)
    return found.where(F.col(name).isNotNull()).unionByName(joined)


def lloyd_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``contact_id, features = [age, job idx, marital idx, education idx, balance]``.

    Indexes rank each value by frequency over all contacts (most frequent 0).
    """
    df = contacts(spark, tables_dir, ["age", "balance"] + INDEXED)
    index = frequency_index(df, INDEXED)
    out = df.where(
        F.col("age").isNotNull() & F.col("balance").isNotNull()
        & F.col("job").isNotNull() & F.col("marital").isNotNull() & F.col("education").isNotNull()
    )
    for c in INDEXED:
        out = with_index(out, index.where(F.col("column_name") == c), c)
    return out.select(
        "contact_id",
        F.array(
            F.col("age").cast("double"), *[F.col(f"{c}_idx").cast("double") for c in INDEXED],
            F.col("balance").cast("double"),
        ).alias("features"),
    )


def _lloyd_run(points: DataFrame, k: int, seed: int, tol: float, max_iter: int) -> list:
    distinct = points.select("features").distinct()
    start = sample_seeds(distinct.withColumn("_h", F.xxhash64(F.col("features"))), "_h", k, seed)
    init = np.array([r["features"] for r in start.orderBy("_h", "features").collect()], dtype=np.float64)
    return kmeans_lloyd(points, "features", init, tol, max_iter)


def kmeans_lloyd_cost(
    spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED, tol: float = TOL, max_iter: int = MAX_ITER
) -> DataFrame:
    """Centres and within-cluster sum of squares of each reported Lloyd iteration; a rise is an error."""
    pts = lloyd_points(spark, tables_dir).persist()
    try:
        runs = [centres for _, centres, _, _ in _lloyd_run(pts, k, seed, tol, max_iter)]
        costs = clustering_costs(pts, "features", runs)
    finally:
        pts.unpersist()
    risen = np.flatnonzero(np.diff(costs) > 1e-9 * costs[:-1])
    if len(risen):
        raise ValueError(f"the cost rose in iteration {risen[0] + 1}")
    rows = [(i, centres.tolist(), float(cost)) for i, (centres, cost) in enumerate(zip(runs, costs))]
    return spark.createDataFrame(rows, "iteration int, centres array<array<double>>, cost double")


def kmeans_lloyd_bank(
    spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED, tol: float = TOL, max_iter: int = MAX_ITER
) -> DataFrame:
    """Seven-cluster Lloyd iterations, one row per (iteration, cluster), until the move is <= tol."""
    pts = lloyd_points(spark, tables_dir).persist()
    try:
        history = _lloyd_run(pts, k, seed, tol, max_iter)
    finally:
        pts.unpersist()
    rows = []
    for it, centres, counts, move in history:
        for c in range(len(centres)):
            rows.append(
                (it, c, [float(v) for v in centres[c]], None if counts is None else int(counts[c]), move)
            )
    schema = T.StructType(
        [
            T.StructField("iteration", T.IntegerType()),
            T.StructField("cluster", T.IntegerType()),
            T.StructField("centre", T.ArrayType(T.DoubleType())),
            T.StructField("n_points", T.LongType()),
            T.StructField("move", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def kmeans_library_bank(
    spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED, max_iter: int = MAX_ITER
) -> DataFrame:
    """Library k-means on the seven numeric columns, unscaled; each contact's nearest centre."""
    df = contacts(spark, tables_dir, LIBRARY_COLUMNS)
    pts = df.where(F.expr(" and ".join(f"{c} is not null" for c in LIBRARY_COLUMNS))).select(
        "contact_id", F.array(*[F.col(c).cast("double") for c in LIBRARY_COLUMNS]).alias("features")
    )
    pts = pts.persist()
    try:
        centres = library_kmeans(pts, "features", k, max_iter, seed)
    finally:
        pts.unpersist()
    near = nearest_centre("features", centres.tolist())
    table = F.array(*[literal_vector(c) for c in centres])
    return pts.select("contact_id", near.alias("_n")).select(
        "contact_id",
        F.col("_n.cluster").alias("cluster"),
        F.element_at(table, F.col("_n.cluster") + 1).alias("centre"),
        F.col("_n.sq_dist").alias("sq_dist"),
    )
