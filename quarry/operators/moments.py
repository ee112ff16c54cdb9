"""Moments of vector columns: class counts and priors, means, variances, covariances and Gram sums.

Two strategies, chosen by width:

* narrow vectors (up to a few dozen entries): one grouped aggregate of built-in
  ``avg`` / ``var_pop`` / ``covar_pop`` expressions.  Spark's covariance aggregate
  updates a running mean, so it does not lose precision to cancellation, and it
  stays inside whole-stage code generation;
* wide vectors (hundreds of entries): each partition computes its partial
  ``n``, ``sum z`` and ``sum z z'`` with NumPy on Arrow batches and emits one row per
  matrix entry; Spark sums the partials by (group, i, j).  Memory per task is
  O(d^2), independent of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per class and each class's share of all rows (``label, n_class, prior``)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    # the total is a one-row side: broadcasting it is bounded by construction
    return counts.crossJoin(F.broadcast(total)).select(
        label, "n_class", (F.col("n_class") / F.col("_total")).alias("prior")
    )


def narrow_moments(
    df: DataFrame, features: str, d: int, label: str, full: bool = True
) -> DataFrame:
    """Per class: ``n_class, prior, mean array<double>`` and population ``variance`` or ``cov``.

    ``cov`` is the d x d population covariance as rows; ``variance`` its diagonal.
    """
    x = [F.col(features)[i] for i in range(d)]
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_class")]
    aggs += [F.avg(x[i]).alias(f"_m{i}") for i in range(d)]
    if full:
        aggs += [F.covar_pop(x[i], x[j]).alias(f"_c{i}_{j}") for i in range(d) for j in range(i, d)]
    else:
        aggs += [F.var_pop(x[i]).alias(f"_v{i}") for i in range(d)]
    per_class = df.groupBy(label).agg(*aggs)
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    out = per_class.crossJoin(F.broadcast(total))
    mean = F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("mean")
    prior = (F.col("n_class") / F.col("_total")).alias("prior")
    if full:
        def c(i, j):
            return F.col(f"_c{min(i, j)}_{max(i, j)}")

        cov = F.array(*[F.array(*[c(i, j) for j in range(d)]) for i in range(d)]).alias("cov")
        return out.select(label, "n_class", prior, mean, cov)
    var = F.array(*[F.col(f"_v{i}") for i in range(d)]).alias("variance")
    return out.select(label, "n_class", prior, mean, var)


def _partial_gram(batches, d: int, key: str | None, shift: dict | None):
    """Per-partition partial sums of z z' (and n, sum z) per group, emitted as (g, i, j, value)."""
    acc: dict = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        vec = batch.column("_z")
        z = np.asarray(vec.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, d)
        keys = batch.column(key).to_pylist() if key else [None] * batch.num_rows
        if key:
            groups: dict = {}
            for idx, g in enumerate(keys):
                groups.setdefault(g, []).append(idx)
            parts = [(g, z[np.asarray(ix)]) for g, ix in groups.items()]
        else:
            parts = [(None, z)]
        for g, zg in parts:
            if shift is not None:
                zg = zg - shift[g]
            n, s, m = acc.get(g, (0, np.zeros(d), np.zeros((d, d))))
            acc[g] = (n + zg.shape[0], s + zg.sum(axis=0), m + zg.T @ zg)
    for g, (n, s, m) in acc.items():
        iu, ju = np.triu_indices(d)
        ii = np.concatenate([iu, np.full(d, -1), [-1]])
        jj = np.concatenate([ju, np.arange(d), [-1]])
        vals = np.concatenate([m[iu, ju], s, [float(n)]])
        cols = {"_g": [g] * len(ii)} if key else {}
        cols.update({"i": ii.astype(np.int32), "j": jj.astype(np.int32), "value": vals})
        yield pa.RecordBatch.from_pydict(cols)


def gram_sums(
    df: DataFrame, vector: Column, d: int, group: str | None = None, shift: dict | None = None
) -> DataFrame:
    """Sums over rows of ``z_i z_j`` (i <= j), ``z_j`` (as i = -1) and the count (i = j = -1).

    ``vector`` is an ``array<double>`` of length ``d``; ``shift`` optionally maps each
    group to a vector subtracted from z first (centring for covariances).
    Returns ``[group,] i, j, value`` with one row per entry.
    """
    cols = ([F.col(group)] if group else []) + [vector.alias("_z")]
    src = df.select(*cols)
    fields = [T.StructField("_g", df.schema[group].dataType)] if group else []
    schema = T.StructType(
        fields
        + [
            T.StructField("i", T.IntegerType()),
            T.StructField("j", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    shifts = None if shift is None else {g: np.asarray(v, dtype=np.float64) for g, v in shift.items()}
    partial = src.mapInArrow(lambda it: _partial_gram(it, d, group, shifts), schema)
    keys = (["_g"] if group else []) + ["i", "j"]
    out = partial.groupBy(*keys).agg(F.sum("value").alias("value"))
    return out.withColumnRenamed("_g", group) if group else out


def gram_matrices(sums_rows: Sequence, d: int, group: str | None = None) -> dict:
    """Turn collected ``gram_sums`` rows into ``{group: (n, sum z, Z'Z)}`` NumPy arrays."""
    out: dict = {}
    for r in sums_rows:
        g = r[group] if group else None
        n, s, m = out.setdefault(g, [0.0, np.zeros(d), np.zeros((d, d))])
        i, j, v = r["i"], r["j"], r["value"]
        if i == -1 and j == -1:
            out[g][0] = v
        elif i == -1:
            s[j] = v
        else:
            m[i, j] = v
            m[j, i] = v
    return {g: (n, s, m) for g, (n, s, m) in out.items()}


def class_means(df: DataFrame, features: str, d: int, label: str) -> dict:
    """``{label: (n, mean vector)}`` from one grouped aggregate (k x d numbers to the driver)."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.avg(F.col(features)[i]).alias(f"_m{i}") for i in range(d)]
    rows = df.groupBy(label).agg(*aggs).collect()
    return {r[label]: (r["_n"], np.array([r[f"_m{i}"] for i in range(d)])) for r in rows}


def wide_covariance(df: DataFrame, features: str, d: int, label: str, ddof: int = 1) -> tuple[dict, DataFrame]:
    """Per-class covariance of a wide vector by a centred Gram pass.

    Returns ``(means, cov)`` where ``cov`` is a DataFrame ``label, i, j, cov`` over all
    i, j (both triangles); NULL where the class has ``n <= ddof`` rows.
    """
    means = class_means(df, features, d, label)
    sums = gram_sums(df, F.col(features), d, group=label, shift={g: m for g, (_, m) in means.items()})
    n_of = F.create_map(*[x for g, (n, _) in means.items() for x in (F.lit(g), F.lit(float(n)))])
    upper = sums.where(F.col("i") >= 0)
    # mirror the upper triangle in the same pass: off-diagonal entries yield (i, j) and (j, i)
    pair = F.struct(F.col("i").alias("i"), F.col("j").alias("j"))
    swapped = F.struct(F.col("j").alias("i"), F.col("i").alias("j"))
    cells = F.when(F.col("i") == F.col("j"), F.array(pair)).otherwise(F.array(pair, swapped))
    both = upper.select(label, "value", F.explode(cells).alias("_ij")).select(
        label, "_ij.i", "_ij.j", "value"
    )
    n = F.element_at(n_of, F.col(label))
    cov = F.when(n > ddof, F.col("value") / (n - F.lit(ddof)))
    return means, both.select(label, "i", "j", cov.alias("cov"))
