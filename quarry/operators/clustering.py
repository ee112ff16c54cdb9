"""Clustering: seeded sampling of starting centres, Lloyd iterations with an explicit stopping
rule, nearest-centre assignment, and the library k-means.

Centres are few (k x d numbers): they travel to the tasks as literals inside the
assignment expression, so assigning points is a projection with no join and no
shuffle.  Each Lloyd iteration is one pass over packed points that adds up k counts and k x d sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import sq_dist_const
from quarry.operators.blocks import Block, Blocks, packed


def sample_seeds(df: DataFrame, key: str | Sequence[str], k: int, seed: int) -> DataFrame:
    """Exactly ``k`` distinct rows (all of them if fewer), chosen by a seeded hash of ``key``.

    Each partition keeps only its own ``k`` best rows before the final merge, so this
    is a bounded top-k whatever the table size; the choice does not depend on
    partitioning or row order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    return df.orderBy(rank, *keys).limit(k)


def nearest_centre(vector: str, centres: Sequence[Sequence[float]]) -> Column:
    """``struct(cluster, sq_dist)`` of the nearest centre; ties go to the lower cluster number."""
    # structs compare field by field: the smallest distance wins, then the lowest number
    cands = [F.struct(sq_dist_const(vector, c).alias("sq_dist"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    best = F.array_min(F.array(*cands))
    return F.struct(best["cluster"].alias("cluster"), best["sq_dist"].alias("sq_dist"))


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centre; ties go to the lower number."""
    apart = np.stack([((x - c) ** 2).sum(axis=1) for c in centres])
    return apart.argmin(axis=0), apart.min(axis=0)


def lloyd_step(points: Blocks, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One assignment and update: new centres (an empty cluster keeps its centre) and counts."""
    k, d = centres.shape

    def sums(block: Block) -> np.ndarray:
        nearest, _ = _nearest(block["x"], centres)
        columns = [None, *block["x"].T]
        return np.stack([np.bincount(nearest, weights=c, minlength=k) for c in columns], axis=1)

    found = np.broadcast_to(points.total(sums), (k, d + 1))
    filled = found[:, 0] > 0
    new = centres.copy()
    new[filled] = found[filled, 1:] / found[filled, :1]
    return new, found[:, 0].astype(np.int64)


def kmeans_lloyd(
    points: DataFrame, vector: str, init: np.ndarray, tol: float, max_iter: int
) -> list[tuple[int, np.ndarray, np.ndarray | None, float | None]]:
    """Lloyd iterations from ``init`` until the summed squared centre move is at most ``tol``
    (or ``max_iter`` iterations).  Returns ``(iteration, centres, counts, move)`` per iteration,
    iteration 0 being the start."""
    centres = np.asarray(init, dtype=np.float64)
    history = [(0, centres, None, None)]
    with packed(points, x=F.col(vector)) as blocks:
        for it in range(1, max_iter + 1):
            new, counts = lloyd_step(blocks, centres)
            move = float(np.sum((new - centres) ** 2))
            history.append((it, new, counts, move))
            centres = new
            if move <= tol:
                break
    return history


def clustering_costs(points: DataFrame, vector: str, runs: Sequence[np.ndarray]) -> np.ndarray:
    """For each set of centres, the sum over all points of the squared distance to the nearest; one pass."""
    with packed(points, x=F.col(vector)) as blocks:
        found = blocks.total(lambda b: np.array([_nearest(b["x"], centres)[1].sum() for centres in runs]))
    return np.broadcast_to(found, (len(runs),))


def library_kmeans(points: DataFrame, vector: str, k: int, max_iter: int, seed: int) -> np.ndarray:
    """Centres from Spark ML's k-means (k-means|| start), run until centres stop moving or ``max_iter``."""
    data = points.select(array_to_vector(F.col(vector)).alias("_features"))
    model = KMeans(
        k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol="_features", predictionCol="_cluster"
    ).fit(data)
    return np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
