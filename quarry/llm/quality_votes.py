"""Quality classifier: labelled neighbours in a latent-semantic space vote by similarity.

A text is a vector of hashed byte trigrams, projected on the leading directions of a bounded
sample of labelled texts.  The sample's vectors and labels are small and go to every task, where
each block of documents is compared with all of them by one matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import text_chunks

FEATURES = 1024
DIMENSIONS = 64
NEIGHBOURS = 15
#: At most this many labelled rows (those with the smallest id hashes) are compared with.
LABELLED_ROWS = 3000


@dataclass(frozen=True)
class Votes:
    """A fitted classifier: feature weights, projection, and the labelled vectors."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by cosine similarity."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), prior)
        similar = np.maximum(_unit(_weighted(counts, self.weights) @ self.projection) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(similar, near, 1).astype(float) ** 4
        total = weight.sum(1)
        vote = (weight * self.labels[near]).sum(1)
        return np.clip(np.where(total > 0, vote / np.where(total > 0, total, 1), prior), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts).astype(np.float32) * weights)


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed byte trigram counts, one row per text."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, FEATURES), np.int64)
    d = data.astype(np.uint32)
    gram = ((d[:-2] * np.uint32(65599) + d[1:-1]) * np.uint32(65599) + d[2:]) * np.uint32(2654435761)
    row = np.repeat(np.arange(n), np.diff(offsets))
    inside = row[:-2] == row[2:]
    cell = row[:-2] * FEATURES + (gram >> np.uint32(22)).astype(np.int64)
    return np.bincount(cell[inside], minlength=n * FEATURES).reshape(n, FEATURES)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column("text")):
            counts = trigram_counts(data, offsets).astype("<u4")
            labels = batch.column("label").slice(start, end - start)
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in counts], pa.binary()), labels], ["counts", "label"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Votes:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, label)`` of 0 or 1.

    Rows with a NULL id or label are passed over.  Without labelled rows every score is 0.5.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).dropDuplicates(["doc_id"])
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select(F.col("doc_id").alias("_id"), F.col("label").cast("int"))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "label")
    found = labelled.mapInArrow(_features, "counts binary, label int").orderBy(F.xxhash64("counts"), "counts", "label").limit(rows).collect()
    counts = np.array([np.frombuffer(r[0], "<u4") for r in found], np.int64).reshape(-1, FEATURES)
    spread = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    rows_ = _weighted(counts, spread)
    _, directions = np.linalg.eigh(rows_.T @ rows_)
    projection = directions[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return Votes(spread, projection, _unit(rows_ @ projection), np.array([r[1] for r in found], float))


def score(docs: DataFrame, model: Votes) -> DataFrame:
    """``doc_id, score`` per row of ``docs``; NULL and empty texts get the share of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_scorer(shared), "doc_id long, score double")


def _scorer(shared) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column("text")):
                scores = shared.value.scores(trigram_counts(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), pa.array(scores)], ["doc_id", "score"])

    return run
