"""Rows of numbers packed into blocks, for methods that pass over the same rows many times.

A block is one row per Arrow batch whose binary columns hold NumPy matrices, so a pass copies bytes and
does not convert numbers.  Each pass adds up one array per task; the driver sees arrays of the model's
size, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Arrays that the driver adds up itself; if there are more tasks, theirs are first added up to so many.
TOGETHER = 64
Block = dict[str, np.ndarray]


class Blocks:
    """Packed rows, kept in memory between passes."""

    def __init__(self, df: DataFrame):
        self.df = df.persist()
        self.tasks = self.df.rdd.getNumPartitions()

    def total(self, part: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum over all blocks of ``part(block)``, an array of one shape; an empty table gives 0."""

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0
            for block in unpack(batches):
                found = found + np.asarray(part(block), float)
            if np.ndim(found):
                yield _partial(TaskContext.get().partitionId(), found.shape, found.tobytes())

        def again(table: pa.Table) -> pa.Table:
            found = sum(np.frombuffer(v.as_buffer()) for v in table["sum"])
            return pa.Table.from_batches([_partial(table["task"][0].as_py(), table["shape"][0].as_py(), found.tobytes())])

        schema = "task long, shape array<long>, sum binary"
        sums = self.df.mapInArrow(add, schema)
        if self.tasks > TOGETHER:
            sums = sums.withColumn("task", F.col("task") % TOGETHER).groupBy("task").applyInArrow(again, schema)
        return sum((np.frombuffer(r["sum"]).reshape(r["shape"]) for r in sorted(sums.collect())), np.float64(0))


@contextmanager
def packed(df: DataFrame, **columns: Column) -> Iterator[Blocks]:
    """Blocks of ``columns``: numbers, or arrays that have the same length in all rows and no NULL."""
    names = list(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                arrays = [c.flatten() if pa.types.is_list(c.type) else c for c in batch.columns]
                values = [np.ascontiguousarray(a.to_numpy(zero_copy_only=False), float).tobytes() for a in arrays]
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])] + [pa.array([v], pa.binary()) for v in values], ["n", *names])

    rows = df.select(*[c.alias(n) for n, c in columns.items()])
    blocks = Blocks(rows.mapInArrow(run, "n long, " + ", ".join(f"{n} binary" for n in names)))
    try:
        yield blocks
    finally:
        blocks.df.unpersist()


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """The blocks of a task, each column as a matrix with a row per packed row."""
    for batch in batches:
        for i, n in enumerate(batch["n"].to_pylist()):
            yield {c: np.frombuffer(batch[c][i].as_buffer()).reshape(n, -1) for c in batch.schema.names if c != "n"}


def _partial(task: int, shape: Iterable[int], values: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([task]), pa.array([list(shape)], pa.list_(pa.int64())), pa.array([values], pa.binary())], ["task", "shape", "sum"])
