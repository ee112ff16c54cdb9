"""Running values over rows sorted across all partitions, where a key may span many of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

Step = Callable[[dict | None, pa.RecordBatch], tuple[dict, pa.RecordBatch]]


def scan_sorted(rows: DataFrame, step: Step, join: Callable[[dict, dict], dict], state: str, schema: str) -> DataFrame:
    """Pass over sorted, checkpointed ``rows`` with a small state that each partition hands to the next.

    ``step`` takes the state (None at the start) and a batch to the new state and the batch's result.
    ``join`` makes one state of those that two partitions in a row end with, each having begun at None.
    One state per partition reaches the driver.
    """

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                held, _ = step(held, batch)
        if held is not None:
            yield pa.RecordBatch.from_pylist([{"partition": TaskContext.get().partitionId(), **held}])

    starts, held = {}, None
    for end in sorted(rows.mapInArrow(ends, f"partition long, {state}").collect()):
        starts[end["partition"]] = held
        held = join(held, end.asDict()) if held else end.asDict()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = starts.get(TaskContext.get().partitionId())
        for batch in batches:
            if batch.num_rows:
                held, out = step(held, batch)
                yield out

    return rows.mapInArrow(run, schema)
