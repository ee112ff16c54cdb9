"""Connected components of a graph given as links, by rounds of contraction and joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node of the task to the smallest node that the task's links lead to.

    ``own`` tells whether the node came as an ``a``: all its links are then in this task.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    links = pa.Table.from_batches(held)
    nodes, ends = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    a, b = ends[: links.num_rows], ends[links.num_rows :]
    label = np.arange(len(nodes))
    while (apart := label[a] != label[b]).any():
        x, y = label[a[apart]], label[b[apart]]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    own = np.zeros(len(nodes), bool)
    own[a] = True
    # A link of a node with itself stays, since the node may have no other.
    below = label != np.arange(len(nodes))
    below[a[a == b]] = True
    yield pa.RecordBatch.from_arrays([pa.array(nodes[below]), pa.array(nodes[label[below]]), pa.array(own[below])], ["a", "b", "own"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links(a, b)``; a component is named by its smallest node.

    Each round gathers the links of a node's smaller neighbours, contracts what a task holds, and
    then moves every link on to its target's own target, so paths shorten by half.  It ends when
    all links lead to nodes that lead nowhere.  Only a count reaches the driver.
    """
    spark = links.sparkSession
    shared_dir(spark)
    # With a fixed number of tasks, both uses of the contracted links see the same ones.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        held = down.repartition(tasks, "a").mapInArrow(_contract, "a long, b long, own boolean")
        up = held.filter("own and a != b").select(F.col("a").alias("b"), F.col("b").alias("_up"))
        moved = held.join(up, "b", "left").select("a", F.coalesce("_up", "b").alias("b"), (~F.col("own") | F.col("_up").isNotNull()).alias("_open"))
        moved = moved.checkpoint()
        down = moved.select("a", "b")
        if not moved.filter("_open").limit(1).count():
            break
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(down.select("b", "b")).distinct()
