"""Prefix sums along linked lists whose items lie in many partitions (list ranking).

An item is named by two numbers ``a, b`` and names the next item.  Its weights are two more numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir

#: Items that one task ranks by itself; longer lists are first shortened.
TOGETHER = 1 << 20
ITEMS = "a long, b long, next_a long, next_b long, w0 long, w1 long"


def follow(a: np.ndarray, b: np.ndarray, next_a: np.ndarray, next_b: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chains among the items given: each item's next one here (or -1), the first item of its chain, and
    the sum of weights from there to the item itself.  ``next_b`` is -1 at a list's end."""
    names = np.unique(a)
    key = np.searchsorted(names, a) << 34 | b
    order = np.argsort(key)
    name = np.minimum(np.searchsorted(names, next_a), len(names) - 1)
    want = name << 34 | np.maximum(next_b, 0)
    at = np.minimum(np.searchsorted(key, want, sorter=order), len(key) - 1)
    here = (next_b >= 0) & (names[name] == next_a) & (key[order[at]] == want)
    after = np.where(here, order[at], -1)
    first = np.arange(len(a))
    first[after[here]] = np.flatnonzero(here)
    sums = np.where((first == np.arange(len(a)))[:, None], 0, weights)
    while not np.array_equal(first, up := first[first]):
        sums = sums + sums[first]
        first = up
    return after, first, sums + weights[first]


def _rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if sum(b.num_rows for b in held):
        rows = pa.Table.from_batches(held)
        a, b, next_a, next_b, *weights = (rows[c].fill_null(-1).to_numpy() for c in rows.column_names)
        w = np.stack(weights, axis=1)
        before = follow(a, b, next_a, next_b, w)[2] - w
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, before[:, 0], before[:, 1])], ["a", "b", "w0", "w1"])


def rank(items: DataFrame, together: int = TOGETHER) -> DataFrame:
    """``a, b, w0, w1`` per item: the sums of the weights of all items before it in its list.

    While there are more than ``together`` items, a coin is tossed for each, and those with heads
    behind one with tails are taken into it, about a quarter each time.  The rest is ranked in one task,
    and the items taken out are then put back in the opposite order.
    """
    shared_dir(items.sparkSession)
    taken = []
    while items.count() > together:
        heads = F.pmod(F.xxhash64("a", "b", F.lit(len(taken))), F.lit(2)) == 1
        second = items.filter(heads).select(*[F.col(c).alias(f"x_{c}") for c in items.columns])
        behind = (F.col("next_a") == F.col("x_a")) & (F.col("next_b") == F.col("x_b"))
        pairs = items.filter(~heads).join(second, behind, "full").checkpoint()
        both, alone = F.col("a").isNotNull() & F.col("x_a").isNotNull(), F.col("x_a").isNull()
        taken.append(pairs.filter(both))
        merged = {c: F.when(both, F.col(f"x_{c}")).when(alone, F.col(c)).otherwise(F.col(f"x_{c}")) for c in ("next_a", "next_b")}
        own = {c: F.coalesce(c, f"x_{c}") for c in ("a", "b")}
        sums = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"x_{c}", F.lit(0)) for c in ("w0", "w1")}
        items = pairs.select(*[x.alias(c) for c, x in (own | merged | sums).items()])
    ranked = items.coalesce(1).mapInArrow(_rank, "a long, b long, w0 long, w1 long").checkpoint()

    def put_back(ranked: DataFrame, pairs: DataFrame) -> DataFrame:
        before = ranked.select("a", "b", F.col("w0").alias("r0"), F.col("w1").alias("r1"))
        back = pairs.join(before, ["a", "b"]).select(F.col("x_a").alias("a"), F.col("x_b").alias("b"), (F.col("w0") + F.col("r0")).alias("w0"), (F.col("w1") + F.col("r1")).alias("w1"))
        return ranked.unionAll(back).checkpoint()

    return reduce(put_back, reversed(taken), ranked)
