"""Row-level building blocks: de-duplication, validation with quarantine, positions and slices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir


def dedupe_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key.  Used where repeated rows of a key are exact copies.

    Spark plans this as a hash aggregate with a map-side partial step, so copies that
    share a partition collapse before the shuffle on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is not true, NULL when all hold."""
    return F.coalesce(
        *[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks],
        F.lit(None).cast("string"),
    )


def split_valid(
    df: DataFrame, checks: Sequence[tuple[str, Column]], reason: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined); quarantined rows carry the first failing check."""
    flagged = df.withColumn(reason, first_failure(checks))
    valid = flagged.where(F.col(reason).isNull()).drop(reason)
    bad = flagged.where(F.col(reason).isNotNull())
    return valid, bad


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total ``order`` without moving all rows to one task.

    The sort is range-partitioned, then checkpointed to the shared folder so its
    partitions are fixed; one small job counts rows per partition (one number per
    partition) and each row's position is its partition's offset plus its index
    within the partition.  ``order`` must be a total order for stable numbers.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = dict(tagged.groupBy("_pid").count().collect())
    n_parts = max(counts) + 1 if counts else 0
    offsets = [0] + list(accumulate(counts.get(p, 0) for p in range(n_parts)))
    offset_of = F.array(*[F.lit(o).cast("long") for o in offsets[:-1]] or [F.lit(0).cast("long")])
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.withColumn(
        name, F.element_at(offset_of, F.col("_pid") + 1) + within + 1
    ).drop("_pid", "_mid")


def slice_rows(
    df: DataFrame, order: Sequence[str | Column], first: int, last: int, name: str = "position"
) -> DataFrame:
    """Rows at positions ``first..last`` (1-based, inclusive) in ``order``.

    Only the ``last`` leading rows are ever gathered: each partition keeps its own
    top ``last`` rows before the final merge, so the cost does not grow with the table.
    """
    head = df.orderBy(*order).limit(last)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col(name) >= first)
