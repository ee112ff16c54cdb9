"""Writers: ordered reports, text lines, category-routed and hash-bucketed folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, order: Sequence[str | Column], fmt: str = "parquet") -> None:
    """Write a (small) report so that its files, read in name order, are in ``order``.

    ``orderBy`` range-partitions the rows, so part files follow each other in key order
    and each is sorted; the folder is replaced.
    """
    df.orderBy(*order).write.mode("overwrite").format(fmt).save(path)


def write_text(df: DataFrame, path: str, line: str | Column, order: Sequence[str | Column] = ()) -> None:
    """Write one text line per row, optionally in ``order``; the folder is replaced."""
    lines = df.orderBy(*order) if order else df
    lines.select((F.col(line) if isinstance(line, str) else line).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_partitioned(
    df: DataFrame, path: str, partition: str, sort_within: Sequence[str] = (), fmt: str = "parquet"
) -> None:
    """Write rows into one sub-folder per value of ``partition``, each file sorted by ``sort_within``.

    No shuffle is added: every task writes the buckets it holds, so a hot bucket is
    spread over many tasks and files instead of one.
    """
    out = df.sortWithinPartitions(partition, *sort_within) if sort_within else df
    out.write.mode("overwrite").partitionBy(partition).format(fmt).save(path)
