"""Grouped aggregates.  All run as Spark hash aggregates with a map-side partial step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.mapping import map_values
from quarry.operators.relational import with_position


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_extremes(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """True maximum, minimum and truncated integer average of ``value`` per group.

    The average is ``sum div count`` on a 64-bit sum, truncated toward zero
    (-7/2 gives -3).  Rows with a NULL value are ignored.
    """
    v = F.col(value)
    return df.where(v.isNotNull()).groupBy(*_keys(keys)).agg(
        F.max(v).alias(f"max_{value}"),
        F.min(v).alias(f"min_{value}"),
        F.expr(f"sum(cast({value} as bigint)) div count({value})").alias(f"avg_{value}"),
    )


def group_summary(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count of non-NULL keys, maximum, minimum and exact mean of ``value`` per key.

    The count is of the key column, so a NULL-key group reports 0.
    """
    v = F.col(value)
    return df.groupBy(key).agg(
        F.count(key).alias("n"),
        F.max(v).alias(f"max_{value}"),
        F.min(v).alias(f"min_{value}"),
        F.avg(v.cast("double")).alias(f"mean_{value}"),
    )


def filtered_count(df: DataFrame, key: str, values: Sequence, counted: str) -> DataFrame:
    """Non-NULL ``counted`` per listed ``key`` value, one row per listed value even when 0.

    One global aggregate of conditional counts, so there is no grouping shuffle at all.
    """
    aggs = [
        F.count(F.when(F.col(key) == F.lit(v), F.col(counted))).alias(f"_c{i}")
        for i, v in enumerate(values)
    ]
    totals = df.agg(*aggs)
    stacked = ", ".join(f"{_sql_lit(v)}, _c{i}" for i, v in enumerate(values))
    return totals.selectExpr(f"stack({len(values)}, {stacked}) as ({key}, n)")


def _sql_lit(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v)


def count_distinct_by(df: DataFrame, keys: str | Sequence[str], entity: str) -> DataFrame:
    """Exact number of distinct ``entity`` values per group.

    Spark expands this into a two-level aggregate keyed first by (group, entity), so a
    hot group is spread over many tasks before the final count.
    """
    return df.groupBy(*_keys(keys)).agg(F.count_distinct(entity).alias("n"))


def approx_count_distinct_by(
    df: DataFrame, keys: str | Sequence[str], entity: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``entity`` per group; ``rsd`` is the relative standard error."""
    return df.groupBy(*_keys(keys)).agg(
        F.approx_count_distinct(entity, rsd=rsd).cast("double").alias("n_est")
    )


def count_where(df: DataFrame, keys: str | Sequence[str], condition: Column) -> DataFrame:
    """Rows meeting ``condition`` per group; groups with none are absent."""
    return df.where(condition).groupBy(*_keys(keys)).count().withColumnRenamed("count", "n")


def mapped_mean(
    df: DataFrame, keys: str | Sequence[str], col: str, mapping: Mapping
) -> DataFrame:
    """Mean of ``mapping[col]`` per group and the number of rows averaged; unmapped values fail the job."""
    points = map_values(col, mapping, strict=True).cast("double")
    return df.groupBy(*_keys(keys)).agg(F.avg(points).alias("mean"), F.count(points).alias("n"))


def relative_frequency(df: DataFrame, given: str, outcome: str) -> DataFrame:
    """Share of each ``outcome`` among rows with the same ``given`` value.

    Pairs are counted first; the per-``given`` total is a window over the already
    aggregated pairs, so only one row per pair is shuffled for it.
    """
    pairs = df.groupBy(given, outcome).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(given))
    return pairs.withColumn(f"{given}_total", total).withColumn(
        "share", F.col("n") / F.col(f"{given}_total")
    )


def frequency_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rank each distinct non-NULL value of each column by frequency, 0 for the most frequent.

    Output ``column_name, category, n, idx``.  Equal counts rank by value in code-point
    order.  The ranking uses distributed positions, so a column with very many
    distinct values (free-text notes) is not funnelled through one task.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cols])
    pairs = df.select(F.explode(values).alias("_v")).select("_v.*").where(F.col("category").isNotNull())
    counts = pairs.groupBy("column_name", "category").agg(F.count("*").alias("n"))
    ranked = with_position(
        counts, [F.col("column_name"), F.col("n").desc(), F.col("category")], name="_pos"
    )
    starts = ranked.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    # one row per indexed column: a proven-small broadcast side
    return ranked.join(F.broadcast(starts), "column_name").select(
        "column_name", "category", "n", (F.col("_pos") - F.col("_start")).cast("int").alias("idx")
    )
