"""Frequent itemsets: level-wise (Apriori) counting on Spark, and the two-pass SON method.

Transactions are ``array<string>`` columns of distinct items.  The counting never
pairs every transaction with every candidate:

1. single items are counted with an ``explode`` and a grouped count;
2. each transaction is cut down to its frequent items and identical patterns are
   merged with a weight (``groupBy(pattern).count()``), which shrinks the data to the
   number of distinct patterns;
3. level k extends each pattern's frequent (k-1)-itemsets by one later item of the
   same pattern (an ``explode`` inside the row), keeps the extensions that are
   candidates (an equi-join on the itemset key against the candidate list built from
   level k-1), and sums the weights per itemset.

Only itemset lists reach the driver.  Their size is bounded by the data's shape: a
transaction of w items holds C(w, k) k-itemsets, so fewer than C(w, k)/s of them can
pass a support of s.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import clean_category

_SEP = "\u0001"


def item(name: str, value: Column) -> Column:
    """The item ``name=value``; NULL when the value is NULL or empty."""
    return F.concat(F.lit(f"{name}="), F.nullif(value, F.lit("")))


def to_transactions(items: Sequence[Column]) -> Column:
    """Sorted distinct non-NULL items of a row as one transaction."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))


def parse_attribute_lines(df: DataFrame, line: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Split comma-separated lines into ``items`` of ``name=value`` by position.

    Each field is trimmed, one pair of enclosing quotes is removed and it is
    lower-cased; empty and missing fields give no item; fields past ``names`` are
    ignored.  The work is staged in separate projections so that each line is
    split once and each field cleaned once.
    """
    split = df.select(*keep, F.split(F.col(line), ",").alias("_fields"))
    cleaned = split.select(
        *keep, *[clean_category(F.get(F.col("_fields"), i)).alias(f"_f{i}") for i in range(len(names))]
    )
    return cleaned.select(
        *keep, to_transactions([item(n, F.col(f"_f{i}")) for i, n in enumerate(names)]).alias("items")
    )


def _key(items: Column) -> Column:
    return F.array_join(items, _SEP)


def _apriori_gen(frequent: Iterable[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Candidate k-itemsets whose every (k-1)-subset is frequent (sorted tuples in, sorted tuples out)."""
    prev = set(frequent)
    by_prefix: dict[tuple[str, ...], list[str]] = {}
    for s in prev:
        by_prefix.setdefault(s[:-1], []).append(s[-1])
    out = set()
    for prefix, lasts in by_prefix.items():
        lasts.sort()
        for a, b in combinations(lasts, 2):
            cand = prefix + (a, b)
            if all(cand[:i] + cand[i + 1 :] in prev for i in range(len(cand) - 2)):
                out.add(cand)
    return out


def _above_threshold(totals: dict, support: float, group: str | None) -> Column:
    """``n > support * total`` of the row's group, with the group totals as a literal map."""
    if not group:
        return F.col("n") > F.lit(support * totals.get(None, 0))
    limits = F.create_map(*[x for g, t in totals.items() for x in (F.lit(g), F.lit(support * t))])
    return F.col("n") > F.coalesce(F.element_at(limits, F.col(group)), F.lit(float("inf")))


def frequent_itemsets(
    tx: DataFrame,
    support: float,
    items: str = "items",
    group: str | None = None,
    totals: dict | None = None,
    allowed: set[tuple[str, ...]] | None = None,
) -> DataFrame:
    """Itemsets contained in more than ``support`` times the transactions (strict ``>``).

    ``group`` mines each group separately (for example the chunks of SON's first
    pass); ``totals`` gives the transaction count per group (default: rows with at
    least one item); ``allowed`` restricts counting to a candidate list (SON's second
    pass).  Returns ``[group,] itemset array<string>, n bigint, support double``.
    """
    spark: SparkSession = tx.sparkSession
    gcols = [group] if group else []
    # scanned for the totals, the single items and the patterns: keep it
    base = tx.select(*[F.col(c) for c in gcols], F.col(items).alias("items")).persist()
    try:
        return _mine(spark, base, support, group, gcols, totals, allowed, tx)
    finally:
        base.unpersist()


def _mine(spark, base, support, group, gcols, totals, allowed, tx) -> DataFrame:
    if totals is None:
        counted = base.where(F.size("items") > 0).groupBy(*gcols).count().collect()
        totals = {(r[group] if group else None): r["count"] for r in counted}
    gkey = (lambda r: r[group]) if group else (lambda r: None)

    above = _above_threshold(totals, support, group)

    # level 1: single items; only those above the threshold reach the driver
    singles = (
        base.select(*gcols, F.explode("items").alias("item"))
        .groupBy(*gcols, "item")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(above)
        .collect()
    )
    frequent: dict = {}
    for r in singles:
        g, it = gkey(r), (r["item"],)
        if allowed is not None and it not in allowed:
            continue
        frequent.setdefault(g, {})[it] = r["n"]
    results = [(g, it, n) for g, d in frequent.items() for it, n in d.items()]
    if not frequent:
        return _result(spark, results, group, tx, totals)

    # compress: cut transactions to frequent items and merge identical patterns
    kept_items = sorted({it[0] for d in frequent.values() for it in d})
    keep = F.array(*[F.lit(x) for x in kept_items])
    patterns = (
        base.select(*gcols, F.array_intersect("items", keep).alias("pattern"))
        .where(F.size("pattern") > 1)
        .groupBy(*gcols, "pattern")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    current = patterns.select(
        *gcols, "pattern", "weight", F.explode("pattern").alias("_last")
    ).select(*gcols, "pattern", "weight", F.array("_last").alias("itemset"))
    current = _keep_frequent(spark, current, frequent, group).persist()

    k = 2
    while True:
        cands = {g: _apriori_gen(d.keys()) for g, d in frequent.items()}
        if allowed is not None:
            cands = {g: {c for c in cs if c in allowed} for g, cs in cands.items()}
        if not any(cands.values()):
            break
        extended = current.select(
            *gcols,
            "pattern",
            "weight",
            "itemset",
            F.explode(F.filter("pattern", lambda x: x > F.element_at("itemset", -1))).alias("_next"),
        ).select(*gcols, "pattern", "weight", F.array_append("itemset", F.col("_next")).alias("itemset"))
        matched = _semi_join(spark, extended, cands, group)
        counts = (
            matched.groupBy(*gcols, _key(F.col("itemset")).alias("_k"))
            .agg(F.sum("weight").alias("n"))
            .where(above)
            .collect()
        )
        frequent = {}
        for r in counts:
            frequent.setdefault(gkey(r), {})[tuple(r["_k"].split(_SEP))] = r["n"]
        if not frequent:
            break
        results += [(g, it, n) for g, d in frequent.items() for it, n in d.items()]
        nxt = _keep_frequent(spark, matched, frequent, group).persist()
        nxt.count()
        current.unpersist()
        current = nxt
        k += 1
    current.unpersist()
    return _result(spark, results, group, tx, totals)


def _key_frame(spark: SparkSession, keyed: dict, group: str | None, gtype) -> DataFrame:
    rows = [(g, _SEP.join(it)) for g, its in keyed.items() for it in its]
    if group:
        schema = T.StructType([T.StructField(group, gtype), T.StructField("_k", T.StringType())])
        return spark.createDataFrame(rows, schema)
    return spark.createDataFrame([(k,) for _, k in rows], "_k string")


def _semi_join(spark, df: DataFrame, keyed: dict, group: str | None) -> DataFrame:
    gtype = df.schema[group].dataType if group else None
    keys = _key_frame(spark, keyed, group, gtype)
    on = ([group] if group else []) + ["_k"]
    return (
        df.withColumn("_k", _key(F.col("itemset")))
        .join(keys, on=on, how="left_semi")
        .drop("_k")
    )


def _keep_frequent(spark, df: DataFrame, frequent: dict, group: str | None) -> DataFrame:
    return _semi_join(spark, df, {g: d.keys() for g, d in frequent.items()}, group)


def _result(spark, results, group, tx, totals) -> DataFrame:
    gfield = [T.StructField(group, tx.schema[group].dataType)] if group else []
    schema = T.StructType(
        gfield
        + [
            T.StructField("itemset", T.ArrayType(T.StringType())),
            T.StructField("n", T.LongType()),
            T.StructField("support", T.DoubleType()),
        ]
    )
    rows = [
        ((g,) if group else ()) + (list(it), int(n), n / totals[g]) for g, it, n in results
    ]
    return spark.createDataFrame(rows, schema)


def son_candidates(
    tx: DataFrame, chunk: Column, support: float, items: str = "items"
) -> DataFrame:
    """SON first pass: itemsets frequent (strictly above ``support``) within at least one chunk.

    Returns ``itemset, n_chunks`` where ``n_chunks`` counts the chunks it is frequent in.
    """
    local = frequent_itemsets(tx.withColumn("_chunk", chunk), support, items=items, group="_chunk")
    return local.groupBy("itemset").agg(F.count(F.lit(1)).cast("int").alias("n_chunks"))


def son_itemsets(
    tx: DataFrame,
    chunk: Column,
    support: float,
    first_pass_support: float | None = None,
    items: str = "items",
    candidates_to: str | None = None,
) -> DataFrame:
    """Both SON passes: local candidates per chunk, then one global recount of the candidates.

    ``first_pass_support`` (default ``support``) must not exceed ``support``, which is
    what makes the union of local results a superset of the global answer; the
    result is therefore the same for any chunking.
    """
    local_support = support if first_pass_support is None else first_pass_support
    if local_support > support:
        raise ValueError("the first-pass support may not exceed the reported support")
    tx = tx.persist()
    cands = son_candidates(tx, chunk, local_support, items=items)
    if candidates_to:
        cands.write.mode("overwrite").parquet(candidates_to)
    allowed = {tuple(r["itemset"]) for r in cands.select("itemset").collect()}
    out = frequent_itemsets(tx, support, items=items, allowed=allowed)
    tx.unpersist()
    return out
