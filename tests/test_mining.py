"""Itemset jobs against brute-force subset counting in DuckDB, and the small hand-made baskets."""

from __future__ import annotations

import os

import pytest

from quarry.operators.itemsets import frequent_itemsets, son_itemsets
from quarry.plans import mining
from tests.oracle import assert_same

CASES = [
    ("frequent_itemsets_son", mining.FREQUENT_ITEMSETS_SON_SQL),
    ("frequent_itemsets_low_support", mining.FREQUENT_ITEMSETS_LOW_SUPPORT_SQL),
    ("attribute_association_rules", mining.ATTRIBUTE_ASSOCIATION_RULES_SQL),
    ("itemset_candidates_son", mining.ITEMSET_CANDIDATES_SON_SQL),
    ("bank_contact_itemsets", mining.BANK_CONTACT_ITEMSETS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_against_sql(spark, request, which, name, sql, scratch_dir):
    tables = request.getfixturevalue(which)
    job = getattr(mining, name)
    kwargs = {"out_dir": os.path.join(scratch_dir, name)} if "out_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, tables, **kwargs), tables, sql)


def _tx(spark, baskets):
    return spark.createDataFrame(
        [(i, sorted(b)) for i, b in enumerate(baskets)], "line_id long, items array<string>"
    )


BASKETS = [{"a", "b", "c"}, {"a", "b"}, {"a", "b"}, {"a", "c"}, {"d"}]


def test_threshold_is_strict(spark):
    out = {tuple(r.itemset): r.n for r in frequent_itemsets(_tx(spark, BASKETS), 0.4).collect()}
    assert out == {("a",): 4, ("b",): 3, ("a", "b"): 3}


@pytest.mark.parametrize("chunks", [1, 2, 3, 5])
def test_son_does_not_depend_on_chunking(spark, chunks):
    from pyspark.sql import functions as F

    tx = _tx(spark, BASKETS * 3 + [{"c", "d"}, {"b", "c", "d"}])
    want = {tuple(r.itemset): r.n for r in frequent_itemsets(tx, 0.3).collect()}
    got = son_itemsets(tx, F.pmod("line_id", F.lit(chunks)), 0.3, 0.2)
    assert {tuple(r.itemset): r.n for r in got.collect()} == want
    # every subset of a frequent itemset is frequent
    for s in want:
        for i in range(len(s)):
            if len(s) > 1:
                assert s[:i] + s[i + 1:] in want
