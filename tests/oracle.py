"""Compare a Spark result with a DuckDB query over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "bank_contacts", "grade_records", "attribute_lines", "bayes_lines", "digit_scans",
    "digit_labels", "svm_points", "photo_frames",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    got = normalise(spark_df.collect(), digits)
    con = duck(tables_dir)
    res = con.sql(sql)
    cols = res.columns
    want = normalise(res.fetchall(), digits)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
