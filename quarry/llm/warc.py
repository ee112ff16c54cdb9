"""Resolve "not modified" revisit records of a web archive to the response they stand for.

A revisit has no body of its own.  It is joined as of its time to the latest earlier full
response of the same canonical URL, its validators are checked against that response, and the
response's headers are updated with those that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that describe the message or connection, not the stored response.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
SLICE_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port, fragment or an empty query; NULL stays NULL."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    rest = F.regexp_replace(F.substr(url, F.length(head) + 1), r"\?$", "")
    host = F.regexp_replace(F.regexp_replace(head, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    return F.concat(host, F.when(rest.startswith("/") | (head == ""), rest).otherwise(F.concat(F.lit("/"), rest)))


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit with the response that it repeats.

    ``records`` has ``record_id, kind ('response' or 'revisit'), url, captured_at (timestamp), status,
    headers (map of lower-case names), body``.  A full response is a response with status 200.
    Returns ``record_id, url_key, captured_at, refers_to, verdict, status, headers, body``.  The verdict
    is ``resolved``; ``changed`` if an ``etag`` or, without one on both sides, a ``last-modified`` differs;
    or ``missing`` without an earlier response (a NULL url or time has none).  Only resolved rows have
    a status, headers and body.  At equal times a response comes before a revisit, and of
    responses the one with the largest id counts.  Rows that repeat a revisit are each resolved.

    The search runs in slices of time per URL, and each slice takes over the last response of
    the slices before, so a URL with very many captures is spread over tasks.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    slice_ = F.floor(F.col("captured_at").cast("double") / slice_seconds)
    keyed = records.select(
        "record_id", "kind", "captured_at", "headers", canonical_url(F.col("url")).alias("url_key"), slice_.alias("_slice"),
        F.when(full, F.struct("captured_at", "record_id")).alias("_full"),
    ).filter(F.col("_full").isNotNull() | (F.col("kind") == "revisit"))
    whole = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    found = keyed.filter(whole)
    before = Window.partitionBy("url_key", "_slice").orderBy("captured_at", F.col("_full").isNull(), "record_id")
    inside = found.withColumn("_here", F.last("_full", ignorenulls=True).over(before))
    earlier = Window.partitionBy("url_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = found.groupBy("url_key", "_slice").agg(F.max("_full").alias("_last"))
    slices = slices.withColumn("_earlier", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    revisits = inside.filter("kind = 'revisit'").join(slices, ["url_key", "_slice"])
    revisits = revisits.withColumn("refers_to", F.coalesce("_here", "_earlier")["record_id"])
    lost = keyed.filter(~whole & (F.col("kind") == "revisit")).withColumn("refers_to", F.lit(None).cast(records.schema["record_id"].dataType))
    columns = ["record_id", "url_key", "captured_at", "refers_to", "headers"]
    asked = revisits.select(columns).unionAll(lost.select(columns))
    responses = records.filter(full).dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("_id"), F.col("status").alias("_status"), F.col("headers").alias("_stored"), F.col("body").alias("_body")
    )
    joined = asked.join(responses, F.col("refers_to") == F.col("_id"), "left")
    old, new = F.coalesce("_stored", _no_headers()), F.coalesce("headers", _no_headers())
    both = old["etag"].isNotNull() & new["etag"].isNotNull()
    changed = F.when(both, _weak(old["etag"]) != _weak(new["etag"])).otherwise(
        F.coalesce(old["last-modified"] != new["last-modified"], F.lit(False))
    )
    verdict = F.when(F.col("_id").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    update = F.map_filter(new, lambda k, v: ~k.isin(*FIXED_HEADERS) & v.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(update, k)), update)
    ok = F.col("verdict") == "resolved"
    return joined.withColumn("verdict", verdict).select(
        "record_id", "url_key", "captured_at", "refers_to", "verdict",
        F.when(ok, F.col("_status")).alias("status"), F.when(ok, merged).alias("headers"), F.when(ok, F.col("_body")).alias("body"),
    )


def _no_headers() -> Column:
    return F.create_map().cast("map<string,string>")


def _weak(etag: Column) -> Column:
    """Entity tags are compared weakly: a leading W/ does not count."""
    return F.regexp_replace(etag, "^W/", "")
