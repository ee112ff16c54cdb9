"""Benchmark decontamination: find and remove training text that repeats benchmark items.

Every run of ``n`` consecutive words of a benchmark item is a window (a shorter item is
one window).  The windows are distinct and small in number, so they are broadcast; each
document hashes its own word windows and probes them in one scan.  A hash match counts
only after its words have been compared.  A benchmark beyond ``block_bytes`` is broadcast
in several blocks of at most that size, each against all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import same_row, without_rows
from quarry.llm.words import PUNCTUATION, lower_ascii, words

BLOCK_BYTES = 64 << 20


def _key(w: Column, first: Column, width: int) -> Column:
    """Hash of ``width`` words from position ``first``; words past the end do not count."""
    return F.xxhash64(*[F.get(w, first + i) for i in range(width)])


def item_windows(items: DataFrame, n: int = 10) -> DataFrame:
    """Distinct windows of ``items(item_id, text)``: ``gram, width, key, item_ids``.

    Items without words (or with NULL text) have no window.
    """
    w = F.col("_words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (n - 1), F.lit(1)))
    return (
        items.select("item_id", words(lower_ascii(F.col("text")), PUNCTUATION).alias("_words"))
        .filter(F.size("_words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice(w, i, n))).alias("gram"))
        .groupBy("gram")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .select("gram", F.size("gram").alias("width"), _key(F.col("gram"), F.lit(0), n).alias("key"), "item_ids")
    )


def _blocks(windows: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The windows in parts that each fit a broadcast; an ordinary benchmark is one part."""
    size = windows.select(
        F.coalesce(F.sum(F.length(F.concat_ws(" ", "gram")) + F.size("item_ids") * 24 + 64), F.lit(0))
    ).first()[0]
    n = size // block_bytes + 1
    if n == 1:
        return [windows]
    return [windows.filter(F.pmod("key", F.lit(n)) == i) for i in range(n)]


def find_windows(docs: DataFrame, items: DataFrame, n: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Report, per row of ``docs(doc_id, text)``, the words inside an occurrence of a benchmark window.

    Returns ``doc_id, text_key`` (a hash of the text), ``n_words, hit_words`` (sorted 0-based
    word positions) and ``item_ids`` (sorted strings).  Rows are judged one by one: repeated
    rows and NULL ids stay as they are, NULL text has no words, an empty benchmark hits nothing.
    """
    found = [_probe(docs, block, n) for block in _blocks(item_windows(items, n), block_bytes)]
    return (
        reduce(DataFrame.unionAll, found)
        .groupBy("_row", "doc_id", "text_key", "n_words")
        .agg(_union("_span").alias("hit_words"), _union("item_ids").alias("item_ids"))
        .drop("_row")
    )


def _union(arrays: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(arrays))))


def _probe(docs: DataFrame, windows: DataFrame, n: int) -> DataFrame:
    """Each row of ``docs`` once, and once more for each of its words where a window starts."""
    widths = sorted(r[0] for r in windows.select("width").distinct().collect()) or [n]
    w, at = F.col("_words"), F.col("_at")
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        words(lower_ascii(F.col("text")), PUNCTUATION).alias("_words"),
    )
    # Position -1 keeps a row for every document.  Nothing here is a lambda, so explode, hash and
    # join run in one generated stage and the word array is not copied to every position.
    positions = rows.select("*", F.explode(F.sequence(F.lit(-1), F.size(w) - 1)).alias("_at"))
    keys = [F.when(at >= 0, _key(w, at, k)) for k in widths]
    probes = positions.withColumn("_key", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))
    same = (F.col("_key") == F.col("key")) & (F.slice(w, at + 1, F.col("width")) == F.col("gram"))
    return (
        probes.join(F.broadcast(windows), same, "left")
        .filter((at == -1) | F.col("key").isNotNull())
        .select(
            "_row",
            "doc_id",
            "text_key",
            F.size(w).cast("long").alias("n_words"),
            F.when(F.col("key").isNotNull(), F.sequence(at, at + F.col("width") - 1)).alias("_span"),
            "item_ids",
        )
    )


def _hit_rows(docs: DataFrame, items: DataFrame, n: int) -> DataFrame:
    found = find_windows(docs, items, n).filter(F.size("hit_words") > 0)
    return found.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", "hit_words")


def remove_documents(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; other rows are unchanged."""
    return without_rows(docs, _hit_rows(docs, items, n))


def remove_spans(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` with the hit words cut out of ``text``, each with the separators that follow it."""
    # PUNCTUATION describes lower-cased text, so upper-case letters are taken out of it here.
    gap = PUNCTUATION.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    text, hit = F.col("_docs.text"), F.col("_found.hit_words")
    pieces = F.split(text, f"(?<={gap})(?!{gap})")
    first = F.when(text.rlike(f"^{gap}"), 1).otherwise(0)
    kept = F.filter(pieces, lambda _, i: ~F.array_contains(hit, i - first))
    cut = F.when(hit.isNotNull(), F.array_join(kept, "")).otherwise(text)
    return (
        docs.alias("_docs")
        .join(_hit_rows(docs, items, n).alias("_found"), same_row(), "left")
        .select(*[cut.alias(c) if c == "text" else F.col(f"_docs.`{c}`") for c in docs.columns])
    )
