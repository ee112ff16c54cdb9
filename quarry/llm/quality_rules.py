"""Quality rules: surface counts per document and a log-likelihood ratio against trusted text.

The ratio compares two multinomials over hashed n-grams: one counted over trusted documents,
one over the whole corpus.  Its n-grams are the last and first characters around each word
boundary, so they see letters, case, punctuation and repetition at once and have a small,
dense domain.  A document's score is the mean log ratio of its n-grams, so length does not
matter; documents below a fixed threshold are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.rows import without_rows
from quarry.llm.words import SPACE, words

BUCKETS = 1 << 16
#: Documents whose n-grams are on average this much rarer in trusted text are rejected.
MIN_LOG_RATIO = -0.5
#: At most this many documents (those with the smallest id hashes) make up the trusted text.
TRUSTED_ROWS = 4000


def trusted_ids(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Ids of a bounded, repeatable sample of documents marked good and not toxic."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def _bucket(w: Column, at: Column) -> Column:
    """Bucket of the n-gram around the start of word ``at``: two characters to either side of the gap."""
    before = F.coalesce(F.right(F.get(w, at - 1), F.lit(2)), F.lit(""))
    return F.pmod(F.xxhash64(before, F.substring(F.get(w, at), 1, 2)), F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket, log_ratio``: log P(bucket | trusted) - log P(bucket | corpus), at most BUCKETS rows.

    Both multinomials are counted over whole texts and smoothed by one count per bucket in
    use.  Without trusted documents every ratio is 0.
    """
    ids = F.broadcast(trusted.select(F.col("doc_id").alias("_trusted")))
    w = F.col("_words")
    counts = (
        docs.select("doc_id", words(F.col("text")).alias("_words"))
        .join(ids, F.col("doc_id") == F.col("_trusted"), "left")
        .filter(F.size(w) > 0)
        .select("_trusted", "_words", F.explode(F.sequence(F.lit(0), F.size(w) - 1)).alias("_at"))
        .groupBy(_bucket(w, F.col("_at")).alias("bucket"))
        .agg(F.count("*").alias("corpus"), F.count("_trusted").alias("good"))
    )
    # Totals over at most BUCKETS rows, without counting the corpus a second time.
    every = Window.partitionBy(F.lit(0))
    smoothed = lambda count: F.log((F.col(count) + 1) / (F.sum(count).over(every) + F.count("*").over(every)))
    ratio = F.when(F.sum("good").over(every) > 0, smoothed("good") - smoothed("corpus")).otherwise(0.0)
    return counts.select("bucket", ratio.alias("log_ratio"))


def surface_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_words`` and the counts that the surface rules use.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words that
    lie in a window of three words found twice or more in the text.  NULL text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    w, windows, starts = F.col("_words"), F.col("_windows"), F.col("_starts")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE[1:]}"))
    counted = docs.select(
        "*",
        words(text).alias("_words"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    first = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    hashed = counted.select(
        "*",
        F.size(w).cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(first, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))).alias("_hashes"),
    ).drop("_lines")
    # Sorted by hash, equal windows are neighbours; texts without any skip the sort.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = hashed.withColumn(
        "_windows",
        F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    same = lambda x, i: (x.h == F.get(windows, i + 1).h) | ((i > 0) & (x.h == F.get(windows, F.greatest(i - 1, F.lit(0))).h))
    found = ordered.withColumn(
        "_starts", F.sort_array(F.transform(F.filter(windows, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x.i))
    )
    covered = F.aggregate(
        F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("_hashes", "_windows", "_starts")


def score_documents(docs: DataFrame, trusted: DataFrame, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Surface counts, mean log ratio and verdict per row of ``docs(doc_id, text)``.

    ``base_failed`` marks rows of under 50 words and rows where over half of the words lie in
    repeated windows; ``kept`` also asks for a mean log ratio of at least ``min_log_ratio``.
    Repeated rows and NULL ids are judged like any other; NULL or empty text fails.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    w, at = F.col("_words"), F.col("_at")
    keys = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", F.xxhash64("text").alias("text_key"), "text")
    grams = (
        surface_counts(keys)
        .select("_row", "doc_id", "text_key", "_words", *counts, F.explode(F.sequence(F.lit(-1), F.size(w) - 1)).alias("_at"))
        .withColumn("_bucket", F.when(at >= 0, _bucket(w, at)))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        grams.join(F.broadcast(log_ratios(docs, trusted)), F.col("_bucket") == F.col("bucket"), "left")
        .groupBy("_row", "doc_id", "text_key", *counts)
        .agg(F.coalesce(F.avg("log_ratio"), F.lit(0.0)).alias("mean_log_ratio"))
        .drop("_row")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("mean_log_ratio") >= min_log_ratio))
    )


def keep_good(docs: DataFrame, trusted: DataFrame, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """The rows of ``docs`` that pass every rule, unchanged."""
    return without_rows(docs, score_documents(docs, trusted, min_log_ratio).filter(~F.col("kept")))
