"""Mix document sources to target weights by drawing fixed-length blocks of words.

The documents of a source lie end to end and are cut into blocks of ``block_words`` words.
The output is a list of slots.  A source owns as many slots as its target has blocks, and a
hash deals each slot to an output shard, so the source counts of a shard are a multinomial
draw given the targets.  A slot's number runs through a pseudorandom permutation of the
source's blocks, one permutation per copy, and the block is joined by that index.  A block is
thus drawn once more only after every other block of its source has been drawn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import SPACE, words
from quarry.session import shared_dir

BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 16
#: Multipliers of the index permutations: primes above any number of blocks of one source.
PRIMES = (1000000007, 1000000009, 1000000021, 1000000033, 1000000087, 1000000093, 1000000097, 1000000103)
_CHUNK = 8192


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``.

    Sources in code point order, NULL last, take ``weights`` in turn and share ``share`` times
    the sum of all sizes.  No target exceeds ``max_copies`` times its source's size; what that
    leaves over goes to the other sources by weight.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(x)) for x in weights]), (F.row_number().over(order) - 1) % len(weights))
    ranked = sums.select("source", "source_size", weight.alias("w"), (max_copies * F.col("source_size")).alias("cap"))
    # In the order in which rising water would reach the caps, a source is full if its cap lies
    # below its share of what the full sources before it have left.
    by_cap = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before, rest = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("w").over(rest)
    leveled = ranked.withColumn("level", level)
    not_full = F.when(F.col("cap") > F.col("level") * F.col("w"), F.col("cap") / F.col("w"))
    open_level = F.min_by("level", not_full).over(everything)
    target = F.least(F.col("cap").cast("double"), F.coalesce(open_level * F.col("w"), F.col("cap").cast("double")))
    return leveled.select("source", "source_size", target.alias("target"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, copy_no, source, size``: words per row of ``docs``; NULL text has none.

    ``copy_no`` tells rows apart that are equal in id and text.
    """
    same = Window.partitionBy("doc_id", "text_key").orderBy("source")
    sized = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "source", F.size(words(F.col("text"))).cast("long").alias("size")
    )
    return sized.withColumn("copy_no", F.row_number().over(same))


def _with_starts(sizes: DataFrame) -> DataFrame:
    """Place the documents of each source end to end: ``start`` is the words before a document.

    Documents are dealt to hash groups; running sums inside the groups and over the groups'
    totals add up, so no task sees a whole source.
    """
    groups = sizes.count() // 20_000 + 1
    grouped = sizes.withColumn("_group", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(groups)))
    inside = Window.partitionBy("source", "_group").orderBy("doc_id", "text_key", "copy_no")
    grouped = grouped.withColumn("_inside", F.sum("size").over(inside) - F.col("size"))
    over = Window.partitionBy("source").orderBy("_group")
    totals = grouped.groupBy("source", "_group").agg(F.sum("size").alias("_total"))
    totals = totals.select(
        F.col("source").alias("_s"), F.col("_group").alias("_g"), (F.sum("_total").over(over) - F.col("_total")).alias("_before")
    )
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.col("_group") == F.col("_g"))
    placed = grouped.join(totals, same).withColumn("start", F.col("_before") + F.col("_inside"))
    return placed.drop("_s", "_g", "_group", "_inside", "_before")


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """``source, slot, shard, copy, block`` for every slot of the output."""
    blocks = F.ceil(F.col("source_size") / block_words)
    whole = F.floor(F.col("target") / F.col("source_size"))
    part = F.ceil((F.col("target") - whole * F.col("source_size")) / block_words)
    owned = targets.filter("target > 0").select("source", blocks.alias("n"), (whole * blocks + F.least(part, blocks)).alias("slots"))
    shards = F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / SHARD_SLOTS)
    chunks = owned.select(
        "source", "n", "slots", shards.alias("shards"), F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(_CHUNK))).alias("_from")
    ).repartition("source", "_from")
    last = F.least(F.col("_from") + _CHUNK, F.col("slots")) - 1
    slots = chunks.select("source", "n", "shards", F.explode(F.sequence("_from", last)).alias("slot"))
    copy = F.floor(F.col("slot") / F.col("n"))
    key = F.xxhash64(F.lit(seed), "source", copy)
    prime = F.get(F.array(*[F.lit(p) for p in PRIMES]), F.pmod(key, F.lit(len(PRIMES))).cast("int")).cast("long")
    return slots.select(
        "source",
        "slot",
        F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), "shards").alias("shard"),
        copy.alias("copy"),
        F.pmod(prime * (F.col("slot") % F.col("n")) + F.pmod(key, "n"), "n").alias("block"),
    )


def mix(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mixture as pieces of documents: one row per slot and document that its block touches.

    Returns ``shard, slot, copy, source``, the document's ``doc_id, text_key, copy_no``, and the
    words ``from_word`` up to, not including, ``to_word`` that the slot takes of it.
    """
    start, end = F.col("start"), F.col("start") + F.col("size")
    first, last = F.floor(start / block_words), F.floor((end - 1) / block_words)
    pieces = (
        _with_starts(sizes)
        .filter("size > 0")
        .select("doc_id", "text_key", "copy_no", F.col("source").alias("_s"), "start", "size", F.explode(F.sequence(first, last)).alias("_b"))
        .withColumn("from_word", F.greatest(F.col("_b") * block_words, start) - start)
        .withColumn("to_word", F.least((F.col("_b") + 1) * block_words, end) - start)
    )
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b"))
    # Both sides grow with the corpus: neither is broadcast.
    return draw_slots(targets, block_words, seed).join(pieces.hint("merge"), same).select(
        "shard", "slot", "copy", "source", "doc_id", "text_key", "copy_no", "from_word", "to_word"
    )


def mix_report(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Words that the mixture takes of each row of ``docs(doc_id, text, source)``.

    Returns ``doc_id, size, source_size, target, taken``.  Rows without words, NULL text among
    them, are reported with 0; NULL sources form one source; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    sizes = document_sizes(docs).checkpoint()
    targets = source_targets(sizes, weights, share, max_copies)
    taken = mix(sizes, targets).groupBy("doc_id", "text_key", "copy_no").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    by_source = targets.withColumnRenamed("source", "_s")
    return (
        sizes.join(by_source, F.col("source").eqNullSafe(F.col("_s")))
        .join(_renamed(taken).hint("merge"), _same_document(), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
    )


def _renamed(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({"doc_id": "_id", "text_key": "_key", "copy_no": "_no"})


def _same_document() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")) & (F.col("copy_no") == F.col("_no"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """The mixture as documents with the columns of ``docs``.

    A row appears once per copy of which the mixture takes words, and ``text`` holds the words
    taken, each with the white space that follows it.  A copy taken whole is unchanged.
    """
    shared_dir(docs.sparkSession)
    sizes = document_sizes(docs).checkpoint()
    flags = (
        mix(sizes, source_targets(sizes, weights, share, max_copies))
        .groupBy("doc_id", "text_key", "copy_no", "copy")
        .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("_taken"), F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("_spans"))
    )
    # The row travels as one column, so no name in it can clash.
    same = Window.partitionBy("doc_id", "text_key").orderBy("source")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "source", F.xxhash64("text").alias("text_key"))
    keyed = keyed.withColumn("copy_no", F.row_number().over(same))
    text, spans = F.col("_row.text"), F.col("_spans")
    pieces = F.split(text, f"(?<={SPACE})(?!{SPACE})")
    lead = F.when(text.rlike(f"^{SPACE}"), 1).otherwise(0)
    part = F.array_join(
        F.flatten(F.transform(spans, lambda s: F.slice(F.col("_pieces"), (s.from_word + 1 + F.col("_lead")).cast("int"), (s.to_word - s.from_word).cast("int")))), ""
    )
    joined = keyed.join(_renamed(flags).hint("merge"), _same_document()).withColumn("_whole", F.size(words(text)) == F.col("_taken"))
    cut = joined.withColumn("_pieces", F.when(~F.col("_whole"), pieces)).withColumn("_lead", lead)
    return cut.select(*[F.when(F.col("_whole"), text).otherwise(part).alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns])
