"""Jobs over the corpus tables: each applies one operator to a whole table and reports per document.

Every job takes ``(spark, tables_dir)`` and reads ``<tables_dir>/documents.parquet`` and, where
named, ``benchmark`` or ``labels`` beside it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    mixing,
    quality_rules,
    quality_votes,
    repeats,
    token_files,
    vector_links,
)
from quarry.session import shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Whether a document is held out: a fixed share of ids, told by their checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 2, F.lit(False))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat ten-word windows of benchmark items, and which items."""
    found = decontamination.find_windows(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a hierarchical Pitman-Yor model of six documents in seven."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _fold(7).alias("held_out"))
    return language_model.train_and_score(docs)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface counts, likelihood ratio against trusted text, and verdict for each document."""
    trusted = quality_rules.trusted_ids(_table(spark, tables_dir, "labels"))
    found = quality_rules.score_documents(_table(spark, tables_dir, "documents"), trusted)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept", "mean_log_ratio")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, at a Jaccard similarity of 0.8."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by the votes of labelled neighbours; a quarter of the ids is held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").filter(~_fold(4)).select("doc_id", F.col("quality").alias("label"))
    scored = quality_votes.score(docs, quality_votes.fit(docs, labels))
    return scored.select("doc_id", _fold(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document left when passages of 50 bytes and more of earlier documents are cut."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixture_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mixture of all sources takes of each document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report where each document's ids lie."""
    files = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, tables_dir, "documents"), default_tokenizer(), files)
    return token_files.read_documents(spark, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the others; a quarter of the ids is held out."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.fit(docs.filter(~_fold(4))))
    return found.select("doc_id", _fold(4).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 and more, and the component of each vector."""
    return vector_links.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))
