"""From raw documents to training tokens: the stages, in order, and a function to run them.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before
it kept.  ``run`` writes every stage's result as Parquet in the shared folder and reads it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, jaccard_join, mixing, quality_rules, token_files
from quarry.llm.queries import default_tokenizer
from quarry.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    return quality_rules.keep_good(docs, quality_rules.trusted_ids(spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return jaccard_join.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the proportions of the mixture: repeated, whole, in part, or left out.

    ``n_chars``, where the documents have it, is counted again.
    """
    mixed = mixing.mix_documents(docs)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files; return ``doc_id, start, ids`` as read from them."""
    files = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(docs, default_tokenizer(), files)
    return token_files.read_documents(spark, files)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet`` and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
