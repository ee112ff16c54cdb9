"""Find rows of documents again by id and text, whatever other columns they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_row() -> Column:
    """Whether a row aliased ``_docs`` is the one that ``doc_id, text_key`` of ``_found`` names."""
    return F.col("_docs.doc_id").eqNullSafe(F.col("_found.doc_id")) & (F.xxhash64(F.col("_docs.text")) == F.col("_found.text_key"))


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``gone(doc_id, text_key)``; NULL ids are equal."""
    return docs.alias("_docs").join(gone.select("doc_id", "text_key").alias("_found"), same_row(), "left_anti")
