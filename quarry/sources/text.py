"""Readers for raw delimited and numeric text files (headerless lines, CSV with header, matrices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import with_position

# A plain decimal or scientific-notation number, as written in numeric text matrices.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ";", quote: str = '"'
) -> DataFrame:
    """Headerless delimited lines, fields taken by position into ``schema``; bad lines fail the job."""
    return spark.read.schema(schema).csv(path, sep=sep, quote=quote, header=False, mode="FAILFAST")


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A CSV file with a header line, column types inferred from the data (one extra scan)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_records(spark: SparkSession, path: str, schema: T.StructType, staged: str, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Records of delimited files with a header line, as ``(rows, malformed)``.

    Fields are taken by position.  Text may stand in double quotes and then hold separators, line breaks and
    doubled quotes; a quoted empty field is empty text, an unquoted one is NULL.  A record with
    too few or too many fields, or a number that can't be read, is malformed: it comes with its text as ``record``
    and a ``reason``.  A record may span lines, so a file is read by one task: give large data as several files.

    The files are parsed once, and the result is kept in the folder ``staged``.
    """
    given = T.StructType([*schema.fields, T.StructField("_record", T.StringType())])
    # No field of a text file holds the character NUL, so only an unquoted empty field becomes NULL.
    options = {"sep": sep, "header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "\0", "emptyValue": ""}
    parsed = spark.read.schema(given).csv(path, mode="PERMISSIVE", columnNameOfCorruptRecord="_record", **options)
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.schema(given).parquet(staged)
    bad = F.col("_record").isNotNull()
    last = F.col(schema.names[-1])
    reason = F.when(last.isNull(), "field missing or unreadable").otherwise("field unreadable or too many")
    return parsed.where(~bad).drop("_record"), parsed.where(bad).select(*schema.names, F.col("_record").alias("record"), reason.alias("reason"))


def split_numbers(line: F.Column) -> F.Column:
    """Trim a line (carriage returns included) and split it on runs of white space."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+")
    )


def parse_numbers(tokens: F.Column) -> F.Column:
    """Tokens to doubles; an unreadable token becomes NULL so callers can quarantine the line."""
    return F.transform(
        tokens, lambda t: F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Numeric text matrix to ``row_id long, values array<double>``, row ids 0-based in file order.

    Lines are numbered with a distributed position (file, block, offset within block),
    so no single task sees the whole file.
    """
    lines = spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = with_position(lines, ["_file", "_block", "_seq"], name="_pos")
    return numbered.select(
        (F.col("_pos") - 1).alias("row_id"),
        parse_numbers(split_numbers(F.col("value"))).alias("values"),
    )
