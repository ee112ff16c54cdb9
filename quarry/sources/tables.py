"""Declared schemas of the raw input tables and a reader that enforces them.

Each table is stored as ``<tables_dir>/<name>.parquet``.  Reading with a declared
schema skips inference, fixes column types up front and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BANK_CONTACTS = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("credit_default", T.StringType()),
        T.StructField("balance", T.IntegerType()),
        T.StructField("housing", T.StringType()),
        T.StructField("loan", T.StringType()),
        T.StructField("contact", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("campaign", T.IntegerType()),
        T.StructField("pdays", T.IntegerType()),
        T.StructField("previous", T.IntegerType()),
        T.StructField("poutcome", T.StringType()),
        T.StructField("y", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

GRADE_RECORDS = T.StructType(
    [
        T.StructField("roll", T.StringType()),
        T.StructField("course", T.StringType()),
        T.StructField("grade", T.StringType()),
    ]
)

ATTRIBUTE_LINES = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

BAYES_LINES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

DIGIT_SCANS = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
    ]
)

DIGIT_LABELS = T.StructType(
    [T.StructField("scan_id", T.LongType()), T.StructField("label", T.DoubleType())]
)

SVM_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("label", T.DoubleType()),
    ]
)

PHOTO_FRAMES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "bank_contacts": BANK_CONTACTS,
    "grade_records": GRADE_RECORDS,
    "attribute_lines": ATTRIBUTE_LINES,
    "bayes_lines": BAYES_LINES,
    "digit_scans": DIGIT_SCANS,
    "digit_labels": DIGIT_LABELS,
    "svm_points": SVM_POINTS,
    "photo_frames": PHOTO_FRAMES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
