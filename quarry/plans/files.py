"""Jobs that load a user's own files, so that the other jobs can run on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.images import read_images
from quarry.plans.bank import balance_stats_of
from quarry.plans.digits import RIDGE_LAMBDA, ridge_evaluate
from quarry.sources.sinks import write_report
from quarry.sources.tables import BANK_CONTACTS
from quarry.sources.text import read_matrix, read_records

#: Fields of a bank file, in order; ``default`` is named ``credit_default`` in the tables.
BANK_FILE = [
    "contact_id", "age", "job", "marital", "education", "credit_default", "balance", "housing", "loan",
    "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y",
]


def load_bank_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Typed rows of a semicolon-separated bank file or folder, values as they stand in the file.

    Writes beside them, in ``out_dir``: the malformed records with their reason (``quarantine``) and the
    balance statistics per age of the loaded rows (``balance_stats_by_age``).
    """
    rows, bad = read_records(spark, path, T.StructType([BANK_CONTACTS[c] for c in BANK_FILE]), f"{out_dir}/records")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    write_report(balance_stats_of(rows), f"{out_dir}/balance_stats_by_age", ["age"])
    return rows


def load_image_folder(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Decoded images of a folder whose files are named by their number, such as ``17.png``.

    Writes the names of files that hold no image to ``quarantine`` in ``out_dir``.
    """
    images, bad = read_images(spark, path)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    number = F.regexp_extract("origin", r"(-?[0-9]+)[.][^./]*$", 1).cast("long")
    return images.select(number.alias("image_id"), "height", "width", "n_channels", "data")


def load_digit_files(spark: SparkSession, texts: dict[str, tuple[str, str]], out_dir: str) -> DataFrame:
    """Digit scans and labels that stand in separate texts without ids, matched line by line.

    ``texts`` has, per dataset, the scan text (one scan a line) and the label text (one label a line); each is a file
    or a folder of files that follow each other by name.  Texts of unequal length are refused with
    ``ValueError``.  The ridge evaluation of the loaded rows is written to ``ridge_evaluation`` in ``out_dir``.
    """
    parts = []
    for dataset, (scan_text, label_text) in texts.items():
        scans, labels = read_matrix(spark, scan_text), read_matrix(spark, label_text)
        n_scans, n_labels = scans.count(), labels.count()
        if n_scans != n_labels:
            raise ValueError(f"{dataset}: {n_scans} scans, but {n_labels} labels")
        labels = labels.select("row_id", F.get("values", F.lit(0)).alias("label"))
        parts.append(scans.join(labels, "row_id").select(F.lit(dataset).alias("dataset"), F.col("row_id").alias("line_no"), "label", F.col("values").alias("pixels")))
    reduce(DataFrame.unionAll, parts).write.mode("overwrite").parquet(f"{out_dir}/scans")
    rows = spark.read.parquet(f"{out_dir}/scans")
    ridge_evaluate(rows, [RIDGE_LAMBDA]).write.mode("overwrite").parquet(f"{out_dir}/ridge_evaluation")
    return rows
