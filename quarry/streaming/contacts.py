"""Structured Streaming jobs over bank contacts: upsert into the clean table, and running
per-age balance statistics.

Both read the contact table as a file stream, keep their progress in a checkpoint
under the shared folder, and run with an ``availableNow`` trigger by default, so a
call processes whatever arrived since the last run and stops.  A restart resumes
from the checkpoint: finished batches are never re-applied, and a batch that was
cut off is replayed with the same input, which both sinks absorb (each batch of
contacts has its own folder, the statistics table is rewritten whole).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.bank import CONTACT_COLUMNS, clean_text_columns, contact_checks
from quarry.operators.relational import first_failure
from quarry.session import job_dir
from quarry.sources.tables import BANK_CONTACTS, table_path


def contact_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The contact table as a stream of newly arrived files, with its declared schema."""
    reader = spark.readStream.schema(BANK_CONTACTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, "bank_contacts")
    if "://" not in path and os.path.isfile(path):
        # a table stored as a single file: watch its folder for files of that name
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(query_builder, trigger_once: bool = True):
    q = query_builder.trigger(availableNow=True).start() if trigger_once else query_builder.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _keep_state_on_disk(spark: SparkSession) -> None:
    """State with one entry per contact outgrows memory, so it goes to RocksDB."""
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)


def write_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    """Clean and validate one micro-batch of new contacts and write it to folders of its own.

    Nothing written before is touched, and a batch that is replayed after a failure replaces only
    what it had left behind itself.
    """
    cleaned = clean_text_columns(batch.select(*CONTACT_COLUMNS))
    flagged = cleaned.withColumn("failed_column", first_failure(contact_checks())).persist()
    try:
        bad = F.col("failed_column").isNotNull()
        flagged.where(bad).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        flagged.where(~bad).drop("failed_column").write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    finally:
        flagged.unpersist()


def contacts_stream_upsert(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream contacts in arrival order into the clean table, one row per contact_id.

    Copies of a contact are identical, so the first to arrive is kept and streaming state
    remembers its id.  Returns the table after all available input is consumed.
    """
    base = out_dir or job_dir(spark, "contacts_stream_upsert", tables_dir)
    target, quarantine = f"{base}/contacts", f"{base}/quarantine"
    _keep_state_on_disk(spark)
    stream = contact_stream(spark, tables_dir, max_files_per_trigger).dropDuplicates(["contact_id"])
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, target, quarantine)).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    _run(writer)
    return spark.read.schema(BANK_CONTACTS).parquet(target).select(*CONTACT_COLUMNS)


def _write_stats(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(path)


def streaming_balance_stats_by_age(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-age balance statistics kept current as contacts stream in; late rows included.

    Contacts are de-duplicated on ``contact_id`` in streaming state (no watermark, so
    no row is ever dropped for arriving late), then aggregated per age; the state
    holds max, min, sum and count, so the truncated average is exact at any time.
    """
    base = out_dir or job_dir(spark, "streaming_balance_stats_by_age", tables_dir)
    stats_path = f"{base}/stats"
    stream = contact_stream(spark, tables_dir, max_files_per_trigger).select("contact_id", "age", "balance")
    _keep_state_on_disk(spark)
    per_age = (
        stream.where(F.col("age").isNotNull() & F.col("balance").isNotNull())
        .dropDuplicates(["contact_id"])
        .groupBy("age")
        .agg(
            F.max("balance").alias("max_balance"),
            F.min("balance").alias("min_balance"),
            F.sum(F.col("balance").cast("long")).alias("sum_balance"),
            F.count("balance").alias("n"),
        )
    )
    writer = (
        per_age.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: _write_stats(df, bid, stats_path))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    _run(writer)
    stats = spark.read.parquet(stats_path)
    return stats.select(
        "age",
        F.col("max_balance").cast("int").alias("max_balance"),
        F.col("min_balance").cast("int").alias("min_balance"),
        F.expr("sum_balance div n").cast("long").alias("avg_balance"),
    )
