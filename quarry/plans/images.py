"""Image jobs: pixel tables, gray levels, seeded hold-out masks, low-rank approximation and
SVD imputation of the masked cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.images import (
    frame_checks,
    gray_level,
    impute_images,
    low_rank_images,
    mask_cells,
    repair_holes,
    unpack_pixels,
)
from quarry.operators.relational import split_valid
from quarry.session import job_dir
from quarry.sources.tables import read_table

MASK_SEED = 20240607
BLOCK_SIZE, ANCHOR_ROWS, ANCHORS_PER_ROW = 5, 20, 20
RANK, ITERATIONS, FILL = 10, 50, 127.0


def frames(spark: SparkSession, tables_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Valid image rows; images with a wrong data length or channel count are quarantined."""
    valid, bad = split_valid(read_table(spark, tables_dir, "photo_frames"), frame_checks(), reason="reason")
    if quarantine_to:
        bad.drop("data").write.mode("overwrite").parquet(quarantine_to)
    return valid


def image_pixel_unpack(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per pixel of every valid image with its red, green and blue bytes."""
    base = out_dir or job_dir(spark, "image_pixel_unpack", tables_dir)
    return unpack_pixels(frames(spark, tables_dir, quarantine_to=f"{base}/quarantine"))


def image_grayscale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gray level of every pixel: weighted sum rounded half away from zero (1 channel: the byte)."""
    px = unpack_pixels(frames(spark, tables_dir))
    # a one-channel pixel unpacks to equal red, green and blue; the weights then give the byte back
    gray = gray_level(F.col("red"), F.col("green"), F.col("blue"))
    return px.select("image_id", "r", "c", gray.alias("gray"))


def image_block_mask(spark: SparkSession, tables_dir: str, seed: int = MASK_SEED) -> DataFrame:
    """Cells blanked by 400 seeded 6x6 blocks per image (block size 5, inclusive bounds)."""
    return mask_cells(frames(spark, tables_dir), seed, BLOCK_SIZE, ANCHOR_ROWS, ANCHORS_PER_ROW)


def image_low_rank_approx(spark: SparkSession, tables_dir: str, rank: int = RANK) -> DataFrame:
    """Best rank-10 approximation of each valid image's gray matrix, per pixel."""
    return low_rank_images(frames(spark, tables_dir), rank).select("image_id", "r", "c", "value")


def image_svd_impute(
    spark: SparkSession, tables_dir: str, seed: int = MASK_SEED, out_dir: str | None = None
) -> DataFrame:
    """The imputation job: gray, mask seeded blocks, fill 127, refill 50 times from rank-10 SVDs.

    Writes the hold-out set (masked cells with their true gray level) and the imputed
    images, and returns the imputed images.
    """
    base = out_dir or job_dir(spark, "image_svd_impute", tables_dir)
    cells = impute_images(
        frames(spark, tables_dir), seed, BLOCK_SIZE, RANK, ITERATIONS, FILL, ANCHOR_ROWS, ANCHORS_PER_ROW
    ).persist()
    try:
        cells.where("was_missing").select("image_id", "r", "c", "gray").write.mode("overwrite").parquet(
            f"{base}/holdout"
        )
        cells.select("image_id", "r", "c", "value", "was_missing").write.mode("overwrite").parquet(
            f"{base}/imputed"
        )
    finally:
        cells.unpersist()
    return spark.read.parquet(f"{base}/imputed")


def image_impute_error(
    spark: SparkSession, tables_dir: str, seed: int = MASK_SEED, out_dir: str | None = None
) -> DataFrame:
    """Root mean squared error of the imputed cells against the hold-out set that the job wrote, per image."""
    base = out_dir or job_dir(spark, "image_impute_error", tables_dir)
    imputed = image_svd_impute(spark, tables_dir, seed, base).where("was_missing")
    held_out = spark.read.parquet(f"{base}/holdout")
    error = F.col("value") - F.col("gray")
    return imputed.join(held_out, ["image_id", "r", "c"]).groupBy("image_id").agg(
        F.count("*").alias("n_masked"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def repair_images(damaged: DataFrame, out_dir: str) -> DataFrame:
    """Refill the black holes of damaged images, write the repaired ones to ``out_dir`` and return them."""
    repair_holes(damaged, 0.0, RANK, ITERATIONS).write.mode("overwrite").parquet(out_dir)
    return damaged.sparkSession.read.parquet(out_dir)


_PIXELS_SQL = """
v as (select * from photo_frames
      where n_channels in (1, 3) and octet_length(data) = height * width * n_channels),
p as (select image_id, n_channels, data, width, unnest(range(height * width)) as k from v),
b as (select image_id, cast(k // width as int) as r, cast(k % width as int) as c, n_channels,
             ('0x' || substr(hex(data), 2 * (k * n_channels) + 1, 2))::int as b0,
             case when n_channels = 3 then ('0x' || substr(hex(data), 2 * (k * 3 + 1) + 1, 2))::int end as b1,
             case when n_channels = 3 then ('0x' || substr(hex(data), 2 * (k * 3 + 2) + 1, 2))::int end as b2
      from p)
"""

IMAGE_PIXEL_UNPACK_SQL = f"""
with {_PIXELS_SQL}
select image_id, r, c,
       case when n_channels = 3 then b2 else b0 end as red,
       case when n_channels = 3 then b1 else b0 end as green,
       b0 as blue
from b
"""

IMAGE_GRAYSCALE_SQL = f"""
with {_PIXELS_SQL}
select image_id, r, c,
       case when n_channels = 3 then round(0.2989 * b2 + 0.5870 * b1 + 0.1140 * b0)::double
            else b0::double end as gray
from b
"""
