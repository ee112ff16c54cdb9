"""Decoded images as Spark rows: validation, pixel unpacking, gray levels, seeded block masks,
and per-image low-rank approximation and imputation.

An image row carries its raw bytes (row by row, then column, then channel; colour
in blue, green, red order).  Every step that needs the whole image works inside
the task that holds the row, with NumPy on Arrow batches, so no pixel is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.lowrank import rank_k_approx, svd_impute

# Luminance weights of red, green and blue, in ten-thousandths (0.2989, 0.5870, 0.1140).
GRAY_WEIGHTS = (2989, 5870, 1140)


def frame_checks() -> list:
    """Named checks of an image row: channel count and data length."""
    return [
        ("channels", F.col("n_channels").isin(1, 3)),
        ("data length", F.length("data") == F.col("height") * F.col("width") * F.col("n_channels")),
    ]


def gray_level(red: Column, green: Column, blue: Column) -> Column:
    """``round(0.2989 r + 0.5870 g + 0.1140 b)`` with halves away from zero, as a double.

    Computed exactly in integers (weights in ten-thousandths), so a level that is
    exactly half-way is never pushed to the wrong side by binary rounding.
    """
    wr, wg, wb = GRAY_WEIGHTS
    scaled = F.lit(wr) * red + F.lit(wg) * green + F.lit(wb) * blue
    return F.floor((scaled + F.lit(5000)) / F.lit(10000)).cast("double")


def _with_pixels(frames: DataFrame) -> DataFrame:
    """Images of at least one pixel; the others have no cells."""
    return frames.where("height > 0 and width > 0")


def gray_matrix(buf: bytes, h: int, w: int, ch: int) -> np.ndarray:
    px = np.frombuffer(buf, dtype=np.uint8).reshape(h, w, ch).astype(np.int64)
    if ch == 1:
        return px[:, :, 0].astype(np.float64)
    wr, wg, wb = GRAY_WEIGHTS
    scaled = wr * px[:, :, 2] + wg * px[:, :, 1] + wb * px[:, :, 0]
    return ((scaled + 5000) // 10000).astype(np.float64)


PIXEL_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("red", T.IntegerType()),
        T.StructField("green", T.IntegerType()),
        T.StructField("blue", T.IntegerType()),
    ]
)


def _unpack(batches):
    for batch in batches:
        d = batch.to_pydict()
        for iid, h, w, ch, buf in zip(d["image_id"], d["height"], d["width"], d["n_channels"], d["data"]):
            px = np.frombuffer(buf, dtype=np.uint8).reshape(h, w, ch).astype(np.int32)
            rr, cc = np.divmod(np.arange(h * w, dtype=np.int32), w)
            if ch == 1:
                red = green = blue = px[:, :, 0].ravel()
            else:
                blue, green, red = px[:, :, 0].ravel(), px[:, :, 1].ravel(), px[:, :, 2].ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(h * w, iid, dtype=np.int64)), pa.array(rr), pa.array(cc),
                 pa.array(red), pa.array(green), pa.array(blue)],
                schema=pa.schema([(f.name, pa.int64() if f.name == "image_id" else pa.int32()) for f in PIXEL_SCHEMA.fields]),
            )


def unpack_pixels(frames: DataFrame) -> DataFrame:
    """One row per pixel of each (valid) image: ``image_id, r, c, red, green, blue``."""
    src = frames.select("image_id", "height", "width", "n_channels", "data")
    return src.mapInArrow(_unpack, PIXEL_SCHEMA)


def block_anchors(seed: int, rows: int = 20, per_row: int = 20) -> Column:
    """Seeded anchors of one image: ``rows`` distinct rows, each with ``per_row`` distinct columns.

    Choices rank candidate indices by a hash of (seed, image, index), so they depend
    only on the seed and the image, never on partitioning or row order.
    """
    s = F.lit(seed)
    chosen_rows = F.slice(
        F.array_sort(
            F.transform(
                F.sequence(F.lit(0), F.col("height") - 1),
                lambda r: F.struct(F.xxhash64(s, F.col("image_id"), F.lit("row"), r).alias("k"), r.alias("v")),
            )
        ),
        1,
        rows,
    )

    def cols_of(a: Column) -> Column:
        ranked = F.array_sort(
            F.transform(
                F.sequence(F.lit(0), F.col("width") - 1),
                lambda c: F.struct(F.xxhash64(s, F.col("image_id"), F.lit("col"), a, c).alias("k"), c.alias("v")),
            )
        )
        return F.transform(F.slice(ranked, 1, per_row), lambda e: F.struct(a.alias("a"), e["v"].alias("b")))

    return F.flatten(F.transform(chosen_rows, lambda e: cols_of(e["v"])))


def mask_cells(frames: DataFrame, seed: int, block_size: int = 5, rows: int = 20, per_row: int = 20) -> DataFrame:
    """Distinct cells covered by the seeded blocks: rows a..a+size, columns b..b+size, clipped."""
    anchors = _with_pixels(frames).select("image_id", "height", "width", F.explode(block_anchors(seed, rows, per_row)).alias("_a"))
    cells = anchors.select(
        "image_id",
        F.explode(F.sequence(F.col("_a.a"), F.least(F.col("_a.a") + block_size, F.col("height") - 1))).alias("r"),
        "_a.b",
        "width",
    ).select(
        "image_id", "r",
        F.explode(F.sequence(F.col("b"), F.least(F.col("b") + block_size, F.col("width") - 1))).alias("c"),
    )
    return cells.select("image_id", F.col("r").cast("int"), F.col("c").cast("int")).distinct()


CELL_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("was_missing", T.BooleanType()),
        T.StructField("gray", T.DoubleType()),
    ]
)


def _cells_batch(iid, x: np.ndarray, value: np.ndarray, missing: np.ndarray) -> pa.RecordBatch:
    h, w = x.shape
    rr, cc = np.divmod(np.arange(h * w, dtype=np.int32), w)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(h * w, iid, dtype=np.int64)), pa.array(rr), pa.array(cc),
         pa.array(value.ravel()), pa.array(missing.ravel()), pa.array(x.ravel())],
        names=[f.name for f in CELL_SCHEMA.fields],
    )


def _low_rank(batches, rank: int):
    for batch in batches:
        d = batch.to_pydict()
        for iid, h, w, ch, buf in zip(d["image_id"], d["height"], d["width"], d["n_channels"], d["data"]):
            x = gray_matrix(buf, h, w, ch)
            yield _cells_batch(iid, x, rank_k_approx(x, rank), np.zeros(x.shape, dtype=bool))


def low_rank_images(frames: DataFrame, rank: int = 10) -> DataFrame:
    """Best rank-``rank`` approximation of each image's gray matrix (no centring), per pixel."""
    src = _with_pixels(frames).select("image_id", "height", "width", "n_channels", "data")
    return src.mapInArrow(lambda it: _low_rank(it, rank), CELL_SCHEMA).drop("was_missing")


def _impute(batches, block_size: int, rank: int, iterations: int, fill: float):
    for batch in batches:
        d = batch.to_pydict()
        for iid, h, w, ch, buf, anchors in zip(
            d["image_id"], d["height"], d["width"], d["n_channels"], d["data"], d["_anchors"]
        ):
            x = gray_matrix(buf, h, w, ch)
            missing = np.zeros((h, w), dtype=bool)
            for a in anchors:
                missing[a["a"] : min(a["a"] + block_size, h - 1) + 1, a["b"] : min(a["b"] + block_size, w - 1) + 1] = True
            value = svd_impute(x, missing, rank, iterations, fill)
            yield _cells_batch(iid, x, value, missing)


def impute_images(
    frames: DataFrame,
    seed: int,
    block_size: int = 5,
    rank: int = 10,
    iterations: int = 50,
    fill: float = 127.0,
    rows: int = 20,
    per_row: int = 20,
) -> DataFrame:
    """Mask seeded blocks of each gray image, fill with ``fill`` and refill the blanks from
    rank-``rank`` approximations ``iterations`` times.

    Returns ``image_id, r, c, value, was_missing, gray`` where ``gray`` is the original level.
    The mask is the same as :func:`mask_cells` for the same seed.
    """
    src = _with_pixels(frames).select(
        "image_id", "height", "width", "n_channels", "data", block_anchors(seed, rows, per_row).alias("_anchors")
    )
    return src.mapInArrow(lambda it: _impute(it, block_size, rank, iterations, fill), CELL_SCHEMA)


def _repair(batches, hole: float, rank: int, iterations: int):
    for batch in batches:
        d = batch.to_pydict()
        for iid, h, w, ch, buf in zip(d["image_id"], d["height"], d["width"], d["n_channels"], d["data"]):
            x = gray_matrix(buf, h, w, ch)
            missing = x == hole
            value = np.full(x.shape, np.nan) if missing.all() else svd_impute(x, missing, rank, iterations, x[~missing].mean())
            cells = _cells_batch(iid, x, value, missing)
            if missing.all():
                cells = cells.set_column(3, "value", pa.nulls(x.size, pa.float64()))
            yield cells


def repair_holes(frames: DataFrame, hole: float = 0.0, rank: int = 10, iterations: int = 50) -> DataFrame:
    """Refill the cells of each gray image that have the level ``hole``, which marks a missing value.

    A hole begins as the mean of its image's other cells and is then taken from the rank-``rank``
    approximation ``iterations`` times.  Returns ``image_id, r, c, value, was_missing``; an image
    of holes alone has NULL values.
    """
    src = _with_pixels(frames).select("image_id", "height", "width", "n_channels", "data")
    return src.mapInArrow(lambda it: _repair(it, hole, rank, iterations), CELL_SCHEMA).drop("gray")


def read_images(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Image files of a folder as ``(images, unreadable)``.

    ``images`` has ``origin, height, width, n_channels, mode, data`` with the decoded bytes row by row, then
    column, then channel, colours in blue, green, red order.  ``unreadable`` has the ``origin`` of files that hold no image
    or a broken one.  Spark's file sources leave out files of no bytes, so these are in neither.
    """
    origin = F.col("_metadata.file_path").alias("origin")
    found = spark.read.format("image").option("ignoreCorruptFiles", True).load(path).select("image.*", origin.alias("_file"))
    images = found.where("height > 0").drop("origin").withColumnsRenamed({"nChannels": "n_channels", "_file": "origin"})
    # Only the names are read here, not the files.
    names = spark.read.format("binaryFile").load(path).select(origin)
    return images.select("origin", "height", "width", "n_channels", "mode", "data"), names.join(images.select("origin"), "origin", "left_anti")
