"""Hard negatives: for each anchor, rows of other labels that score nearly as high as its positives.

Candidates are written as Parquet blocks along a Hilbert curve, so that a block holds vectors that lie
close together.  Beside the vectors, a block has a zone map: the least and the greatest value of each
component.  With these intervals the score of an anchor with any vector of the block is bounded from
below and above.  A block is read only for anchors that have a window of scores its bounds touch.

Anchors and blocks meet in cells of bounded size, so neither a frequent label nor a dense region
loads one task, and each cell returns only the best few rows per window.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import mix
from quarry.llm.vectors import stack, to_matrix
from quarry.operators.relational import with_position
from quarry.session import shared_dir

POSITIVES = 5
NEGATIVES = 5
#: Least score of a negative, in percent of the positive's score.
PERCENT = 80
SCALE = 256
BLOCK = 1024
#: Anchors and blocks in a cell, at most.
CHUNK = 1 << 15
PART = 128
LEAST_PARTS = 16
_AXES, _BITS = 12, 5
_BEST = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
_BLOCKS = "block long, ids binary, labels binary, width long, kind string, codes binary, low array<long>, high array<long>"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole numbers below ``2 ** bits``."""
    x = cells.astype(np.uint64)
    n = x.shape[1]
    # Undo the turns and reflections of the curve, from the coarsest squares to the finest.
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i in range(n):
            set_ = (x[:, i] >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swap = np.where(set_, np.uint64(0), (x[:, 0] ^ x[:, i]) & below)
            x[:, 0] ^= np.where(set_, below, swap)
            x[:, i] ^= swap
    # From Gray code to a plain number, with the bits of all axes taken in turn.
    out, odd = np.zeros(len(x), np.uint64), np.zeros(len(x), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            odd ^= x[:, i] >> np.uint64(bit) & np.uint64(1)
            out = out << np.uint64(1) | odd
    return out


def _curve_key(x: np.ndarray) -> np.ndarray:
    """Place of each vector's direction on a curve through a few random projections."""
    signs = (mix(np.arange(x.shape[1] * _AXES, dtype=np.uint64)) & np.uint64(1)).astype(float).reshape(-1, _AXES) * 2 - 1
    length = np.sqrt((x * x).sum(axis=1))
    spread = x @ signs / np.where(length > 0, length, 1)[:, None]
    return hilbert_index(np.clip((spread + 2) * 2.0 ** (_BITS - 2), 0, 2**_BITS - 1), _BITS).astype(np.int64)


def _bytes(codes: np.ndarray) -> tuple[str, bytes]:
    """A matrix of whole numbers in the smallest type that holds them."""
    kind = next(t for t in ("<i2", "<i4", "<i8") if np.abs(codes).max(initial=0) <= np.iinfo(t).max)
    return kind, codes.astype(kind).tobytes()


def _coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that take part: their place on the curve and the whole numbers that scores are made of."""
    for batch in batches:
        x, whole = to_matrix(batch.column("embedding"))
        some = batch.filter(pa.array(whole))
        codes = np.clip(np.floor(x[whole] * SCALE), -(2.0**62), 2.0**62).astype(np.int64)
        packed = [_bytes(row) for row in codes]
        yield pa.RecordBatch.from_arrays(
            [*some.select(["vec_id", "label", "anchor"]).columns, pa.array(_curve_key(x[whole] / SCALE)), pa.array([k for k, _ in packed], pa.string()), pa.array([b for _, b in packed], pa.binary())],
            ["vec_id", "label", "anchor", "place", "kind", "codes"],
        )


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    kinds, codes = rows["kind"].to_pylist(), rows["codes"].to_pylist()
    if len(set(kinds)) == 1 and len({len(c) for c in codes}) == 1:
        return np.frombuffer(b"".join(codes), kinds[0]).reshape(len(codes), -1)
    return stack([np.frombuffer(c, k)[None].astype(np.int64) for k, c in zip(kinds, codes)]).astype(np.int64)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the order of the curve to blocks with their zone maps."""
    base = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            codes = _matrix(rows).astype(np.int64)
            kind, packed = _bytes(codes)
            ids, labels = (rows[c].to_numpy().tobytes() for c in ("vec_id", "label"))
            values = [base, ids, labels, codes.shape[1], kind, packed, codes.min(axis=0), codes.max(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in _BLOCKS.split(", ")])
            base += 1


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` with all rows of ``b``; they must fit 64 bits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def bounds(a: np.ndarray, zones: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each anchor in each block, by its zone map."""
    low, high = (stack([np.array(z, np.int64)[None] for z in zones[c].to_pylist()]).astype(np.int64) for c in ("low", "high"))
    plus, minus = np.maximum(a, 0), np.minimum(a, 0)
    return dots(plus, low) + dots(minus, high), dots(plus, high) + dots(minus, low)


def _best(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` best rows of each group, higher scores and then smaller ids first."""
    order = np.lexsort((ids, -scores, group))
    sorted_ = group[order]
    first = np.searchsorted(sorted_, sorted_)
    return order[np.arange(len(order)) - first < k]


def _read(blocks: pa.Table, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(blocks[c][i].as_buffer(), np.int64) for c in ("ids", "labels"))
    return ids, labels, np.frombuffer(blocks["codes"][i].as_buffer(), blocks["kind"][i].as_py()).reshape(len(ids), -1)


def _positives(k: int) -> Callable:
    """The best rows of each anchor's own label in a cell."""

    def run(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        if not len(anchors) or not len(blocks):
            return _table([np.zeros(0, np.int64)] * 3)
        a, own, label = _matrix(anchors), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        upper = bounds(a, blocks)[1]
        held = [np.zeros(0, np.int64)] * 3
        least = np.full(len(a), np.iinfo(np.int64).min)
        for i in np.argsort(-upper.max(axis=0), kind="stable"):
            need = np.flatnonzero(upper[:, i] >= least)
            if not len(need):
                continue
            ids, labels, codes = _read(blocks, i)
            for some in np.array_split(need, -(-len(need) // 2048)):
                scores = dots(a[some], codes)
                r, c = np.nonzero((labels == label[some][:, None]) & (ids != own[some][:, None]) & (scores >= least[some][:, None]))
                held = [np.concatenate(x) for x in zip(held, (some[r], ids[c], scores[r, c]))]
            keep = _best(*held, k)
            held = [x[keep] for x in held]
            full = np.flatnonzero(np.bincount(held[0], minlength=len(a)) == k)
            worst = np.full(len(a), np.iinfo(np.int64).max)
            np.minimum.at(worst, held[0], held[2])
            least[full] = worst[full]
        return _table([own[held[0]], held[1], held[2]])

    return run


def _table(columns: list[np.ndarray]) -> pa.Table:
    return pa.table(dict(zip([c.split()[0] for c in _BEST.split(", ")], columns)))


def _windows(anchors: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window as its anchor's row, and the least and greatest score allowed, which are whole numbers."""
    scores = anchors["scores"].to_pylist()
    top = np.array([s for row in scores for s in row], np.int64)
    return np.repeat(np.arange(len(scores)), [len(s) for s in scores]), -(-percent * top // 100), top


def _needed(anchors: pa.Table, zones: pa.Table, percent: int) -> np.ndarray:
    """Which windows each block's bounds touch."""
    row, low, top = _windows(anchors, percent)
    least, greatest = bounds(_matrix(anchors), zones)
    return (greatest[row] >= low[:, None]) & (least[row] <= top[:, None]) & (low <= top)[:, None]


def _choose(percent: int) -> Callable:
    """The blocks that any window of a cell must read, told from the zone maps alone."""

    def run(anchors: pa.Table, zones: pa.Table) -> pa.Table:
        some = _needed(anchors, zones, percent).any(axis=0) if len(anchors) and len(zones) else np.zeros(len(zones), bool)
        return zones.filter(pa.array(some)).select(["cell", "block"])

    return run


def _negatives(k: int, percent: int) -> Callable:
    """The best rows of other labels in each window of a cell."""

    def run(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        if not len(anchors) or not len(blocks):
            return _table([np.zeros(0, np.int64)] * 5)
        a, own, label = _matrix(anchors), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        row, low, top = _windows(anchors, percent)
        needed = _needed(anchors, blocks, percent)
        held = [np.zeros(0, np.int64)] * 3
        for i in range(len(blocks)):
            ids, labels, codes = _read(blocks, i)
            windows = np.flatnonzero(needed[:, i])
            for some in np.array_split(windows, -(-len(windows) // 2048)) if len(windows) else []:
                readers, at = np.unique(row[some], return_inverse=True)
                scores = dots(a[readers], codes)
                other = labels != label[readers][:, None]
                w, c = np.nonzero(other[at] & (scores[at] >= low[some][:, None]) & (scores[at] <= top[some][:, None]))
                found = [some[w], ids[c], scores[at[w], c]]
                keep = _best(*found, k)
                held = [np.concatenate([x, y[keep]]) for x, y in zip(held, found)]
            keep = _best(*held, k)
            held = [x[keep] for x in held]
        positive = np.array([p for ids in anchors["positives"].to_pylist() for p in ids], np.int64)
        return _table([own[row[held[0]]], positive[held[0]], top[held[0]], held[1], held[2]])

    return run


def mine(
    vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = PERCENT
) -> DataFrame:
    """Hard negatives of the rows of ``vectors(vec_id, label, embedding)`` for which ``anchor`` holds.

    A row's score is its inner product with the anchor, on components floored to steps of 1/256.  An
    anchor's positives are its ``positives`` best other rows of the same label.  For each, the
    ``negatives`` best rows of other labels are returned that score no more than the positive and at least
    ``percent`` of it; ties go to smaller ids.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows take no part if the id, label or vector is NULL or a component is NULL, NaN or infinite.  Of
    rows that repeat an id the one with the smallest vector counts.  A shorter vector counts as if
    zeros followed.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    files = f"{shared_dir(spark)}/negatives-{uuid.uuid4().hex}"
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("embedding", F.col("label").cast("long").alias("label"), anchor.alias("anchor")).alias("row"))
    given = given.filter("vec_id is not null and row.label is not null and row.embedding is not null").groupBy("vec_id").agg(F.min("row").alias("row"))
    coded = given.select("vec_id", "row.*").mapInArrow(_coded, "vec_id long, label long, anchor boolean, place long, kind string, codes binary")
    coded.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").write.parquet(f"{files}/rows")
    coded = spark.read.parquet(f"{files}/rows")
    coded.drop("anchor").mapInArrow(_blocks, _BLOCKS).write.parquet(f"{files}/blocks")
    blocks = spark.read.parquet(f"{files}/blocks")

    anchors = with_position(coded.filter("anchor").drop("anchor"), ["place", "vec_id"]).withColumn("chunk", F.expr(f"(position - 1) div {CHUNK}"))
    chunks = anchors.agg(F.coalesce(F.max("chunk"), F.lit(-1))).first()[0] + 1
    parts = max(LEAST_PARTS, -(-blocks.count() // PART))

    def to_cells(anchors: DataFrame) -> DataFrame:
        part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        return anchors.withColumn("part", part).withColumn("cell", F.col("chunk") * parts + F.col("part"))

    def spread(blocks: DataFrame) -> DataFrame:
        chunk = F.explode(F.sequence(F.lit(0), F.lit(max(chunks, 1) - 1)))
        return blocks.withColumn("chunk", chunk).withColumn("cell", F.col("chunk") * parts + F.pmod(F.xxhash64("block"), F.lit(parts)))

    def meet(anchors: DataFrame, blocks: DataFrame, run: Callable, schema: str) -> DataFrame:
        return to_cells(anchors).groupBy("cell").cogroup(blocks.groupBy("cell")).applyInArrow(run, schema)

    def best(found: DataFrame, of: list[str], row: str, k: int) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc(f"{row}_score"), f"{row}_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    wanted = meet(anchors, spread(blocks), _positives(positives), "anchor_id long, positive_id long, positive_score long")
    pairs = best(wanted, ["anchor_id"], "positive", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("p"))
    windows = anchors.join(pairs, F.col("vec_id") == F.col("anchor_id")).select(
        *anchors.columns, F.col("p.positive_id").alias("positives"), F.col("p.positive_score").alias("scores")
    )
    windows = windows.checkpoint()
    chosen = meet(windows, spread(blocks.select("block", "width", "low", "high")), _choose(percent), "cell long, block long")
    found = meet(windows, chosen.join(blocks, "block"), _negatives(negatives, percent), _BEST)
    return best(found, ["anchor_id", "positive_id", "positive_score"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
