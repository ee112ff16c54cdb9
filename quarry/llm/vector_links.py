"""Near-duplicate vectors: every pair compared, in tiles of int8 codes with proven error bounds.

A unit vector x is coded as ``scale * codes`` with whole numbers of 8 bits, and e = |x - scale * codes|
is kept with it.  For two vectors the true cosine then differs from the coded one by at most
(1 + e_x)(1 + e_y) - 1.  Most pairs are thereby proven to lie below the threshold, or above it.
Only the vectors of pairs that neither bound decides are fetched in full, and only those pairs are
computed in double precision.

Vectors are dealt to groups of bounded size whatever their values, and a task compares two groups.  So
copies, however many, load no task more than others.  A task returns one row per linked vector with
its number of links and the first vector of its cluster there, never the pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import mix
from quarry.llm.components import connected_components
from quarry.llm.vectors import stack, to_matrix
from quarry.session import shared_dir

THRESHOLD = 0.95
#: Vectors in a group; a task holds two groups of codes.
GROUP = 1 << 17
#: Groups that small tables are cut into, to keep all cores busy.
LEAST_GROUPS = 8
TILE = 1024
_SALTS = 16
_LINKS = "cell long, vec_id long, n long, root long, unsure boolean"


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, scales and the lengths of the errors of unit vectors."""
    scale = np.abs(x).max(axis=1, initial=0) / 127
    codes = np.rint(x / scale[:, None])
    return codes.astype(np.int8), scale, np.sqrt(((x - codes * scale[:, None]) ** 2).sum(axis=1))


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows must not be zero."""
    x = x / np.abs(x).max(axis=1, initial=0)[:, None]
    return x / np.sqrt((x * x).sum(axis=1))[:, None]


def _group(ids: np.ndarray, groups: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors that can be compared, with their codes."""
    for batch in batches:
        x, _ = to_matrix(batch.column("embedding"))
        some = np.flatnonzero(x.any(axis=1))
        codes, scale, error = quantise(unit_rows(x[some]))
        rows = batch.take(pa.array(some))
        coded = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale), pa.array(error)]
        yield pa.RecordBatch.from_arrays([*rows.columns, *coded], ["vec_id", "embedding", "codes", "scale", "error"])


class _Side:
    """The coded vectors of one group."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, scale: np.ndarray, error: np.ndarray, full: np.ndarray | None = None):
        self.ids, self.codes, self.scale, self.margin, self.full = ids, codes, scale, 1 + error, full

    @classmethod
    def of_rows(cls, rows: pa.Table | pa.RecordBatch) -> _Side:
        codes = stack([np.frombuffer(c, np.int8)[None] for c in rows["codes"].to_pylist()]).astype(np.int8)
        return cls(rows["vec_id"].to_numpy(), codes, rows["scale"].to_numpy(), rows["error"].to_numpy())

    @classmethod
    def of_packed(cls, packed: pa.Table) -> _Side:
        ids, scale, error = (np.frombuffer(b"".join(packed[c].to_pylist()), t) for c, t in (("ids", np.int64), ("scales", float), ("errors", float)))
        codes = [np.frombuffer(c, np.int8).reshape(-1, w) for c, w in zip(packed["codes"].to_pylist(), packed["width"].to_pylist())]
        return cls(ids, stack(codes).astype(np.int8), scale, error)

    def coded(self, width: int) -> np.ndarray:
        """Single-precision rows whose products are the coded cosine's upper bound, plus 1."""
        out = np.zeros((len(self.ids), width + 1), np.float32)
        out[:, : self.codes.shape[1]] = self.codes * self.scale[:, None]
        out[:, -1] = self.margin
        return out


def _pack(groups: int) -> Callable:
    """Coded vectors to one row for each group in a batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            side = _Side.of_rows(batch)
            group = _group(side.ids, groups)
            for g in np.unique(group):
                at = group == g
                packed = [side.ids[at], side.codes[at], side.scale[at], side.margin[at] - 1]
                row = {"group": g, "width": side.codes.shape[1], **{c: x.tobytes() for c, x in zip(("ids", "codes", "scales", "errors"), packed)}}
                yield pa.RecordBatch.from_pylist([row])

    return run


def _decide(a: _Side, b: _Side, rows: np.ndarray, cols: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are proven to be linked, and which the codes leave open.

    Products of codes are whole numbers, exact in double precision in any order of summation, so a
    pair gets the same answer wherever it is decided.
    """
    width = min(a.codes.shape[1], b.codes.shape[1])
    dots = a.codes[rows, :width].astype(np.float64) @ b.codes[cols, :width].astype(np.float64).T
    coded = dots * (a.scale[rows][:, None] * b.scale[cols][None, :])
    margin = a.margin[rows][:, None] * b.margin[cols][None, :] - 1 + 1e-12
    sure = coded - margin >= threshold
    return sure, (coded + margin >= threshold) & ~sure


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the clusters of ``a[i]`` and ``b[i]``; ``labels`` names each cluster by its first member."""
    while True:
        x, y = labels[a], labels[b]
        if np.array_equal(x, y):
            return
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up


def _connect(labels: np.ndarray, rows: np.ndarray, cols: np.ndarray, linked: np.ndarray) -> None:
    """Join the clusters of all linked pairs of a tile; each turn at least halves those left apart."""
    while True:
        apart = linked & (labels[rows][:, None] != labels[cols][None, :])
        r, c = np.flatnonzero(apart.any(axis=1)), np.flatnonzero(apart.any(axis=0))
        if not len(r):
            return
        merge(labels, np.concatenate([rows[r], rows[apart[:, c].argmax(axis=0)]]), np.concatenate([cols[apart[r].argmax(axis=1)], cols[c]]))


def _compare(cell: int, a: _Side, b: _Side, threshold: float) -> pa.Table:
    """Links between two groups, or within one if ``b`` is ``a``, as one row per vector that has any.

    Sides with their full vectors settle the pairs that the codes leave open; sides without them
    settle the others and mark the vectors of open pairs ``unsure``.
    """
    ids, row_place = np.unique(np.concatenate([a.ids, b.ids]), return_inverse=True)
    row_place, col_place = row_place[: len(a.ids)], row_place[len(a.ids) :]
    labels, count, unsure = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    width = max(a.codes.shape[1], b.codes.shape[1])
    left, right = a.coded(width), b.coded(width)
    # Single precision adds less than this to the product of two such rows.
    least = np.float32(1 + threshold - (width + 8) * 2.0**-21)
    for i in range(0, len(a.ids), TILE):
        for j in range(i if a is b else 0, len(b.ids), TILE):
            near = left[i : i + TILE] @ right[j : j + TILE].T >= least
            if a is b and i == j:
                near = np.triu(near, 1)
            if not near.any():
                continue
            r, c = np.flatnonzero(near.any(axis=1)) + i, np.flatnonzero(near.any(axis=0)) + j
            once = r[:, None] < c[None, :] if a is b else True
            sure, open_ = (x & once for x in _decide(a, b, r, c, threshold))
            if a.full is not None:
                common = min(a.full.shape[1], b.full.shape[1])
                sure = open_ & (a.full[r, :common] @ b.full[c, :common].T >= threshold)
            else:
                unsure[row_place[r[open_.any(axis=1)]]] = True
                unsure[col_place[c[open_.any(axis=0)]]] = True
            count[row_place[r]] += sure.sum(axis=1)
            count[col_place[c]] += sure.sum(axis=0)
            _connect(labels, row_place[r], col_place[c], sure)
    told = np.flatnonzero((count > 0) | unsure)
    return pa.table({"cell": np.full(len(told), cell), "vec_id": ids[told], "n": count[told], "root": ids[labels[told]], "unsure": unsure[told]})


def _by_codes(groups: int, threshold: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        cell = table["cell"][0].as_py()
        sides = {g: _Side.of_packed(table.filter(pc.equal(table["group"], g))) for g in dict.fromkeys(divmod(cell, groups))}
        a, b = (sides[g] for g in divmod(cell, groups))
        return _compare(cell, a, b, threshold)

    return run


def _in_full(groups: int, threshold: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        cell = table["cell"][0].as_py()
        group = _group(table["vec_id"].to_numpy(), groups)
        sides = {}
        for g in divmod(cell, groups):
            rows = table.filter(pa.array(group == g))
            sides[g] = sides.get(g) or _Side.of_rows(rows)
            sides[g].full = unit_rows(to_matrix(rows["embedding"].combine_chunks())[0])
        a, b = (sides[g] for g in divmod(cell, groups))
        return _compare(cell, a, b, threshold)

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, group: int = GROUP) -> DataFrame:
    """Links between the rows of ``vectors(vec_id, embedding)`` whose cosine reaches ``threshold``.

    Returns per id ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id that links lead to) and ``kept``, true for one vector of each component.  Vectors that are
    NULL or zero, or have a NULL, NaN or infinite component, are linked with nothing.  A shorter
    vector counts as if zeros followed.  Of several vectors under one id the smallest counts, and
    rows without an id are left out.  ``threshold`` must be above 0.
    """
    spark = vectors.sparkSession
    files = f"{shared_dir(spark)}/vectors-{uuid.uuid4().hex}"
    given = vectors.filter("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    given.write.parquet(f"{files}/given")
    given = spark.read.parquet(f"{files}/given")
    kind = given.schema["embedding"].dataType.simpleString()
    given.mapInArrow(_code, f"vec_id long, embedding {kind}, codes binary, scale double, error double").write.parquet(f"{files}/coded")
    coded = spark.read.parquet(f"{files}/coded")

    groups = max(LEAST_GROUPS, -(-coded.count() // group))
    packed = coded.select("vec_id", "codes", "scale", "error").mapInArrow(
        _pack(groups), "group long, width long, ids binary, codes binary, scales binary, errors binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other")
    cell = (F.least("group", "other") * groups + F.greatest("group", "other")).alias("cell")
    cells = packed.select("*", other).select(cell, *packed.columns).repartition(groups * (groups + 1) // 2, "cell")
    by_codes = cells.groupBy("cell").applyInArrow(_by_codes(groups, threshold), _LINKS).checkpoint()

    open_ = by_codes.filter("unsure").select("cell", "vec_id").join(coded, "vec_id")
    in_full = open_.groupBy("cell").applyInArrow(_in_full(groups, threshold), _LINKS)
    found = (
        by_codes.unionAll(in_full)
        .groupBy("vec_id")
        .agg(F.sum("n").alias("n_links"), F.min("root").alias("root"), F.collect_set("root").alias("roots"))
        .checkpoint()
    )
    # The clusters that a vector has in different cells are one cluster.
    bridges = found.select(F.explode("roots").alias("a"), F.col("root").alias("b")).filter("a != b")
    names = connected_components(bridges).select(F.col("node").alias("root"), F.col("component").alias("component_id"))
    # Very many vectors can share a root, so its name is sent to several places.
    salted = names.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    named = found.withColumn("salt", F.pmod("vec_id", F.lit(_SALTS)).cast("int")).join(salted, ["root", "salt"], "left")
    named = named.select("vec_id", "n_links", F.coalesce("component_id", "root").alias("component_id"))
    return given.select("vec_id").join(named, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
