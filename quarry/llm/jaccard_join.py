"""Near-duplicate documents: an exact Jaccard self-join on word shingles by PartEnum signatures.

Two sets with a Jaccard similarity of at least s differ in at most k elements, where k follows
from their sizes.  Sizes are cut into bands; in a band the hash domain is cut into more than k
parts, so two similar sets have some part in common that no difference touches.  A set's
signatures are the hashes of its parts, and similar sets always share one.

Parts that are empty carry no signature, and the first partitions leave out shingles that very
many documents share, so that a common line does not bring strangers together.  A set with too
few filled parts to be sure of a match is signed again under another partition, of the whole
domain.  Both sets of a pair go through the same partitions in the same order, so no pair is
lost, whichever shingles are left out.

Sets that share signatures are compared exactly on their texts: first each with the centre of
its group, then one likely pair for each two parts of a group that are still apart, and last all
pairs that are not connected even then.  A sketch of 1,024 parity bits per set rules
out most of the other pairs before: an element that only one set has flips one bit, so sets
differ in at least as many elements as bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import mix, shingle_sets, text_chunks
from quarry.llm.components import connected_components
from quarry.llm.rows import without_rows
from quarry.session import shared_dir

WIDTH = 5
PERCENT = 80
#: Shingles left out of the first partitions: those in most documents, from COMMON_FROM on.  They
#: only decide which documents are compared, never the result.
COMMON = 1 << 17
COMMON_FROM = 30
RARE_TURNS = 5
COUNT_TOGETHER = 1_000_000
#: Pairs that a task holds to drop those that it has already found.
PAIRS_TOGETHER = 1 << 21
_U = np.uint64
_NODE = "node long, doc_id long, text_key long, n_shingles long, set_key string, parity array<long>"


def bands(percent: int) -> list[int]:
    """Largest set size of each band; sizes that can be similar lie in one band or in neighbours."""
    last, size = [], 1
    while size < 1 << 40:
        last.append(max(size, size * 10000 // (percent * percent)))
        size = last[-1] + 1
    return last


def signatures(sets: np.ndarray, begins: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sorted sets of 48-bit hashes, and the number of the set each belongs to.

    ``common`` has the hashes, sorted, that the first partitions leave out.
    """
    top = np.array(bands(percent))
    sizes = np.diff(begins)
    band = np.searchsorted(top, sizes)
    ids = np.flatnonzero(sizes)
    upper = ids[sizes[ids] * 100 // percent > top[band[ids]]]
    who = np.concatenate([ids, upper])
    where = np.concatenate([band[ids], band[upper] + 1])
    out: list[tuple[np.ndarray, np.ndarray]] = []
    turn = 0
    while len(who):
        n, u = sizes[who], top[where]
        # Two similar sets differ in at most this many elements.
        k = np.minimum(n * (100 - percent) // percent, 2 * u * (100 - percent) // (100 + percent))
        parts = k * 0 + 2 * u * (100 - percent) // (100 + percent) * 116 // 100 + 1 + (u > 4)
        row = np.repeat(np.arange(len(who)), n)
        at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins[who], n)
        h = sets[at]
        if turn:
            h = mix(h + _U(turn)) >> _U(16)
        if turn < RARE_TURNS and len(common):
            rare = common[np.minimum(np.searchsorted(common, sets[at]), len(common) - 1)] != sets[at]
            row, h = row[rare], h[rare]
        part = (h >> _U(16)) * parts[row].astype(_U) >> _U(32)
        key = (row.astype(_U) << _U(32)) | part
        if turn:
            order = np.argsort(key, kind="stable")
            key, h = key[order], h[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        owner = (key[first] >> _U(32)).astype(np.int64)
        tag = mix((where[owner].astype(_U) << _U(40)) + (key[first] & _U(0xFFFFFFFF)) + (_U(turn) << _U(56)))
        if len(first):
            out.append((mix(np.add.reduceat(mix(h), first) + tag), who[owner]))
        filled = np.bincount(owner, minlength=len(who))
        who, where, turn = who[filled <= k], where[filled <= k], turn + 1
    if not out:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])


def _parities(sets: np.ndarray, begins: np.ndarray) -> pa.Array:
    """For each set, 1,024 bits that tell whether an odd number of its elements fall on them."""
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    odd = np.bincount(row * 1024 + (sets & _U(1023)).astype(np.int64), minlength=1024 * (len(begins) - 1)) & 1
    longs = np.packbits(odd.astype(bool), bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(longs) + 1, 16, dtype=np.int32)), pa.array(longs))


def _repeated(width: int) -> Callable:
    """Shingles that stand out in a stretch of documents, with the number of different texts."""

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(held), return_counts=True)
        often = n >= 3
        return pa.RecordBatch.from_arrays([pa.array(shingle[often].astype(np.int64)), pa.array(n[often])], ["shingle", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, _U)], 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                held.append(shingle_sets(data, offsets, width)[0])
                size += len(held[-1])
                if size > COUNT_TOGETHER:
                    yield count(held)
                    held, size = [np.zeros(0, _U)], 0
        yield count(held)

    return run


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes of at most ``COMMON`` shingles that most documents share, sorted."""
    counts = docs.select("text").mapInArrow(_repeated(width), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.filter(F.col("n") >= COMMON_FROM).orderBy(F.desc("n"), "shingle").limit(COMMON)
    # Packed by a task, so that the driver neither merges every partition's top nor holds rows.
    packed = top.select("shingle").mapInArrow(_pack, "shingles binary").collect()
    return np.sort(np.concatenate([np.zeros(0, _U), *[np.frombuffer(r[0], _U) for r in packed]]))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).to_numpy().tobytes()], pa.binary())], ["shingles"])


def _sign(width: int, percent: int, ranges: int, common: np.ndarray) -> Callable:
    """Rows of documents to signatures by hash range, packed, and one row per document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column("text")):
                sets, begins = shingle_sets(data, offsets, width)
                sizes, node = np.diff(begins), base + np.arange(end - start)
                sums = [np.concatenate([[_U(0)], np.cumsum(mix(sets + _U(i)), dtype=_U)]) for i in (1, 2)]
                a, b = (mix(s[begins[1:]] - s[begins[:-1]] + sizes.astype(_U)) for s in sums)
                keys = [f"{x:016x}{y:016x}" if n else None for x, y, n in zip(a.tolist(), b.tolist(), sizes.tolist())]
                ids = [batch.column(c).slice(start, end - start) for c in ("doc_id", "text_key")]
                none, n = pa.nulls(end - start, pa.binary()), end - start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node % ranges, pa.int32()), none, none, pa.array(node), *ids, pa.array(sizes.astype(np.int64)), pa.array(keys, pa.string()), _parities(sets, begins)],
                    _PACKED,
                )
                # Of equal sets in a chunk, one is enough.
                _, first = np.unique(np.stack([a, b]), axis=1, return_index=True)
                signs, owner = signatures(sets, begins, percent, common)
                one = np.isin(owner, first)
                signs, owner = signs[one], owner[one]
                order = np.argsort(signs)
                signs, owner = signs[order], owner[order]
                cuts = np.searchsorted((signs >> _U(32)) * _U(ranges) >> _U(32), np.arange(ranges + 1, dtype=_U))
                full = np.flatnonzero(np.diff(cuts))
                # The upper half of a signature gives its range, so the lower half is enough within it.
                packed = [[x[cuts[r] : cuts[r + 1]].tobytes() for r in full] for x in (signs.astype(np.uint32), owner.astype(np.uint16))]
                rest = [pa.nulls(len(full), t) for t in _REST]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), *[pa.array(p, pa.binary()) for p in packed], pa.array(np.full(len(full), base)), *rest], _PACKED
                )
                base += n

    return run


_REST = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()))
_PACKED = ["range", "signs", "owners", *[c.split()[0] for c in _NODE.split(", ")]]


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a signature, as rows ``bucket, node``; document rows pass through."""
    signs, nodes = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
    names = ["bucket", *_PACKED[3:]]
    for batch in batches:
        packed = batch.column("signs")
        docs = batch.filter(packed.is_null())
        yield pa.RecordBatch.from_arrays([pa.nulls(len(docs), pa.int64()), *docs.columns[3:]], names)
        some = batch.filter(packed.is_valid())
        for r, s, o, base in zip(some.column("range").to_pylist(), some.column("signs"), some.column("owners"), some.column("node").to_pylist()):
            signs.append(np.frombuffer(s.as_buffer(), np.uint32).astype(_U) | _U(r << 32))
            nodes.append(np.frombuffer(o.as_buffer(), np.uint16).astype(np.int64) + base)
    sign, node = np.concatenate(signs), np.concatenate(nodes)
    order = np.argsort(sign, kind="stable")
    sign, node = sign[order], node[order]
    same = sign[1:] == sign[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(sign) else np.zeros(0, bool)
    sign, node = sign[shared], node[shared]
    if len(sign):
        # Groups with the same members are one group.
        first = np.flatnonzero(np.concatenate([[True], sign[1:] != sign[:-1]]))
        count = np.diff(np.append(first, len(sign)))
        members = mix(np.add.reduceat(mix(node.astype(_U) + _U(1)), first) + count.astype(_U))
        _, keep = np.unique(members, return_index=True)
        kept = np.repeat(np.isin(np.arange(len(first)), keep), count)
        bucket, node = np.repeat(members, count)[kept].view(np.int64), node[kept]
        rest = [pa.nulls(len(node), t) for t in _REST]
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(node), *rest], names)


def _similar(width: int, percent: int) -> Callable:
    """Keep the pairs whose texts reach the similarity."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                sides = []
                for name in ("text_a", "text_b"):
                    keys = [np.zeros(0, _U)]
                    for s, e, data, offsets in text_chunks(some.column(name)):
                        sets, begins = shingle_sets(data, offsets, width)
                        keys.append(sets | (np.repeat(np.arange(s, e), np.diff(begins)).astype(_U) << _U(48)))
                    sides.append(np.concatenate(keys))
                count = lambda keys: np.bincount((keys >> _U(48)).astype(np.int64), minlength=some.num_rows)
                inter = count(np.intersect1d(*sides, assume_unique=True))
                union = count(sides[0]) + count(sides[1]) - inter
                yield some.select(["a", "b"]).filter(pa.array(100 * inter >= percent * union))

    return run


def _can_be_similar(percent: int) -> Column:
    """Whether the parity sketches of two sets leave room for the similarity."""
    flips = sum((F.bit_count(F.get("parity_a", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(16)), F.lit(0))
    return flips * (100 + percent) <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def _apart(percent: int, bridges: bool) -> Callable:
    """Pairs in different components whose sketches leave room for the similarity, once for each task.

    Near copies share many groups.  With ``bridges``, components that one pair may connect count as
    one from then on, so there are fewer pairs than components.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        bucket, node, size = (rows[c].to_numpy() for c in ("bucket", "node", "n_shingles"))
        parity = rows["parity"].combine_chunks().flatten().to_numpy().reshape(-1, 16)
        names, part = np.unique(rows["component"].to_numpy(), return_inverse=True)
        label = np.arange(len(names))
        order = np.argsort(bucket, kind="stable")
        found, count = [np.zeros((0, 2), np.int64)], 0
        for group in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            for i, one in enumerate(group[:-1]):
                rest = group[i + 1 :]
                rest = rest[label[part[rest]] != label[part[one]]]
                flips = np.bitwise_count(parity[rest] ^ parity[one]).sum(axis=1, dtype=np.int64)
                near = flips * (100 + percent) <= (100 - percent) * (size[rest] + size[one])
                rest = rest[near]
                if bridges and len(rest):
                    rest = rest[np.argsort(flips[near], kind="stable")]
                    rest = rest[np.unique(label[part[rest]], return_index=True)[1]]
                    label[np.isin(label, label[part[rest]])] = label[part[one]]
                if len(rest):
                    found.append(np.sort(np.stack([np.full(len(rest), node[one]), node[rest]], axis=1), axis=1))
                    count += len(rest)
            if count > PAIRS_TOGETHER:
                found = [np.unique(np.concatenate(found), axis=0)]
                if len(found[0]) > PAIRS_TOGETHER // 2:
                    yield _pairs(found.pop())
                count = sum(map(len, found))
        if found:
            yield _pairs(np.unique(np.concatenate(found), axis=0))

    return run


def _pairs(found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _open_groups(buckets: DataFrame, joined: DataFrame, sketch: DataFrame) -> DataFrame:
    """Members of the groups that are not in one component yet, with their components and sketches."""
    left = buckets.join(joined, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    open_ = left.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("bucket")
    return left.join(open_, "bucket").join(sketch, "node")


def _verify(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar(width, percent), "a long, b long")


def _join_more(joined: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``joined(node, component)`` after further links."""
    return connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(links))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Classes of near-duplicates among the rows of ``docs(doc_id, text)``.

    Returns per row ``doc_id, text_key`` (hash of the text), ``n_shingles``, ``component_id``, the
    smallest ``doc_id`` that links lead to, and ``class_key``, which names the class in this result.  Two rows are linked when 100 * common shingles
    >= ``percent`` * all their shingles.  Rows without words are linked with nothing and stand
    alone, as do rows of an id that no link reaches.  Rows that repeat an id are judged one by one; a
    NULL id takes part but names a component only if no other member has an id.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    size = keyed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = size // (24 << 20) + 8
    packed = "range int, signs binary, owners binary, " + _NODE
    found = (
        keyed.mapInArrow(_sign(width, percent, 4 * tasks, common_shingles(keyed, width)), packed)
        .repartition(tasks, "range")
        .mapInArrow(_groups, "bucket long, " + _NODE)
        .checkpoint()
    )
    nodes = found.filter("bucket is null").drop("bucket")
    # Rows without words have no set in common, so each is a class of its own.
    keys = nodes.select("node", "doc_id", "text_key", "n_shingles", F.coalesce("set_key", F.col("node").cast("string")).alias("set_key"))
    classes = keys.groupBy("set_key").agg(F.min("node").alias("class"))
    placed = keys.join(classes, "set_key").drop("set_key").checkpoint()
    buckets = (
        found.filter("bucket is not null")
        .select("bucket", "node")
        .join(placed.select("node", "class"), "node")
        .select("bucket", F.col("class").alias("node"))
        .distinct()
    )
    # A group's centre is the member that shares signatures with most others.
    shared = buckets.groupBy("node").agg(F.count("*").alias("shared"))
    centre = F.max(F.struct("shared", (-F.col("node")).alias("node")))
    sizes = buckets.join(shared, "node").groupBy("bucket").agg((-centre["node"]).alias("first"), F.count("*").alias("members"))
    buckets = buckets.join(sizes.filter("members > 1"), "bucket").checkpoint()

    wanted = buckets.select("node").distinct()
    # A NULL id is spelled out as two columns: repeated rows then fall away where the join has put
    # them, and the texts are not shuffled a second time.
    row = ["_id", "_no_id", "text_key"]
    ids = {"_id": F.coalesce("doc_id", F.lit(0)), "_no_id": F.col("doc_id").isNull()}
    sought = placed.join(wanted, "node").withColumns(ids).select("node", *row)
    texts = keyed.withColumns(ids).select("text", *row).join(sought, row).dropDuplicates(row).select("node", "text").checkpoint()

    sketch = nodes.select("node", "n_shingles", "parity")
    sides = {x: sketch.select(*[F.col(c).alias(f"{c}_{x}") for c in sketch.columns]) for x in "ab"}
    stars = buckets.filter("node != first").select(F.least("first", "node").alias("a"), F.greatest("first", "node").alias("b")).distinct()
    sketched = stars.join(sides["a"], F.col("a") == F.col("node_a")).join(sides["b"], (F.col("b") == F.col("node_b")) & _can_be_similar(percent))
    links = _verify(sketched.select("a", "b"), texts, width, percent).checkpoint()
    joined = connected_components(links)
    between = "a long, b long"
    groups = _open_groups(buckets, joined, sketch).repartition(tasks, "bucket")
    bridges = groups.mapInArrow(_apart(percent, True), between).distinct().join(stars, ["a", "b"], "left_anti").checkpoint()
    bridged = _verify(bridges, texts, width, percent).checkpoint()
    if bridged.limit(1).count():
        joined = _join_more(joined, bridged)
        groups = _open_groups(buckets, joined, sketch).repartition(tasks, "bucket")
    pairs = groups.mapInArrow(_apart(percent, False), between).distinct().join(stars.unionAll(bridges), ["a", "b"], "left_anti")
    more = _verify(pairs, texts, width, percent).checkpoint()
    if more.limit(1).count():
        joined = _join_more(joined, more)

    placed = placed.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn("c", F.coalesce("component", "class"))
    names = placed.groupBy("c").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "c").select("doc_id", "text_key", "n_shingles", "component_id", F.col("c").alias("class_key"))


def keep_one(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id, unchanged.

    Rows equal in id and text are one document.  Rows without words all stay.
    """
    classes = near_duplicates(docs, width, percent).filter("n_shingles > 0")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = classes.groupBy("class_key").agg(F.min(rank).alias("_kept"))
    gone = classes.join(kept, "class_key").filter(rank != F.col("_kept"))
    return without_rows(docs, gone)
