"""Remove passages that repeat an earlier document, found by merging Burrows-Wheeler transforms.

Two equal strings of ``LENGTH`` bytes have the same anchor, the smallest hash of the short grams in
them.  Anchors that only one text has rule out most of the corpus.  The stretches around the others are
first compared by hashes alone: those that an earlier document has whole go at once, and those that agree
with no different stretch on either side of their anchor can have no string in common.  Only the rest is
dealt to tasks with its bytes, by anchor, equal stretches counting once.  Where one anchor has too many
distinct stretches for a task, as a passage does that many documents go on from in their own words,
they are cut again by their anchors under another hash, until each group fits.  A task cuts its stretches
into shards, builds the transform of each, and merges them by interleave refinement: after round
t all suffixes are in order of their first 5t bytes, by one stable distribution of the transform's
symbols.  The block borders that each round adds are the common prefixes; blocks left at
``LENGTH`` bytes are the repeated strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import mix, span_hashes, text_chunks
from quarry.session import shared_dir

LENGTH = 50
GRAM = 16
SPAN = LENGTH - GRAM + 1
#: Largest size of the tables of anchors that every task holds; a fuller table costs time, not results.
TABLE_BITS = 29
TASK_BYTES = 6 << 20
#: Distinct stretches of one anchor beyond this many bytes are cut again.
GROUP_BYTES = 3 << 20
SHARD = 1 << 16
#: Symbols that a round of merging takes; the rest of 64 bits numbers the suffixes, up to 2 ** 24.
STEP = 5
#: Stretches merged at once, in bytes, and places hashed at once: what a processor's cache holds.
MERGED = 1 << 18
BLOCK = 1 << 15
_END = 255
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_LAST = (1 << 63) - 1
_STRETCHES = "anchor long, order long, text_key long, start long, stretch binary"
#: A stretch without its bytes: anchor, hash of the bytes, sides of the anchor, and where it lies.
_OUTLINE = np.dtype([("name", "<u4"), ("key", "<u8"), ("before", "<u2"), ("after", "<u2"), ("text", "<u2"), ("start", "<u4"), ("size", "<u4")])
_COMPARED = ["base", "part", "order", "text_key", "spans"]


def gram_hashes(data: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on; each ``seed`` is another hash."""
    gram = np.empty(max(len(data) - GRAM + 1, 0), _U)
    for a in range(0, len(gram), BLOCK):
        part = gram[a : a + BLOCK]
        packed = np.lib.stride_tricks.sliding_window_view(data[a : a + len(part) + GRAM - 1], 8)
        half = np.ascontiguousarray(packed).view("<u8")[:, 0]
        part[:] = mix(half[:-8] * _U(_BASE) + (half[8:] ^ half[8:] >> _U(29)) * _U(0xD6E8FEB86659FD93) + _U(seed))
    return gram


def anchors(gram: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one smallest gram: its hash, ``start, end``; windows never cross texts."""
    n = len(gram) - SPAN + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    lowest = np.empty(n, _U)
    for a in range(0, n, BLOCK):
        low, width = gram[a : a + BLOCK + SPAN - 1], 1
        while width * 2 <= SPAN:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        np.minimum(low[: len(low) - (SPAN - width)], low[SPAN - width :], out=lowest[a : a + BLOCK])
    change = np.concatenate([[True], lowest[1:] != lowest[:-1]])
    # Windows of a text begin where it does, and end before they run into the next.
    for border in (offsets, offsets - LENGTH + 1):
        change[border[(border > 0) & (border < n)]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], n) - 1
    keep = first + LENGTH <= offsets[np.searchsorted(offsets, first, "right")]
    return lowest[first[keep]], first[keep], last[keep] + LENGTH


def _pack(values: np.ndarray) -> bytes:
    """First bytes of all values, then second bytes and so on, which compresses better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()


def _unpack(packed: pa.BinaryScalar, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(kind.itemsize, -1).T).view(kind)[:, 0]


def _names(anchor: np.ndarray) -> np.ndarray:
    """Anchors as 32 evenly spread bits; the smallest hashes themselves crowd at the low end."""
    return mix(anchor) >> _U(32)


def sides(gram: np.ndarray, anchor: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchor with the bytes before it, and with those after it, for each stretch.

    Every window has one of the two whole, so stretches that agree in neither have no window in
    common.  Where the anchor comes again within a stretch, as in what repeats itself, both are 0.
    """
    grams = np.lib.stride_tricks.sliding_window_view(gram, SPAN)
    first, last = (at + (grams[at] == anchor[:, None]).argmax(axis=1) for at in (start, end - LENGTH))
    half = SPAN // 2
    pair = lambda at: mix(gram[np.maximum(at, 0)] * _U(_BASE) + gram[np.minimum(at + half, len(gram) - 1)]) >> _U(48) | _U(1)
    before, after = pair(first - half), pair(first)
    before, after = np.where(first - half >= start, before, after), np.where(first + half + GRAM <= end, after, before)
    return np.where(first == last, before, 0).astype(_U), np.where(first == last, after, 0).astype(_U)


def _has(table: np.ndarray, name: np.ndarray) -> np.ndarray:
    slot = name >> _U(30 - len(table).bit_length())
    return (table[(slot >> _U(3)).astype(np.int64)] >> (slot & _U(7)).astype(np.uint8) & 1).astype(bool)


def _part(names: np.ndarray, bits: int) -> tuple[int, bytes]:
    """The part of a table of 2 ** ``bits`` bits that has all ``names``, and the byte where it begins."""
    slot = (names >> _U(32 - bits)).astype(np.int64)
    base = int(slot.min()) >> 3 if len(slot) else 0
    full = np.zeros(int(slot.max()) + 1 - 8 * base if len(slot) else 0, bool)
    full[slot - 8 * base] = True
    return base, np.packbits(full, bitorder="little").tobytes()


def _share(parts: DataFrame, bits: int) -> Broadcast:
    table = np.zeros(1 << (bits - 3), np.uint8)
    for base, part in parts.collect():
        table[base : base + len(part)] |= np.frombuffer(part, np.uint8)
    return parts.sparkSession.sparkContext.broadcast(table)


def _seen(ranges: int) -> Callable:
    """The anchors of each chunk of texts, packed by range; those of several texts come twice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                anchor, start, _ = anchors(gram_hashes(data), offsets)
                text = np.searchsorted(offsets, start, "right").astype(_U)
                each = np.sort(_names(anchor) << _U(32) | text)
                each = each[np.concatenate([[True], each[1:] != each[:-1]])[: len(each)]] >> _U(32)
                again = np.concatenate([[False, False], each[2:] == each[:-2]])[: len(each)]
                each = each[~again]
                cuts = np.searchsorted(each * _U(ranges) >> _U(32), np.arange(ranges + 1, dtype=_U))
                packed = [_pack(each[a:b].astype("<u4")) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), pa.array(packed, pa.binary())], ["range", "anchors"])

    return run


def _repeated(bits: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_unpack(x, np.dtype("<u4")) for batch in batches for x in batch.column("anchors")]
        each = np.sort(np.concatenate([np.zeros(0, "<u4"), *held]))
        base, part = _part(each[1:][each[1:] == each[:-1]].astype(_U), bits)
        yield pa.RecordBatch.from_pydict({"base": [base], "part": [part]})

    return run


class _Chunk:
    """The stretches of a chunk of texts whose anchor several texts have."""

    def __init__(self, batch: pa.RecordBatch, chunk: tuple[int, int, np.ndarray, np.ndarray], table: np.ndarray) -> None:
        begin, end, self.data, offsets = chunk
        gram = gram_hashes(self.data)
        anchor, start, stop = anchors(gram, offsets)
        name = _names(anchor)
        hit = _has(table, name)
        self.name, self.start, self.end = name[hit], start[hit], stop[hit]
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        self.begin = offsets[self.text]
        self.before, self.after = sides(gram, anchor[hit], self.start, self.end) if hit.any() else (self.name, self.name)
        self.order, self.text_key = (batch.column(c).slice(begin, end - begin).to_numpy() for c in ("order", "text_key"))


def _marks(name: np.ndarray, side: np.ndarray) -> np.ndarray:
    """An anchor and a side of it as one name, in the order of anchors but for the last bits."""
    return name & _U(0xFFFF0000) | mix(name << _U(16) | side) >> _U(48)


def _outlines(table: Broadcast, ranges: int) -> Callable:
    """Stretches without their bytes, packed by range of anchors, and the texts that they are from."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                c = _Chunk(batch, chunk, table.value)
                found = np.zeros(len(c.name), _OUTLINE)
                for field, values in zip(_OUTLINE.names, (c.name, span_hashes(c.data, c.start, c.end), c.before, c.after, c.text, c.start - c.begin, c.end - c.start)):
                    found[field] = values
                part = c.name * _U(ranges) >> _U(32)
                turn = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[turn], np.arange(ranges + 1, dtype=_U))
                rows = []
                for r in np.flatnonzero(np.diff(cuts)).tolist():
                    some = found[turn[cuts[r] : cuts[r + 1]]]
                    texts, some["text"] = np.unique(some["text"], return_inverse=True)
                    rows.append((r, _pack(some), _pack(c.order[texts]), c.text_key[texts].tobytes()))
                if rows:
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays(columns, ["range", "outlines", "orders", "text_keys"])

    return run


def _compare(bits: int) -> Callable:
    """Spans of stretches that an earlier document has whole, and the marks of those that may share a part."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outlines, texts, orders, keys, n = [np.zeros(0, _OUTLINE)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for packed, order, key in zip(*(batch.column(c) for c in ("outlines", "orders", "text_keys"))):
                outlines.append(_unpack(packed, _OUTLINE))
                texts.append(outlines[-1]["text"].astype(np.int64) + n)
                orders.append(_unpack(order, np.dtype(np.int64)))
                keys.append(np.frombuffer(key.as_buffer(), np.int64))
                n += len(orders[-1])
        found, text, order, key = (np.concatenate(x) for x in (outlines, texts, orders, keys))
        if not len(found):
            return
        turn = np.lexsort((found["key"], found["name"]))
        found, text = found[turn], text[turn]
        new = (found["key"][1:] != found["key"][:-1]) | (found["name"][1:] != found["name"][:-1])
        head = np.flatnonzero(np.concatenate([[True], new]))
        holder = order[text]
        least = np.repeat(np.minimum.reduceat(holder, head), np.diff(np.append(head, len(found))))

        one = found[head]
        name, before, after = (one[c].astype(_U) for c in ("name", "before", "after"))
        both = np.sort(np.concatenate([name << _U(16) | before, (name << _U(16) | after)[before != after]]))
        shared = both[1:][both[1:] == both[:-1]]
        # An anchor that comes again has no fixed sides, so all stretches with it are compared.
        again = np.unique(name[before == 0])
        again = again[np.searchsorted(name, again, "right") - np.searchsorted(name, again) > 1]
        marked = np.concatenate([shared, both[np.isin(both >> _U(16), again)]])
        base, part = _part(_marks(marked >> _U(16), marked & _U(0xFFFF)), bits)
        none = pa.nulls(1, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([base]), pa.array([part]), none, none, pa.nulls(1, pa.list_(pa.int32()))], _COMPARED)

        at = np.flatnonzero(holder > least)
        at = at[np.argsort(text[at], kind="stable")]
        copies, (text, at) = found[at], np.unique(text[at], return_index=True)
        for a in range(0, len(text), 10000):
            cuts = np.append(at, len(copies))[a : a + 10001]
            some = copies[cuts[0] : cuts[-1]]
            flat = np.stack([some["start"], some["start"] + some["size"]], axis=1).ravel().astype(np.int32)
            spans = pa.ListArray.from_arrays(pa.array((2 * (cuts - cuts[0])).astype(np.int32)), pa.array(flat))
            who = text[a : a + 10000]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(who), pa.int64()), pa.nulls(len(who), pa.binary()), pa.array(order[who]), pa.array(key[who]), spans], _COMPARED
            )

    return run


def _stretches(table: Broadcast, marks: Broadcast) -> Callable:
    """The stretches that may share a part with different ones; of equal ones in a chunk, the earliest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                c = _Chunk(batch, chunk, table.value)
                at = np.flatnonzero(_has(marks.value, _marks(c.name, c.before)) | _has(marks.value, _marks(c.name, c.after)))
                if not len(at):
                    continue
                whole, order = c.data.tobytes(), c.order[c.text[at]]
                strings = pa.array([whole[a:b] for a, b in zip(c.start[at].tolist(), c.end[at].tolist())], pa.binary())
                same = strings.dictionary_encode().indices.to_numpy()
                least = np.full(same.max() + 1, _LAST)
                np.minimum.at(least, same, order)
                first = order == least[same]
                at, text = at[first], c.text[at[first]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(c.name[at].astype(np.int64)),
                        pa.array(c.order[text]),
                        pa.array(c.text_key[text]),
                        pa.array(c.start[at] - c.begin[at]),
                        strings.filter(pa.array(first)),
                    ],
                    ["anchor", "order", "text_key", "start", "stretch"],
                )

    return run


def _cut_again(seed: int) -> Callable:
    """Stretches cut where their anchor under ``seed`` changes, and named by both anchors.

    What repeats itself has one anchor throughout, so it is also cut after every ``LENGTH`` windows; its
    pieces are equal.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            strings = batch.column("stretch").to_pylist()
            whole, offsets = b"".join(strings), np.cumsum([0, *map(len, strings)])
            anchor, start, end = anchors(gram_hashes(np.frombuffer(whole, np.uint8), seed), offsets)
            pieces = (end - start) // LENGTH
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            anchor, start, end = (np.repeat(x, pieces) for x in (anchor, start, end))
            start = start + piece * LENGTH
            end = np.minimum(end, start + 2 * LENGTH - 1)
            text = np.searchsorted(offsets, start, "right") - 1
            both = mix(mix(batch.column("anchor").to_numpy()[text].view(_U)) + anchor)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(both.view(np.int64)),
                    batch.column("order").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array(batch.column("start").to_numpy()[text] + start - offsets[text]),
                    pa.array([whole[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()),
                ],
                ["anchor", "order", "text_key", "start", "stretch"],
            )

    return run


def _keyed(stretches: DataFrame) -> DataFrame:
    return stretches.withColumn("key", F.xxhash64("stretch")).checkpoint()


def _distinct(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("anchor", "key", "stretch").agg(F.min("order").alias("first"))


def _sizes(stretches: DataFrame) -> DataFrame:
    """Bytes of the distinct stretches of each anchor."""
    each = stretches.select("anchor", "key", F.length("stretch").alias("n")).distinct()
    return each.groupBy("anchor").agg(F.sum(F.col("n") + 1).alias("n"))


def fit_groups(stretches: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """Cut stretches until the distinct ones of each anchor have at most ``group_bytes``; also their total.

    Equal strings of ``LENGTH`` bytes have equal anchors under every hash, so they stay in one group.
    """
    done, total, seed = None, 0, 0
    while True:
        sizes = _sizes(stretches)
        large = F.col("n") > group_bytes
        fitting, again = sizes.agg(F.coalesce(F.sum(F.when(~large, F.col("n"))), F.lit(0)), F.collect_list(F.when(large, F.col("anchor")))).first()
        total += fitting
        rest = stretches.filter(~F.col("anchor").isin(again)) if again else stretches
        done = rest if done is None else done.unionAll(rest)
        if not again:
            return done, total
        seed += 1
        stretches = _keyed(stretches.filter(F.col("anchor").isin(again)).drop("key").mapInArrow(_cut_again(seed), _STRETCHES))


def shard_transform(text: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of all rotations of a shard's strings, their preceding symbols, and where each moves.

    ``text`` has the strings one after another, each closed by ``_END``; ``begins`` says where.
    """
    n, ends = len(text), np.append(begins[1:], len(text))
    # Each string once more as far as a rotation can run into it.
    sizes = ends - begins + LENGTH - 1
    starts = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    length = np.repeat(ends - begins, sizes)
    around = text[np.repeat(begins, sizes) + np.where(inside >= length, inside - length, inside)]
    rotated = np.lib.stride_tricks.sliding_window_view(around, LENGTH)[np.flatnonzero(inside < length)]
    order = np.argsort(rotated.view(f"S{LENGTH}")[:, 0], kind="stable")
    before = np.arange(n) - 1
    before[begins] = ends - 1
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return order, text[before[order]], place[before[order]]


def merge(transforms: list[tuple[np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms ``(symbols, moves)`` until suffixes are in order of ``length`` bytes, a multiple of ``STEP``.

    Returns the merged order, as places in the concatenated transforms, and block numbers: equal
    for neighbours that agree in their first ``length`` bytes.
    """
    sizes = np.cumsum([0, *[len(s) for s, _ in transforms]])
    symbol = np.concatenate([s for s, _ in transforms]).astype(_U)
    one = move = np.concatenate([m + base for (_, m), base in zip(transforms, sizes)])
    # Several symbols a round: the one before a suffix, the one before that, and so on.
    packed = symbol
    for i in range(1, STEP):
        packed = symbol[move] << _U(8 * i) | packed
        move = one[move]
    # With its place below its symbols, each suffix has a key of its own, and any sort is stable.
    rank = _U(64 - 8 * STEP)
    packed, place = packed << rank, np.arange(len(symbol), dtype=_U)
    order, block = np.arange(len(symbol)), np.zeros(len(symbol), np.int32)
    for _ in range(length // STEP):
        before = np.sort(packed[order] | place)
        turn = (before & _U((1 << int(rank)) - 1)).astype(np.int64)
        before, block = before >> rank, block[turn]
        border = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        order = move[order[turn]]
        block = np.concatenate([[0], np.cumsum(border, dtype=np.int32)])
    return order, block


def _earlier(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stretch, the runs of bytes whose strings a document before its first holder has."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).sort_by("anchor")
    anchor = rows["anchor"].to_numpy()
    # Anchors have no string in common, so some of them at a time are merged.
    groups = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    ends = np.cumsum(pc.binary_length(rows["stretch"]).to_numpy().astype(np.int64) + 1)
    part = np.concatenate([[0], ends])[groups] // MERGED
    cuts = np.append(groups[np.concatenate([[True], part[1:] != part[:-1]])], len(anchor))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield from _merged(rows.slice(a, b - a))


def _merged(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    strings = rows["stretch"].to_pylist()
    size = np.array([len(x) + 1 for x in strings])
    text = np.frombuffer(b"\xfe".join(strings) + b"\xfe", np.uint8) + np.uint8(1)
    begins = np.cumsum(size) - size
    cuts = np.unique(np.append(np.searchsorted(begins, np.arange(0, len(text), SHARD)), len(begins)))
    transforms, places = [], []
    for a, b in zip(cuts[:-1], cuts[1:]):
        base, end = begins[a], begins[b] if b < len(begins) else len(text)
        order, symbol, move = shard_transform(text[base:end], begins[a:b] - base)
        transforms.append((symbol, move))
        places.append(order + base)
    order, block = merge(transforms, LENGTH)
    at = np.concatenate(places)[order]
    owner = np.searchsorted(begins, at, "right") - 1
    full = at + LENGTH < begins[owner] + size[owner]
    at, owner, block = at[full], owner[full], block[full]
    if not len(at):
        return
    first = rows["first"].to_numpy()[owner]
    head = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    least = np.repeat(np.minimum.reduceat(first, head), np.diff(np.append(head, len(at))))
    at = np.sort(at[first > least])
    if not len(at):
        return
    owner = np.searchsorted(begins, at, "right") - 1
    new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])])
    a, b = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
    yield pa.RecordBatch.from_arrays(
        [rows["key"].combine_chunks().take(pa.array(owner[a])), pa.array(at[a] - begins[owner[a]]), pa.array(at[b] - begins[owner[a]] + LENGTH)],
        ["key", "from", "to"],
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes of ``docs(order, text, text_key)`` covered by strings of ``LENGTH`` bytes of a text with a smaller ``order``.

    Returns ``order, text_key, spans``, where ``spans`` has begin and end of one span after another.
    """
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = size // (64 << 20) + 8
    bits = min(max((size // 8).bit_length(), 16), TABLE_BITS)
    seen = docs.select("text").mapInArrow(_seen(ranges), "range int, anchors binary").repartition(ranges, "range")
    table = _share(seen.mapInArrow(_repeated(bits), "base long, part binary"), bits)

    outlines = docs.mapInArrow(_outlines(table, ranges), "range int, outlines binary, orders binary, text_keys binary").repartition(ranges, "range")
    compared = f"{shared_dir(spark)}/repeats-{uuid.uuid4().hex}"
    outlines.mapInArrow(_compare(bits), "base long, part binary, order long, text_key long, spans array<int>").write.parquet(compared)
    found = spark.read.parquet(compared)
    marks = _share(found.filter("part is not null").select("base", "part"), bits)

    stretches, volume = fit_groups(_keyed(docs.mapInArrow(_stretches(table, marks), _STRETCHES)), GROUP_BYTES)
    each = _distinct(stretches)
    runs = each.repartition(volume // TASK_BYTES + 8, "anchor").select("anchor", "key", "first", "stretch").mapInArrow(_earlier, "key long, from long, to long")
    held = stretches.select("order", "text_key", "start", "key", F.length("stretch").alias("_n")).join(each.select("key", "first"), "key")
    copies = held.filter(F.col("order") > F.col("first")).select("order", "text_key", F.col("start").alias("from"), (F.col("start") + F.col("_n")).alias("to"))
    own = held.filter(F.col("order") == F.col("first")).join(runs, "key")
    parts = own.select("order", "text_key", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    spans = F.array(F.col("from").cast("int"), F.col("to").cast("int")).alias("spans")
    return found.filter("part is null").select("order", "text_key", "spans").unionAll(copies.unionAll(parts).select("order", "text_key", spans))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            some = batch.slice(start, 512)
            kept, counts = [], []
            for text, spans in zip(some.column("text").to_pylist(), some.column("spans").to_pylist()):
                data, out, end, removed, runs = (text or "").encode(), [], 0, 0, 0
                stop = -1
                for span in sorted(zip(spans[::2], spans[1::2]) if spans else ()):
                    runs += span[0] > stop
                    out.append(data[end : max(end, span[0])])
                    removed += max(0, span[1] - max(end, span[0]))
                    end = stop = max(end, span[1])
                kept.append(b"".join([*out, data[end:]]))
                counts.append((len(data), removed, runs))
            n = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), *[pa.array(x) for x in n], pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each text of ``docs(doc_id, text)`` what repeats a document with a smaller id.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in such a document.
    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and ``kept``, the bytes left.  NULL
    counts as empty; rows with one id do not count as earlier than each other; NULL ids come last.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("order"), F.xxhash64("text").alias("text_key"))
    spans = repeated_spans(keyed.drop("doc_id")).groupBy("order", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    joined = keyed.join(spans, ["order", "text_key"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
