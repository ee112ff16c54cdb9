"""Token ids of documents in files that give random access to any token.

The files are Parquet tables of segments.  A segment holds the ids of some consecutive
documents as directly addressable codes: level 0 has the lowest 8 bits of every id, level 1
the next 8 bits of the ids that have more, and so on.  A bitmap per level marks the ids that
continue, and a directory counts the marks before each block of 512, so the place of an id in
the next level is one lookup and a short count: no block is ever decoded to reach a token.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import span_hashes, text_chunks

SEGMENT_TOKENS = 1 << 18
RANK_BITS = 512
SEGMENT_SCHEMA = (
    "part int, seq int, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "chunks array<binary>, marks array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Directly addressable codes of unsigned 32-bit ids."""
    chunks, marks, ranks = [], [], []
    rest = ids.astype("<u4")
    while True:
        chunks.append(rest.astype(np.uint8).tobytes())
        rest = rest >> 8
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype="<u8") if len(more) else np.zeros(0, "<u8")
        marks.append(bits.tobytes())
        ranks.append((np.cumsum(blocks) - blocks).astype("<u8").tobytes())
        rest = rest[more]
        if not len(rest):
            return {"chunks": chunks, "marks": marks, "ranks": ranks}


def unpack(segment: dict[str, list[bytes]]) -> np.ndarray:
    """All ids of a segment, in order."""
    ids = np.frombuffer(segment["chunks"][0], np.uint8).astype("<u4")
    at = np.arange(len(ids))
    for level in range(1, len(segment["chunks"])):
        marks = np.unpackbits(np.frombuffer(segment["marks"][level - 1], np.uint8), count=len(at), bitorder="little")
        at = at[marks.astype(bool)]
        ids[at] |= np.frombuffer(segment["chunks"][level], np.uint8).astype("<u4") << np.uint32(8 * level)
    return ids


def token_at(segment: dict[str, list[bytes]], i: int) -> int:
    """Id ``i`` of a segment, by one step per level."""
    value = 0
    for level, chunk in enumerate(segment["chunks"]):
        value |= chunk[i] << (8 * level)
        marks = segment["marks"][level]
        if not marks[i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_BITS
        before = int.from_bytes(marks[block * RANK_BITS // 8 : (i >> 3) + 1], "little")
        before &= (1 << (i - block * RANK_BITS)) - 1
        i = int.from_bytes(segment["ranks"][level][8 * block : 8 * block + 8], "little") + before.bit_count()
    return value


#: Bytes after which a byte-level tokenizer surely starts a new piece at a space or line break: the
#: first bytes of characters that are not white space.  "<" may begin a special token, which ends the
#: text before it.
_SOLID = np.zeros(256, bool)
_SOLID[33:127] = _SOLID[0xC3:0xF8] = True
_SOLID[0xE1:0xE4] = _SOLID[ord("<")] = False
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True


def pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that a byte-level tokenizer gives the parts the ids of the whole.

    Cuts are before a space and around a line break that a visible character follows, and between a
    Latin letter and a mark that ends a word.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    follows = np.append(data[1:], 0)
    solid = _SOLID[follows] & ~cut[1:]
    cut[:-1] |= solid & ((data == 32) | (data == 10))
    cut[1:] |= solid & (data == 10)
    before, lead = (np.concatenate([np.zeros(i, np.uint8), data[: max(0, len(data) - i)]])[: len(data)] for i in (1, 2))
    # The two-byte letters that start with C3 are all but the signs of multiplication and division.
    letter = _ASCII_LETTER[before] | ((lead == 0xC3) & (before != 0x97) & (before != 0xB7))
    cut[:-1] |= _MARK[data] & letter & cut[1:]
    return np.flatnonzero(cut)


class Encoder:
    """Token ids of texts, with a memory of the words met before.

    The memory is a table with one place for each range of hashes; a new word takes the place of
    the one before it.  Long words and words of many tokens are encoded each time.
    """

    PLACES = 1 << 20
    WORD_BYTES = 64
    WORD_TOKENS = 12
    JOINED = 128

    def __init__(self, tokenizer_file: str, places: int = PLACES) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # A token of a byte-level vocabulary is written with one character for each byte.
        self._sizes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(self._tokenizer.get_vocab_size())])
        self._hash = np.zeros(places, np.uint64)
        self._count = np.zeros(places, np.int64)
        self._ids = np.zeros((places, self.WORD_TOKENS), "<u4")

    def _encode(self, words: list[bytes]) -> list[np.ndarray]:
        texts = [w.decode() for w in words]
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin with a space, and how many each has.

        Many are encoded as one text, which is cut where each word's bytes end.
        """
        groups = [words[i : i + self.JOINED] for i in range(0, len(words), self.JOINED)]
        found, counts = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for group, ids in zip(groups, self._encode([b"".join(g) for g in groups])):
            ends, wanted = np.cumsum(self._sizes[ids]), np.cumsum(list(map(len, group)))
            last = np.searchsorted(ends, wanted)
            if last[-1] == len(ends) - 1 and (ends[last] == wanted).all():
                found.append(ids)
                counts.append(np.diff(last, prepend=-1))
            else:
                each = self._encode(group)
                found += each
                counts.append(np.array(list(map(len, each))))
        return np.concatenate(found), np.concatenate(counts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data``, which begin at ``offsets``, and where each text's ids begin, with the end last."""
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        at = pieces(data, offsets)
        start, size = at[:-1], np.diff(at)
        key = span_hashes(data, start, at[1:])
        place = (key % np.uint64(len(self._hash))).astype(np.int64)
        short = size <= self.WORD_BYTES
        known = (self._hash[place] == key) & (self._count[place] > 0) & short
        # Long words stand for themselves: the hash is safe for short ones only.
        missing = np.flatnonzero(~known)
        _, first, which = np.unique(np.where(short, key, start.astype(np.uint64))[missing], return_index=True, return_inverse=True)
        new = missing[first]
        spaced = (data[start[new]] == 32) & (size[new] > 1) & _SOLID[data[np.minimum(start[new] + 1, len(data) - 1)]]
        order = np.argsort(~spaced, kind="stable")
        whole = data.tobytes()
        words = [whole[a:b] for a, b in zip(start[new[order]].tolist(), (start + size)[new[order]].tolist())]
        ids, counts = self._encode_joined(words[: spaced.sum()])
        alone = self._encode(words[spaced.sum() :])
        ids, counts = np.concatenate([ids, *alone]), np.concatenate([counts, np.array(list(map(len, alone)), np.int64)])
        begins = np.cumsum(counts) - counts
        turn = np.empty(len(new), np.int64)
        turn[order] = np.arange(len(new))

        # Words come from the table or from the new ids, in the order of the texts.
        base, n = place * self.WORD_TOKENS, self._count[place]
        base[missing], n[missing] = begins[turn[which]], counts[turn[which]]
        ends = np.cumsum(n)
        source = np.arange(ends[-1]) + np.repeat(base - ends + n, n)
        from_table = np.repeat(known, n)
        out = np.empty(ends[-1], "<u4")
        out[from_table] = self._ids.reshape(-1)[source[from_table]]
        out[~from_table] = ids[source[~from_table]]

        keep = np.flatnonzero(short[new[order]] & (counts <= self.WORD_TOKENS) & (counts > 0))
        # Of several words for one place, one is kept whole.
        taken, one = np.unique(place[new[order[keep]]], return_index=True)
        keep = keep[one]
        self._hash[taken], self._count[taken] = key[new[order[keep]]], counts[keep]
        self._ids[taken] = ids[np.minimum(begins[keep][:, None] + np.arange(self.WORD_TOKENS), len(ids) - 1)]
        return out, np.concatenate([[0], ends])[np.searchsorted(at, offsets)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks of a worker: memory of discarded tokenizers is not given back."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Encoder(tokenizer_file)


def _segments(tokenizer_file: str, end_id: int, segment_tokens: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seq = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []
        end, size = np.array([end_id], "<u4").tobytes(), 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            row = {"part": part, "seq": seq, "n_tokens": len(ids), "doc_ids": doc_ids, "lengths": [len(e) // 4 for e in encoded]}
            return pa.RecordBatch.from_pylist([row | pack(ids)], schema=_ARROW)

        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                found, at = encoder.encode(data, offsets)
                texts = (found[a:b].tobytes() for a, b in zip(at[:-1], at[1:]))
                for doc_id, ids in zip(batch.column("doc_id").slice(first, last - first).to_pylist(), texts):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= segment_tokens:
                        yield flush()
                        doc_ids, encoded, size, seq = [], [], 0, seq + 1
        if encoded:
            yield flush()

    return run


_ARROW = pa.schema(
    [("part", pa.int32()), ("seq", pa.int32()), ("n_tokens", pa.int64())]
    + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "lengths")]
    + [(c, pa.list_(pa.binary())) for c in ("chunks", "marks", "ranks")]
)


def write_tokens(docs: DataFrame, tokenizer_file: str, out_dir: str, end_id: int = 0, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode ``docs(doc_id, text)`` in ascending ``doc_id`` order, each text followed by ``end_id``.

    NULL ids come first; rows with equal ids are ordered by text.  NULL and empty texts have the
    end id alone.  ``out_dir`` must not exist.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_segments(tokenizer_file, end_id, segment_tokens), SEGMENT_SCHEMA).write.parquet(out_dir)


def read_segments(spark: SparkSession, files: str) -> DataFrame:
    """The segments with ``start``, the number of tokens in all segments before."""
    rows = spark.read.schema(SEGMENT_SCHEMA).parquet(files)
    sizes = rows.select("part", "seq", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")
    starts = sizes.withColumn("_inside", inside).join(parts, "part")
    starts = starts.select("part", "seq", (F.col("_before") + F.col("_inside")).alias("start"))
    return rows.join(starts, ["part", "seq"])


def read_documents(spark: SparkSession, files: str) -> DataFrame:
    """``doc_id, start, ids`` per document, ``ids`` as little-endian unsigned 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (segment,) = batch.slice(row, 1).to_pylist()
                ids = unpack(segment)
                ends = np.cumsum(segment["lengths"])
                starts = ends - segment["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(segment["doc_ids"], pa.int64()),
                        pa.array(starts + segment["start"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return read_segments(spark, files).mapInArrow(run, "doc_id long, start long, ids binary")


def read_tokens(spark: SparkSession, files: str, positions: DataFrame) -> DataFrame:
    """``position, token_id`` for each distinct ``position`` of the corpus, without decoding segments.

    Positions outside the corpus are left out.
    """
    segments = read_segments(spark, files)
    lookup = F.udf(
        lambda chunks, marks, ranks, at: [token_at({"chunks": chunks, "marks": marks, "ranks": ranks}, i) for i in at],
        "array<long>",
        useArrow=True,
    )
    # Positions meet only the segments that reach into their stretch of the corpus.
    stretch = lambda at: F.floor(at / SEGMENT_TOKENS)
    last = F.col("start") + F.col("n_tokens") - 1
    bounds = segments.select("part", "seq", "start", "n_tokens", F.explode(F.sequence(stretch(F.col("start")), stretch(last))).alias("_stretch"))
    asked = positions.select("position", stretch(F.col("position")).alias("_stretch")).distinct()
    inside = F.col("position").between(F.col("start"), last)
    wanted = asked.join(bounds, "_stretch").filter(inside).groupBy("part", "seq").agg(F.collect_list("position").alias("_at"))
    found = segments.join(wanted, ["part", "seq"])
    ids = lookup("chunks", "marks", "ranks", F.transform("_at", lambda p: p - F.col("start")))
    return found.select(F.explode(F.arrays_zip(F.col("_at").alias("position"), ids.alias("token_id"))).alias("x")).select("x.*")
