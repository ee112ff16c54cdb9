"""Language identification with Bloom filters that answer for all languages at once.

Row i of the filter is a bitmask of languages.  An n-gram sets its languages' bits in a few
hashed rows; a lookup ANDs those rows and gives every language that has the n-gram.  A text's
hits per language, corrected for the filter's false positives, decide its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import mix, text_chunks

ROWS = 1 << 19
HASHES = 3
#: N-grams are told apart by this many bits, which bounds what training gathers per language.
GRAM_BITS = 20
#: A language has an n-gram if it uses it at least this often, relative to the language that uses it most.
MIN_SHARE = 0.15
_PLANE = 62
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32
_U = np.uint64


@dataclass(frozen=True)
class Filters:
    """``masks[plane, row]`` holds the bits of up to 62 languages; ``fill`` is the share of rows set per language."""

    languages: list[str]
    masks: np.ndarray
    fill: np.ndarray

    def decide(self, grams: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language, and its share of all corrected hits, for each text."""
        n = np.diff(begins)
        hits = np.zeros((len(n), len(self.languages)))
        at = _positions(grams)
        for plane, table in enumerate(self.masks):
            found = table[at[0]] & table[at[1]] & table[at[2]]
            for bit in range(min(_PLANE, len(self.languages) - plane * _PLANE)):
                total = np.concatenate([[0], np.cumsum((found >> bit) & 1)])
                hits[:, plane * _PLANE + bit] = total[begins[1:]] - total[begins[:-1]]
        chance = self.fill**HASHES
        share = np.maximum(hits / np.maximum(n, 1)[:, None] - chance, 0) / np.maximum(1 - chance, 1e-9)
        best = share.argmax(1)
        top, total = share.max(1), share.sum(1)
        return best, np.where(total > 0, top / np.where(total > 0, total, 1), 0.0)


def _positions(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams.astype(_U) + _U(1))
    return [(h >> _U(20 * i)) & _U(ROWS - 1) for i in range(HASHES)]


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed four-byte n-grams of lower-cased text with everything but letters as spaces, and where each text's begin."""
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    d = _FOLD[data].astype(np.uint32)
    gram = d[:-3] << np.uint32(24) | d[1:-2] << np.uint32(16) | d[2:-1] << np.uint32(8) | d[3:]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = (row[:-3] == row[3:]) & (gram != 0x20202020)
    hashed = (gram * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)
    return hashed[keep], np.searchsorted(row[:-3][keep], np.arange(len(offsets)))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column("text")):
            grams, begins = letter_grams(data, offsets)
            langs = np.array(batch.column("lang").slice(start, end - start).to_pylist(), object)
            for lang in set(langs.tolist()):
                own = np.repeat(langs == lang, np.diff(begins))
                totals[lang] = totals.get(lang, 0) + np.bincount(grams[own], minlength=1 << GRAM_BITS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], ["lang", "gram", "n"])


def fit(docs: DataFrame) -> Filters:
    """Learn from every row of ``docs(text, lang)`` that has a text and a language."""
    counts = (
        docs.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).cache()
    )
    totals = {r[0]: r[1] for r in counts.groupBy("lang").agg(F.sum("n")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    planes = -(-max(len(languages), 1) // _PLANE)
    masks = np.zeros((planes, ROWS), np.int64)
    if languages:
        info = docs.sparkSession.createDataFrame([(x, i, totals[x]) for i, x in enumerate(languages)], "lang string, i long, total long")
        rate = counts.join(F.broadcast(info), "lang").select("gram", "i", (F.col("n") / F.col("total")).alias("rate"))
        most = rate.groupBy("gram").agg(F.max("rate").alias("most"))
        member = rate.join(most, "gram").filter(F.col("rate") >= MIN_SHARE * F.col("most"))
        bit = F.expr(f"shiftleft(1L, cast(i % {_PLANE} as int))")
        grams = member.groupBy("gram", F.floor(F.col("i") / _PLANE).alias("plane")).agg(F.bit_or(bit).alias("mask")).toPandas()
        for at in _positions(grams["gram"].to_numpy()):
            np.bitwise_or.at(masks, (grams["plane"].to_numpy(), at.astype(np.int64)), grams["mask"].to_numpy())
    counts.unpersist()
    fill = np.array([((masks[i // _PLANE] >> (i % _PLANE)) & 1).mean() for i in range(len(languages))])
    return Filters(languages, masks, fill)


def identify(docs: DataFrame, model: Filters) -> DataFrame:
    """``doc_id, lang_pred, score`` per row of ``docs(doc_id, text)``.

    Texts that are NULL or have no letter, and all texts if no language was learned, are ``und``
    with score 0.  A text whose n-grams are all unknown gets the most common language, score 0.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text", has_letter).mapInArrow(_identifier(shared), "doc_id long, lang_pred string, score double")


def _identifier(shared) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column("text")):
                known = batch.column("has_letter").slice(start, end - start).to_numpy(zero_copy_only=False).astype(bool)
                if model.languages:
                    best, score = model.decide(*letter_grams(data, offsets))
                else:
                    best, score, known = np.zeros(end - start, int), np.zeros(end - start), known & False
                lang = names[np.where(known, best, len(names) - 1)]
                ids = batch.column("doc_id").slice(start, end - start)
                yield pa.RecordBatch.from_arrays([ids, pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return run
