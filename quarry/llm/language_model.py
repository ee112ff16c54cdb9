"""A hierarchical Pitman-Yor language model over words, trained and applied on Spark.

Every context, the word before, has a restaurant: its customers are the words seen after it, and
each table that they open sends one customer to the parent restaurant, which all contexts share.
Gibbs sweeps reseat the customers of each dish given all others; the predictive probabilities are
averaged over the sweeps after the first.  Contexts are hashed to ``CONTEXTS`` restaurants, so the
totals per restaurant stay small enough to send to every task, while counts per dish, which
grow with the corpus, stay in the tasks that own the words.

Words are dealt to tasks by hash.  A task has every occurrence of its words, packed: it counts,
seats and scores them, and returns one partial sum per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import text_chunks, word_hashes
from quarry.session import shared_dir

CONTEXTS = 1 << 15
SWEEPS = 3
DISCOUNT = 0.8
STRENGTH = 1.0
#: Customers of a dish up to here are seated one by one; later ones in groups of a fixed share of those seated.
ONE_BY_ONE = 64
GROUP = 1 / 16
_U = np.uint64
END = _U(0x5851F42D4C957F2D)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the context of each token, and where texts begin."""
    words, at = word_hashes(data, offsets)
    n = len(offsets) - 1
    begins = at + np.arange(n + 1)
    out = np.full(len(words) + n, END, _U)
    last = np.zeros(len(out), bool)
    last[begins[1:] - 1] = True
    out[~last] = words
    before = np.concatenate([[END], out[:-1]])
    before[begins[:-1]] = END
    return out, (before >> _U(40)) % _U(CONTEXTS), begins


def seat(count: np.ndarray, open_: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``count`` customers of each dish take when a new table weighs ``open_``.

    The first customer opens a table.  With t tables, customer n + 1 opens another with
    probability open_ / (open_ + n - DISCOUNT * t).
    """
    order = np.argsort(-count, kind="stable")
    c, weight = count[order], open_[order]
    tables = np.ones(len(c))
    for n in range(1, min(ONE_BY_ONE, int(c[0]) if len(c) else 0)):
        live = np.searchsorted(-c, -n, "left")
        if not live:
            break
        a = weight[:live]
        tables[:live] += rng.random(live) * (a + n - DISCOUNT * tables[:live]) < a
    n = ONE_BY_ONE
    while live := np.searchsorted(-c, -n, "left"):
        step = int(n * GROUP)
        group = np.minimum(c[:live] - n, step).astype(np.int64)
        # The chance of the group's middle customer, with the tables expected by then.
        a, t, half = weight[:live], tables[:live], np.maximum(group - 1, 0) / 2
        chance = a / (a + n - DISCOUNT * t)
        tables[:live] += rng.binomial(group, a / (a + n + half - DISCOUNT * (t + chance * half)))
        n += step
    out = np.empty(len(c))
    out[order] = np.minimum(tables, c)
    return out


def _occurrences(ranges: int) -> Callable:
    """Every token of every document, packed by the range of its word's hash, and one row per document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column("text"), 1 << 23):
                word, context, begins = tokens(data, offsets)
                n, sizes = end - start, np.diff(begins)
                held = batch.column("held_out").slice(start, n)
                flags = np.packbits(held.to_numpy(zero_copy_only=False).astype(bool)).tobytes()
                order = np.argsort(word)
                doc = np.repeat(np.arange(n, dtype=np.uint16), sizes)[order]
                word, context = word[order], context[order].astype(np.uint16)
                first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                at = np.append(first, len(word))
                times = np.diff(at).astype(np.uint32)
                cuts = np.searchsorted((word[first] >> _U(32)) * _U(ranges) >> _U(32), np.arange(ranges + 1, dtype=_U))
                rows = [
                    {"range": r, "words": word[first[a:b]].tobytes(), "times": times[a:b].tobytes(), "block": block, "flags": flags}
                    | {"contexts": context[at[a] : at[b]].tobytes(), "docs": doc[at[a] : at[b]].tobytes()}
                    for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=_PACKED)
                own = {"range": np.arange(n, dtype=np.int32) % ranges, "row": block * 2048 + np.arange(n), "n_tokens": sizes.astype(np.int64)}
                own |= {"doc_id": batch.column("doc_id").slice(start, n), "held_out": held}
                yield pa.RecordBatch.from_arrays([pa.array(own[f.name]) if f.name in own else pa.nulls(n, f.type) for f in _PACKED], schema=_PACKED)
                block += 1

    return run


_BINARY = ("words", "times", "contexts", "docs", "flags")
_PACKED = pa.schema(
    [("range", pa.int32()), *((c, pa.binary()) for c in _BINARY), ("block", pa.int64()), ("row", pa.int64()), ("n_tokens", pa.int64())]
    + [("doc_id", pa.int64()), ("held_out", pa.bool_())]
)
_PACKED_DDL = "range int, " + ", ".join(f"{c} binary" for c in _BINARY) + ", block long, row long, n_tokens long, doc_id long, held_out boolean"


class Restaurants:
    """The dishes of the words that one task owns.  ``count`` has their training customers."""

    def __init__(self, batches: Iterable[pa.RecordBatch], by_document: bool = False) -> None:
        # With by_document, also the dish and the document of each token: ``row`` counts within ``blocks``.
        parts: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in (_U, np.uint32, np.uint16, np.int32, bool)]
        blocks: dict[int, int] = {}
        for batch in batches:
            for row in batch.select([*_BINARY, "block"]).to_pylist():
                doc = np.frombuffer(row["docs"], np.uint16)
                held = np.unpackbits(np.frombuffer(row["flags"], np.uint8)).astype(bool)[doc]
                values = [np.frombuffer(row["words"], _U), np.frombuffer(row["times"], np.uint32), np.frombuffer(row["contexts"], np.uint16)]
                base = blocks.setdefault(row["block"], len(blocks)) * 2048
                values.append(doc.astype(np.int32) + np.int32(base) if by_document else np.zeros(0, np.int32))
                for part, x in zip(parts, (*values, held)):
                    part.append(x)
        words, times, context, rows, held = (np.concatenate(parts.pop(0)) for _ in range(5))
        _, ids = np.unique(words, return_inverse=True)
        # Word, context and whether the token is held out, in one number.
        key = np.repeat(ids.astype(np.int64) * (2 * CONTEXTS), times)
        key += context.astype(np.int32) * 2
        key += held
        del words, ids, times, context, held
        if by_document:
            order = np.argsort(key, kind="stable")
            rows = rows[order]
            del order
        key.sort()
        border = np.ones(len(key), bool)
        np.not_equal(key[1:] >> 1, key[:-1] >> 1, out=border[1:])
        first = np.flatnonzero(border)
        self.count = np.add.reduceat(1 - (key & 1), first).astype(float) if len(first) else np.zeros(0)
        self.word, self.context = np.divmod(key[first] >> 1, CONTEXTS)
        self.words = int(self.word[-1]) + 1 if len(first) else 0
        self.word_count = np.bincount(self.word, self.count, self.words)
        del key
        self.blocks, self.row = np.fromiter(blocks, np.int64, len(blocks)), rows
        self.dish = np.cumsum(border, dtype=np.int32) - np.int32(1) if by_document else np.zeros(0, np.int32)

    def sweeps(self, totals: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Seat all customers once per entry of ``totals``, the state of all tasks before that sweep.

        Yields tables per dish, and customers and tables per word in the parent restaurant.  The
        random numbers are the same each time, so a later pass repeats the sweeps before it.
        """
        rng = np.random.default_rng(self.words)
        eaten, known = np.flatnonzero(self.count), np.flatnonzero(self.word_count)
        base = np.full(self.words, 1.0 / (totals[0].vocabulary + 1)) if totals else np.zeros(0)
        for state in totals:
            tables, above = np.zeros(len(self.count)), np.zeros(self.words)
            weight = (STRENGTH + DISCOUNT * state.tables[self.context[eaten]]) * base[self.word[eaten]]
            tables[eaten] = seat(self.count[eaten], weight, rng)
            guests = np.bincount(self.word, tables, self.words)
            unseen = (STRENGTH + DISCOUNT * state.root_tables) / (state.vocabulary + 1)
            above[known] = seat(guests[known], np.full(len(known), unseen), rng)
            yield tables, guests, above
            base = (guests - DISCOUNT * above + unseen) / (STRENGTH + max(state.tables.sum(), 1))


@dataclass(frozen=True)
class Totals:
    """Customers and tables per restaurant, tables of the parent, and training words, over all tasks."""

    customers: np.ndarray
    tables: np.ndarray
    root_tables: float
    vocabulary: int


def _sum_up(totals: list[Totals]) -> Callable:
    """Totals of one task after the last sweep; rows -1 and -2 have the parent's tables and the vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Restaurants(batches)
        tables, root = np.zeros(len(own.count)), 0.0
        for tables, _, above in own.sweeps(totals):
            root = above.sum()
        customers, seated = (np.bincount(own.context, x, CONTEXTS).astype(float) for x in (own.count, tables))
        values = [np.append(np.arange(CONTEXTS), [-1, -2]), np.append(customers, [0, (own.word_count > 0).sum()]), np.append(seated, [root, 0])]
        yield pa.RecordBatch.from_arrays([pa.array(values[0].astype(np.int64)), *(pa.array(x, pa.float64()) for x in values[1:])], ["context", "customers", "tables"])

    return run


def _gather(packed: DataFrame, totals: list[Totals]) -> Totals:
    sums = packed.mapInArrow(_sum_up(totals), "context long, customers double, tables double").groupBy("context")
    found = sums.agg(F.sum("customers"), F.sum("tables")).toPandas().set_index("context").reindex(range(-2, CONTEXTS), fill_value=0).to_numpy()
    return Totals(found[2:, 0], found[2:, 1], float(found[1, 1]), int(found[0, 0]))


def _score(totals: list[Totals]) -> Callable:
    """Partial sums per document, one packed row per block of documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Restaurants(batches, by_document=True)
        if not len(own.count):
            return
        end = totals[-1]
        chance = np.zeros(len(own.count))
        for i, (tables, guests, above) in enumerate(own.sweeps(totals[:-1])):
            if i == 0 and len(totals) > 2:
                continue
            now = totals[i + 1]
            unseen = (STRENGTH + DISCOUNT * now.root_tables) / (now.vocabulary + 1)
            parent = (guests - DISCOUNT * above + unseen) / (STRENGTH + now.tables.sum())
            open_ = (STRENGTH + DISCOUNT * now.tables[own.context]) * parent[own.word]
            chance += (own.count - DISCOUNT * tables + open_) / (STRENGTH + now.customers[own.context])
        score = np.log10(chance / max(len(totals) - 2, 1))
        count, n = own.word_count[own.word], end.customers.sum()
        base = np.log10((count + 1) / (n + end.vocabulary + 1))
        # Only documents that have words of this task are in its sums.
        found = np.flatnonzero(np.bincount(own.row))
        cuts = np.searchsorted(found, np.arange(len(own.blocks) + 1) * 2048)
        values = [(found & 2047).astype("<u2")]
        for x, kind in ((count > 0, "<u4"), (base, "<f8"), (score, "<f8")):
            values.append(np.bincount(own.row, x[own.dish])[found].astype(kind))
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in values]
        yield pa.RecordBatch.from_arrays([pa.array(own.blocks), *packed], ["block", "docs", "known", "base", "score"])

    return run


def _add(table: pa.Table) -> pa.Table:
    docs = np.concatenate([np.frombuffer(x.as_buffer(), "<u2") for x in table["docs"]])
    known, base, score = (
        np.bincount(docs, np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table[c]]), 2048) for c, t in (("known", "<u4"), ("base", "<f8"), ("score", "<f8"))
    )
    rows = table["block"][0].as_py() * 2048 + np.arange(2048)
    return pa.table({"row": rows, "n_known": known.astype(np.int64), "base_score": base, "score": score})


def train_and_score(docs: DataFrame, sweeps: int = SWEEPS) -> DataFrame:
    """Train on the rows of ``docs(doc_id, text, held_out)`` that are not held out, and score all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: tokens with the end
    of the text, those that training texts have, the log10 probability under counts plus one, and
    that under the model.  NULL and empty texts have the end alone.  All unknown words share one
    probability.  Repeated rows and NULL ids are scored like others.
    """
    shared_dir(docs.sparkSession)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = size // (20 << 20) + 6
    packed = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out")).mapInArrow(_occurrences(4 * tasks), _PACKED_DDL)
    packed = packed.repartition(tasks, "range").checkpoint()
    words = packed.filter("row is null")
    first = _gather(words, [])
    # Before anyone is seated, each restaurant counts as having one table for every second customer.
    totals = [Totals(first.customers, first.customers / 2, first.vocabulary, first.vocabulary)]
    for _ in range(sweeps):
        totals.append(_gather(words, totals))
    sums = words.mapInArrow(_score(totals), "block long, docs binary, known binary, base binary, score binary")
    sums = sums.groupBy("block").applyInArrow(_add, "row long, n_known long, base_score double, score double")
    rows = packed.filter("row is not null").select("row", "doc_id", "held_out", "n_tokens")
    n = F.lit(int(first.customers.sum())).cast("long").alias("train_tokens")
    return rows.join(sums, "row").select("doc_id", "held_out", "n_tokens", "n_known", n, "base_score", "score")
