"""Links between vectors, hard negatives and the conversation trie against plain versions.

All vectors, labels and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from quarry.llm import hard_negatives, linked_lists, vector_links
from quarry.llm.prefix_trie import prefix_trie

VECTORS = "vec_id long, embedding array<float>, label int, cell int, root string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random vectors, a large group of copies, a chain of neighbours, pairs close to the threshold, and broken ones."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 6))
    copies = np.repeat(base[:1], 40, axis=0) * rng.uniform(0.5, 2, (40, 1))
    turn = 0.25 * np.arange(12)
    chain = np.stack([np.cos(turn), np.sin(turn), *np.zeros((4, 12))], axis=1)
    near = np.concatenate([[[0, 0, 0, 0, 0.95 + d, np.sqrt(1 - (0.95 + d) ** 2)], [0, 0, 0, 0, 1, 0]] for d in (-1e-3, 0.0, 1e-3)])
    found = [v.tolist() for v in np.concatenate([base, copies, chain, near, base[:20] + 0.15])]
    found += [None, [], [0.0] * 6, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5, [None] + [1.0] * 5, [1.0, 0.5]]
    ids = rng.permutation(len(found)) * 3 - 50
    out = [(int(i), v, int(i) % 4 if i % 11 else None, 1, "x") for i, v in zip(ids, found)]
    return [*out, out[0], (None, [1.0] * 6, 1, 1, "x")]


def _whole(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    good = {r[0]: r[1] for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    ids = np.array(sorted(good))
    return ids, np.array([np.pad(np.array(good[i], np.float32), (0, 6 - len(good[i]))) for i in ids], float)


@pytest.mark.parametrize("threshold", [0.95, 0.3])
def test_links_equal_all_cosines(spark, rows, threshold):
    ids, x = _whole(rows)
    some = x.any(axis=1)
    ids, x = ids[some], x[some] / np.linalg.norm(x[some], axis=1)[:, None]
    linked = (x @ x.T >= threshold) & ~np.eye(len(ids), dtype=bool)
    component = ids.copy()
    while True:
        least = np.minimum(component, np.where(linked, component[None, :], ids.max()).min(axis=1))
        if np.array_equal(least, component):
            break
        component = least
    want = {int(r[0]): (0, int(r[0]), True) for r in rows if r[0] is not None}
    want |= {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), threshold, group=25)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want


def test_coded_cosines_stay_within_their_bounds():
    x = vector_links.unit_rows(np.random.default_rng(1).normal(size=(200, 48)) ** 3)
    codes, scale, error = vector_links.quantise(x)
    coded = (codes * scale[:, None]) @ (codes * scale[:, None]).T
    margin = (1 + error)[:, None] * (1 + error)[None, :] - 1
    assert (np.abs(coded - x @ x.T) <= margin + 1e-12).all()


def test_hard_negatives_equal_a_full_search(spark, rows):
    from pyspark.sql import functions as F

    ids, x = _whole(rows)
    label = {r[0]: r[2] for r in rows}
    codes = {int(i): np.floor(256 * v).astype(int) for i, v in zip(ids, x) if label[i] is not None}
    want = set()
    for a in (i for i in codes if i % 5 == 0):
        scored = sorted((-int(codes[a] @ codes[i]), i) for i in codes if i != a)
        for p, positive in [s for s in scored if label[s[1]] == label[a]][:3]:
            fits = [(n, i) for n, i in scored if label[i] != label[a] and 80 * -p <= 100 * -n <= 100 * -p][:2]
            want |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)}
    found = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, positives=3, negatives=2)
    assert want and {tuple(r) for r in found.collect()} == want


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    place = hard_negatives.hilbert_index(cells, 3)
    assert sorted(place.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_hold_and_large_numbers_stay_exact():
    import pyarrow as pa

    rng = np.random.default_rng(2)
    a, b = rng.integers(-300, 300, (20, 5)), rng.integers(-300, 300, (30, 5))
    low, high = hard_negatives.bounds(a, pa.table({"low": [b.min(axis=0).tolist()], "high": [b.max(axis=0).tolist()]}))
    assert (low <= a @ b.T).all() and (high >= a @ b.T).all()
    big = np.array([[2**30 + 1, 3]])
    assert hard_negatives.dots(big, big)[0, 0] == (2**30 + 1) ** 2 + 9


def test_empty_vector_tables(spark):
    from pyspark.sql import functions as F

    empty = spark.createDataFrame([], VECTORS)
    assert vector_links.near_duplicate_vectors(empty).count() == 0
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0


def test_list_ranking_with_and_without_shortening(spark):
    order = random.Random(3).sample(range(300), 300)
    items = [(i, i % 7, n, None if n is None else n % 7, i, 1) for i, n in zip(order, [*order[1:], None])]
    want = {i: (sum(order[:k]), k) for k, i in enumerate(order)}
    for together in (1000, 40):
        ranked = linked_lists.rank(spark.createDataFrame(items, linked_lists.ITEMS), together)
        assert {r["a"]: (r["w0"], r["w1"]) for r in ranked.collect()} == want


def _trie(rows: list[tuple], ids: set[int]) -> set[tuple]:
    talks = {c: [] for c in ids}
    for conv, turn, role, text in sorted((r[:4] for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members.setdefault(tuple(talks[conv][:d]), []).append(conv)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        out.add((convs[0], len(path), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(-5, 60):
        turns = [None, *range(1, rng.randint(1, 7))] if conv % 3 else list(range(rng.randint(0, 6)))
        rows += [(conv, t, rng.choice(["user", None]), rng.choice(["héllo", "bye", None]), 0) for t in turns]
    # One conversation has a third of all rows, and one beginning is very common.
    rows += [(100, t, "user", str(t % 5), 0) for t in range(150)] + [(200 + i, 0, "user", "hi", 0) for i in range(60)] + [(None, 1, "user", "lost", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(i,) for i in range(-5, 70)], "conv_id long")
    want = _trie(rows, set(range(-5, 70)))
    for part in (1 << 20, 40):
        assert {tuple(r) for r in prefix_trie(turns, ids, part).collect()} == want


def test_empty_trie(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
