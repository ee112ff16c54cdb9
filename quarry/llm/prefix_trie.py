"""What conversations share: the trie of their turns, with sums over subtrees by an Euler tour.

Conversations that begin with the same turns have these turns as one path.  A node is named by the
smallest conversation that goes through it, and its depth.  The tour enters and leaves each node once, and every such
arc names the next one, so the arcs form one linked list.  A subtree is the stretch of the list
between its node's two arcs, and any sum over it is the difference of two prefix sums.

Nothing is gathered by key: a conversation of very many turns, and a turn that very many conversations share,
spread over several partitions, which hand a small state on.  Arcs are dealt by conversation, where most of the
list's next arcs lie too.  Each partition shortens its part of the list to a few stretches before
these are ranked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.linked_lists import follow, rank
from quarry.llm.scan import scan_sorted
from quarry.session import shared_dir

#: Nodes that one task joins to stretches.
PART = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_U = np.uint64
_SHARED = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, k0 long, k1 long"
_TOURED = f"{_SHARED}, n_leaves long, saved_tokens long, enter_a long, enter_b long, leave_a long, leave_b long, next_a long, next_b long"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, _U)
    out[0] = 1
    return np.cumprod(out)


def _prefixes(held: dict | None, batch: pa.RecordBatch) -> tuple[dict, pa.RecordBatch]:
    """Depth of each turn, and hashes of all turns up to it and up to the one before."""
    conv = batch["conv_id"].to_numpy()
    n = len(conv)
    first = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
    start = np.repeat(first, np.diff(np.append(first, n)))
    place = np.arange(n) - start + 1
    goes_on = held is not None and held["key"] == conv[0]
    depth = place + np.where(start == 0, held["n"] if goes_on else 0, 0)
    out, state = [], {"key": int(conv[-1]), "n": int(depth[-1]), "whole": len(first) == 1 and (held is None or (goes_on and held["whole"]))}
    for i, base in enumerate(_BASES):
        power, back = _powers(base, n), _powers(pow(base, -1, 1 << 64), n)
        # hash(1..j) = hash(1..j-1) * base + turn j, as running sums of turns shifted back to power 0.
        sums = np.concatenate([[_U(0)], np.cumsum(batch[f"t{i}"].to_numpy().view(_U) * back[place])])
        before = np.where(start == 0, _U(held[f"h{i}"] % (1 << 64)) if goes_on else _U(0), _U(0))
        key = (power[place] * (sums[1:] - sums[start] + before)).view(np.int64)
        parent = np.concatenate([[0], key[:-1]])
        parent[first] = 0
        parent[0] = held[f"h{i}"] if goes_on else 0
        out += [pa.array(key), pa.array(parent)]
        state[f"h{i}"] = int(key[-1])
    return state, pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(depth), batch["n_bytes"], *out], ["conv_id", "depth", "n_bytes", "k0", "p0", "k1", "p1"])


def _join_prefixes(a: dict, b: dict) -> dict:
    if not b["whole"] or a["key"] != b["key"]:
        return b
    longer = {f"h{i}": _signed(a[f"h{i}"] * pow(base, b["n"], 1 << 64) + b[f"h{i}"]) for i, base in enumerate(_BASES)}
    return {"key": b["key"], "n": a["n"] + b["n"], "whole": a["whole"], **longer}


def _signed(x: int) -> int:
    return (x + (1 << 63)) % (1 << 64) - (1 << 63)


def _families(held: dict | None, batch: pa.RecordBatch) -> tuple[dict, pa.RecordBatch]:
    """Each child's parent and the sibling before it; a parent's row comes ahead of its children's."""
    k0, k1, conv, depth = (batch[c].to_numpy() for c in ("p0", "p1", "conv_id", "depth"))
    is_parent = batch["is_parent"].to_numpy(zero_copy_only=False)
    n = len(conv)
    new = np.concatenate([[held is None or (held["k0"], held["k1"]) != (k0[0], k1[0])], (k0[1:] != k0[:-1]) | (k1[1:] != k1[:-1])])
    last_parent = np.maximum.accumulate(np.where(is_parent, np.arange(n), -1))
    parent = np.where(last_parent >= 0, conv[last_parent], held["parent"] if held and held["parent"] is not None else 0)
    child_before = np.concatenate([[not new[0] and held["child"] is not None], ~is_parent[:-1]]) & ~new
    sibling = np.concatenate([[held["child"] if held and held["child"] is not None else 0], conv[:-1]])
    some = ~is_parent
    rows = batch.filter(pa.array(some)).drop_columns(["is_parent", "p0", "p1"])
    out = pa.RecordBatch.from_arrays([*rows.columns, pa.array(parent[some], mask=depth[some] == 0), pa.array(sibling[some], mask=~child_before[some])], [*rows.schema.names, "parent_conv_id", "sibling"])
    seen = last_parent[-1] >= 0 or (held is not None and held["parent"] is not None)
    return {"k0": int(k0[-1]), "k1": int(k1[-1]), "parent": int(parent[-1]) if seen else None, "child": None if is_parent[-1] else int(conv[-1])}, out


def _join_families(a: dict, b: dict) -> dict:
    return b if b["parent"] is not None else b | {"parent": a["parent"]}


def _tour(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the arcs of a partition's nodes to stretches of the tour.

    A node's row has its sums so far and the stretches in which it is entered and left; a stretch's row has
    no node, and its length in the sums.  Children are visited from the last to the first.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    conv, depth, n_children, last, sibling, parent = (rows[c].fill_null(-1).to_numpy() for c in ("conv_id", "depth", "n_children", "last_child", "sibling", "parent_conv_id"))
    has_sibling = rows["sibling"].is_valid().to_numpy()
    leaf = n_children == 0
    n = len(conv)
    arc_a, arc_b = np.tile(conv, 2), np.concatenate([2 * depth, 2 * depth + 1])
    next_a = np.concatenate([np.where(leaf, conv, last), np.where(has_sibling, sibling, parent)])
    next_b = np.concatenate([np.where(leaf, 2 * depth + 1, 2 * depth + 2), np.where(has_sibling, 2 * depth, 2 * depth - 1)])
    weights = np.zeros((2 * n, 2), np.int64)
    weights[:n, 0], weights[:n, 1] = leaf, rows["saved"].to_numpy()
    after, first, sums = follow(arc_a, arc_b, next_a, next_b, weights)
    total = sums[n:] - sums[:n] + weights[:n]
    ends = [(arc_a[f], arc_b[f]) for f in (first[:n], first[n:])]
    names = [c.split()[0] for c in _TOURED.split(", ")]
    shared = [rows[c].combine_chunks() for c in names[:7]]
    closed = first[:n] == first[n:]
    arrays = [total[:, 0], total[:, 1], *ends[0], *ends[1]]
    none = np.ones(n, bool)
    columns = [pa.array(x, mask=closed if i > 1 else None) for i, x in enumerate(arrays)] + [pa.array(np.zeros(n, np.int64), mask=none)] * 2
    yield pa.RecordBatch.from_arrays([*shared, *columns], names)
    tail = np.flatnonzero(after < 0)
    f, none = first[tail], pa.nulls(len(tail), pa.int64())
    end = next_b[tail] < 0
    stretch = [sums[tail, 0], sums[tail, 1], arc_a[f], arc_b[f]]
    yield pa.RecordBatch.from_arrays([*[none] * 7, *map(pa.array, stretch), none, none, pa.array(next_a[tail], mask=end), pa.array(next_b[tail], mask=end)], names)


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids that end at a node, as one text per node and batch."""
    for batch in batches:
        k0, k1, ids = (batch[c].to_numpy() for c in ("k0", "k1", "conv_id"))
        cuts = np.flatnonzero(np.concatenate([[True], (k0[1:] != k0[:-1]) | (k1[1:] != k1[:-1])])[: len(ids)])
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays([pa.array(x[cuts]) for x in (k0, k1, ids)] + [pa.array(texts, pa.string())], ["k0", "k1", "first", "ids"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per node of its texts in order, joined by commas and fed in piece by piece."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k0, k1, ids in zip(*(batch[c].to_pylist() for c in ("k0", "k1", "ids"))):
            if (k0, k1) == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (k0, k1), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["k0", "k1", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part: int = PART) -> DataFrame:
    """Nodes of the trie of ``turns(conv_id, turn, role, text)``, ordered by ``turn`` within a conversation.

    Returns per node ``conv_id`` (the smallest conversation through it), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` of its subtree, ``saved_tokens`` (UTF-8 bytes that its subtree's turns take less
    if each is kept once) and ``ends_sha256``, the checksum of the ids of conversations that end there.

    NULL roles and texts count as empty.  A NULL turn comes first, and turns with the same number are
    put in an order that depends on their content alone.  Rows without ``conv_id`` are left out.
    ``conversations(conv_id)`` adds conversations that may have no turn; they end at the root.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(0), *said).alias("t0"), F.xxhash64(F.lit(1), *said).alias("t1"), F.octet_length(said[1]).cast("long").alias("n_bytes")
    )
    ordered = hashed.orderBy("conv_id", F.asc_nulls_first("turn"), "t0", "t1").drop("turn").checkpoint()
    prefixes = scan_sorted(ordered, _prefixes, _join_prefixes, "key long, n long, whole boolean, h0 long, h1 long", "conv_id long, depth long, n_bytes long, k0 long, p0 long, k1 long, p1 long").checkpoint()

    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "k0", "k1")).alias("e")).select("conv_id", "e.k0", "e.k1")
    if conversations is not None:
        known = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        ends = known.unionAll(ends.select("conv_id")).distinct().join(ends, "conv_id", "left").fillna(0)
    ends = ends.checkpoint()
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    zero = {c: F.lit(0).cast("long") for c in ("k0", "k1", "p0", "p1", "depth", "n_bytes")}
    nodes = prefixes.groupBy("k0", "k1").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("p0", "p1", "depth", "n_bytes")])
    nodes = nodes.unionByName(root.withColumns(zero)).checkpoint()
    children = nodes.filter("depth > 0").groupBy(F.col("p0").alias("k0"), F.col("p1").alias("k1")).agg(F.count("*").alias("n_children"), F.max("conv_id").alias("last_child"))
    nodes = nodes.join(children, ["k0", "k1"], "left").fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")).drop("n_bytes")

    as_parents = nodes.filter("n_children > 0").withColumns({"p0": F.col("k0"), "p1": F.col("k1"), "is_parent": F.lit(True)})
    # The root has no parent; its own row stands apart from its children's, which have its key.
    as_children = nodes.withColumns({"is_parent": F.lit(False), "p0": F.when(F.col("depth") == 0, -1).otherwise(F.col("p0"))})
    families = as_children.unionByName(as_parents).orderBy("p0", "p1", F.desc("is_parent"), "conv_id").checkpoint()
    kept = [f for f in families.schema.fields if f.name not in ("is_parent", "p0", "p1")]
    placed = scan_sorted(families, _families, _join_families, "k0 long, k1 long, parent long, child long", ", ".join(f"{f.name} long" for f in kept) + ", parent_conv_id long, sibling long")

    parts = -(-families.count() // part) + 7
    toured = placed.repartitionByRange(parts, "conv_id", "depth").mapInArrow(_tour, _TOURED).checkpoint()
    stretches = toured.filter("conv_id is null").select(F.col("enter_a").alias("a"), F.col("enter_b").alias("b"), "next_a", "next_b", F.col("n_leaves").alias("w0"), F.col("saved_tokens").alias("w1"))
    before = rank(stretches)
    found = toured.filter("conv_id is not null")
    for side in ("enter", "leave"):
        found = found.join(before.select(*[F.col(c).alias(f"{side}_{c}") for c in before.columns]), [f"{side}_a", f"{side}_b"], "left")
    # Both are NULL for a node that is entered and left in one stretch.
    sums = {c: F.col(c) + F.coalesce(F.col(f"leave_w{i}") - F.col(f"enter_w{i}"), F.lit(0)) for i, c in enumerate(("n_leaves", "saved_tokens"))}

    joined = ends.repartitionByRange("k0", "k1", "conv_id").sortWithinPartitions("k0", "k1", "conv_id").mapInArrow(_joined, "k0 long, k1 long, first long, ids string")
    digests = joined.repartition("k0", "k1").sortWithinPartitions("k0", "k1", "first").mapInArrow(_digests, "k0 long, k1 long, ends_sha256 string")
    return found.withColumns(sums).join(digests, ["k0", "k1"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
