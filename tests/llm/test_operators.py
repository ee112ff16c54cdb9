"""Each operator against a plain version, on small rows with NULLs, repeats and empty texts."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import (
    arrays,
    components,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    mixing,
    quality_rules,
    quality_votes,
    repeats,
    token_files,
    warc,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, range int"


def _text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, NULLs, empty and short ones, and a row given twice."""
    base = _text(1)
    near = base.replace(base.split()[40], "changed", 1)
    shared = _text(99, 15)
    texts = [base, base, near, None, "", " \n ", "one two", "One  TWO", shared + " " + _text(2), _text(3) + "\n" + shared, "é ß \0 x", _text(4, 3000)]
    out = [(i, t, "en", "ab"[i % 2] if i % 5 else None, len(t or ""), 0) for i, t in enumerate(texts)]
    return [*out, out[0], (None, _text(5), None, None, 0, 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _shingles(text: str | None) -> set:
    w = _words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_shingle_sets_match_plain_sets(rows):
    import pyarrow as pa

    sizes = []
    for _, _, data, offsets in arrays.text_chunks(pa.array([r[1] for r in rows]), 500):
        sizes += np.diff(arrays.shingle_sets(data, offsets, 5)[1]).tolist()
    assert sizes == [len(_shingles(r[1])) for r in rows]


def test_components(spark):
    path = [(i, i + 1) for i in range(1, 9)] + [(20, 30), (30, 20)]
    found = {r[0]: r[1] for r in components.connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 10)}, 20: 20, 30: 20}


def test_components_take_few_stages(spark):
    """The driver keeps figures of every stage, so a chain of near copies must not take many."""
    # Made-up links: each node with the next five, one link twice, and a node linked only with itself.
    links = [(i, j) for i in range(60) for j in range(i + 1, min(60, i + 6))] + [(0, 1), (99, 99)]
    table = spark.createDataFrame(links, "a long, b long")
    spark.sparkContext.setJobGroup("components", "components")
    try:
        found = sorted(tuple(r) for r in components.connected_components(table).collect())
        tracker = spark.sparkContext.statusTracker()
        stages = sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("components"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == [(i, 0) for i in range(60)] + [(99, 99)]
    assert 0 < stages < 50


@pytest.mark.parametrize("percent", [80, 90])
def test_signatures_meet_for_every_similar_pair(percent):
    rng = np.random.default_rng(percent)
    for size in (1, 4, 5, 9, 30, 100, 700):
        for _ in range(30):
            most = size * (100 - percent) // percent
            one = np.unique(rng.integers(0, 1 << 48, size + rng.integers(0, most + 1), dtype=np.uint64))
            two = np.sort(rng.permutation(one)[: max(1, -(-len(one) * percent // 100))])
            common = np.sort(rng.permutation(one)[: size // 3])
            signs = [set(jaccard_join.signatures(x, np.array([0, len(x)]), percent, common)[0].tolist()) for x in (one, two)]
            assert signs[0] & signs[1]


def test_near_duplicates(docs, rows, empty):
    found = Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect())
    sets = [_shingles(r[1]) for r in rows]
    want = Counter()
    for (doc_id, *_), own in zip(rows, sets):
        linked = [r[0] for r, s in zip(rows, sets) if own and r[0] is not None and 100 * len(own & s) >= 80 * len(own | s)]
        want[(doc_id, len(own), min(linked, default=doc_id))] += 1
    assert found == want
    assert jaccard_join.near_duplicates(empty).count() == 0
    kept = sorted(r.doc_id if r.doc_id is not None else -1 for r in jaccard_join.keep_one(docs).collect())
    assert kept == [-1, 0, 0, 3, 4, 5, 6, 8, 9, 10, 11]


def test_pairs_that_many_groups_share_come_once():
    """Near copies meet in many groups; each pair still apart is found once, and bridges are fewer than the parts."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 16)
    near = [base ^ (1 << i) for i in range(12)]
    far = list(rng.integers(0, 1 << 62, (3, 16)))
    members = [(g, i, i, 150, list(map(int, p))) for g in range(40) for i, p in enumerate([*near, *far])]
    columns = zip(["bucket", "node", "component", "n_shingles", "parity"], zip(*members))
    batch = pa.RecordBatch.from_pydict({name: list(values) for name, values in columns})
    found = {}
    for bridges in (False, True):
        found[bridges] = [(r["a"], r["b"]) for b in jaccard_join._apart(80, bridges)([batch]) for r in b.to_pylist()]
    assert sorted(found[False]) == [(a, b) for a in range(12) for b in range(a + 1, 12)]
    assert len(found[True]) == 11 and {x for pair in found[True] for x in pair} == set(range(12))


def test_near_duplicates_in_a_chain_of_edits(spark):
    """Texts that differ more from the group's centre than from each other still come together."""
    # Made-up texts: each step changes one word more; another family shares its first half.
    words, rows = _text(11, 150).split(), []
    for i in range(40):
        rows.append((i, " ".join(words)))
        words[(i * 37) % 150] = f"new{i}"
    rows += [(100 + i, " ".join(words[:75] + _text(500 + i, 75).split())) for i in range(10)]
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 0 if i < 40 else i for i, _ in rows}


def test_decontamination(spark, docs, empty):
    text = _text(99, 15)
    items = spark.createDataFrame([(7, text.upper()), (8, "ONE two"), (9, None), (10, "...")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_windows(docs, items).collect()}
    assert found[8].hit_words == list(range(15)) and found[8].item_ids == ["7"]
    assert found[9].hit_words == list(range(80, 95))
    assert found[6].hit_words == found[7].hit_words == [0, 1]
    assert found[3].n_words == 0 and found[0].hit_words == []
    assert decontamination.find_windows(docs, items, block_bytes=200).filter("size(hit_words) > 0").count() == 4
    assert decontamination.find_windows(docs, items.limit(0)).count() == docs.count()
    assert decontamination.find_windows(empty, items).count() == 0
    clean = decontamination.remove_documents(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 4
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(docs, items).collect()}
    assert cut[8] == _text(2) and cut[9] == _text(3) + "\n" and cut[7] == "" and cut[3] is None


def test_surface_counts(docs, rows, spark):
    odd = ["a b c a b c x", "# one\n\n# one\n \n# one", "x x x x", None, "a b c d"]
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    found = {r.doc_id: r for r in quality_rules.surface_counts(table).collect()}
    assert [found[i].n_repeat_words for i in range(5)] == [6, 0 if len(_words(odd[1])) < 3 else 6, 4, 0, 0]
    assert [found[i].n_dup_lines for i in range(5)] == [0, 2, 0, 0, 0]
    assert found[1].n_symbols == 3 and found[1].word_chars == 12


def test_quality_rules_reject_junk_and_keep_prose(spark, empty):
    # Made-up junk: the same kind of words in upper case with symbols.
    texts = [(i, _text(i, 120) if i % 4 else " ".join(w.upper() + "!!" for w in _text(i, 120).split())) for i in range(80)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(40)], "doc_id long, quality int, toxic int")
    trusted = quality_rules.trusted_ids(labels)
    verdict = {r.doc_id: r.kept for r in quality_rules.score_documents(table, trusted).collect()}
    assert verdict == {i: i % 4 > 0 for i in range(80)}
    assert quality_rules.keep_good(table, trusted).count() == 60
    assert quality_rules.score_documents(empty, trusted).count() == 0
    assert quality_rules.score_documents(table, trusted.limit(0)).filter("kept").count() == 80


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 1000)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 200 and sum(found.values()) == pytest.approx(4650)
    assert found["c"] == pytest.approx(2 * found["b"]) or found["c"] == 2000
    assert all(v <= 2000 for v in found.values())


def test_mixture(docs, rows, empty):
    report = mixing.mix_report(docs).collect()
    assert len(report) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in report)
    for source in {r.source for r in report}:
        own = [r for r in report if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK_WORDS
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(_words(r.text)) for r in mixed.collect()) == sum(r.taken for r in report)
    assert mixing.mix_report(empty).count() == 0


def test_packed_ids_round_trip():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << 32, 3000, dtype=np.uint64) >> rng.integers(0, 32, 3000).astype(np.uint64)
    segment = token_files.pack(ids)
    assert (token_files.unpack(segment) == ids).all()
    assert [token_files.token_at(segment, i) for i in range(3000)] == ids.tolist()


def test_words_encoded_apart_give_the_ids_of_whole_texts():
    pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # So few places that words often take each other's.
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), places=50)
    parts = [" ", "\n", "  ", "\n\n", " \n", "\n ", "\t", "\0", "a", "The", "é", "×", "中", ".", ",", "!?", "'s", "12", "fin.", " -", "\x1c", "\u2009", "\xa0", "long" * 20, "<|endoftext|>"]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 25, 4000)]
    for i in range(0, len(texts), 100):
        whole = encoder._tokenizer.encode_batch(texts[i : i + 100], add_special_tokens=False)
        for start, end, data, offsets in arrays.text_chunks(pa.array(texts[i : i + 100])):
            ids, at = encoder.encode(data, offsets)
            assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [w.ids for w in whole[start:end]]


def test_token_files(spark, docs, rows, empty, scratch_dir):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, file, f"{scratch_dir}/a", segment_tokens=500)
    found = sorted(token_files.read_documents(spark, f"{scratch_dir}/a").collect(), key=lambda r: r.start)
    encode = lambda t: [*tokenizers.Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids, 0]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == [(r[0], encode(r[1])) for r in ordered]
    every = [i for r in ordered for i in encode(r[1])]
    some = spark.createDataFrame([(i,) for i in (0, 499, 1234, len(every) - 1, len(every))], "position long")
    assert {r.position: r.token_id for r in token_files.read_tokens(spark, f"{scratch_dir}/a", some).collect()} == {
        i: every[i] for i in (0, 499, 1234, len(every) - 1)
    }
    token_files.write_tokens(empty, file, f"{scratch_dir}/b")
    assert token_files.read_documents(spark, f"{scratch_dir}/b").count() == 0


def _without_repeats(rows: list[tuple]) -> Counter:
    want, first = Counter(), {}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for doc_id, text, *_ in order:
        data = (text or "").encode()
        mask = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc_id) != doc_id:
                mask[i : i + 50] = True
        want[(doc_id, int(mask.sum()), bytes(np.frombuffer(data, np.uint8)[~mask]))] += 1
    return want


def test_repeats(docs, rows, empty):
    found = Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert found == _without_repeats(rows)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_write_only_what_may_differ(spark, monkeypatch):
    """Whole copies are told by their hashes; short passages are found wherever they begin."""
    held, fit = [], repeats.fit_groups

    def spy(stretches, size):
        held.append(stretches.count())
        return fit(stretches, size)

    monkeypatch.setattr(repeats, "fit_groups", spy)
    # Made-up texts: copies, then passages of 49 to 60 bytes between own words, one of them of one letter.
    copies = [(i, _text(i % 3, 60)) for i in range(9)]
    long = _text(50, 400)
    short = [(100, long), *[(101 + i, f"{_text(200 + i, i % 9)}|{long[31 * i : 31 * i + 49 + i % 12]}|{_text(300 + i, 9)}") for i in range(60)]]
    short += [(200, "own " + "-" * 70 + " words"), (201, "-" * 55), (202, "others " + "-" * 64)]
    for rows in (copies, short):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        found = Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(table).collect())
        assert found == _without_repeats(rows)
    assert held[0] == 0 < held[1]


def test_repeats_after_a_common_passage(spark, monkeypatch):
    """A passage that each document goes on from in its own words does not fill one task."""
    from pyspark.sql import functions as F

    # Made-up texts: a shared line between own words, and long runs of one letter.
    line = _text(7, 14)
    rows = [(i, f"{_text(i + 100, 12)} {line} {_text(i + 5000, 12)}") for i in range(800)]
    rows += [(900 + i, "z" * (9000 + i)) for i in range(3)]
    limit, groups, fit = 8000, [], repeats.fit_groups

    def spy(stretches, _):
        fitted, total = fit(stretches, limit)
        for each in (stretches, fitted):
            sizes = each.select("anchor", "stretch").distinct().groupBy("anchor").agg(F.sum(F.length("stretch") + 1).alias("n"))
            groups.append(sizes.agg(F.max("n")).first()[0])
        return fitted, total

    monkeypatch.setattr(repeats, "fit_groups", spy)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(table).collect())
    assert found == _without_repeats(rows)
    assert groups[0] > limit >= groups[1]


def test_language_model(spark, docs, empty):
    from pyspark.sql import functions as F

    found = language_model.train_and_score(docs.withColumn("held_out", F.col("doc_id") == 8)).collect()
    assert len(found) == docs.count()
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in found)
    assert {r.n_tokens for r in found if r.doc_id in (3, 4, 5)} == {1}
    assert language_model.train_and_score(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_language_model_predictions_sum_to_one(spark):
    """After one context, the known words and one unknown share all probability."""
    from pyspark.sql import functions as F

    known = [f"w{i}" for i in range(30)]
    train = [(i, " ".join(random.Random(i).choices(known, k=60)), False) for i in range(20)]
    asked = [(100 + i, w, True) for i, w in enumerate([*known, "unknown", ""])]
    table = spark.createDataFrame([*train, *asked], "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in language_model.train_and_score(table).filter(F.col("held_out")).collect()}
    seen = {w for _, t, _ in train for w in t.split()}
    assert len(seen) == 30
    # "w" scores P(w | start) * P(end | w); the second factor is below 1, so the sum is too.
    assert sum(10 ** s for i, s in score.items() if i < 131) < 1


def test_language_model_counts_in_little_memory():
    """A task that counts and seats its words holds few bytes for each of their occurrences."""
    n, rng = 1 << 20, np.random.default_rng(2)
    row = {"words": np.arange(1 << 10, dtype=np.uint64), "times": np.full(1 << 10, n >> 10, np.uint32), "flags": np.zeros(256, np.uint8)}
    row |= {"contexts": rng.integers(0, 1 << 10, n).astype(np.uint16), "docs": rng.integers(0, 2048, n).astype(np.uint16)}
    batch = pa.RecordBatch.from_pylist([{c: x.tobytes() for c, x in row.items()} | {"block": 0}])
    tracemalloc.start()
    found = next(language_model._sum_up([])(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(found["customers"].to_pylist()[: language_model.CONTEXTS]) == n
    assert peak < 45 * n


@pytest.mark.parametrize("open_", [1.0, 500.0, 2000.0])
def test_seating_many_customers_follows_the_rule(open_):
    """Customers of frequent dishes take as many tables as when each is seated alone."""
    customers, rng = 10_000, np.random.default_rng(1)
    plain = np.ones(400)
    for n in range(1, customers):
        plain += rng.random(400) * (open_ + n - language_model.DISCOUNT * plain) < open_
    found = language_model.seat(np.full(400, float(customers)), np.full(400, open_), rng)
    assert found.mean() == pytest.approx(plain.mean(), rel=0.03)


def test_quality_votes(spark, empty):
    texts = [(i, _text(i) if i % 2 else _text(i).upper()) for i in range(200)]
    table = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*[(i, i % 2) for i in range(100)], (None, 1), (5, None)], "doc_id long, label int")
    model = quality_votes.fit(table, labels)
    found = {r.doc_id: r.score for r in quality_votes.score(table, model).collect()}
    assert all((found[i] >= 0.7) == (i % 2 == 1) for i in range(100, 200))
    assert found[900] == found[901] == pytest.approx(0.5)
    assert quality_votes.score(empty, quality_votes.fit(empty, labels)).count() == 0


def test_language_id(spark, empty):
    # Made-up languages that use different letters.
    kinds = {"aa": "abcde", "bb": "efghi", "cc": "лмноп"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + j).choices(k, k=5)) for j in range(40)), n) for i, (n, k) in enumerate(list(kinds.items()) * 20)]
    table = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", "bb"), (92, "zzzz", None)], "doc_id long, text string, lang string")
    model = language_id.fit(table.filter("doc_id < 30"))
    found = {r.doc_id: r for r in language_id.identify(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[90].lang_pred == found[91].lang_pred == "und" and found[92].lang_pred in kinds
    assert language_id.identify(table, language_id.fit(empty)).filter("lang_pred != 'und'").count() == 0


def test_revisits(spark):
    from datetime import datetime

    at = lambda hour: datetime(2020, 1, 1 + hour // 24, hour % 24)
    rows = [
        (1, "response", "HTTP://Example.org:80/a#x", at(1), 200, {"etag": 'W/"1"', "content-type": "t", "date": "d1"}, "old"),
        (2, "response", "http://example.org/a", at(30), 200, {"etag": '"2"'}, "new"),
        (3, "response", "http://example.org/a", at(31), 404, {}, "gone"),
        (4, "revisit", "http://example.org/a", at(20), 304, {"etag": '"1"', "content-type": "z", "date": "d2"}, None),
        (5, "revisit", "http://example.org/a?", at(40), 304, {"etag": '"1"'}, None),
        (6, "revisit", "http://example.org/a", at(0), 304, None, None),
        (7, "revisit", None, at(9), 304, {}, None),
        (7, "revisit", None, at(9), 304, {}, None),
    ]
    schema = "record_id long, kind string, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    table = spark.createDataFrame(rows, schema)
    found = {r.record_id: r for r in warc.resolve_revisits(table).collect()}
    assert (found[4].refers_to, found[4].verdict, found[4].body) == (1, "resolved", "old")
    assert found[4].headers == {"etag": '"1"', "content-type": "t", "date": "d2"}
    assert (found[5].refers_to, found[5].verdict, found[5].body) == (2, "changed", None)
    assert found[6].verdict == found[7].verdict == "missing"
    assert warc.resolve_revisits(table).count() == 5 and warc.resolve_revisits(table.limit(0)).count() == 0
