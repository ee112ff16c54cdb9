"""The stages from documents to token ids, on small made-up tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline

#: Names that the operators use for columns of their own.
CLASHING = ["text_key", "copy_no", "copy", "size", "start", "target", "_id", "_key", "_bad_id", "_hit_id", "_no", "_kept", "_taken", "_spans", "_whole", "item_id", "kept", "class_key"]


def _prose(seed: int) -> str:
    rng = random.Random(seed)
    common = ["the", "and", "of", "to", "in", "that", "was", "with"]
    made_up = lambda: "".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(3, 8)))
    return " ".join(rng.choice(common) if rng.random() < 0.3 else made_up() for _ in range(120))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Invented prose, an exact and a near copy, a text with a benchmark passage, junk, NULL and empty texts."""
    where = str(tmp_path_factory.mktemp("tables"))
    passage = " ".join(_prose(1000).split()[:30])
    texts = [_prose(i) for i in range(40)]
    texts += [texts[0], texts[2].rsplit(" ", 1)[0] + " changed", _prose(50) + " " + passage, "### $$$ " * 60, None, ""]
    rows = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(0, 40, 2)] + [(43, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


def test_each_stage_does_its_part_whatever_the_other_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").drop("n_chars")
    for i, name in enumerate(CLASHING):
        docs = docs.selectExpr("*", f"doc_id * 100 + {i} AS `{name}`")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_out = stage(spark, docs, tables)
        assert docs_out.columns == docs.columns, name
        docs = docs_out.checkpoint()
        rows = docs.collect()
        assert all(r[c] == r.doc_id * 100 + i for r in rows for i, c in enumerate(CLASHING)), name
        found[name] = {r.doc_id for r in rows}
    good, one, clean, mixed = found.values()
    # So few trusted texts of random words may leave one of the others below the threshold.
    assert {*range(0, 40, 2), 40, 41, 42} <= good and not good & {43, 44, 45}
    assert one == good - {40, 41}
    assert clean == one - {42}
    assert mixed <= clean and len(mixed) > 20


def test_pipeline_ends_in_token_ids(spark, tables):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, tables).orderBy("start").collect()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = {i: _prose(i) for i in range(40)}
    at = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert r.start == at and ids[-1] == 0
        # A document is taken whole or in parts, each a run of its words.
        text = tokenizer.decode(ids[:-1].tolist())
        assert set(text.split()) <= set(whole[r.doc_id].split())
        at += len(ids)
    assert at > 0
