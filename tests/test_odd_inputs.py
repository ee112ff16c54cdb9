"""Inputs that the tables rarely hold: short lines, NULL values, no valid row, a write cut short."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.mapping import equal_width_bin
from quarry.operators.aggregates import frequency_index
from quarry.operators.blocks import packed
from quarry.operators.clustering import lloyd_step
from quarry.plans import bank
from quarry.plans.classifiers import parse_bayes_lines
from quarry.sources.tables import BANK_CONTACTS
from quarry.streaming import contacts as streams


def test_malformed_bayes_lines_are_set_aside(spark):
    good = " ".join(["1.0"] * 12)
    lines = [good, "1.0 1.0", "", good + " 1.0", good.replace("1.0", "x", 1)]
    raw = spark.createDataFrame([(i, "train", line) for i, line in enumerate(lines)], "sample_id long, dataset string, line string")
    reasons = {r.sample_id: r.reason for r in parse_bayes_lines(raw).collect()}
    assert reasons[0] is None and all(reasons[i] for i in range(1, 5))


def test_null_has_no_bin(spark):
    table = spark.createDataFrame([(None,), (1.0,), (5.0,)], "x double")
    bins = table.select("x", equal_width_bin("x", F.lit(1.0), F.lit(5.0)).alias("b"), equal_width_bin("x", F.lit(1.0), F.lit(1.0)).alias("same"))
    assert {r.x: (r.b, r.same) for r in bins.collect()} == {None: (None, None), 1.0: (0, 0), 5.0: (9, 0)}


def test_frequency_index(spark):
    table = spark.createDataFrame([("a", "x"), ("a", None), ("b", "y")], "p string, q string")
    found = {tuple(r) for r in frequency_index(table, ["p", "q"]).collect()}
    assert found == {("p", "a", 2, 0), ("p", "b", 1, 1), ("q", "x", 1, 0), ("q", "y", 1, 1)}


def test_lloyd_step_moves_centres_to_means(spark):
    points = np.array([[0.0, 0.0], [0.0, 2.0], [10.0, 10.0], [12.0, 10.0]])
    table = spark.createDataFrame([(p.tolist(),) for p in points], "v array<double>").repartition(3)
    with packed(table, x=F.col("v")) as blocks:
        centres, counts = lloyd_step(blocks, np.array([[0.0, 0.0], [9.0, 9.0], [99.0, 99.0]]))
    assert counts.tolist() == [2, 2, 0] and centres.tolist() == [[0, 1], [11, 10], [99, 99]]


def test_contacts_without_a_valid_row(spark, scratch_dir):
    row = {f.name: None for f in BANK_CONTACTS} | {"contact_id": 1, "age": 5}
    table = spark.createDataFrame([row], BANK_CONTACTS)
    table.write.parquet(f"{scratch_dir}/t/bank_contacts.parquet")
    assert bank.bank_contacts_clean(spark, f"{scratch_dir}/t", out_dir=f"{scratch_dir}/c").count() == 0
    assert streams.contacts_stream_upsert(spark, f"{scratch_dir}/t", out_dir=f"{scratch_dir}/s").count() == 0


def test_stream_survives_a_batch_cut_short(spark, sf0001, scratch_dir, monkeypatch):
    whole, failed = streams.write_batch, []

    def cut_short(batch, batch_id, target, quarantine):
        whole(batch.limit(3), batch_id, target, quarantine)
        failed.append(batch_id)
        raise OSError("stopped in mid-write")

    monkeypatch.setattr(streams, "write_batch", cut_short)
    with pytest.raises(Exception):
        streams.contacts_stream_upsert(spark, sf0001, out_dir=f"{scratch_dir}/s")
    monkeypatch.setattr(streams, "write_batch", whole)
    found = streams.contacts_stream_upsert(spark, sf0001, out_dir=f"{scratch_dir}/s")
    want = bank.bank_contacts_clean(spark, sf0001, out_dir=f"{scratch_dir}/c")
    assert failed and sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    assert os.path.isdir(f"{scratch_dir}/s/quarantine")
