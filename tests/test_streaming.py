"""Streaming jobs: after all input is consumed, in several batches and across restarts,
they equal the batch jobs over the whole table."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from quarry.plans import bank
from quarry.streaming import contacts as S


def _split_table(src_dir: str, parts: int) -> list[str]:
    """Write the contact table as ``parts`` files in arrival order, each in its own staging folder."""
    table = pq.read_table(os.path.join(src_dir, "bank_contacts.parquet"))
    n = table.num_rows
    staged = []
    for i in range(parts):
        folder = tempfile.mkdtemp(prefix="quarry-stage-")
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        staged.append(path)
    return staged


def test_streams_equal_batch_results_across_restarts(spark, sf0001, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    inbox = os.path.join(tables, "bank_contacts.parquet")
    os.makedirs(inbox)
    staged = _split_table(sf0001, 4)
    out = os.path.join(scratch_dir, "out")
    for i, path in enumerate(staged):
        os.link(path, os.path.join(inbox, os.path.basename(path)))
        if i % 2 == 1:  # run after every second arrival: each run is a restart from the checkpoint
            up = S.contacts_stream_upsert(spark, tables, out_dir=f"{out}/u", max_files_per_trigger=1)
            st = S.streaming_balance_stats_by_age(spark, tables, out_dir=f"{out}/s", max_files_per_trigger=1)
    want_clean = sorted(map(tuple, bank.bank_contacts_clean(spark, sf0001, out_dir=f"{out}/c").collect()))
    assert sorted(map(tuple, up.collect())) == want_clean
    want_stats = sorted(map(tuple, bank.balance_stats(spark, sf0001).collect()))
    assert sorted(map(tuple, st.collect())) == want_stats
    # a rerun with nothing new changes nothing
    again = S.contacts_stream_upsert(spark, tables, out_dir=f"{out}/u")
    assert sorted(map(tuple, again.collect())) == want_clean


def test_stream_over_single_file_table(spark, sf0001, scratch_dir):
    got = S.streaming_balance_stats_by_age(spark, sf0001, out_dir=scratch_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, bank.balance_stats(spark, sf0001).collect()))
