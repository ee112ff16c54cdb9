"""Files as input: delimited records, images and numeric texts.  All contents are made up for the tests."""

from __future__ import annotations

import os
import struct
import zlib

import pytest
from pyspark.sql import types as T

from quarry.operators.images import read_images
from quarry.sources.text import read_delimited, read_csv_inferred, read_records


def test_records_keep_their_values_and_malformed_ones_are_set_aside(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/in")
    text = 'a;b;c\n1;"x;""y""\nz\r\n w";\n2;"";" "\n3;;"q\\"\nz;"";""\n4;"a"\n5;"a";"b";"c"\n'
    with open(f"{scratch_dir}/in/1.csv", "w", newline="") as f:
        f.write(text)
    with open(f"{scratch_dir}/in/2.csv", "w") as f:
        f.write("a;b;c\n6;A;B\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("c", T.StringType())])
    rows, bad = read_records(spark, f"{scratch_dir}/in", schema, f"{scratch_dir}/staged")
    assert {tuple(r) for r in rows.collect()} == {(1, 'x;"y"\nz\r\n w', None), (2, "", " "), (3, None, "q\\"), (6, "A", "B")}
    assert {r.record for r in bad.collect()} == {'z;"";""', '4;"a"', '5;"a";"b";"c"'}
    assert all(r.reason for r in bad.collect())


def test_plain_readers(spark, scratch_dir):
    with open(f"{scratch_dir}/plain.csv", "w") as f:
        f.write('1;"a;b"\n2;c\n')
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())])
    assert [tuple(r) for r in read_delimited(spark, f"{scratch_dir}/plain.csv", schema).collect()] == [(1, "a;b"), (2, "c")]
    with open(f"{scratch_dir}/head.csv", "w") as f:
        f.write("n;x\n1;2.5\n")
    assert [r.asDict() for r in read_csv_inferred(spark, f"{scratch_dir}/head.csv").collect()] == [{"n": 1, "x": 2.5}]


def _png(width: int, height: int, rows: bytes) -> bytes:
    def chunk(name: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))

    head = chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
    return b"\x89PNG\r\n\x1a\n" + head + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


def test_broken_images_are_set_aside_by_name(spark, scratch_dir):
    good = _png(2, 2, bytes([0, 1, 2, 0, 3, 200]))
    files = {"a b+c.png": good, "cut.png": good[:43], "text.png": b"no image", "empty.png": b"", "head.gif": b"GIF89a", "map.bmp": b"BM" + b"\x01" * 9}
    for name, content in files.items():
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(content)
    images, bad = read_images(spark, scratch_dir)
    assert [(r.height, r.width, r.n_channels, bytes(r.data)) for r in images.collect()] == [(2, 2, 1, bytes([1, 2, 3, 200]))]
    assert {r.origin.rsplit("/")[-1] for r in bad.collect()} == {"cut.png", "text.png", "head.gif", "map.bmp"}
