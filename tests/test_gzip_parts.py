"""Sliced gzip files: edge cases against a direct decode, and the real tables."""

import gzip
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabflow.sources import gzip_parts


def _brute_force(parts: pd.DataFrame):
    out = []
    for name, g in parts.sort_values(["file_name", "part_seq"]).groupby("file_name"):
        data = b"".join(bytes(c) for c in g["chunk"])
        text = gzip.decompress(data).decode("utf-8", errors="replace")
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        out += [(name, i + 1, line) for i, line in enumerate(lines)]
    return sorted(out)


def _slices(name, data, cuts):
    bounds = [0, *cuts, len(data)]
    return [(name, i + 1, data[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def test_edge_cases(spark):
    # Made-up file contents for the test: CR LF split across slices, a lone CR,
    # empty lines, invalid UTF-8, two gzip members, no final terminator.
    one = gzip.compress(b"first\r\nsecond\rthird\n\nfourth \xff bad\r\n")
    two = gzip.compress("fifth é\nlast without end".encode())
    data = one + two
    cr = data.find(b"\r")
    rows = _slices("a.gz", data, [max(1, cr), len(one) - 3, len(one) + 5])
    rows += _slices("b.gz", gzip.compress(b"x1\ny2\r\n"), [7])
    rows += _slices("c.gz", gzip.compress(b""), [])
    df = spark.createDataFrame(rows, "file_name string, part_seq int, chunk binary")
    got = sorted(tuple(r) for r in gzip_parts.gzip_lines_from(df.repartition(3)).collect())
    want = _brute_force(pd.DataFrame(rows, columns=["file_name", "part_seq", "chunk"]))
    assert got == want
    assert ("a.gz", 4, "") in got and ("a.gz", 7, "last without end") in got


def test_tables_and_multipart(spark, data_root):
    for sf in ["sf0.001", "sf0.01"]:
        folder = os.path.join(data_root, sf)
        got = sorted(tuple(r) for r in gzip_parts.scan_gzip_lines(spark, folder).collect())
        assert got == _brute_force(pd.read_parquet(os.path.join(folder, "trip_file_parts.parquet")))
        multi = gzip_parts.scan_multipart(spark, folder)
        seqs = [r.seq for r in multi.orderBy("file_name", "line_no").collect()]
        assert seqs == list(range(1, len(got) + 1))


def test_multipart_small_buckets(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = gzip_parts.scan_gzip_lines(spark, folder)
    small = gzip_parts.multipart_from(lines, bucket_rows=7)
    assert small.agg(F.min("seq"), F.max("seq"), F.count("*"), F.count_distinct("seq")).first() == (
        1, lines.count(), lines.count(), lines.count())


def _decoded(*pieces):
    decoder = gzip_parts._FileDecoder("f")
    lines = [x for p in pieces for x in decoder.feed(p)]
    return lines + decoder.finish()


def test_line_breaks_split_over_pieces_keep_empty_lines():
    decoder = gzip_parts._FileDecoder("f")
    assert [x for p in ("a\r", "\n", "\nb\n") for x in decoder._lines(p)] == ["a", "", "b"]


def test_zero_padding_is_skipped_and_a_cut_file_is_an_error():
    member = gzip.compress(b"a\nb\n")
    assert _decoded(member + b"\0" * 9, b"\0" * 5 + member) == ["a", "b", "a", "b"]
    with pytest.raises(ValueError):
        _decoded(member[:-6])
