"""Gzip trip files stored as ordered byte slices (``file_name, part_seq, chunk``).

A file is its slices joined in ``part_seq`` order; it may hold several gzip
members one after another. Slices cut at arbitrary byte positions, so no
slice decompresses alone, and gzip offers no split points: each file is
decoded by one task. Spark co-locates and orders a file's slices
(``repartition`` + ``sortWithinPartitions``); the task then streams through
them with an incremental inflater and UTF-8 decoder, holding one slice and
one partial line at a time, and emits lines in bounded batches.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import ordering
from cabflow.sources.tables import read_table

LINE_SCHEMA = "file_name string, line_no bigint, line string"
_TERMINATOR = re.compile("\r\n|\r|\n")
_BATCH_LINES = 8192


class _FileDecoder:
    """Incremental gzip (multi-member) → UTF-8 → lines for one file."""

    def __init__(self, file_name: str):
        self.file_name = file_name
        self.inflater = zlib.decompressobj(wbits=31)
        self.at_start = True
        self.text = codecs.getincrementaldecoder("utf-8")(errors="replace")
        self.rest = ""
        self.pending_cr = False
        self.line_no = 0

    def _inflate(self, data: bytes) -> bytes:
        out = []
        while data:
            if self.at_start:
                data = data.lstrip(b"\0")  # padding after a member
                self.at_start = not data
                if not data:
                    break
            out.append(self.inflater.decompress(data))
            if self.inflater.eof:
                data = self.inflater.unused_data
                self.inflater = zlib.decompressobj(wbits=31)
                self.at_start = True
            else:
                data = b""
        return b"".join(out)

    def _lines(self, text: str) -> list[str]:
        if not text:
            return []
        if self.pending_cr and text.startswith("\n"):
            text = text[1:]
        self.pending_cr = text.endswith("\r")
        parts = _TERMINATOR.split(self.rest + text)
        self.rest = parts[-1]
        return parts[:-1]

    def feed(self, chunk: bytes) -> list[str]:
        return self._lines(self.text.decode(self._inflate(chunk)))

    def finish(self) -> list[str]:
        if not self.at_start:
            raise ValueError(f"{self.file_name} ends inside a gzip member")
        lines = self._lines(self.text.decode(b"", final=True))
        if self.rest:
            lines.append(self.rest)
            self.rest = ""
        return lines


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    decoder: _FileDecoder | None = None
    names: list[str] = []
    numbers: list[int] = []
    texts: list[str] = []

    def emit(dec: _FileDecoder, lines: list[str]) -> None:
        for line in lines:
            dec.line_no += 1
            names.append(dec.file_name)
            numbers.append(dec.line_no)
            texts.append(line)

    def flush() -> pd.DataFrame:
        out = pd.DataFrame({"file_name": names[:], "line_no": numbers[:], "line": texts[:]})
        names.clear(); numbers.clear(); texts.clear()
        return out

    for pdf in batches:
        for name, chunk in zip(pdf["file_name"], pdf["chunk"]):
            if decoder is None or name != decoder.file_name:
                if decoder is not None:
                    emit(decoder, decoder.finish())
                decoder = _FileDecoder(name)
            emit(decoder, decoder.feed(bytes(chunk)))
            if len(texts) >= _BATCH_LINES:
                yield flush()
    if decoder is not None:
        emit(decoder, decoder.finish())
    if texts:
        yield flush()


def gzip_lines_from(parts: DataFrame) -> DataFrame:
    """Lines of every sliced gzip file: (file_name, line_no, line)."""
    ordered = (parts.select("file_name", "part_seq", "chunk")
               .repartition("file_name").sortWithinPartitions("file_name", "part_seq"))
    return ordered.mapInPandas(_decode_partition, LINE_SCHEMA)


def scan_gzip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sliced gzip trip files as numbered lines of text."""
    return gzip_lines_from(read_table(spark, folder, "trip_file_parts"))


def multipart_from(line_df: DataFrame, bucket_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """All files as one sequence: ``seq`` numbers lines across files in
    (file_name, line_no) order, dense from 1."""
    b = line_df.withColumn("_bucket", F.struct("file_name", F.floor((F.col("line_no") - 1) / bucket_rows)))
    seq = ordering.dense_sequence(b, [], [F.col("file_name"), F.col("line_no")], "_bucket", "seq")
    return seq.select("seq", "file_name", "line_no", "line")


def scan_multipart(spark: SparkSession, folder: str) -> DataFrame:
    """All sliced trip files as one ordered data set of lines, numbered across files."""
    return multipart_from(scan_gzip_lines(spark, folder))
