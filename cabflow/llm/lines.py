"""Removal of lines that earlier documents hold already.

Documents are taken in batches of growing doc_id. The keys of all lines seen
so far are kept as sorted runs: a batch is anti-joined with the runs by
merging, what is left becomes a new run, and runs of one level are compacted
into one of the next when there are enough of them. So a key is rewritten once
per level, and a batch meets few runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.llm.tables import saved
from cabflow.sources.tables import read_table

MIN_LENGTH = 10
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_length: int = MIN_LENGTH) -> bytes | None:
    """128-bit hash of a line without white space at its ends and in lower case; None if it is shorter than ``min_length`` code points."""
    line = line.strip(_SPACE).lower()
    if len(line) < min_length or len(line) < 4 * min_length and len(line.decode()) < min_length:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """Keys of earlier lines with their first document, as levelled sorted runs (key, owner)."""

    def __init__(self, spark: SparkSession, runs_per_level: int = 3):
        self.spark, self.runs_per_level = spark, runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _sorted_run(self, rows: DataFrame) -> DataFrame:
        return saved(self.spark, rows.repartition("key").sortWithinPartitions("key"), "line-run")

    def add(self, batch: DataFrame) -> None:
        """Add the keys of a batch (doc_id, key) whose documents all come after those added before."""
        fresh = batch.groupBy("key").agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(run.hint("merge"), "key", "left_anti")
        self.levels[0].append(self._sorted_run(fresh))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.runs_per_level:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged = runs[0]
            for run in runs[1:]:
                merged = merged.unionAll(run)
            self.levels[level + 1].append(self._sorted_run(merged))
            runs.clear()


def _line_keys(documents: DataFrame, min_length: int) -> DataFrame:
    """Distinct (doc_id, key) of each row."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_slices(batches):
            raw, at, found = data.tobytes(), [], []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own = {line_key(x, min_length) for x in raw[a:b].split(b"\n")} - {None}
                at += [i] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(at, pa.int64())), pa.array(found, pa.binary())],
                                             names=["doc_id", "key"])

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(keys, "doc_id bigint, key binary")


def dedupe_lines(spark: SparkSession, documents: DataFrame, min_length: int = MIN_LENGTH, batches: int = 4, counts: bool = False) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``; with ``counts`` also columns n_lines (before) and n_dropped.

    A line found in several documents stays in the one of smallest doc_id
    only, with all its repeats there. Lines are compared without white space
    at their ends and with A-Z in lower case; shorter lines than ``min_length``
    code points always stay. A text that loses every line becomes empty.

    A null text stays null and counts as one empty line. Rows that share a
    doc_id count as one document. Rows without a doc_id stay as they are.
    With ``counts``, columns n_lines and n_dropped of the input are replaced.
    """
    keys = saved(spark, _line_keys(documents, min_length), "line-keys")
    borders = keys.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    borders = [None, *sorted(set(borders)), None]
    seen = LineRuns(spark)
    for low, high in zip(borders, borders[1:]):
        batch = keys if low is None else keys.where(F.col("doc_id") > low)
        seen.add(batch if high is None else batch.where(F.col("doc_id") <= high))
    repeats = None
    for run in seen.runs():
        part = keys.join(run, "key").where("owner <> doc_id").select("doc_id", "key")
        repeats = part if repeats is None else repeats.unionAll(part)
    dropped, doc = "_repeated_lines_", "_repeated_lines_of_"
    repeats = repeats.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("key").alias(dropped))
    added = ["n_lines", "n_dropped"] if counts else []
    documents = documents.drop(*added)
    names, text_at = documents.columns, documents.columns.index("text")
    schema = documents.withColumns({x: F.lit(0).cast("bigint") for x in added}).schema

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_slices(batches):
            raw, texts, n_lines, n_dropped = data.tobytes(), [], [], []
            nulls = rows.column("text").is_null().to_pylist()
            for a, b, null, drop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), nulls, rows.column(dropped).to_pylist()):
                text = raw[a:b]
                n, kept = text.count(b"\n") + 1, None
                if drop:
                    drop = set(drop)
                    kept = [x for x in text.split(b"\n") if line_key(x, min_length) not in drop]
                    text = b"\n".join(kept)
                texts.append(None if null else text)
                n_lines.append(n)
                n_dropped.append(n - len(kept) if drop else 0)
            columns = rows.select(names).columns
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            columns += [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())][:len(added)]
            yield pa.RecordBatch.from_arrays(columns, names=names + added)

    return documents.join(repeats, documents["doc_id"] == repeats[doc], "left").drop(doc).mapInArrow(rewrite, schema)


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What line removal does to every document of the corpus, with a digest of the text that stays."""
    kept = dedupe_lines(spark, read_table(spark, folder, "documents").select("doc_id", "text"), counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with the same columns, without repeated lines; n_chars, if there is one, is counted anew."""
    kept = dedupe_lines(spark, documents)
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return kept
