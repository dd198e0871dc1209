"""Importance resampling towards a target collection.

A text is a bag of hashed word runs. A document's weight is the mean log ratio
of how often its runs occur in the target and in the corpus; documents are then
drawn without replacement by adding Gumbel noise to the weights.

Many lines of a corpus are copies. Newlines cut the texts into lines, the runs
within each distinct line are hashed once and stored, and count as often as the
line occurs. Runs that cross a line break belong to the document.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.llm.tables import first_row_number, saved
from cabflow.operators.ordering import dense_sequence, with_numeric_bucket
from cabflow.sources.tables import read_table

#: Longer words go through zlib one by one.
LONG_WORD = 48
#: Lines with at least this share of all occurrences are joined by broadcast; there are at most 10,000.
FREQUENT = 1 / 10_000


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> 1)
    return table


_CRC = _crc_table()


def extend_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of what gave ``crc`` followed by ``data[start:end]``, for every range."""
    order = np.argsort(start - end, kind="stable")
    state, first, size = ~crc[order], start[order], (end - start)[order]
    for i in range(min(int(size[0]) if len(size) else 0, LONG_WORD)):
        n = int(np.searchsorted(-size, -i, "left"))
        state[:n] = _CRC[(state[:n] ^ data[first[:n] + i]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~state
    for i in order[:int(np.searchsorted(-size, -LONG_WORD, "left"))].tolist():
        out[i] = zlib.crc32(data[start[i] + LONG_WORD:end[i]], int(out[i]))
    return out


def run_buckets(data: np.ndarray, words: ta.Words, order: int, buckets: int, part: np.ndarray | None = None) -> pa.Array:
    """Buckets of the runs of 1 to ``order`` words of each text, packed as 32-bit numbers. With ``part``, a number for
    each word, only of runs whose first and last word have different numbers."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    found, owner, space = [], [], np.array([32], dtype=np.uint8)
    for n in range(1, order + 1):
        last = np.arange(n - 1, len(text))
        last = last[text[last] == text[last - n + 1]]
        if part is not None:
            last = last[part[last] != part[last - n + 1]]
        crc, one = np.zeros(len(last), dtype=np.uint32), np.zeros(len(last), dtype=np.int64)
        for i in range(n - 1, -1, -1):
            crc = extend_crc(crc, data, words.start[last - i], words.end[last - i])
            if i:
                crc = extend_crc(crc, space, one, one + 1)
        found.append(crc % np.uint32(buckets))
        owner.append(text[last])
    found, owner = np.concatenate(found), np.concatenate(owner)
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words.first) - 1)))) * 4
    packed = found[np.argsort(owner, kind="stable")].astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(packed)]).cast(pa.binary())


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a column, and how many each row has."""
    rows = packed.to_pylist()
    return np.frombuffer(b"".join(rows), dtype="<u4"), np.array([len(r) // 4 for r in rows], dtype=np.int64)


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, ta.Words]]:
    for rows, data, offsets in ta.text_slices(batches):
        data = ta.FOLD[data]
        yield rows, data, offsets, ta.split_words(data, offsets, ta.PLAIN)


def distinct_lines(texts: DataFrame) -> DataFrame:
    """Distinct lines of ``texts`` that hold a word, A-Z in lower case: (key, text, occurrences)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets, words in _folded(batches):
            raw, found = data.tobytes(), Counter()
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                found.update(raw[a:b].split(b"\n"))
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(x) for x in found], pa.binary()),
                                              pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["key", "text", "occurrences"])

    lines = texts.select("text").mapInArrow(cut, "key binary, text string, occurrences bigint")
    return lines.groupBy("key", "text").agg(F.sum("occurrences").alias("occurrences"))


def line_runs(lines: DataFrame, order: int, buckets: int) -> DataFrame:
    """(key, occurrences, runs) of each of ``lines`` with a word; ``runs`` has the buckets of the runs within the line."""
    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, _, words in _folded(batches):
            out = pa.RecordBatch.from_arrays([rows.column("key"), rows.column("occurrences"), run_buckets(data, words, order, buckets)],
                                             names=["key", "occurrences", "runs"])
            yield out.filter(pa.array(np.diff(words.first) > 0))

    return lines.mapInArrow(hash_runs, "key binary, occurrences bigint, runs binary")


def line_breaks(texts: DataFrame, order: int, buckets: int) -> DataFrame:
    """For each of ``texts``: row (a number given to it), doc_id, n_words, the keys of its lines with a word, and the runs across line breaks."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = first_row_number()
        for rows, data, offsets, words in _folded(batches):
            raw, n_words = data.tobytes(), np.diff(words.first)
            breaks = np.flatnonzero(data == 10)
            line = np.searchsorted(breaks, words.start)
            new = np.ones(len(line), dtype=bool)
            new[1:] = line[1:] != line[:-1]
            new[words.first[:-1][n_words > 0]] = True
            first = np.flatnonzero(new)
            text = words.text_of(first)
            begin = np.maximum(offsets[text], np.concatenate(([0], breaks + 1))[line[first]])
            end = np.minimum(offsets[text + 1], np.concatenate((breaks, [len(data)]))[line[first]])
            keys = pa.array([xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(begin.tolist(), end.tolist())], pa.binary())
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32()), keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(n_words))), rows.column("doc_id"), pa.array(n_words.astype(np.int64)), lists,
                 run_buckets(data, words, order, buckets, line)], names=["row", "doc_id", "n_words", "lines", "runs"])
            row += len(n_words)

    return texts.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        outline, "row bigint, doc_id bigint, n_words bigint, lines array<binary>, runs binary")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences of each bucket in ``runs`` (occurrences, runs). Tasks add up first, so the driver gets one row per bucket."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            found, n = unpack(batch.column("runs"))
            times = np.repeat(batch.column("occurrences").to_numpy(), n)
            total += np.bincount(found, weights=times, minlength=buckets).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counted = runs.select("occurrences", "runs").mapInArrow(add, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket: 1000 times the log of how much more often it occurs in the target, smoothed by one."""
    n, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def with_gain(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``runs`` with the sum of the gains of its buckets instead of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = unpack(batch.column("runs"))
            total = np.concatenate(([0], np.cumsum(gains[found])))
            ends = np.cumsum(n)
            yield batch.drop_columns(["runs"]).append_column("gain", pa.array(total[ends] - total[ends - n]))

    return runs.mapInArrow(add, runs.drop("runs").withColumn("gain", F.lit(0).cast("bigint")).schema)


def importance_sample(spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                      order: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the ``documents`` (doc_id, text) of ``min_words`` or more words so that they resemble ``target`` (text).

    Returns for every document: doc_id, n_words, n_features (its runs of 1 to
    ``order`` words), weight (1000 times the mean log ratio, cut to whole
    numbers), score (weight with noise that depends on ``seed`` and doc_id) and
    rank: 1, 2, 3, ... from the highest score for drawn documents, else null.

    Null and empty texts have no words and weight 0. Repeated rows count, and
    can be drawn, each time. A null doc_id has no score and is drawn last. An
    empty target gives weights by how rare a document's runs are.
    """
    lines = saved(spark, line_runs(distinct_lines(documents), order, buckets), "line-runs")
    outlines = saved(spark, line_breaks(documents, order, buckets), "line-breaks")
    across = outlines.select("row", "doc_id", "n_words", "runs")
    corpus = bucket_counts(lines, buckets) + bucket_counts(across.withColumn("occurrences", F.lit(1).cast("bigint")), buckets)
    wanted = line_breaks(target.select(F.lit(None).alias("doc_id"), "text"), order, buckets).select(F.lit(1).cast("bigint").alias("occurrences"), "runs")
    gains = log_ratios(corpus, bucket_counts(line_runs(distinct_lines(target), order, buckets), buckets) + bucket_counts(wanted, buckets))

    lines = saved(spark, with_gain(lines, gains), "line-gains")
    least = math.ceil((lines.agg(F.sum("occurrences")).first()[0] or 0) * FREQUENT)
    frequent = F.broadcast(lines.where(F.col("occurrences") >= least).select("key", "gain"))
    own = outlines.select("row", F.explode("lines").alias("key"))
    parts = own.join(frequent, "key").unionByName(own.join(frequent, "key", "left_anti").join(lines.select("key", "gain"), "key")).select(
        "row", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("bigint").alias("n_words"), "gain")
    found = (with_gain(across, gains).unionByName(parts).groupBy("row")
             .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("gain").alias("_gain")))

    features = sum((F.greatest(F.col("n_words") - i, F.lit(0)) for i in range(order)), F.lit(0)).cast("bigint")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    found = found.withColumn("n_features", features).withColumn(
        "weight", F.coalesce(F.expr("(_gain - pmod(_gain, n_features)) div nullif(n_features, 0)"), F.lit(0)).cast("bigint"))
    found = saved(spark, found.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))).drop("_gain"), "scores")

    able = found.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    ranked = dense_sequence(with_numeric_bucket(able, -F.coalesce("score", F.lit(-2**40))), [], [F.col("score").desc_nulls_last(), F.col("doc_id"), F.col("row")],
                            "_bucket", "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = found.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(*rest.columns).unionByName(rest).drop("row")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn from the corpus to resemble the benchmark's texts."""
    sample = importance_sample(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
