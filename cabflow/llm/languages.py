"""Language identification with n-gram filters that hold a bit per language.

A Bloom filter whose slots are bit masks answers, for each n-gram of a text,
which languages contain it: the masks of its slots, combined by AND. A mask has
as many 64-bit words as the number of languages needs. The n-grams found per language are counted, the share that a filter of
that fill lets through by chance is taken off, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.sources.tables import read_table

UNKNOWN = "und"
WORD_BITS = 64
_HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], dtype=np.uint64)

#: Letters, folded to lower case; every other ASCII byte becomes a space.
_LETTERS = np.where(ta.PLAIN, np.arange(256), 32).astype(np.uint8)[ta.FOLD]
_LETTERS[48:58] = 32


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All 4-byte pieces of words with a space at either end allowed, and where each text's pieces start."""
    lengths = np.diff(offsets)
    padded = np.full(len(data) + len(lengths) + 4, 32, dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, len(lengths) + 1), lengths)] = _LETTERS[data]
    wide = padded.astype(np.uint32)
    grams = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
    at = np.flatnonzero((padded[1:-2] != 32) & (padded[2:-1] != 32))
    return grams[at], np.searchsorted(at, offsets + np.arange(len(offsets)))


def _slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(ta.mix(grams.astype(np.uint64) * h) >> np.uint64(64 - bits)).astype(np.int64) for h in _HASHES]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) of one task: sums are merged as slices come in."""
    names: dict[str, int] = {}
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return ta.sum_by_key(np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts]))

    for rows, data, offsets in ta.text_slices(batches):
        lang = np.array([names.setdefault(x, len(names)) for x in rows.column("lang").to_pylist()], dtype=np.uint64)
        grams, first = _grams(data, offsets)
        parts.append(np.unique(np.repeat(lang, np.diff(first)) << np.uint64(32) | grams, return_counts=True))
        if len(parts) == 16:
            parts = [merged()]
    if parts:
        keys, counts = merged()
        by_number = pa.array(list(names), pa.string())
        for i in range(0, len(keys), 50_000):
            part = keys[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([by_number.take(pa.array((part >> np.uint64(32)).astype(np.int64))),
                                              pa.array((part & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                                              pa.array(counts[i:i + 50_000].astype(np.int64))], names=["lang", "gram", "n"])


class LanguageFilter:
    """The fitted masks (a row per mask word, a column per slot), their languages (most frequent first) and each language's share of chance hits."""

    def __init__(self, languages: list[str], masks: np.ndarray):
        self.languages, self.masks = languages, masks
        self.bits = masks.shape[1].bit_length() - 1
        self.chance = np.array([((masks[i // WORD_BITS] >> np.uint64(i % WORD_BITS)) & np.uint64(1)).mean() ** len(_HASHES) for i in range(len(languages))])

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Corrected number of n-grams of each text that each language contains."""
        grams, first = _grams(data, offsets)
        slots = _slots(grams, self.bits)
        n, out = np.diff(first), np.zeros((len(first) - 1, len(self.languages)))
        for i in range(len(self.languages)):
            if i % WORD_BITS == 0:
                found = np.bitwise_and.reduce([self.masks[i // WORD_BITS][s] for s in slots])
            running = np.concatenate(([0], np.cumsum((found >> np.uint64(i % WORD_BITS)) & np.uint64(1), dtype=np.int64)))
            out[:, i] = (running[first[1:]] - running[first[:-1]] - n * self.chance[i]) / max(1 - self.chance[i], 1e-9)
        return np.maximum(out, 0)


def fit_languages(samples: DataFrame, bits: int = 20, min_count: int = 3, min_ratio: float = 0.25) -> LanguageFilter:
    """Fit on all of ``samples`` (text, lang).

    A language contains an n-gram that it uses ``min_count`` times or more, at
    ``min_ratio`` or more of the rate of the language that uses it most. The
    filter has 2**bits masks of 8 bytes for every 64 languages whatever the size
    of the corpus, which is also the most that reaches the Spark driver.
    """
    counts = (samples.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
    masks = np.zeros((max(1, -(-len(totals) // WORD_BITS)), 1 << bits), dtype=np.uint64)
    if totals:
        numbers = samples.sparkSession.createDataFrame([(r.lang, i, r.total) for i, r in enumerate(totals)], "lang string, i int, total bigint")
        known = (counts.join(F.broadcast(numbers), "lang").select("gram", "n", "i", (F.col("n") / F.col("total")).alias("rate"))
                 .withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
                 .where((F.col("n") >= min_count) & (F.col("rate") >= min_ratio * F.col("top"))))

        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for s in _slots(batch.column("gram").to_numpy(), bits):
                    yield pa.RecordBatch.from_arrays([pa.array(s), batch.column("word"), batch.column("mask")], names=["slot", "word", "mask"])

        filled = (known.select("gram", F.expr(f"i div {WORD_BITS}").alias("word"), F.expr(f"shiftleft(1L, i % {WORD_BITS})").alias("mask"))
                  .mapInArrow(slots, "slot bigint, word bigint, mask bigint")
                  .groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toArrow())
        masks[filled.column("word").to_numpy(), filled.column("slot").to_numpy()] = filled.column("mask").to_numpy().astype(np.uint64)
    return LanguageFilter([r.lang for r in totals], masks)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.concatenate(([0], np.cumsum(_LETTERS[data] != 32, dtype=np.int64)))
    out = running[offsets[1:]] > running[offsets[:-1]]
    ascii_only = np.concatenate(([0], np.cumsum((_LETTERS[data] != 32) & (data < 128), dtype=np.int64)))
    for i in np.flatnonzero(out & (ascii_only[offsets[1:]] == ascii_only[offsets[:-1]])):
        out[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode())
    return out


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents`` (doc_id, text).

    ``score`` is the best count's share of the best two, so 0.5 is a tie; ties
    go to the language with more training text. A null text or one without a
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    A text with letters but no known n-gram gets the most frequent language
    with score 0. Repeated rows repeat; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for rows, data, offsets in ta.text_slices(batches):
            best, score = np.full(rows.num_rows, len(names) - 1), np.zeros(rows.num_rows)
            if model.languages:
                hits = model.hits(data, offsets)
                top = np.sort(np.pad(hits, ((0, 0), (1, 0))), axis=1)[:, -2:]
                known = _has_letter(data, offsets)
                best[known] = hits[known].argmax(axis=1)
                score[known] = (top[:, 1] / np.maximum(top.sum(axis=1), 1e-9))[known]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_languages(documents.where(remainder != 2))
    return identify_languages(documents, model).select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"),
                                                       "lang_pred", "score")
