"""Mix the sources of a corpus to target weights.

The words of each source are laid end to end and packed into blocks of fixed
length. The mix is a sequence of slots, cut into output shards. How many slots
of a shard each source fills is a multinomial draw, given what all shards
together take of the source. The slots of a source walk through its blocks in a
pseudorandom order, a new one for each repeat, and are joined with the documents
by block number. Every shard works out its own slots, so the mix is never in one
place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.llm.tables import first_row_number, saved
from cabflow.sources.tables import read_table

#: Largest population that numpy draws from without replacement.
EXACT_DRAWS = 10**9
SLOT_COLUMNS = ["shard", "slot", "source_no", "block", "slot_words"]


def share_words(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Share the sum of ``sizes`` by weight, with at most ``max_repeats`` times its size for each; the excess goes to the others by weight."""
    targets, left, weight = [0.0] * len(sizes), float(sum(sizes)), float(sum(weights))
    # In this order, nobody after the first one below its limit is above its own.
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(float(max_repeats * sizes[i]), left * weights[i] / weight)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def draw_slots(quotas: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` slots each source fills, drawn without replacement from ``quotas``."""
    counts, rest = np.zeros_like(quotas), int(quotas.sum())
    for i, quota in enumerate(quotas.tolist()):
        rest -= quota
        low, high = max(0, n - rest), min(quota, n)
        if low == high:
            counts[i] = low
        elif quota + rest < EXACT_DRAWS:
            counts[i] = rng.hypergeometric(quota, rest, n)
        else:
            share = quota / (quota + rest)
            spread = math.sqrt(n * share * (1 - share) * (1 - n / (quota + rest)))
            counts[i] = min(high, max(low, round(rng.normal(n * share, spread))))
        n -= int(counts[i])
    return counts


def shard_slots(quotas: np.ndarray, shard: int, shards: int, shard_blocks: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in a shard, and in all shards before it.

    The shards are halved until one is left, and each half draws its slots. So
    every shard gets its part without the others, and all parts add up.
    """
    low, high, before = 0, shards, np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_slots(quotas, (middle - low) * shard_blocks, np.random.default_rng([seed, low, high]))
        if shard < middle:
            quotas, high = left, middle
        else:
            quotas, before, low = quotas - left, before + left, middle
    return quotas, before


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each ``index`` in the pseudorandom order ``key`` of 0 .. size - 1: a Feistel network, repeated while it leaves the range."""
    half = np.ceil(np.log2(np.maximum(size, 4)) / 2).astype(np.uint64)
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        bits, low = half[todo], mask[todo]
        left, right = out[todo] >> bits, out[todo] & low
        for turn in range(4):
            left, right = right, left ^ (ta.mix(ta.mix(key[todo] + np.uint64(turn)) + right) & low)
        out[todo] = left << bits | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _slots(sizes: list[int], targets: list[float], block_words: int, shard_blocks: int, seed: int):
    """The number of shards, and the function that lists the slots of shards."""
    size, wanted = np.array(sizes, dtype=np.int64), np.array([round(t) for t in targets], dtype=np.int64)
    blocks = -(-size // block_words)
    repeats, rest = np.divmod(wanted, np.maximum(size, 1))
    quotas = repeats * blocks + -(-rest // block_words)
    shards = -(-int(quotas.sum()) // shard_blocks)

    def list_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (i for batch in batches for i in batch.column(0).to_pylist()):
            counts, before = shard_slots(quotas, shard, shards, shard_blocks, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            turn = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + before[source]
            repeat, index = np.divmod(turn, blocks[source])
            # The last block of a source may be short; it ends every repeat, so that all others hold as many words.
            last, inner = blocks[source] - 1, index < blocks[source] - 1
            order = ta.mix((source * 1_000_003 + repeat + 1).astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
            block = index.copy()
            block[inner] = permuted(index[inner], last[inner], order[inner])
            words = np.where(inner, block_words, size[source] - last * block_words)
            # The slot that reaches the target is cut there.
            words = np.minimum(words, wanted[source] - repeat * size[source] - index * block_words)
            slot = np.random.default_rng([seed, shards, shard]).permutation(len(source))
            columns = [np.full(len(source), shard), slot, source, block, words]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=SLOT_COLUMNS)

    return shards, list_slots


def count_words(documents: DataFrame) -> DataFrame:
    """One row (row, doc_id, source, size) per document, with the number of its words, which white space separates."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = first_row_number()
        for rows, data, offsets in ta.text_slices(batches):
            size = np.diff(ta.split_words(data, offsets, ta.SPACED).first)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(size))), rows.column("doc_id"), rows.column("source"),
                                              pa.array(size.astype(np.int64))], names=["row", "doc_id", "source", "size"])
            row += len(size)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text").mapInArrow(
        count, "row bigint, doc_id bigint, source string, size bigint")


def mix_sources(spark: SparkSession, documents: DataFrame, weight: Callable[[int, str | None], float], max_repeats: int = 3,
                block_words: int = 1024, shard_blocks: int = 4096, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of ``documents`` (doc_id, source, text) with as many words as they have, shared among sources by weight.

    ``weight`` gets a source's number (from 0, by code point, null last) and its
    name. No source gives more than ``max_repeats`` times its words, and so does
    no document. Returns two tables:

    * documents: row (a number given to each), doc_id, source, size in words,
      and source_size and target of its source;
    * the mix: shard, slot, row, doc_id, and the words ``first_word`` (from 0) to
      ``first_word + n_words`` that the slot takes of it, ``slot_word`` words
      after the slot's first.

    A null text has no words; documents without words are in no slot. Null
    sources form a source. Repeated rows count each time. The same table and
    seed give the same mix. One row per source, which has a weight of its own,
    passes the driver.
    """
    sized = saved(spark, count_words(documents), "word-counts")
    sources = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in sources]
    targets = share_words(sizes, [weight(i, r[0]) for i, r in enumerate(sources)], max_repeats)
    table = spark.createDataFrame([(i, r[0], r[1], t) for i, (r, t) in enumerate(zip(sources, targets))],
                                  "source_no bigint, _source string, source_size bigint, target double")
    sized = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # Lay the documents of a source end to end: by bucket, and within a bucket in a fixed order.
    buckets = 256 + sized.count() // 100_000
    laid = sized.where("size > 0").withColumn("_order", F.xxhash64("doc_id", F.lit(seed))).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    within = Window.partitionBy("source_no", "_bucket").orderBy("_order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = laid.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_n")).select(
        "source_no", "_bucket", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"))
    laid = (laid.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(before, ["source_no", "_bucket"])
            .withColumn("_at", F.col("_before") + F.col("_within")))
    pieces = (laid.withColumn("block", F.explode(F.expr(f"sequence(_at div {block_words}, (_at + size - 1) div {block_words})")))
              .withColumn("slot_word", F.greatest(F.col("_at") - F.col("block") * block_words, F.lit(0)))
              .withColumn("_end", F.least(F.col("_at") + F.col("size") - F.col("block") * block_words, F.lit(block_words)))
              .select("source_no", "block", "row", "doc_id", "slot_word", "_end",
                      (F.col("block") * block_words + F.col("slot_word") - F.col("_at")).alias("first_word")))

    shards, list_slots = _slots(sizes, targets, block_words, shard_blocks, seed)
    slots = spark.range(shards).mapInArrow(list_slots, ", ".join(f"{c} bigint" for c in SLOT_COLUMNS))
    mix = (pieces.join(slots, ["source_no", "block"]).withColumn("n_words", F.least("_end", "slot_words") - F.col("slot_word")).where("n_words > 0")
           .select("shard", "slot", "slot_word", "row", "doc_id", "first_word", "n_words"))
    return sized.drop("source_no"), mix


def slot_texts(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The text of every slot of a mix (shard, slot, text), words joined by spaces. Here doc_id must be unique."""
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"))
    part = F.struct("slot_word", F.array_join(F.slice("_words", F.col("first_word") + 1, F.col("n_words")), " ").alias("text"))
    parts = documents.select("doc_id", words.alias("_words")).join(mix, "doc_id").select("shard", "slot", part.alias("part"))
    return parts.groupBy("shard", "slot").agg(F.array_join(F.sort_array(F.collect_list("part"))["text"], " ").alias("text"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the corpus, with sources weighted 1, 2 and 3 in turn, takes of every document."""
    sized, mix = mix_sources(spark, read_table(spark, folder, "documents"), lambda number, source: 1 + number % 3)
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
