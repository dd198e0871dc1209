"""Find benchmark items inside training documents.

Test items are held in a BM25 inverted index. Every training text is cut into
overlapping passages, and every passage is a query against the index. The
search is exact: an item is scored only if the passage holds one of the terms
without which the item cannot reach its threshold, and a block of items only
if the block's largest term weights can reach it (block-max WAND). What is
retrieved is then verified by the overlap of the whole item, or of question and
answer each where answers are given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.llm.tables import saved
from cabflow.sources.tables import read_table

SHINGLE = 5
BLOCK_ITEMS = 64
#: Items of one index, on average.
ITEMS_PER_INDEX = 2048
LEAK_SCHEMA = "doc_id bigint, item_id bigint, passage_start bigint, score double, question_overlap double, answer_overlap double"


@dataclass
class Collection:
    """What BM25 needs to know of all items: their number and lengths in words, and how many items hold each of the (sorted) terms."""

    items: int
    mean_length: float
    longest: int
    terms: np.ndarray
    items_with: np.ndarray


class ItemIndex:
    """BM25 weights of test items as postings with a maximum per block of items.

    The items may be a part of ``collection``; their weights are those they
    have among all of its items.

    ``threshold`` is the share of an item's own score (all its terms present)
    that a passage must reach. An item without an answer is all question.
    """

    def __init__(self, items: list[tuple[int, str, str | None]], collection: Collection, threshold: float = 0.6, k1: float = 1.2, b: float = 0.75):
        self.item_ids, self.words, self.n_question = [], [], []
        for item_id, text, answer in items:
            question, words = ta.keys_of(text), ta.keys_of(f"{text} {answer or ''}")
            if len(words):
                self.item_ids.append(item_id)
                self.words.append(words)
                self.n_question.append(len(question))
        n = len(self.words)
        lengths = np.array([len(w) for w in self.words], dtype=float)
        self.window = 2 * max(collection.longest, SHINGLE)
        every = np.concatenate(self.words) if n else np.zeros(0, dtype=np.uint64)
        self.vocabulary, term = np.unique(every, return_inverse=True)
        pair, tf = np.unique(term * max(n, 1) + np.repeat(np.arange(n), lengths.astype(int)), return_counts=True)
        self.term, self.item = pair // max(n, 1), pair % max(n, 1)
        df = collection.items_with[ta.find(collection.terms, self.vocabulary)]
        idf = np.log(1 + (collection.items - df + 0.5) / (df + 0.5))
        self.weight = idf[self.term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[self.item] / max(collection.mean_length, 1)))
        self.first = np.searchsorted(self.term, np.arange(len(self.vocabulary) + 1))
        self.needed = threshold * np.bincount(self.item, self.weight, minlength=n) - 1e-9
        blocks = -(-n // BLOCK_ITEMS)
        self.block_max = np.zeros((len(self.vocabulary), blocks))
        np.maximum.at(self.block_max, (self.term, self.item // BLOCK_ITEMS), self.weight)
        self.block_needed = np.array([self.needed[i * BLOCK_ITEMS:(i + 1) * BLOCK_ITEMS].min() for i in range(blocks)])
        # An item's commonest terms, up to half of its threshold, can't carry it: its rarer terms must add the rest.
        order = np.lexsort((self.weight, self.item))
        item, running = self.item[order], np.cumsum(self.weight[order])
        running = running - np.concatenate(([0], running))[np.searchsorted(item, np.arange(n))][item]
        common = running < 0.5 * self.needed[item]
        self.rare_needed = self.needed - np.bincount(item[common], self.weight[order][common], minlength=n)
        rare = np.sort(order[~common])
        self.rare_item, self.rare_weight = self.item[rare], self.weight[rare]
        self.rare_first = np.searchsorted(self.term[rare], np.arange(len(self.vocabulary) + 1))

    def candidates(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Passages whose rare terms can carry an item, from all (passage, term) occurrences."""
        n = self.rare_first[term + 1] - self.rare_first[term]
        start = np.concatenate(([0], np.cumsum(n)))
        at = np.arange(start[-1]) + np.repeat(self.rare_first[term] - start[:-1], n)
        numbers, passage = np.unique(passage, return_inverse=True)
        # A posting stands for its term and item, so repeated words count once.
        pair = np.unique(np.repeat(passage, n) * len(self.rare_item) + at)
        at, pair = pair % max(len(self.rare_item), 1), pair // max(len(self.rare_item), 1)
        pair, weight = ta.sum_by_key(pair * len(self.words) + self.rare_item[at], self.rare_weight[at])
        enough = weight >= self.rare_needed[pair % max(len(self.words), 1)]
        return numbers[np.unique(pair[enough] // max(len(self.words), 1))]

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items whose BM25 score for these distinct terms reaches their threshold."""
        live = self.block_max[terms].sum(axis=0) >= self.block_needed
        if not live.any():
            return []
        at = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        at = at[live[self.item[at] // BLOCK_ITEMS]]
        score = np.bincount(self.item[at], self.weight[at], minlength=len(self.words))
        return [(int(i), float(score[i])) for i in np.flatnonzero(score >= self.needed)]

    def overlap(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Shares of question and of answer words that lie in a five-word shingle the passage has too; 1 for a part without words."""
        words = self.words[item]
        size = min(SHINGLE, len(words))
        there = {x.tobytes() for x in np.lib.stride_tricks.sliding_window_view(passage, size)} if len(passage) >= size else set()
        covered = np.zeros(len(words), dtype=bool)
        for i in range(len(words) - size + 1):
            if words[i:i + size].tobytes() in there:
                covered[i:i + size] = True
        cut = self.n_question[item]
        return float(covered[:cut].mean()) if cut else 1.0, float(covered[cut:].mean()) if cut < len(words) else 1.0

    def leaks(self, words: ta.Words, min_overlap: float) -> list[tuple[int, int, int, float, float, float]]:
        """Verified items per text: (text, item, first word of the passage, score, both overlaps), best passage each."""
        ids = ta.find(self.vocabulary, words.key)
        hits = np.flatnonzero(ids >= 0)
        hits = hits[self.rare_first[ids[hits] + 1] > self.rare_first[ids[hits]]]
        text, stride = words.text_of(hits), self.window // 2
        number, second = (hits - words.first[text]) // stride, hits >= words.first[text] + stride
        passages = self.candidates(np.concatenate((text << 32 | number, (text << 32 | number - 1)[second])),
                                   np.concatenate((ids[hits], ids[hits[second]]))) if len(hits) else hits
        best: dict[tuple[int, int], tuple] = {}
        for passage in passages.tolist():
            text, start = passage >> 32, (passage & 0xFFFFFFFF) * stride
            begin = words.first[text] + start
            end = min(begin + self.window, words.first[text + 1])
            terms = np.unique(ids[begin:end])
            for item, score in self.search(terms[terms >= 0]):
                question, answer = self.overlap(item, words.key[begin:end])
                if min(question, answer) >= min_overlap and score > best.get((text, item), (0, 0, 0, -1.0))[3]:
                    best[text, item] = (text, item, start, score, question, answer)
        return list(best.values())


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in ta.text_slices(batches):
        words = ta.split_words(ta.FOLD[data], offsets, ta.PLAIN)
        terms = [np.unique(words.key[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays([rows.column("part"), pa.array(np.diff(words.first)), pa.array(terms, pa.list_(pa.int64()))],
                                         names=["part", "n_words", "terms"])


def _indexes(benchmark: DataFrame, threshold: float, items_per_index: int) -> Iterator[ItemIndex]:
    """One index for each bounded part of the items. Weights and thresholds are those of one index of all items."""
    spark = benchmark.sparkSession
    answer = "answer" if "answer" in benchmark.columns else "CAST(NULL AS STRING) AS answer"
    items = benchmark.where("text is not null").selectExpr("item_id", "text", answer)
    parts = -(-items.count() // items_per_index)
    if not parts:
        return
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    whole = items.select("part", F.concat_ws(" ", "text", "answer").alias("text"))
    counted = saved(spark, whole.mapInArrow(_item_terms, "part bigint, n_words bigint, terms array<bigint>").where("n_words > 0"), "item-terms")
    n, mean_length, longest = counted.agg(F.count("*"), F.avg("n_words"), F.max("n_words")).first()
    terms = counted.select("part", F.explode("terms").alias("term"))
    # Sorted by part, so that each read below skips the others.
    known = saved(spark, terms.distinct().join(terms.groupBy("term").agg(F.count("*").alias("n")), "term").orderBy("part"), "item-term-counts")
    for part in range(parts):
        here = known.where(F.col("part") == part).select("term", "n").toPandas()
        keys = here["term"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        collection = Collection(n, mean_length or 0.0, longest or 0, keys[order], here["n"].to_numpy()[order])
        chosen = items.where(F.col("part") == part).select("item_id", "text", "answer").orderBy("item_id", "text")
        yield ItemIndex([tuple(r) for r in chosen.collect()], collection, threshold)


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, min_overlap: float = 0.8,
               items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """Every (document, item) where a passage of the document holds the item.

    ``documents`` has doc_id and text; ``benchmark`` has item_id and text, and
    may have the answer apart in ``answer``. Words are compared in lower case
    without punctuation. Items are indexed in blocks of a few thousand, so what
    each task holds is bounded; all documents are read for each block. The
    result doesn't depend on the blocks.

    Texts and items that are null or without a word match nothing; an empty
    table on either side gives no rows. Repeated documents and items give a
    row each, and null ids stay null. Other columns are ignored.
    """
    found = None
    for index in _indexes(benchmark, threshold, items_per_index):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for rows, data, offsets in ta.text_slices(batches):
                leaks = index.leaks(ta.split_words(ta.FOLD[data], offsets, ta.PLAIN), min_overlap)
                if leaks:
                    text, item, start, score, question, answer = zip(*leaks)
                    yield pa.RecordBatch.from_arrays([
                        rows.column("doc_id").take(pa.array(text)), pa.array([index.item_ids[i] for i in item], pa.int64()),
                        pa.array([int(x) for x in start]), pa.array(score), pa.array(question), pa.array(answer)],
                        names=["doc_id", "item_id", "passage_start", "score", "question_overlap", "answer_overlap"])

        part = documents.select("doc_id", "text").mapInArrow(search, LEAK_SCHEMA)
        found = part if found is None else found.unionAll(part)
    return found if found is not None else documents.sparkSession.createDataFrame([], LEAK_SCHEMA)


def drop_leaking(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, min_overlap: float = 0.8) -> DataFrame:
    """``documents`` with all columns, without the rows that hold a benchmark item. Rows are judged one by one, so ids need not be unique."""
    for index in _indexes(benchmark, threshold, ITEMS_PER_INDEX):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in ta.text_slices(batches):
                keep = np.ones(rows.num_rows, dtype=bool)
                keep[[x[0] for x in shared.value.leaks(ta.split_words(ta.FOLD[data], offsets, ta.PLAIN), min_overlap)]] = False
                yield rows.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
