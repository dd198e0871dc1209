"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words. Each
word also counts by how differently toxic and clean examples use it: by plain
TF-IDF the topic of a long text decides which examples are near, not the few
words that make it toxic.

Every document is compared with every example. Most of what texts and examples
share are a few hundred common words, so these are compared by one matrix
product for many documents at once, and all other words through an inverted
index. The examples vote by their cosine, and a logistic curve fitted on the
examples turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.sources.tables import read_table

#: Words with the most postings, whose weights are also kept as a matrix.
COMMON_WORDS = 256
#: Texts that are multiplied with that matrix at once.
TEXTS_AT_ONCE = 64
#: Cosines are compared to this many digits, so that ties don't depend on the order of sums.
DIGITS = 6
EXAMPLE_SCHEMA = "doc_id bigint, toxic int, term array<bigint>, tf array<bigint>"
SCORE_SCHEMA = "doc_id bigint, score double, evidence array<struct<example: bigint, cosine: double>>"


def _word_counts(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position in the vocabulary, count) for each text's distinct words that the vocabulary has, in order."""
    words = ta.split_words(ta.FOLD[data], offsets, ta.PLAIN)
    term = ta.find(vocabulary, words.key)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    pair, count = np.unique((text * len(vocabulary) + term)[term >= 0], return_counts=True)
    return pair // max(len(vocabulary), 1), pair % max(len(vocabulary), 1), count


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in ta.text_slices(batches):
        words = ta.split_words(ta.FOLD[data], offsets, ta.PLAIN)
        found = [np.unique(words.key[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), rows.column("toxic"), pa.array([term.view(np.int64) for term, _ in found], pa.list_(pa.int64())),
            pa.array([count for _, count in found], pa.list_(pa.int64()))], names=["doc_id", "toxic", "term", "tf"])


def _members(first: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the given groups (group g has first[g] to first[g + 1]), and for each the place of its group in ``groups``."""
    size = first[groups + 1] - first[groups]
    of = np.repeat(np.arange(len(groups)), size)
    return np.arange(len(of)) + (first[groups] - np.cumsum(size) + size)[of], of


def relevance(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How many standard errors the shares of toxic and of clean examples with a word lie apart."""
    share = (toxic + clean + 1) / (n_toxic + n_clean + 2)
    return np.abs(toxic / n_toxic - clean / n_clean) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))


class ExampleIndex:
    """Postings of all words of the labelled examples.

    ``examples`` has doc_id, toxic, term and tf (arrays); ``documents_with``
    counts the corpus documents with each word of ``vocabulary``. ``share``
    gives the number of labels that an example of each class stands for.
    """

    def __init__(self, examples: pd.DataFrame, vocabulary: np.ndarray, documents_with: np.ndarray, n_documents: int, share: tuple[float, float]):
        n = len(examples)
        label = examples["toxic"].to_numpy().astype(float)
        example = np.repeat(np.arange(n, dtype=np.int32), examples["term"].map(len))
        term = ta.find(vocabulary, np.concatenate(examples["term"].to_list()).astype(np.int64).view(np.uint64)).astype(np.int32)
        toxic = np.bincount(term, label[example], minlength=len(vocabulary))
        clean = np.bincount(term, minlength=len(vocabulary)) - toxic
        self.vocabulary = vocabulary
        value = np.log(1 + n_documents / np.maximum(documents_with, 1)) * relevance(toxic, clean, int(label.sum()), int(n - label.sum()))
        self.value = value.astype(np.float32)
        weight = (1 + np.log(np.concatenate(examples["tf"].to_list()))) * self.value[term]
        norm = np.sqrt(np.bincount(example, weight ** 2, minlength=n))
        weight = weight / np.maximum(norm, 1e-12)[example]
        self.ids, self.label = examples["doc_id"].to_numpy(), label
        self.vote = np.where(self.label == 1, *share)
        order = np.argsort(term, kind="stable")
        #: A word has the postings first[t] to first[t + 1].
        self.first = np.searchsorted(term[order], np.arange(len(vocabulary) + 1)).astype(np.int32)
        self.example, self.weight = example[order], weight[order].astype(np.float32)

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """The row of each word in the matrix of common words, or -1, and the matrix: weights by word and example.

        Made where it is used, so that it is not sent out with the index.
        """
        words = np.argsort(-np.diff(self.first), kind="stable")[:COMMON_WORDS]
        row, matrix = np.full(len(self.vocabulary), -1, dtype=np.int32), np.zeros((len(words), len(self.ids)))
        row[words] = np.arange(len(words))
        at, of = _members(self.first, words)
        matrix[of, self.example[at]] = self.weight[at]
        return row, matrix

    def weights(self, first: np.ndarray, terms: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """Weights of the terms of texts, of length 1 for each text; text i has the terms first[i] to first[i + 1]."""
        weight = (1 + np.log(tf)) * self.value[terms]
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        return weight / np.maximum(np.sqrt(np.bincount(text, weight ** 2, minlength=len(first) - 1)), 1e-12)[text]

    def example_vectors(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``first``, terms and weights of the given examples."""
        order = np.argsort(self.example, kind="stable")
        at, of = _members(np.searchsorted(self.example[order], np.arange(len(self.ids) + 1)), examples)
        at = order[at]
        return np.searchsorted(of, np.arange(len(examples) + 1)), np.searchsorted(self.first, at, "right") - 1, self.weight[at].astype(float)

    def cosines(self, first: np.ndarray, terms: np.ndarray, weight: np.ndarray) -> Iterator[np.ndarray]:
        """For each text its cosine with every example."""
        row, matrix = self.common
        for begin in range(0, len(first) - 1, TEXTS_AT_ONCE):
            bounds = first[begin:begin + TEXTS_AT_ONCE + 1]
            term, query = terms[bounds[0]:bounds[-1]], weight[bounds[0]:bounds[-1]]
            text, column = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), row[term]
            common, other = np.flatnonzero(column >= 0), np.flatnonzero(column < 0)
            queries = np.zeros((len(bounds) - 1, len(matrix)))
            queries[text[common], column[common]] = query[common]
            ends = np.searchsorted(text[other], np.arange(len(bounds))).tolist()
            for cosine, a, b in zip(queries @ matrix, ends, ends[1:]):
                at, of = _members(self.first, term[other[a:b]])
                yield cosine + np.bincount(self.example[at], query[other[a:b]][of] * self.weight[at], minlength=len(cosine))

    def nearest(self, cosine: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine above 0, and their cosines (ties: smaller doc_id first)."""
        least = np.partition(cosine, -k)[-k] if len(cosine) >= k else 0.0
        near = np.flatnonzero(cosine > max(least - 10.0 ** -DIGITS, 0))
        rounded = np.round(cosine[near], DIGITS)
        order = np.lexsort((self.ids[near], -rounded))[:k]
        order = order[rounded[order] > 0]
        return near[order], rounded[order]

    def toxic_share(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Toxic part of the votes. All examples together add a faint vote, which decides where none is near."""
        votes, faint = cosine * self.vote[near], 0.01
        return float((votes @ self.label[near] + faint * (self.vote @ self.label) / len(self.ids)) / (votes.sum() + faint * self.vote.mean()))


@dataclass
class ToxicityModel:
    """Index of the examples as Spark has sent it out (None without both classes), the logistic curve, and the share of toxic labels."""

    index: Broadcast | None
    curve: tuple[float, float]
    toxic_labels: float

    def probability(self, share: float) -> float:
        slope, start = self.curve
        return float(1 / (1 + np.exp(-(slope * share + start))))


def _fit_curve(share: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic curve from vote to label by Newton's method. Targets are drawn in slightly from 0 and 1, so separable labels give a finite slope."""
    n1, n0 = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, curve = np.stack((share, np.ones(len(share)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        step = np.linalg.solve((x * weight * p * (1 - p)) @ x.T + 1e-6 * np.eye(2), x @ (weight * (target - p)))
        curve = curve + step / max(np.abs(step).max() / 5, 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(curve[0], 0)), float(curve[1])


def _documents_with(documents: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """Number of documents with each word of the vocabulary, and of all documents with a text."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(shared.value), dtype=np.int64), 0
        for rows, data, offsets in ta.text_slices(batches):
            total += np.bincount(_word_counts(data, offsets, shared.value)[1], minlength=len(total))
            n += rows.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], n))], names=["term", "n"])

    found = documents.where("text is not null").select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = 3000, max_chars: int = 20_000_000,
                 neighbours: int = 15) -> ToxicityModel:
    """Model from the examples that ``labels`` (doc_id, toxic) marks in ``documents`` (doc_id, text).

    Of each class at most ``max_examples`` labelled texts are examples, those
    of smallest hash of doc_id, as long as they have at most ``max_chars``
    characters together; a single text longer than a tenth of that is passed
    over. This bounds what reaches the Spark driver and what is broadcast.
    All words of the examples are indexed, and their document frequencies are
    counted over all documents.

    Rows with a null are left out. A doc_id with several labels is toxic if one
    says so; one with several texts counts with the last in order. Without
    both classes there is no index.
    """
    spark = documents.sparkSession
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    size = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    rate = size.get(1, 0) / max(sum(size.values()), 1)
    first = lambda toxic: labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = (documents.select("doc_id", "text").where(F.length("text") <= max_chars // 10)
             .join(F.broadcast(first(1).unionAll(first(0))), "doc_id").groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))
    so_far = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    examples = texts.withColumn("so_far", so_far).where(F.col("so_far") <= max_chars).drop("so_far").mapInArrow(_example_terms, EXAMPLE_SCHEMA).toArrow().to_pandas()
    examples = examples[examples["term"].map(len) > 0].sort_values("doc_id", ignore_index=True)
    n1 = int(examples["toxic"].sum())
    n0 = len(examples) - n1
    if not n1 or not n0:
        return ToxicityModel(None, (0.0, 0.0), rate)
    vocabulary = np.unique(np.concatenate(examples["term"].to_list()).astype(np.int64).view(np.uint64))
    index = ExampleIndex(examples, vocabulary, *_documents_with(documents, vocabulary), (size[1] / n1, size[0] / n0))

    # Each example is judged by the others, which is what a new document meets.
    shared = spark.sparkContext.broadcast(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            at = batch.column("id").to_numpy()
            share = []
            for i, cosine in zip(at.tolist(), index.cosines(*index.example_vectors(at))):
                cosine[i] = 0
                share.append(index.toxic_share(*index.nearest(cosine, neighbours)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(share, pa.float64())], names=["id", "share"])

    judged = spark.range(len(examples)).mapInArrow(judge, "id bigint, share double").toPandas().sort_values("id")
    return ToxicityModel(shared, _fit_curve(judged["share"].to_numpy(), index.label, index.vote), rate)


def score_toxicity(documents: DataFrame, model: ToxicityModel, neighbours: int = 15) -> DataFrame:
    """(doc_id, score, evidence) for every row of ``documents`` (doc_id, text).

    The nearest examples vote with their cosine, and the score is the
    probability that belongs to the toxic share of their votes. ``evidence``
    lists the examples and their cosines, nearest first. A text that is null,
    empty or shares no word with an example has no evidence and gets the score
    of a text to which no example is near; without an index that is the share
    of toxic labels. Repeated rows repeat; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = model.index.value if model.index else None
        none = np.zeros(0, dtype=np.int64)
        alone = model.toxic_labels if index is None else model.probability(index.toxic_share(none, none.astype(float)))
        for rows, data, offsets in ta.text_slices(batches):
            scores, evidence = np.full(rows.num_rows, alone), [[] for _ in range(rows.num_rows)]
            if index is not None:
                text, term, tf = _word_counts(data, offsets, index.vocabulary)
                first = np.append(np.flatnonzero(np.diff(text, prepend=-1)), len(text))
                for i, cosines in zip(text[first[:-1]].tolist(), index.cosines(first, term, index.weights(first, term, tf))):
                    near, cosine = index.nearest(cosines, neighbours)
                    scores[i] = model.probability(index.toxic_share(near, cosine))
                    evidence[i] = [{"example": e, "cosine": c} for e, c in zip(index.ids[near].tolist(), cosine.tolist())]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores), pa.array(
                evidence, pa.list_(pa.struct([("example", pa.int64()), ("cosine", pa.float64())])))], names=["doc_id", "score", "evidence"])

    return documents.select("doc_id", "text").mapInArrow(score, SCORE_SCHEMA)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fifth."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(remainder != 0)))
    evidence = F.array_join(F.transform("evidence", lambda x: F.concat_ws(":", x["example"], F.round(x["cosine"], 3))), ",")
    return scored.select("doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), evidence.alias("evidence"))
