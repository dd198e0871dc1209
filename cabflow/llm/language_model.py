"""Log-probability of texts under an n-gram model of the corpus.

The model is a weighted backoff automaton. A state is the context just read,
an arc reads a token that followed it in training, and a failure arc leads to
the context without its oldest word. Documents are scored in blocks. A block
builds the part of the corpus's automaton that its texts can reach, then walks
its texts through it from left to right.

The automaton needs the corpus counts of the block's n-grams. Each block asks
for those of its single tokens and pairs first. A longer n-gram is asked for
only where both n-grams inside it stand in other blocks too; the others stand
in this block alone, which therefore knows their counts. So nothing is left
out, and much less is shuffled.

How much a context is trusted follows from Heaps' law. With N tokens and V
distinct ones in training, a context seen C times is expected to continue with
something new at a rate of b * C ** (b - 1), where b = log V / log N.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.sources.tables import read_table

#: Token after the last word of a text, and context of the first.
END = np.uint64(1)
_ONE = np.uint64(1)
#: Tokens that one lane of the traversal reads.
LANE = 512
#: Distinct tokens that a task sums up before it sends them on.
HELD_TOKENS = 2_000_000

_ASKED = "length int, shard bigint, block bigint, keys binary, counts binary"
_ANSWERED = "length int, shard bigint, block bigint, counts binary"


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers by byte plane, compressed, after their number."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.Codec("zstd").decompress(packed[8:], 8 * int.from_bytes(packed[:8], "little"))
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _pieces(keys: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """(shard, from, to) for the ranges of sorted keys that fall into each shard."""
    border = np.searchsorted(keys >> np.uint64(32), np.array([-(-(i << 32) // shards) for i in range(shards + 1)], dtype=np.uint64))
    return [(i, a, b) for i, (a, b) in enumerate(zip(border.tolist(), border[1:].tolist())) if b > a]


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens (odd numbers) and the number of tokens per text."""
    words = ta.split_words(ta.FOLD[data], offsets, ta.SPACED)
    return np.insert(words.key | _ONE, words.first[1:], END), np.diff(words.first) + 1


class Grams:
    """N-grams of a block of texts, by length.

    ``number[n - 1]`` has for each token the number of the n-gram that ends
    there. ``keys``, ``own``, ``place`` and ``asked`` have for each n-gram its
    key (0: none), its training count in this block, a token where it ends, and
    whether other blocks may hold it. ``count`` is its training count in the corpus.
    """

    def __init__(self, texts: pa.Table, order: int, answers: pa.Table | None = None):
        parts = [_tokens(data, offsets) for _, data, offsets in ta.text_slices(texts.select(["text"]).to_batches())]
        token, self.lengths = (np.concatenate(x) for x in zip(*parts))
        learn = np.repeat(texts.column("learn").to_numpy(), self.lengths)
        self.number, self.keys, self.own, self.place, self.asked, self.count = [], [], [], [], [], []
        before, gram, shared = np.concatenate(([END], token[:-1])), token, None
        for n in range(1, order + 1):
            if n > 1:
                shorter = np.concatenate(([END if n == 2 else np.uint64(0)], gram[:-1]))
                key = ta.mix(shorter * np.uint64(0xD6E8FEB86659FD93) + token) & ~_ONE
                gram = np.where((shorter == 0) | ((before == END) & (n > 2)), np.uint64(0), key)
            by_key = np.argsort(gram)
            ordered = gram[by_key]
            new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
            start, number = np.flatnonzero(new), np.empty(len(gram), dtype=np.int32)
            number[by_key] = np.cumsum(new) - 1
            keys, place = ordered[start], by_key[start].astype(np.int32)
            own = np.add.reduceat(learn[by_key], start, dtype=np.int32) * (keys != 0)
            del by_key, ordered, new
            asked = keys != 0
            if n > 2:
                asked &= shared[self.number[-1][place]] & shared[self.number[-1][place - 1]]
            for known, x in zip((self.number, self.keys, self.own, self.place, self.asked), (number, keys, own, place, asked)):
                known.append(x)
            found = answers.filter(pc.equal(answers.column("length"), n)).sort_by("shard").column("counts").to_pylist() if answers else []
            count, shared = own.astype(np.int64), np.zeros(len(keys), dtype=bool)
            if found:
                found = np.concatenate([_unpack(x) for x in found])
                count[asked], shared[asked] = found >> _ONE, found & _ONE
            self.count.append(count)


def _totals(shards: int):
    """Training counts of single tokens, summed up per task and cut into shards."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            rows = _pieces(keys, shards)
            return pa.RecordBatch.from_arrays([
                pa.array([i for i, _, _ in rows], pa.int64()), pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                pa.array([_pack(counts[a:b]) for _, a, b in rows], pa.binary())], names=["shard", "keys", "counts"])

        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for _, data, offsets in ta.text_slices(batches, size=8 * ta.SLICE_BYTES):
            found, n = np.unique(_tokens(data, offsets)[0], return_counts=True)
            keys, counts = ta.sum_by_key(np.concatenate((keys, found)), np.concatenate((counts, n)))
            if len(keys) > HELD_TOKENS:
                yield sent(keys, counts)
                keys, counts = keys[:0], counts[:0]
        yield sent(keys, counts)
    return ask


def _summed(asked: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each row, and over all rows the distinct keys, their counts and whether several rows have them."""
    each = [np.cumsum(_unpack(x), dtype=np.uint64) for x in asked.column("keys").to_pylist()]
    every, counts = np.concatenate(each), np.concatenate([_unpack(x) for x in asked.column("counts").to_pylist()])
    by_key = np.argsort(every)
    every = every[by_key]
    start = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    return each, every[start], np.add.reduceat(counts[by_key], start), np.diff(np.append(start, len(every))) > 1


def _shard_totals(asked: pa.Table) -> pa.Table:
    _, keys, counts, _ = _summed(asked)
    return pa.table({"n_tokens": [int(counts.sum())], "n_distinct": [len(keys)]})


def _requests(order: int, shards: int):
    """The n-grams of a block whose counts it has to ask for: single tokens and pairs at first, then those of length ``order``."""
    def ask(texts: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        grams, rows = Grams(texts, order, answers), []
        for n in (order,) if order > 2 else range(1, order + 1):
            keys, own = grams.keys[n - 1][grams.asked[n - 1]], grams.own[n - 1][grams.asked[n - 1]]
            rows += [(n, i, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(own[a:b])) for i, a, b in _pieces(keys, shards)]
        return pa.table({"length": pa.array([r[0] for r in rows], pa.int32()), "shard": pa.array([r[1] for r in rows], pa.int64()),
                         "block": pa.array([texts.column("block")[0].as_py()] * len(rows), pa.int64()),
                         "keys": pa.array([r[2] for r in rows], pa.binary()), "counts": pa.array([r[3] for r in rows], pa.binary())})
    return ask


def _answers(asked: pa.Table) -> pa.Table:
    """For what each block asked of a shard: twice the corpus count, plus one if another block asked for it too."""
    each, keys, counts, shared = _summed(asked)
    known = counts << _ONE | shared
    return pa.table({"length": asked.column("length"), "shard": asked.column("shard"), "block": asked.column("block"),
                     "counts": pa.array([_pack(known[np.searchsorted(keys, k)]) for k in each], pa.binary())})


class Automaton:
    """States and arcs of the n-grams of a block.

    Node 0 is the empty context. Every other node is an n-gram: as an arc it
    reads its last word after the others, with log10 probability ``weight``,
    and leads to the state ``target``; as a state it is the context just read,
    with the failure arc to ``fail`` of log10 weight ``fail_weight``.
    """

    def __init__(self, grams: Grams, total: int, distinct: int):
        growth = math.log(max(distinct, 2)) / math.log(max(total, 3))
        order, first = len(grams.number), np.cumsum([1] + [len(x) for x in grams.keys])
        #: arc[n] has for each token the arc that reads it from a state of n words.
        self.arc = np.stack([number + start for number, start in zip(grams.number, first.tolist())]).astype(np.int32)
        count = np.concatenate(([0], *grams.count))
        self.seen, self.length = count > 0, np.repeat(np.arange(order + 1, dtype=np.int8), np.diff(first, prepend=0))
        left = np.minimum(growth * np.maximum(count, 1.0) ** (growth - 1), 1.0)
        chance = (count + 0.5) / (total + 0.5 * (distinct + 1))
        self.fail, self.target = np.zeros(len(count), dtype=np.int32), np.arange(len(count), dtype=np.int32)
        for n in range(2, order + 1):
            here, place = slice(first[n - 1], first[n]), grams.place[n - 1]
            # The token before the first is the end of a text, as the last one is.
            state, shorter = self.arc[n - 2][place - 1], self.arc[n - 2][place]
            chance[here] = (1 - left[state]) * count[here] / np.maximum(count[state], 1) + left[state] * chance[shorter]
            self.fail[here] = shorter
        self.weight, self.fail_weight = np.log10(chance, out=chance), np.log10(left, out=left)
        self.target[first[order - 1]:] = self.fail[first[order - 1]:]
        self.start = self.arc[0][-1] if self.seen[self.arc[0][-1]] else 0
        for place, start in zip(grams.place, first.tolist()):
            self.target[start:start + len(place)][self.arc[0][place] == self.arc[0][-1]] = self.start
        self.target[~self.seen] = 0

    def traverse(self) -> np.ndarray:
        """Log10 probability of each token, read from left to right.

        The tokens are read in lanes side by side. A state depends on no more
        words than it has, so a lane that starts that many tokens early is in
        the right state when its own tokens begin.
        """
        score, lanes = np.zeros(self.arc.shape[1]), np.arange(0, self.arc.shape[1], LANE)
        states = np.zeros(len(lanes), dtype=np.int32)
        states[0] = self.start
        for step in range(1 - len(self.arc), LANE):
            running = slice(int(step < 0), len(lanes) - int(lanes[-1] + step >= len(score)))
            at, state = lanes[running] + step, states[running].copy()
            arc, failed = self.arc[self.length[state], at], np.zeros(len(at))
            while len(stuck := np.flatnonzero(~self.seen[arc] & (state > 0))):
                failed[stuck] += self.fail_weight[state[stuck]]
                state[stuck] = self.fail[state[stuck]]
                arc[stuck] = self.arc[self.length[state[stuck]], at[stuck]]
            if step >= 0:
                score[at] = failed + self.weight[arc]
            states[running] = self.target[arc]
        return score


def _scores(order: int, total: int, distinct: int):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(texts, order, answers)
        automaton = Automaton(grams, total, distinct)
        add = lambda x: pa.array(np.add.reduceat(x, np.cumsum(grams.lengths) - grams.lengths))
        single = automaton.arc[0]
        return pa.table({"doc_id": texts.column("doc_id"), "n_tokens": pa.array(grams.lengths.astype(np.int64)),
                         "n_known": add(automaton.seen[single].astype(np.int64)), "train_tokens": pa.array([total] * len(grams.lengths), pa.int64()),
                         "base_score": add(automaton.weight[single]), "score": add(automaton.traverse())})
    return score


def score_texts(documents: DataFrame, learn: Column, order: int = 3, block_bytes: int = 12_000_000) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) with n-grams counted over the rows where ``learn`` holds.

    Tokens are words in lower case, cut at ASCII white space, and one end token
    per text. Returns doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (smoothed single tokens) and score (the automaton
    of ``order``, 2 or more), both log10 probabilities.

    A task holds a block of about ``block_bytes`` of text, or one longer text,
    and its part of the automaton. A null or empty text is its end token. A
    null in ``learn`` counts as false. Repeated rows repeat and count each
    time; other columns are ignored.
    """
    texts = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    blocks = shards = 1 + size // block_bytes
    total, distinct = (texts.where("learn").select("text").mapInArrow(_totals(shards), "shard bigint, keys binary, counts binary").groupBy("shard")
                       .applyInArrow(_shard_totals, "n_tokens bigint, n_distinct bigint").agg(F.sum("n_tokens"), F.sum("n_distinct")).first())
    # One shuffle of the texts serves all rounds of the query.
    grouped = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).groupBy("block")
    answered = lambda asked: asked.groupBy("length", "shard").applyInArrow(_answers, _ANSWERED)
    first = _requests(2, shards)
    answers = answered(grouped.applyInArrow(lambda block: first(block), _ASKED))
    for n in range(3, order + 1):
        answers = answers.unionAll(answered(grouped.cogroup(answers.groupBy("block")).applyInArrow(_requests(n, shards), _ASKED)))
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(
        _scores(order, total or 0, distinct or 0),
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, learned from the documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
