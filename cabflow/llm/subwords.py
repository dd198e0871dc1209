"""Sampled subword encodings with a SentencePiece vocabulary, and their decoding.

A text's encodings are the paths through its lattice of pieces. Several
different ones are drawn without replacement by the Gumbel top-k method: every
encoding has its log-probability plus Gumbel noise as its key, and an A* search
returns the encodings of largest key. The search keeps regions of the lattice,
each a common beginning and the next piece left out. The probability of a whole
region is known from the backward sums, so its largest key can be drawn
without listing its encodings.

Pieces hold no space after another character, so lattices end at spaces and
equal words share one. Noise depends on the row's key only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = 32
#: Pieces that are decoded at once.
SLICE_PIECES = 500_000
ENCODING_SCHEMA = "doc_id bigint, sample int, pieces array<int>, log_probability double, inclusion double"


class Pieces:
    """A vocabulary: bytes of each piece (a space for its space mark) and log-weights, which fall with the piece's rank."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.texts = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                      else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        scores = np.array([model.get_score(i) for i in ids])
        usable = [i for i in ids if self.texts[i] and not model.is_byte(i)]
        if any(b" " in self.texts[i].lstrip(b" ") for i in usable):
            raise ValueError("a piece holds a space after another character")
        rank = np.full(len(ids), len(ids), dtype=float)
        rank[np.array(usable)[np.argsort(-scores[usable], kind="stable")]] = np.arange(len(usable))
        weight = 1 / (rank + 10)
        self.log_weight = np.log(weight / weight.sum())
        self.byte_id = np.zeros(256, dtype=np.int64)
        for i in ids:
            if model.is_byte(i):
                self.byte_id[self.texts[i][0]] = i
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        #: Marks the leading bits of the keys of pieces (1) and of beginnings of longer pieces (2).
        self.marks = np.zeros(1 << 22, dtype=np.uint8)
        for length in sorted({len(self.texts[i]) for i in usable}):
            own = np.array([i for i in usable if len(self.texts[i]) == length])
            data = np.frombuffer(b"".join(self.texts[i] for i in own), dtype=np.uint8)
            start = np.arange(len(own)) * length
            keys = ta.RangeKeys(data)(start, start + length)
            order = np.argsort(keys)
            self.by_length[length] = keys[order], own[order]
            self.marks[keys >> np.uint64(42)] |= 1
            for shorter in range(1, length):
                self.marks[ta.RangeKeys(data)(start, start + shorter) >> np.uint64(42)] |= 2

        self.size = np.array([len(x) for x in self.texts])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(self.texts), dtype=np.uint8)

    def decode(self, pieces: np.ndarray, first: np.ndarray) -> pa.Array:
        """Texts of many encodings; encoding i has pieces first[i] to first[i + 1]."""
        size = self.size[pieces]
        end = np.concatenate(([0], np.cumsum(size)))
        data = self.data[np.arange(end[-1]) + np.repeat(self.start[pieces] - end[:-1], size)]
        # The first byte of a text is the space that encoding puts before it.
        border = end[first]
        keep = np.ones(len(data), dtype=bool)
        keep[border[:-1][np.diff(border) > 0]] = False
        offsets = np.concatenate(([0], np.cumsum(np.maximum(np.diff(border) - 1, 0)))).astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # pieces that no text has
            return pa.array([x.decode(errors="replace") for x in texts.to_pylist()], pa.string())


class Lattice:
    """All pieces at all places of some words: arcs in order of their first byte, with their share among those that start there."""

    def __init__(self, pieces: Pieces, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        own_end = np.repeat(end, end - start)
        keys, at = ta.RangeKeys(data), np.arange(len(data))
        char = np.flatnonzero((data & 0xC0) != 0x80)
        char_length = np.diff(np.append(char, len(data)))
        char_at = np.zeros(len(data), dtype=np.int64)
        char_at[char] = char_length
        known = np.zeros(len(data), dtype=bool)
        found = []
        for length in range(1, max(pieces.by_length) + 1):
            at = at[at + length <= own_end[at]]
            key = keys(at, at + length)
            marks = pieces.marks[key >> np.uint64(42)]
            if length in pieces.by_length:
                table, ids = pieces.by_length[length]
                maybe = np.flatnonzero(marks & 1)
                hit = ta.find(table, key[maybe])
                place = at[maybe[hit >= 0]]
                found.append(place << 32 | length << 24 | ids[hit[hit >= 0]])
                known[place[char_at[place] == length]] = True
            at = at[marks > 1]
        # A character without a piece of its own is written as bytes.
        lost = np.flatnonzero(np.repeat(~known[char], char_length))
        found.append(lost << 32 | 1 << 24 | pieces.byte_id[data[lost]])
        arcs = np.sort(np.concatenate(found))
        self.place, self.piece = arcs >> 32, arcs & 0xFFFFFF
        self.next = self.place + (arcs >> 24 & 0xFF)
        self.first = np.searchsorted(self.place, np.arange(len(data) + 1))
        self.ends = np.zeros(len(data) + 1, dtype=bool)
        self.ends[end] = True
        # Log-probability of all ways from each byte to its word's end, nearest to the end first.
        left = own_end[self.place] - self.place
        order = np.sort(left << 32 | np.arange(len(left))) & 0xFFFFFFFF
        weight, total = pieces.log_weight[self.piece], np.zeros(len(data) + 1)
        border = np.flatnonzero(np.diff(left[order], prepend=-1, append=-1))
        for a, b in zip(border.tolist(), border[1:].tolist()):
            arcs = order[a:b]
            group = np.flatnonzero(np.diff(self.place[arcs], prepend=-1))
            # A word's end is another word's first byte, whose sum must not count here.
            ways = weight[arcs] + np.where(self.ends[self.next[arcs]], 0.0, total[self.next[arcs]])
            total[self.place[arcs[group]]] = np.logaddexp.reduceat(ways, group)
        self.log_share = weight + np.where(self.ends[self.next], 0.0, total[self.next]) - total[self.place]
        self.running = np.concatenate(([0.0], np.cumsum(np.exp(self.log_share))))

    def append(self, other: Lattice) -> None:
        """Put the words of ``other`` behind these."""
        shift, arcs = len(self.first) - 1, len(self.place)
        self.place = np.concatenate((self.place, other.place + shift))
        self.next = np.concatenate((self.next, other.next + shift))
        self.first = np.concatenate((self.first[:-1], other.first + arcs))
        ends = np.concatenate((self.ends[:-1], other.ends))
        ends[shift] |= self.ends[-1]
        self.ends = ends
        self.piece = np.concatenate((self.piece, other.piece))
        self.log_share = np.concatenate((self.log_share, other.log_share))
        self.running = np.concatenate((self.running, other.running[1:] + self.running[-1]))

    def walk(self, state: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each state to its word's end: arcs of all paths in order, and where each path's arcs start."""
        steps, live, number = [], np.arange(len(state)), 0
        while len(live):
            low, high = self.first[state], self.first[state + 1]
            aim = self.running[low] + uniform(seed[live], number) * (self.running[high] - self.running[low])
            arc, behind = low.copy(), np.flatnonzero(high - low > 1)
            while len(behind):
                behind = behind[(self.running[arc[behind] + 1] <= aim[behind]) & (arc[behind] + 1 < high[behind])]
                arc[behind] += 1
            steps.append((live, arc))
            state, number = self.next[arc], number + 1
            on = ~self.ends[state]
            live, state = live[on], state[on]
        n = np.zeros(len(seed), dtype=np.int64)
        for live, _ in steps:
            n[live] += 1
        first = np.concatenate(([0], np.cumsum(n)))
        arcs = np.zeros(first[-1], dtype=np.int64)
        for i, (live, arc) in enumerate(steps):
            arcs[first[live] + i] = arc
        return arcs, first


class KnownWords:
    """The lattice of the words met so far. Most words come again, so it grows from slice to slice, and starts anew when
    its words would take more than ``limit`` bytes."""

    def __init__(self, pieces: Pieces, limit: int = 1_200_000):
        self.pieces, self.limit, self.lattice = pieces, limit, None
        self.keys, self.starts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[Lattice, np.ndarray]:
        """The lattice, with all words ``data[start:end]`` in it, and where in it each begins."""
        keys, sample, kind = np.unique(ta.RangeKeys(data)(start, end), return_index=True, return_inverse=True)
        new = np.flatnonzero(ta.find(self.keys, keys) < 0)
        if self.lattice and len(self.lattice.first) + (end - start)[sample[new]].sum() > self.limit:
            self.__init__(self.pieces, self.limit)
            new = np.arange(len(keys))
        if len(new) or not self.lattice:
            size = (end - start)[sample[new]]
            at = np.concatenate(([0], np.cumsum(size)))
            part = Lattice(self.pieces, data[np.repeat(start[sample[new]] - at[:-1], size) + np.arange(at[-1])], at[:-1], at[1:])
            before = len(self.lattice.first) - 1 if self.lattice else 0
            if self.lattice:
                self.lattice.append(part)
            else:
                self.lattice = part
            known = np.concatenate((self.keys, keys[new]))
            order = np.argsort(known)
            self.keys, self.starts = known[order], np.concatenate((self.starts, at[:-1] + before))[order]
        return self.lattice, self.starts[ta.find(self.keys, keys)][kind]


def uniform(seed: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on seed and number only."""
    bits = ta.mix(seed + np.uint64(0x9E3779B97F4A7C15) * (np.atleast_1d(number).astype(np.uint64) + np.uint64(1)))
    return ((bits >> np.uint64(12)).astype(float) + 0.5) / 2.0 ** 52


def _largest_key(log_mass: np.ndarray, bound: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Largest Gumbel key of a region of this mass, given that it lies below ``bound``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(noise)) - log_mass)


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ragged rows (values, first) joined row by row."""
    lengths = [np.diff(first) for _, first in parts]
    first = np.concatenate(([0], np.cumsum(sum(lengths))))
    out, place = np.zeros(first[-1], dtype=np.int64), first[:-1].copy()
    for (values, own), n in zip(parts, lengths):
        out[np.arange(len(values)) + np.repeat(place - own[:-1], n)] = values
        place += n
    return out, first


class Search:
    """The search in all texts of a slice at once.

    Each round returns one path per text. A region belongs to a step of a path
    of some round: it has the path's beginning and another piece at this step.
    """

    def __init__(self, lattice: Lattice, words: np.ndarray, of_text: np.ndarray, seeds: np.ndarray):
        self.lattice, self.words, self.of_text, self.seeds = lattice, words, of_text, seeds
        self.rounds: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.keys: list[np.ndarray] = []
        self.left_out: dict[tuple[int, int], list[int]] = {}
        number = np.arange(len(words)) - np.repeat(of_text[:-1], np.diff(of_text))
        arcs, paths = lattice.walk(words, ta.mix(np.repeat(seeds, np.diff(of_text)) + number.astype(np.uint64)))
        self._add(arcs, paths[of_text], -np.log(-np.log(uniform(seeds, 2**40))), np.zeros(len(seeds), dtype=np.int64))

    def _add(self, arcs: np.ndarray, first: np.ndarray, key: np.ndarray, fixed: np.ndarray) -> None:
        """Take a path per text, whose first ``fixed`` steps belong to earlier regions, and split off the regions beside the others."""
        text, share = np.repeat(np.arange(len(key)), np.diff(first)), self.lattice.log_share[arcs]
        step, running = np.arange(len(arcs)) - first[text], np.concatenate(([0.0], np.cumsum(share)))
        others = -np.expm1(share)
        others[others < 1e-9] = 0
        with np.errstate(divide="ignore"):
            mass = running[:-1] - running[first[text]] + np.log(others)
        mass[step < fixed[text]] = -np.inf
        seed = ta.mix(self.seeds + np.uint64(len(self.rounds) + 101))
        self.keys.append(_largest_key(mass, key[text], uniform(seed[text], step)))
        self.rounds.append((arcs, first, running[first[1:]] - running[first[:-1]]))

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the largest key of a region, its round and its place there; -inf when every encoding was returned."""
        n = len(self.seeds)
        key, number, place = np.full(n, -np.inf), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        for i, ((arcs, first, _), keys) in enumerate(zip(self.rounds, self.keys)):
            some = np.flatnonzero(np.diff(first))
            if not len(some):
                continue
            largest = np.full(n, -np.inf)
            largest[some] = np.maximum.reduceat(keys, first[some])
            at = np.flatnonzero(keys == np.repeat(largest, np.diff(first)))[::-1]
            where = np.zeros(n, dtype=np.int64)
            where[np.searchsorted(first, at, "right") - 1] = at
            better = largest > key
            key[better], number[better], place[better] = largest[better], i, where[better]
        return key, number, place

    def branch(self) -> None:
        """Return the path of each text's best region: keep its beginning, draw another piece, then draw the rest."""
        lattice, (key, number, place) = self.lattice, self.best()
        live, n = np.flatnonzero(key > -np.inf), len(key)
        seed = ta.mix(self.seeds + np.uint64(len(self.rounds) + 11))
        noise, again = uniform(seed, 0), uniform(seed, 1)
        taken, fixed, word = (np.zeros(n, dtype=np.int64) for _ in range(3))
        beginnings = []
        for i, (arcs, first, _) in enumerate(self.rounds):
            own = live[number[live] == i]
            fixed[own] = place[own] - first[own]
            ended = np.concatenate(([0], np.cumsum(lattice.ends[lattice.next[arcs]])))
            word[own] = self.of_text[own] + ended[place[own]] - ended[first[own]]
            length = np.zeros(n, dtype=np.int64)
            length[own] = fixed[own]
            start = np.concatenate(([0], np.cumsum(length)))
            beginnings.append((arcs[np.arange(start[-1]) + np.repeat(first[:-1] - start[:-1], length)], start))
        for t in live.tolist():
            arcs, first, _ = self.rounds[number[t]]
            arc = int(arcs[place[t]])
            out = self.left_out.setdefault((int(number[t]), int(place[t])), [arc])
            state = lattice.place[arc]
            choices = [x for x in range(lattice.first[state], lattice.first[state + 1]) if x not in out]
            share = np.exp(lattice.log_share[choices])
            at = min(int(np.searchsorted(np.cumsum(share), noise[t] * share.sum(), "right")), len(choices) - 1)
            taken[t] = choices[at]
            out.append(choices[at])
            # The region stays, without the new piece.
            rest = share.sum() - share[at] if len(choices) > 1 else 0.0
            before = lattice.log_share[arcs[first[t]:place[t]]].sum()
            self.keys[number[t]][place[t]] = _largest_key(before + np.log(rest), key[t], again[t]) if rest > 0 else -np.inf
        # What is left to draw: the rest of the word and all later words.
        state, one = lattice.next[taken], np.zeros(n, dtype=np.int64)
        one[live] = 1
        inside = one * ~lattice.ends[state]
        later = np.zeros(n, dtype=np.int64)
        later[live] = self.of_text[live + 1] - word[live] - 1
        start = np.concatenate(([0], np.cumsum(later)))
        words = self.words[np.arange(start[-1]) + np.repeat(word + 1 - start[:-1], later)]
        states, of_text = _joined([(state[inside > 0], np.concatenate(([0], np.cumsum(inside)))), (words, start)])
        count = np.arange(len(states)) - np.repeat(of_text[:-1], np.diff(of_text))
        tails, paths = lattice.walk(states, ta.mix(np.repeat(seed, np.diff(of_text)) + count.astype(np.uint64) + np.uint64(1)))
        arcs, first = _joined([*beginnings, (taken[live], np.concatenate(([0], np.cumsum(one)))), (tails, paths[of_text])])
        self._add(arcs, first, key, fixed + 1)


def _encode_slice(known: KnownWords, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray,
                  samples: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each sample: texts, its number, piece ids of all texts, and per text their number, log-probability and inclusion."""
    lengths = np.diff(offsets)
    lead = (lengths > 0).astype(np.int64)
    first = np.concatenate(([0], np.cumsum(lengths + lead)))
    marked = np.full(first[-1], SPACE, dtype=np.uint8)
    marked[np.arange(len(data)) + np.repeat(np.cumsum(lead), lengths)] = data
    begins = marked == SPACE
    begins[1:] &= marked[:-1] != SPACE
    begins[first[:-1][lead > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(marked))
    lattice, words = known.find(marked, start, end)
    search = Search(lattice, words, np.searchsorted(start, first), seeds)
    more = []
    for _ in range(1, samples):
        more.append(search.best()[0] > -np.inf)
        search.branch()
    limit = search.best()[0]
    for sample, (arcs, first, log_p) in enumerate(search.rounds):
        rows = np.flatnonzero(more[sample - 1]) if sample else np.arange(len(seeds))
        keep = np.repeat(np.isin(np.arange(len(seeds)), rows), np.diff(first))
        with np.errstate(over="ignore"):
            inclusion = np.where(limit > -np.inf, -np.expm1(-np.exp(log_p - np.where(limit > -np.inf, limit, 0))), 1.0)
        yield rows, sample, lattice.piece[arcs[keep]], np.diff(first)[rows], log_p[rows], inclusion[rows]


def _encode_batches(pieces: Pieces, batches: Iterator[pa.RecordBatch], samples: int) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Encodings of all rows, slice by slice, with the rows' own texts beside them."""
    known = KnownWords(pieces)
    for rows, data, offsets in ta.text_slices(batches):
        seeds = ta.mix(rows.column("doc_id").fill_null(-1).to_numpy().astype(np.uint64) + np.uint64(7))
        nulls = rows.column("text").is_null().to_numpy(zero_copy_only=False)
        for text, sample, ids, lengths, log_p, inclusion in _encode_slice(known, data, offsets, seeds, samples):
            first = pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), mask=np.append(nulls[text], False))
            own = rows.select(["doc_id", "text"]).take(pa.array(text))
            yield own.column("text"), pa.RecordBatch.from_arrays([
                own.column("doc_id"), pa.array(np.full(len(text), sample, dtype=np.int32)),
                pa.ListArray.from_arrays(first, pa.array(ids.astype(np.int32))), pa.array(log_p), pa.array(inclusion)],
                names=["doc_id", "sample", "pieces", "log_probability", "inclusion"])


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _decode_column(pieces: Pieces, encoded: pa.Array) -> pa.Array:
    texts = pieces.decode(encoded.flatten().to_numpy(), np.concatenate(([0], np.cumsum(_lengths(encoded)))))
    return pc.if_else(encoded.is_null(), pa.scalar(None, pa.string()), texts)


def encode_texts(documents: DataFrame, model_file: str, samples: int = 2) -> DataFrame:
    """Up to ``samples`` different encodings of every row of ``documents`` (doc_id, text).

    Returns doc_id, sample (from 0, by falling key), pieces (ids), the
    encoding's log_probability, and inclusion: its probability to be among the
    samples, given the key of the first encoding left out. Dividing by it gives
    unbiased sums. Equal rows get equal encodings.

    A null text has one encoding, null; an empty one has the empty encoding.
    Fewer encodings come back if the text has no more. A null doc_id is one
    more row key. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, encoded in _encode_batches(shared.value, batches, samples):
            yield encoded

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODING_SCHEMA)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with column text, decoded from ``pieces``; null pieces give a null text. A text column of the input is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model_file))
    encoded = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, ends = 0, np.cumsum(_lengths(batch.column("pieces")))
            while row < batch.num_rows:
                stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_PIECES, "right")))
                rows, row = batch.slice(row, stop - row), stop
                yield pa.RecordBatch.from_arrays([*rows.columns, _decode_column(shared.value, rows.column("pieces"))], names=[*rows.schema.names, "text"])

    return encoded.mapInArrow(decode, encoded.withColumn("text", F.lit(None).cast("string")).schema)


def encode_and_decode(documents: DataFrame, model_file: str, samples: int = 2) -> DataFrame:
    """What ``encode_texts`` gives, each encoding with the text decoded from its pieces and ``restored``: whether that
    is the row's own text. Both steps run in one pass, so pieces need not leave the task in between."""
    shared = documents.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, encoded in _encode_batches(shared.value, batches, samples):
            texts = _decode_column(shared.value, encoded.column("pieces"))
            restored = pc.or_(pc.fill_null(pc.equal(texts, own), False), pc.and_(texts.is_null(), own.is_null()))
            yield pa.RecordBatch.from_arrays([*encoded.columns, texts, restored], names=[*encoded.schema.names, "text", "restored"])

    return documents.select("doc_id", "text").mapInArrow(run, f"{ENCODING_SCHEMA}, text string, restored boolean")


def default_model_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled encodings of every document of the corpus, with the text that each decodes to."""
    return encode_and_decode(read_table(spark, folder, "documents"), default_model_file())
