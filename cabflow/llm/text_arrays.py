"""Words of many texts as numpy arrays.

Arrow hands a batch of texts to Python as one buffer of UTF-8 bytes. The
helpers here find and hash all words of such a buffer with array operations,
so no Python string is made for a word. Work goes slice by slice, which
bounds memory by the slice size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

#: Folds A-Z to a-z and leaves every other byte as it is.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

#: Word bytes where words are separated by ASCII white space only.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Word bytes where words hold lower-case letters, digits and non-ASCII characters.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[48:58] = PLAIN[97:123] = PLAIN[128:] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (one-to-one)."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_TABLES = [_powers(_BASE, 1), _powers(_INVERSE, 1)]


def _power_tables(n: int) -> list[np.ndarray]:
    if n < len(_TABLES[0]):
        return _TABLES
    tables = [_powers(_BASE, max(n, SLICE_BYTES)), _powers(_INVERSE, max(n, SLICE_BYTES))]
    if n <= SLICE_BYTES:
        _TABLES[:] = tables
    return tables


@dataclass
class Words:
    """Words of a slice: byte range and 64-bit key of each; text i has words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word, "right") - 1


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about ``size`` text bytes: (rows, bytes, offsets). A null text has no bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, stop - row), data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
            row = stop


class RangeKeys:
    """64-bit keys of any byte ranges of a buffer: equal bytes have equal keys."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data))
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[data] * power[:len(data)], out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find the runs of ``word_bytes`` in each text and hash them."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    borders = offsets[1:-1]
    before[borders[borders < len(data)]] = False
    after[borders[borders > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(start, end, RangeKeys(data)(start, end), np.searchsorted(start, offsets))


def keys_of(text: str, word_bytes: np.ndarray = PLAIN) -> np.ndarray:
    """Keys of the words of one text, A-Z folded."""
    data = FOLD[np.frombuffer(text.encode(), dtype=np.uint8)]
    return split_words(data, np.array([0, len(data)]), word_bytes).key


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)
