"""Fill-in-the-middle training texts.

A text is cut at two of its boundaries, and its middle is moved behind the
rest, so that a model learns to fill gaps. The boundaries of a text are kept
as a Roaring-style set: positions are split into containers of 65,536, each
stored as an array, a bitmap or runs, whichever is smallest, with cumulative
counts. So the k-th boundary is found by searching the containers and then
selecting within one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.sources.tables import read_table

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
SCHEMA = "doc_id bigint, n bigint, form string, prefix_units bigint, middle_units bigint, output string"


class ArrayContainer:
    """Few positions, listed."""

    def __init__(self, member: np.ndarray):
        self.positions = np.flatnonzero(member).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.positions[k])


class BitmapContainer:
    """Many scattered positions: a bit for each place, and how many are set before each byte."""

    def __init__(self, member: np.ndarray):
        self.bits = np.packbits(member, bitorder="little")
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.before, k, "right"))
        k -= int(self.before[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1], bitorder="little"))[k])


class RunContainer:
    """Stretches of adjacent positions: where each begins, and how many positions come before it."""

    def __init__(self, member: np.ndarray):
        edges = np.flatnonzero(np.diff(member, prepend=False, append=False))
        self.start = edges[::2]
        self.before = np.concatenate(([0], np.cumsum(edges[1::2] - edges[::2])))

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.start[run] + k - self.before[run])


def container(member: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the places that are true in ``member``."""
    runs = int(np.count_nonzero(member[1:] & ~member[:-1])) + int(member[0])
    sizes = {ArrayContainer: 2 * np.count_nonzero(member), BitmapContainer: CONTAINER // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.get)(member)


class BoundarySet:
    """Set of the places that are true in ``member``, with selection by rank."""

    def __init__(self, member: np.ndarray):
        chunks = [member[i:i + CONTAINER] for i in range(0, len(member), CONTAINER)]
        self.containers = [container(c) for c in chunks]
        self.before = np.concatenate(([0], np.cumsum([np.count_nonzero(c) for c in chunks])))

    def select(self, k: int) -> int:
        """The k-th smallest member, counted from 0."""
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return at * CONTAINER + self.containers[at].select(k - int(self.before[at]))


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Where units begin in UTF-8 bytes: every code point ("character"), or every word that follows white space ("word")."""
    if unit == "character":
        return (data & 0xC0) != 0x80
    if unit == "word":
        inside = ta.SPACED[data]
        return inside & ~np.concatenate(([False], inside[:-1]))
    raise ValueError(f"unknown unit {unit!r}: use 'character' or 'word'")


def fill_in_middle(documents: DataFrame, unit: str = "character", percent: int = 90, suffix_first_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """Every text of ``documents`` (doc_id, text) rearranged for training, with its number of units ``n``.

    ``percent`` of the texts are cut at two random boundaries between units
    into prefix, middle and suffix (form psm: prefix, suffix, middle; form spm,
    for ``suffix_first_percent`` of these: suffix, prefix, middle). The others
    keep their text (form plain, without unit counts), as do empty texts and
    texts that hold a mark already. The draw depends on ``seed`` and doc_id only.

    A null text counts as empty and a null doc_id as an empty id. Repeated rows
    give repeated results; other columns are ignored.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(text: bytes, starts: np.ndarray, doc_id: int | None) -> tuple:
        n = int(np.count_nonzero(starts)) + int(len(text) > 0 and not starts[0])
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        if not text or h[2] % 100 >= percent or any(m in text for m in marks):
            return n, "plain", None, None, text
        boundaries = BoundarySet(np.concatenate(([True], starts[1:], [True])))
        first, last = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        a, b = boundaries.select(first), boundaries.select(last)
        head, middle, tail = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
        if h[3] % 100 < suffix_first_percent:
            return n, "spm", first, last - first, tail + head + middle
        return n, "psm", first, last - first, head + tail + middle

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_slices(batches):
            raw, found = data.tobytes(), []
            for a, b, doc_id in zip(offsets[:-1].tolist(), offsets[1:].tolist(), rows.column("doc_id").to_pylist()):
                found.append(arrange(raw[a:b], unit_starts(data[a:b], unit), doc_id))
            n, form, prefix, middle, output = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())], names=["doc_id", "n", "form", "prefix_units", "middle_units", "output"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rewrite, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    first = {"psm": (PREFIX, SUFFIX, "$1$3$2"), "spm": (SUFFIX, PREFIX, "$2$3$1")}
    text = F.when(form == "plain", output)
    for name, (one, two, order) in first.items():
        text = text.when(form == name, F.regexp_replace(output, rf"(?s)\A{one}(.*?){two}(.*?){MIDDLE}(.*)\z", order))
    return text


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text rebuilt from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
