"""Near-duplicate documents by SimHash fingerprints within a few bits.

Two fingerprints at distance 2r or less have a value in common that is r bits
or less from each. So every distinct fingerprint emits all values within r
bits, the values are shuffled, and fingerprints that meet are linked. At most
one fingerprint per value of the ball around it can meet there, however many
documents share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm import text_arrays as ta
from cabflow.llm.components import component_roots
from cabflow.llm.tables import saved
from cabflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles: a bit is 1 if more than half of the shingle hashes have it. Without a word it is 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate(([0], end[:-1] + 1))
    last = end[shingle_words - 1:] if len(words) >= shingle_words else end[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(start.tolist(), last.tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, column: str = "fingerprint") -> DataFrame:
    """``documents`` with the SimHash of ``text`` as a signed 64-bit number. A null text has fingerprint 0."""
    schema = documents.drop(column).withColumn(column, F.lit(0).cast("bigint")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_slices(batches):
            raw = data.tobytes()
            found = [fingerprint(raw[a:b], shingle_words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                                             names=[*rows.schema.names, column])

    return documents.drop(column).mapInArrow(add, schema)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits``, an even number.

    ``fingerprints`` has distinct values in column fingerprint. Fingerprints
    that meet at a value are all within ``max_bits`` of each other, so a chain
    through them links them as well as all pairs would.
    """
    if max_bits % 2 or not 0 < max_bits <= 4:
        raise ValueError("max_bits is 2 or 4")
    flips = [0, *(sum(1 << i for i in bits) for r in range(1, max_bits // 2 + 1) for bits in combinations(range(64), r))]
    flips = F.lit([x - (1 << 64) if x >= 1 << 63 else x for x in flips])
    meeting = fingerprints.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting_value"))
    chain = Window.partitionBy("meeting_value").orderBy("fingerprint")
    links = meeting.select(F.col("fingerprint").alias("a"), F.lag("fingerprint").over(chain).alias("b")).where("b is not null").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(spark: SparkSession, fingerprinted: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component_id) for every distinct fingerprint of ``fingerprinted`` (doc_id, fingerprint).

    ``component_id`` is the smallest doc_id that links of ``max_bits`` or fewer
    differing bits reach; null if no row of the group has a doc_id.
    """
    distinct = saved(spark, fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = component_roots(spark, fingerprint_links(distinct, max_bits))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return placed.join(smallest, "root").select("fingerprint", "component_id")


def find_near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Exact copies share a fingerprint, so they are one node of the link graph.
    Texts that are null, empty or blank have fingerprint 0 and link like any
    other. Repeated rows and repeated ids keep a row each; other columns are
    ignored.
    """
    marked = saved(spark, with_fingerprints(documents.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint"), "simhash")
    return marked.join(near_duplicate_groups(spark, marked, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with all columns, with one row of each near-duplicate group: the one of smallest doc_id.

    Of rows that repeat this doc_id, one stays. A group without any doc_id keeps one row.
    """
    columns, mark = documents.columns, "_near_duplicate_"
    marked = saved(spark, with_fingerprints(documents, shingle_words, mark + "of")
                   .withColumn(mark + "row", F.monotonically_increasing_id()), "simhash-documents")
    groups = near_duplicate_groups(spark, marked.select("doc_id", F.col(mark + "of").alias("fingerprint")), max_bits)
    ids = marked.select("doc_id", F.col(mark + "of").alias("fingerprint"), F.col(mark + "row").alias("row"))
    kept = (ids.join(groups, "fingerprint").groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("alone"))
            .agg(F.min_by("row", F.struct(F.coalesce(F.col("doc_id") != F.col("component_id"), F.lit(True)), "row")).alias(mark + "row")))
    return marked.join(kept.select(mark + "row"), mark + "row", "left_semi").select(*columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    found = find_near_duplicates(spark, read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
