"""Clean a document corpus and encode what stays.

Five stages, each on all documents that the one before kept: quality rules,
removal of repeated lines, one document of each near-duplicate group, removal
of documents that hold benchmark items, and sampled subword encodings with the
text that each decodes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.llm import decontamination, lines, near_duplicates, quality, subwords
from cabflow.llm.tables import saved
from cabflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.keep_good_documents(spark, docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier one holds. The character count follows the text."""
    return lines.drop_repeated_lines(spark, docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.drop_leaking(docs, read_table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword encodings of the documents, with the text that each decodes to."""
    return subwords.encode_and_decode(docs, subwords.default_model_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("subword encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
