"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cabflow.session import run_folder


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start from
    the table, so a lost executor costs no more than the step it ran."""
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def first_row_number() -> int:
    """In a task: the first of 2**33 row numbers that no other task of the same stage gives."""
    return TaskContext.get().partitionId() << 33
