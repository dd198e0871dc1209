"""Published outputs of the windowed jobs: map features and a live snapshot.

Readers always see a whole table: every update is a new version in a folder of
its own, and the highest complete version counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.sources.tables import subfolders


def write_features(rows: DataFrame, path: str, version: int, to_features: Callable[[DataFrame], DataFrame]) -> None:
    """Add the map features of published windows as a version of these windows."""
    to_features(rows).write.mode("overwrite").parquet(os.path.join(path, f"version={version}"))


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The snapshot as it stands, empty before the first window."""
    versions = [int(name.removeprefix("version=")) for name in subfolders(spark, path, complete=True)]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, f"version={max(versions)}"))


def replace_snapshot(spark: SparkSession, rows: DataFrame, path: str, version: int) -> bool:
    """Make the newest window among ``rows`` the snapshot, unless there are none or the snapshot shows a later one."""
    newest = rows.agg(F.max("window_end")).first()[0]
    shown = read_snapshot(spark, path, rows.schema).agg(F.max("window_end")).first()[0]
    if newest is None or shown is not None and newest < shown:
        return False
    rows.where(F.col("window_end") == F.lit(newest)).write.mode("overwrite").parquet(os.path.join(path, f"version={version}"))
    return True
