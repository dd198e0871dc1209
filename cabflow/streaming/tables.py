"""Tables that a stream keeps up to date, one micro-batch at a time.

A batch that is tried again replaces what its first attempt wrote, and reads
only what earlier batches left. So each batch counts once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.sources.tables import subfolders

#: Slides in one folder of a table kept by time: an hour of 5-second slides.
STRETCH_SLOTS = 720
#: After so many batches a state table is written whole again.
FULL_EVERY = 64


def _read(spark: SparkSession, schema: str | StructType, base: str, folders: Iterable[str], number: str = "batch") -> DataFrame:
    paths = [os.path.join(base, folder) for folder in folders]
    if not paths:
        return spark.createDataFrame([], schema).withColumn(number, F.lit(0))
    return spark.read.schema(schema).option("basePath", base).parquet(*paths)


class StateTable:
    """One row per key, as the batches so far have left it.

    Each batch writes the rows it changes. Now and then a batch writes all
    rows, and later ones read no further back, so reading stays cheap.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, list(keys)

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.path, f"from={batch_id // FULL_EVERY * FULL_EVERY}")

    def before(self, batch_id: int) -> DataFrame:
        """The table as the batches before ``batch_id`` left it."""
        folder = self._folder(max(batch_id - 1, 0))
        earlier = [name for name in subfolders(self.spark, folder) if int(name.removeprefix("batch=")) < batch_id]
        rows = _read(self.spark, self.schema, folder, earlier)
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest")).select(*self.keys, "_newest.*")

    def last_batch(self) -> int:
        """The last batch that wrote to the table, or -1."""
        starts = [int(name.removeprefix("from=")) for name in subfolders(self.spark, self.path)]
        return max((int(name.removeprefix("batch=")) for name in subfolders(self.spark, self._folder(max(starts)))), default=-1) if starts else -1

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows that ``batch_id`` adds or replaces."""
        if batch_id and batch_id % FULL_EVERY == 0:
            changed = self.before(batch_id).join(changed, self.keys, "left_anti").unionByName(changed)
        changed.write.mode("overwrite").parquet(os.path.join(self._folder(batch_id), f"batch={batch_id}"))


class SlotTable:
    """Rows with a ``slot`` (the number of a slide), stored so that a stretch of time is read without the others."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        stretch = F.expr(f"(slot - pmod(slot, {STRETCH_SLOTS})) div {STRETCH_SLOTS}")
        (rows.withColumns({"stretch": stretch, "batch": F.lit(batch_id)}).write.partitionBy("stretch", "batch")
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def read(self, slots: Iterable[tuple[int | None, int | None]]) -> DataFrame:
        """Rows of the given ranges of slots (both ends included, None for no end), and others near them."""
        ranges = [(low if low is None else low // STRETCH_SLOTS, high if high is None else high // STRETCH_SLOTS) for low, high in slots]
        near = lambda s: any((low is None or low <= s) and (high is None or s <= high) for low, high in ranges)
        folders = [name for name in subfolders(self.spark, self.path) if near(int(name.removeprefix("stretch=")))]
        return _read(self.spark, self.schema, self.path, folders).drop("stretch", "batch")


def newest_versions(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Rows of ``<path>/version=N`` tables: for each of ``keys`` those of its highest version that is complete."""
    rows = _read(spark, schema, path, subfolders(spark, path, complete=True), "version")
    newest = rows.groupBy(*keys).agg(F.max("version").alias("version"))
    return rows.join(newest, [*keys, "version"], "left_semi").select(*schema.names)
