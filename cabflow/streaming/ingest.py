"""Parsing the message log into a table of distinct, classified messages.

Messages already read are remembered as ranges of offsets, so what is kept
grows with the gaps in the log, not with its messages.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators import enrich
from cabflow.plans.lines import classify
from cabflow.sources.tables import subfolders
from cabflow.streaming.tables import StateTable

PARSED_SCHEMA = ("part_no int, msg_offset bigint, arrival_ts timestamp, msg_key string, msg_value string, reason string, "
                 "medallion string, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_latitude double, "
                 "pickup_longitude double, dropoff_latitude double, dropoff_longitude double, start_cell_id string, "
                 "end_cell_id string, route string, fare_plus_tip double, in_grid boolean, status string")
PARSED_COLUMNS = [column.split()[0] for column in PARSED_SCHEMA.split(", ")]
TRIP_COLUMNS = ["part_no", "msg_offset", "arrival_ts", "medallion", "pickup_datetime", "dropoff_datetime",
                "start_cell_id", "end_cell_id", "route", "fare_plus_tip", "in_grid"]
REJECT_COLUMNS = ["part_no", "msg_offset", "msg_value", "reason"]
#: Offsets whose ranges share a row, so that a busy partition is looked up by many tasks.
OFFSET_BLOCK = 100_000


@dataclass(frozen=True)
class StreamSettings:
    partitions: int = 8                   # of the topic; a window stays open until all of them have passed it
    lateness_secs: int = 900              # how far drop-offs of one partition may fall behind
    max_files_per_trigger: int | None = None


class SeenMessages:
    """The offsets read so far: per partition and block of offsets, the ranges without a gap."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StateTable(spark, path, "part_no int, block bigint, ranges array<struct<first: bigint, last: bigint>>", ["part_no", "block"])

    def new_in(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Messages of a batch that no earlier batch held, each partition and offset once."""
        blocked = messages.dropDuplicates(["part_no", "msg_offset"]).withColumn("block", F.expr(f"msg_offset div {OFFSET_BLOCK}"))
        seen = F.coalesce(F.exists("ranges", lambda r: F.col("msg_offset").between(r["first"], r["last"])), F.lit(False))
        return blocked.join(self.table.before(batch_id), ["part_no", "block"], "left").where(~seen).select(*messages.columns)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Remember the new messages of a batch."""
        fresh = messages.select("part_no", F.expr(f"msg_offset div {OFFSET_BLOCK}").alias("block"),
                                F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last"))
        known = self.table.before(batch_id).join(fresh.select("part_no", "block").distinct(), ["part_no", "block"], "left_semi")
        ranges = fresh.unionAll(known.select("part_no", "block", F.inline("ranges")))
        order = Window.partitionBy("part_no", "block").orderBy("first")
        after_gap = F.col("first") > F.coalesce(F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-2)) + 1
        joined = (ranges.withColumn("_gap", after_gap.cast("int")).withColumn("_range", F.sum("_gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy("part_no", "block", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")))
        self.table.write(joined.groupBy("part_no", "block").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges")), batch_id)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop exact repeats (same partition and offset) of a stored log."""
    return messages.dropDuplicates(["part_no", "msg_offset"])


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse every message value: accepted trips are enriched with cells,
    route and profit; missing, short or malformed values get a reason."""
    c = classify(messages, line_col="msg_value", with_reason=True)
    status = F.when(F.col("line_class") == "accepted", F.lit("accepted")).otherwise(F.lit("rejected"))
    reason = (F.when(F.col("msg_value").isNull(), F.lit("missing value"))
              .when(F.col("line_class") == "short", F.lit("value of 4 characters or fewer"))
              .when(F.col("line_class") == "rejected", F.col("reason")))
    e = enrich.enrich(c.withColumns({"status": status, "reason": reason}))
    return e.withColumn("in_grid", F.col("in_grid") & (F.col("status") == "accepted")).select(*PARSED_COLUMNS)


def store_new_messages(spark: SparkSession, batch: DataFrame, batch_id: int, run_dir: str) -> DataFrame:
    """Parse the messages of a batch that are new to the run into ``<run_dir>/parsed``, and return them."""
    seen = SeenMessages(spark, os.path.join(run_dir, "seen"))
    path = os.path.join(run_dir, "parsed", f"batch={batch_id}")
    classify_messages(seen.new_in(batch, batch_id)).write.mode("overwrite").partitionBy("status").parquet(path)
    stored = spark.read.schema(PARSED_SCHEMA).parquet(path)
    seen.add(stored, batch_id)
    return stored


def read_parsed(spark: SparkSession, run_dir: str) -> DataFrame:
    """All messages that the run has parsed."""
    path = os.path.join(run_dir, "parsed")
    if not subfolders(spark, path):
        return spark.createDataFrame([], PARSED_SCHEMA)
    return spark.read.schema(PARSED_SCHEMA).parquet(path).select(*PARSED_COLUMNS)


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == "accepted")


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == "rejected")
