"""The keyed message log.

Two transports carry the same message columns (part_no, msg_offset,
msg_key, msg_value, arrival_ts):

* ``file``: Parquet files in a folder (one table of the log, or a folder
  that grows with new files), read with ``spark.readStream`` so the
  checkpoint records which files were consumed;
* ``kafka``: a topic read with the Kafka source, from the earliest offset;
  partition and offset map to part_no and msg_offset. The Kafka connector
  must be on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import subfolders, write_once

MESSAGE_SCHEMA = "msg_offset bigint, part_no int, msg_key string, msg_value string, arrival_ts timestamp"
MESSAGE_COLUMNS = ["part_no", "msg_offset", "arrival_ts", "msg_key", "msg_value"]


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for the Kafka source: subscribe to one topic, offsets not
    auto-committed (the checkpoint owns them)."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "true"}


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in the file system that Spark reads it from."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("arrival_ts"), F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("msg_value"))


def read_message_stream(spark: SparkSession, path: str, table: str = "trip_messages",
                        transport: str = "file", kafka: dict[str, str] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a streaming DataFrame with the message columns."""
    if transport == "kafka":
        return _from_kafka(spark.readStream.format("kafka").options(**(kafka or {})).load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    stored = os.path.join(path, f"{table}.parquet")
    if is_folder(spark, stored):
        path = stored
    elif is_folder(spark, path):
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def read_messages(spark: SparkSession, folder: str, table: str = "trip_messages") -> DataFrame:
    """The message log as a batch DataFrame."""
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(*MESSAGE_COLUMNS)


def write_messages(messages: DataFrame, path: str, order_col: str, transport: str = "file",
                   kafka: dict[str, str] | None = None) -> None:
    """Publish keyed messages in ``order_col`` order.

    File transport: range-partitioned on the order column and sorted within
    each file, so files read in name order replay the messages in order.
    Kafka: one task sends all messages of a key, so each key's messages arrive
    in order. ``path`` must be new.
    """
    if transport == "kafka":
        (messages.repartition("msg_key").sortWithinPartitions(order_col)
         .select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").options(**(kafka or {})).save())
        return
    messages.repartitionByRange(order_col).sortWithinPartitions(order_col).write.parquet(path)


def publish_in_ranges(spark: SparkSession, messages: DataFrame, out_path: str, order_col: str, transport: str = "file",
                      kafka: dict[str, str] | None = None, range_size: int = 10_000_000) -> DataFrame:
    """Publish ``messages`` one range of ``order_col`` after the other; return all that are out.

    ``<out_path>/sent`` lists the ranges sent so far. A publisher that was
    stopped goes on after them. With file transport nothing is sent twice; a
    topic may get the range again in which the publisher was stopped.
    """
    log, stored, folders = os.path.join(out_path, "sent"), os.path.join(out_path, "messages"), []
    number = F.expr(f"{order_col} div {range_size}")
    done = {name for name in subfolders(spark, log) if subfolders(spark, os.path.join(log, name), complete=True)}
    for (i,) in messages.select(number).distinct().orderBy(number).collect():
        name = f"range={i:012d}"
        part = messages.where(F.col(order_col).between(i * range_size, (i + 1) * range_size - 1))
        if transport == "file":
            folders.append(write_once(spark, os.path.join(stored, name), lambda path: write_messages(part, path, order_col)))
        elif name not in done:
            write_messages(part, stored, order_col, transport, kafka)
        if name not in done:
            counts = part.agg(F.min(order_col).alias("first"), F.max(order_col).alias("last"), F.count(F.lit(1)).alias("messages"))
            write_once(spark, os.path.join(log, name), counts.write.parquet)
    return spark.read.schema(messages.schema).parquet(*folders) if folders else messages
