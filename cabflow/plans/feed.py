"""The producer side: time rescaling, replay gaps, trip lines and keyed
messages from the archive, and the feed publisher over raw trip files."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import lines as L
from cabflow.functions.timefmt import DEFAULT_SPEED, replay_gap_ms, rescale_time
from cabflow.operators import ordering
from cabflow.plans import lines as line_plans
from cabflow.plans.archive import trips
from cabflow.session import run_folder
from cabflow.sources.tables import write_once
from cabflow.sources.transport import publish_in_ranges


def valid_times() -> F.Column:
    return (F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
            & (F.unix_micros("pickup_datetime") > 0) & (F.unix_micros("dropoff_datetime") > 0))


def with_origin(df: DataFrame, order: F.Column) -> DataFrame:
    """Attach the first row's pickup and drop-off (by ``order``) as p0, d0.

    The origin is a one-row aggregate joined as a broadcast.
    """
    origin = df.agg(F.min_by(F.struct(F.col("pickup_datetime").alias("p0"),
                                      F.col("dropoff_datetime").alias("d0")), order).alias("o")).select("o.*")
    return df.crossJoin(F.broadcast(origin))


def rescale_trip_times(spark: SparkSession, folder: str, speed: int = DEFAULT_SPEED) -> DataFrame:
    """Archived trip times compressed ``speed``-fold towards the first valid trip."""
    valid = trips(spark, folder).where(valid_times()).select("trip_id", "pickup_datetime", "dropoff_datetime")
    anchored = with_origin(valid, F.col("trip_id"))
    return anchored.select("trip_id",
                           rescale_time(F.col("pickup_datetime"), F.col("p0"), speed).alias("pickup_rescaled"),
                           rescale_time(F.col("dropoff_datetime"), F.col("d0"), speed).alias("dropoff_rescaled"))


def arrival_gaps(spark: SparkSession, folder: str, speed: int = DEFAULT_SPEED,
                 bucket_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Replay pause before each trip in trip_id order (ms, never negative)."""
    t = trips(spark, folder).select("trip_id", "dropoff_datetime")
    t = ordering.with_numeric_bucket(t, F.col("trip_id"), bucket_rows)
    prev = ordering.previous_value(t, [], [F.col("trip_id")], "dropoff_datetime", "_bucket", "_prev")
    return prev.select("trip_id", replay_gap_ms(F.col("dropoff_datetime"), F.col("_prev"), speed).alias("gap_ms"))


def export_lines_from(df: DataFrame) -> DataFrame:
    """(trip_id, line) for the trips that encode to a line that parses back."""
    return df.where(L.encodable()).select("trip_id", L.encode_line().alias("line"))


def export_trip_csv(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the archive as headerless comma-separated trip lines; return them with their trip_id.

    Under ``out_path``, a new folder: ``lines`` holds gzip text files in
    trip_id order, ``not_written`` the ids of trips that no line can carry.
    """
    out_path = out_path or run_folder(spark, "trip_csv")
    t = trips(spark, folder)
    exported = export_lines_from(t)
    (exported.repartitionByRange("trip_id").sortWithinPartitions("trip_id").select("line")
     .write.option("compression", "gzip").text(os.path.join(out_path, "lines")))
    t.where(~L.encodable()).select("trip_id").write.parquet(os.path.join(out_path, "not_written"))
    return exported


def message_sink_from(df: DataFrame) -> DataFrame:
    sent = df.where(L.encodable())
    return sent.select("trip_id", L.message_key(F.col("medallion")).alias("msg_key"),
                       L.encode_line().alias("msg_value"))


def message_sink(spark: SparkSession, folder: str, out_path: str | None = None, transport: str = "file",
                 kafka: dict[str, str] | None = None, range_size: int = 10_000_000) -> DataFrame:
    """Publish archived trips as keyed messages in trip_id order; return the messages.

    The key comes from the medallion, the value is a trip line. Under
    ``out_path``: ``messages`` (file transport), ``sent`` with the ranges of ids
    that are out, and ``not_sent`` with the ids of trips that no line can carry.
    A second call with the folder of a stopped one goes on where that stopped.
    """
    out_path = out_path or run_folder(spark, "archive_messages")
    t = trips(spark, folder)
    sent = publish_in_ranges(spark, message_sink_from(t), out_path, "trip_id", transport, kafka, range_size)
    write_once(spark, os.path.join(out_path, "not_sent"), t.where(~L.encodable()).select("trip_id").write.parquet)
    return sent


def trip_feed_from(acc: DataFrame, speed: int = DEFAULT_SPEED,
                   bucket_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Valid trips of parsed lines as feed messages: trip_seq in (file, line)
    order, key, value with rescaled times, and the replay gap."""
    acc = acc.withColumn("_bucket", F.struct("file_name", F.floor((F.col("line_no") - 1) / bucket_rows)))
    order = [F.col("file_name"), F.col("line_no")]
    seq = ordering.dense_sequence(acc, [], order, "_bucket", "trip_seq")
    seq = ordering.previous_value(seq, [], order, "dropoff_datetime", "_bucket", "_prev_dropoff")
    anchored = with_origin(seq, F.struct("file_name", "line_no"))
    value = L.encode_line({"pickup_datetime": rescale_time(F.col("pickup_datetime"), F.col("p0"), speed),
                           "dropoff_datetime": rescale_time(F.col("dropoff_datetime"), F.col("d0"), speed)})
    return anchored.select("trip_seq", L.message_key(F.col("medallion")).alias("msg_key"),
                           value.alias("msg_value"),
                           replay_gap_ms(F.col("dropoff_datetime"), F.col("_prev_dropoff"), speed).alias("gap_ms"))


def publish_trip_feed(spark: SparkSession, folder: str, out_path: str | None = None, transport: str = "file",
                      kafka: dict[str, str] | None = None, range_size: int = 10_000_000) -> DataFrame:
    """The producer job: publish valid trips of the raw lines in trip_seq order; return the messages.

    Messages are keyed, time-compressed, and carry the replay gap before each.
    Under ``out_path``: ``messages`` (file transport), ``sent`` with the ranges
    of trip_seq that are out, ``rejects`` with the lines that fail parsing and
    why, and ``progress`` with the number of trips sent and the drop-off time
    reached. Lines are parsed once, into ``parsed``, and numbered once, into
    ``feed``. So a second call with the folder of a stopped one goes on where
    that stopped, with the same numbers.
    """
    out_path = out_path or run_folder(spark, "trip_feed")

    def stored(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        return spark.read.parquet(write_once(spark, os.path.join(out_path, name), lambda path: make().write.parquet(path)))

    parsed = stored("parsed", lambda: line_plans.classify(line_plans.raw_lines(spark, folder), with_reason=True))
    accepted = parsed.where("line_class = 'accepted'")
    stored("rejects", lambda: parsed.where("line_class = 'rejected'").select("file_name", "line_no", "line", "reason"))
    sent = publish_in_ranges(spark, stored("feed", lambda: trip_feed_from(accepted)), out_path, "trip_seq", transport, kafka, range_size)
    stored("progress", lambda: line_plans.feed_progress_from(accepted))
    return sent
