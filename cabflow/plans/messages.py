"""Queries over the keyed message log (``trip_messages``).

Stream queries run the log through Structured Streaming to completion
(``availableNow``) under a run folder in the shared checkpoint root, then
return the published table as a batch DataFrame. A call with the name of an
earlier ``run`` goes on where that one stopped; without a name a call starts
anew. Batch queries read the log as a table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.operators import ordering
from cabflow.operators.outputs import line_string_geojson, point_geojson
from cabflow.operators.windows import FEED_WINDOWS, Sliding, slot_number, slot_time
from cabflow.plans.archive import area_markers_from, route_segments_from
from cabflow.session import run_folder, use_utc
from cabflow.sources.transport import read_message_stream, read_messages
from cabflow.streaming import ingest, live_maps
from cabflow.streaming import sinks
from cabflow.streaming import windowed as W
from cabflow.streaming.ingest import REJECT_COLUMNS, TRIP_COLUMNS, StreamSettings
from cabflow.streaming.tables import newest_versions

SETTINGS = StreamSettings()


def read_log(spark: SparkSession, folder: str, name: str, run: str | None = None, jobs: Sequence[W.WindowJob] = (),
             on_rows: Callable[[str], dict[str, W.OnRows]] | None = None) -> tuple[str, list[DataFrame]]:
    """Take what the run has not read of the log yet through ``jobs``, up to the end of the log.

    Returns the run's folder and the results of the jobs. ``on_rows`` gets the
    folder and gives a function per job for the rows it publishes.
    """
    use_utc(spark)
    run_dir = run_folder(spark, name, run)
    hooks = on_rows(run_dir) if on_rows else None
    stream = read_message_stream(spark, folder, max_files_per_trigger=SETTINGS.max_files_per_trigger)
    W.start_windows(spark, stream, run_dir, jobs, SETTINGS, hooks).awaitTermination()
    return run_dir, W.end_log(spark, run_dir, jobs, SETTINGS, hooks)


# ---------------------------------------------------------------- streams

def message_source(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Distinct messages of the log, read as a stream from the earliest offset.

    The run remembers the offsets it has read per partition, so a restart
    continues after them.
    """
    run_dir, _ = read_log(spark, folder, "message_source", run)
    return ingest.read_parsed(spark, run_dir).select("part_no", "msg_offset", "arrival_ts", "msg_key", "msg_value")


def stream_trip_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Distinct messages with a valid trip line, parsed and enriched, appended per micro-batch."""
    run_dir, _ = read_log(spark, folder, "stream_trip_ingest", run)
    return ingest.accepted(ingest.read_parsed(spark, run_dir)).select(*TRIP_COLUMNS)


def stream_rejects(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Quarantine of distinct messages whose value is missing, short or not a valid trip line."""
    run_dir, _ = read_log(spark, folder, "stream_rejects", run)
    return ingest.rejected(ingest.read_parsed(spark, run_dir)).select(*REJECT_COLUMNS)


def windowed_route_counts_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Trips per route in every 30-second feed window, published when it closes."""
    return read_log(spark, folder, "windowed_route_counts_stream", run, [W.ROUTE_COUNTS_JOB])[1][0]


def windowed_area_stats_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Pickups, drop-offs and exact median profit per feed window and cell, from one histogram per slide."""
    return read_log(spark, folder, "windowed_area_stats_stream", run, [W.AREA_STATS_JOB])[1][0]


def _with_features(job: W.WindowJob, to_features: Callable[[DataFrame], DataFrame]) -> Callable[[str], dict[str, W.OnRows]]:
    return lambda run_dir: {job.name: lambda rows, version: sinks.write_features(
        rows, os.path.join(run_dir, f"{job.name}_features"), version, to_features)}


def frequent_routes_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Top 10 routes per 30-second feed window, ranked as each window closes,
    with map line segments published beside them."""
    job = W.FREQUENT_ROUTES_JOB
    return read_log(spark, folder, "frequent_routes_stream", run, [job], _with_features(job, route_segments_from))[1][0]


def profitable_areas_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Top 10 profitable cells per 30-second feed window, ranked as each window
    closes, with map point markers published beside them."""
    job = W.PROFITABLE_AREAS_JOB
    return read_log(spark, folder, "profitable_areas_stream", run, [job], _with_features(job, area_markers_from))[1][0]


def latest_snapshot_sink(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """A published table holding only the newest closed window's top routes; empty if there is none."""
    job = W.FREQUENT_ROUTES_JOB
    run_dir, (windows,) = read_log(spark, folder, "latest_snapshot_sink", run, [job], lambda run_dir: {
        job.name: lambda rows, version: sinks.replace_snapshot(spark, rows, os.path.join(run_dir, "snapshot"), version)})
    return sinks.read_snapshot(spark, os.path.join(run_dir, "snapshot"), windows.schema)


def frequent_routes_by_arrival(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Top 10 routes per 30-second window of message arrival time."""
    return read_log(spark, folder, "frequent_routes_by_arrival", run, [W.ROUTES_BY_ARRIVAL_JOB])[1][0]


def profitable_areas_by_arrival(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Top 10 profitable cells per 30-second window of message arrival time."""
    return read_log(spark, folder, "profitable_areas_by_arrival", run, [W.AREAS_BY_ARRIVAL_JOB])[1][0]


def _route_features(rows: DataFrame) -> DataFrame:
    return rows.select(F.lit("routes").alias("query"), *W.WINDOW_KEYS, "rank", F.col("route").alias("label"),
                       F.col("total").cast("double").alias("score"),
                       line_string_geojson("pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng").alias("geometry"))


def _area_features(rows: DataFrame) -> DataFrame:
    return rows.select(F.lit("areas").alias("query"), *W.WINDOW_KEYS, "rank", F.col("area").alias("label"),
                       F.col("profitability").alias("score"), point_geojson("lat", "lng").alias("geometry"))


def _publishers(spark: SparkSession, run_dir: str) -> dict[str, W.OnRows]:
    """Publish the windows of both ranked queries as map features, and the newest of each as its snapshot."""
    def publisher(kind: str, to_features: Callable[[DataFrame], DataFrame]) -> W.OnRows:
        def publish(rows: DataFrame, version: int) -> None:
            sinks.write_features(rows, os.path.join(run_dir, "features", kind), version, to_features)
            sinks.replace_snapshot(spark, rows, os.path.join(run_dir, "snapshots", kind), version)
        return publish

    return {W.FREQUENT_ROUTES_JOB.name: publisher("routes", _route_features), W.PROFITABLE_AREAS_JOB.name: publisher("areas", _area_features)}


def keep_consuming(spark: SparkSession, folder: str, run: str, every: str = "5 seconds") -> StreamingQuery:
    """The consumer service that keeps running: ``consume_trip_feed`` for a log without an end. Stop it by its query."""
    run_dir = run_folder(spark, "consume_trip_feed", run)
    return W.start_windows(spark, read_message_stream(spark, folder), run_dir, [W.FREQUENT_ROUTES_JOB, W.PROFITABLE_AREAS_JOB], SETTINGS,
                           _publishers(spark, run_dir), every)


def consume_trip_feed(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The consumer service up to the end of the log: one stream feeds both
    ranked queries, whose windows are published as map features in one table (a
    changed window replaces its rows), with a live snapshot per query. Trips and
    results are exposed to SQL as ``feed_trips``, ``feed_frequent_routes``,
    ``feed_profitable_areas`` and ``feed_features``."""
    run_dir, (routes, areas) = read_log(spark, folder, "consume_trip_feed", run, [W.FREQUENT_ROUTES_JOB, W.PROFITABLE_AREAS_JOB],
                                        lambda run_dir: _publishers(spark, run_dir))
    ingest.accepted(ingest.read_parsed(spark, run_dir)).createOrReplaceTempView("feed_trips")
    routes.createOrReplaceTempView("feed_frequent_routes")
    areas.createOrReplaceTempView("feed_profitable_areas")
    features = [newest_versions(spark, os.path.join(run_dir, "features", kind), to_features(rows).schema, W.WINDOW_KEYS)
                for kind, rows, to_features in (("routes", routes, _route_features), ("areas", areas, _area_features))]
    result = features[0].unionByName(features[1])
    result.createOrReplaceTempView("feed_features")
    return result


def refresh_live_maps(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Every refresh of the live maps of top routes and areas, up to the end of the log.

    ``live_maps.keep_live_maps`` is the service that keeps running.
    """
    run_dir = run_folder(spark, "live_maps", run)
    live_maps.start_live_maps(spark, folder, run_dir, every=None).awaitTermination()
    return live_maps.refreshes(spark, run_dir)


# ---------------------------------------------------------------- batch over the log

def _valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    parsed = ingest.classify_messages(ingest.distinct_messages(read_messages(spark, folder)))
    return parsed


def message_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages and valid trips per partition and key, to see key skew."""
    parsed = _valid_messages(spark, folder)
    return parsed.groupBy("part_no", "msg_key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("status") == "accepted").alias("valid"))


def _lateness(spark: SparkSession, folder: str, bucket_rows: int) -> DataFrame:
    valid = ingest.accepted(_valid_messages(spark, folder)).select(
        "part_no", "msg_offset", "arrival_ts", "dropoff_datetime", "in_grid")
    valid = ordering.with_numeric_bucket(valid, F.unix_micros("arrival_ts"), bucket_rows)
    order = [F.col("arrival_ts"), F.col("part_no"), F.col("msg_offset")]
    return ordering.running_max_before(valid, [], order, "dropoff_datetime", "_bucket", "_latest_before")


def message_lateness(spark: SparkSession, folder: str,
                     bucket_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Messages whose drop-off is earlier than the largest drop-off of earlier
    arrivals, and by how many whole seconds."""
    scanned = _lateness(spark, folder, bucket_rows)
    return (scanned.where(F.col("dropoff_datetime") < F.col("_latest_before"))
            .select("part_no", "msg_offset", "arrival_ts", "dropoff_datetime",
                    F.floor((F.unix_micros("_latest_before") - F.unix_micros("dropoff_datetime")) / 1000000)
                    .cast("long").alias("lag_secs")))


def late_trip_drops(spark: SparkSession, folder: str, lateness_secs: int = 900,
                    bucket_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per feed window, the valid in-grid messages a stream with a
    ``lateness_secs`` watermark leaves out: those arriving after the window
    had closed (window end at or before the largest earlier drop-off less
    the allowed lateness)."""
    late = _lateness(spark, folder, bucket_rows).where("in_grid")
    closed_until = F.col("_latest_before") - F.expr(f"INTERVAL {lateness_secs} SECONDS")
    w = late.withColumn("window", F.window("dropoff_datetime", "30 seconds", "5 seconds"))
    dropped = w.where(F.col("_latest_before").isNotNull() & (F.col("window.end") <= closed_until))
    return dropped.groupBy(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")).agg(
        F.count(F.lit(1)).alias("late_messages"))


def stream_late_windows(spark: SparkSession, folder: str, batch: str = "5 seconds") -> DataFrame:
    """Per closed feed window: its trips, those that a stream reading one
    ``batch`` of arrivals at a time gets after the window closed, and the
    lateness allowance that would have kept them all."""
    batches = Sliding(FEED_WINDOWS.length, batch)
    trips = ingest.accepted(_valid_messages(spark, folder)).where(F.col("in_grid"))
    # Trips of one batch and slide share their windows and their clock, so they are counted first.
    counts = (trips.groupBy(slot_number("arrival_ts", batches).alias("arrival_slot"), slot_number("dropoff_datetime", FEED_WINDOWS).alias("slot"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("dropoff_datetime").alias("latest")))
    latest = (counts.groupBy("arrival_slot").agg(F.max("latest").alias("latest"))
              .withColumn("stretch", F.floor(F.col("arrival_slot") / 10_000)))
    clocks = ordering.running_max_before(latest, [], [F.col("arrival_slot")], "latest", "stretch", "clock").select("arrival_slot", "clock")
    windowed = (counts.join(clocks, "arrival_slot").crossJoin(F.broadcast(counts.agg(F.max("latest").alias("end"))))
                .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(FEED_WINDOWS.slides)))))
    window_end = slot_time(F.col("slot") + F.col("step"), FEED_WINDOWS)
    window_start = slot_time(F.col("slot") + F.col("step") - FEED_WINDOWS.slides, FEED_WINDOWS)
    late = F.col("window_end") <= F.col("clock")
    behind = F.floor((F.unix_micros("clock") - F.unix_micros("window_end")) / 1_000_000)
    return (windowed.withColumns({"window_start": window_start, "window_end": window_end}).where("window_end <= end")
            .groupBy("window_start", "window_end")
            .agg(F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_trips"),
                 F.coalesce(F.max(F.when(late, behind + 1)), F.lit(0)).cast("bigint").alias("allowance_secs")))
