"""Live maps: the top routes and areas of the last 30 seconds of arrivals, every 5 seconds.

One stream reads the log. Each micro-batch adds its trips to a table and then
draws both maps anew for every refresh that its trips touch. A map is one row,
so readers see it whole, and the row of the latest batch counts. Refreshes
after the last message are drawn ahead and empty the maps, so they need no
further messages.
"""

from __future__ import annotations

import logging
import os
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.operators.windows import FEED_WINDOWS, over_windows, slot_number, slot_time
from cabflow.session import use_utc
from cabflow.sources.transport import read_message_stream
from cabflow.sources.tables import subfolders
from cabflow.streaming import ingest
from cabflow.streaming import windowed as W
from cabflow.streaming.tables import SlotTable

TRIP_SCHEMA = ("arrival_ts timestamp, part_no int, msg_offset bigint, pickup_latitude double, pickup_longitude double, "
               "dropoff_latitude double, dropoff_longitude double, start_cell_id string, end_cell_id string, route string, "
               "fare_plus_tip double")
MAP_COLUMNS = ["refresh_ts", "map_name", "shown", "labels", "coordinates"]
_LOG = logging.getLogger(__name__)


def draw_maps(trips: DataFrame) -> DataFrame:
    """Both maps at every refresh whose arrival window holds one of ``trips``, and one empty map each after the last of a row."""
    slotted = trips.withColumn("slot", slot_number("arrival_ts", FEED_WINDOWS))
    routes = W.ranked_routes(over_windows(W.route_panes(slotted), FEED_WINDOWS))
    areas = W.ranked_areas(over_windows(W.area_panes(slotted), FEED_WINDOWS))

    def features(ranked: DataFrame, name: str, label: str, *position: str) -> DataFrame:
        return ranked.select(F.col("window_end").alias("refresh_ts"), F.lit(name).alias("map_name"),
                             F.struct("rank", F.col(label).alias("label"), F.array(*position).alias("position")).alias("feature"))

    route_features = features(routes, "routes", "route", "pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng")
    area_features = features(areas, "areas", "area", "lat", "lng")
    # Each refresh with trips has both maps, and so has the one after it.
    due = (route_features.where("feature.rank = 1")
           .select(F.explode(F.array("refresh_ts", F.col("refresh_ts") + F.expr(f"INTERVAL {FEED_WINDOWS.slide}"))).alias("refresh_ts"))
           .select("refresh_ts", F.explode(F.array(F.lit("routes"), F.lit("areas"))).alias("map_name"),
                   F.lit(None).cast(route_features.schema["feature"].dataType).alias("feature")))
    drawn = (route_features.unionAll(area_features).unionAll(due).groupBy("refresh_ts", "map_name")
             .agg(F.sort_array(F.collect_list("feature")).alias("features")))
    return drawn.select("refresh_ts", "map_name", F.size("features").alias("shown"), F.col("features.label").alias("labels"),
                        F.col("features.position").alias("coordinates"))


def start_live_maps(spark: SparkSession, folder: str, run_dir: str, every: str | None = "5 seconds",
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream, or go on where the run in ``run_dir`` stopped. Without ``every`` it ends with the log."""
    use_utc(spark)
    stored = SlotTable(spark, os.path.join(run_dir, "trips"), f"slot bigint, {TRIP_SCHEMA}")
    columns = [c.split()[0] for c in TRIP_SCHEMA.split(", ")]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new = ingest.accepted(ingest.store_new_messages(spark, batch, batch_id, run_dir)).where("in_grid")
        new = new.select(slot_number("arrival_ts", FEED_WINDOWS).alias("slot"), *columns)
        stored.write(new, batch_id)
        first, last = new.agg(F.min("slot"), F.max("slot")).first()
        first, last, around = first or 0, last or 0, FEED_WINDOWS.slides + 1
        near = stored.read([(first - around, last + around)]).where(F.col("slot").between(first - around, last + around))
        low, high = slot_time(F.lit(first), FEED_WINDOWS), slot_time(F.lit(last + 1 + FEED_WINDOWS.slides), FEED_WINDOWS)
        (draw_maps(near).where((F.col("refresh_ts") > low) & (F.col("refresh_ts") <= high))
         .write.mode("overwrite").parquet(os.path.join(run_dir, "maps", f"batch={batch_id:012d}")))

    writer = (read_message_stream(spark, folder, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(refresh)
              .option("checkpointLocation", os.path.join(run_dir, "checkpoints", "live_maps")))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def keep_live_maps(spark: SparkSession, folder: str, run_dir: str, every: str | None = "5 seconds",
                   max_files_per_trigger: int | None = None, pause_secs: float = 5.0, attempts: int = 10) -> None:
    """Refresh the maps until the stream is stopped. After a refresh that fails the stream starts again with that one;
    one that fails ``attempts`` times in a row ends it."""
    failures, drawn = 0, None
    while True:
        try:
            start_live_maps(spark, folder, run_dir, every, max_files_per_trigger).awaitTermination()
            return
        except StreamingQueryException as failure:
            done = subfolders(spark, os.path.join(run_dir, "maps"), complete=True)
            failures, drawn = (failures + 1 if done == drawn else 1), done
            if failures >= attempts:
                raise
            _LOG.warning("a refresh of the live maps failed and is repeated: %s", failure)
            time.sleep(pause_secs)


def refreshes(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every refresh of both maps as last drawn."""
    drawn = spark.read.parquet(os.path.join(run_dir, "maps"))
    latest = drawn.groupBy("refresh_ts", "map_name").agg(F.max_by(F.struct("shown", "labels", "coordinates"), "batch").alias("map"))
    return latest.select("refresh_ts", "map_name", "map.*")


def live_maps(spark: SparkSession, run_dir: str, at: Column | None = None) -> DataFrame:
    """The two maps as they stand now, or at the time ``at``."""
    due = refreshes(spark, run_dir).where(F.col("refresh_ts") <= (F.current_timestamp() if at is None else at))
    newest = due.groupBy("map_name").agg(F.max_by(F.struct(*[c for c in MAP_COLUMNS if c != "map_name"]), "refresh_ts").alias("map"))
    return newest.select("map_name", "map.*").select(*MAP_COLUMNS)
