"""Queries that follow each vehicle through the trip archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.operators import enrich
from cabflow.operators.windows import ARCHIVE_WINDOWS, Sliding, slot_number, slot_time
from cabflow.plans.archive import trips


def idle_taxis_from(trip_df: DataFrame, spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    """Taxis standing empty per cell at the end of each window.

    A taxi is idle when it dropped someone off within the window and has no
    trip under way at its end; it stands where its latest trip ended.

    Trips are first reduced to one row per taxi and slide of the window, so a
    medallion shared by many trips has no more rows than there are slides. A
    taxi's latest trip stays the latest until the next slide in which it ends
    one, so each window's end is made from one of these rows alone.
    """
    latest = F.struct("dropoff_datetime", (-F.col("trip_id")).alias("order"), "end_cell_x", "end_cell_y")
    slots = (enrich.enrich(trip_df).groupBy("medallion", slot_number("dropoff_datetime", spec).alias("slot"))
             .agg(F.max(latest).alias("latest"), F.min("pickup_datetime").alias("first_pickup")))
    backwards = Window.partitionBy("medallion").orderBy(F.desc("slot"))
    followed = slots.select("slot", F.col("latest.end_cell_x").alias("x"), F.col("latest.end_cell_y").alias("y"),
                            F.lag("slot").over(backwards).alias("next_slot"),
                            F.min("first_pickup").over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("next_pickup"))
    # Trips without a drop-off time are in no slot and share one window without times.
    end_slots = F.coalesce(F.sequence(F.col("slot") + 1, F.least(F.col("slot") + spec.slides, "next_slot")), F.array(F.lit(None).cast("bigint")))
    idle = (followed.where(geo.in_range(F.col("x")) & geo.in_range(F.col("y")))
            .select("x", "y", "next_pickup", F.explode(end_slots).alias("end_slot"))
            .withColumn("window_end", slot_time("end_slot", spec))
            .where(F.coalesce(F.col("next_pickup") >= F.col("window_end"), F.lit(True))))
    return (idle.groupBy(slot_time(F.col("end_slot") - spec.slides, spec).alias("window_start"), "window_end",
                         geo.cell_id(F.col("x"), F.col("y")).alias("area"))
            .agg(F.count(F.lit(1)).alias("idle_taxis")))


def idle_taxis(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis really standing empty in each cell at the end of every 30-minute window."""
    return idle_taxis_from(trips(spark, folder))


def shared_vehicle_ids_from(trip_df: DataFrame) -> DataFrame:
    """Medallions with two or more trips under way at once, which no single vehicle can have.

    A trip is under way from its pickup until just before its drop-off; equal
    trips count once, and rows that do not end after they begin are left out.

    The trips under way are a running sum of pickups less drop-offs. It is taken
    hour by hour and then over the hours, so a medallion that many vehicles
    share is not one task's work.
    """
    known = trip_df.where("pickup_datetime < dropoff_datetime").select("medallion", "pickup_datetime", "dropoff_datetime").distinct()
    changes = F.array(F.struct(F.unix_micros("pickup_datetime").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("trips")),
                      F.struct(F.unix_micros("dropoff_datetime").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trips")))
    changes = known.select("medallion", F.inline(changes)).groupBy("medallion", "at").agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"))
    within = Window.partitionBy("medallion", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (changes.withColumn("hour", F.floor(F.col("at") / 3_600_000_000)).withColumn("under_way", F.sum("change").over(within))
             .groupBy("medallion", "hour").agg(F.max(F.struct("under_way", (-F.col("at")).alias("early"))).alias("most"),
                                               F.sum("change").alias("change"), F.sum("trips").alias("trips")))
    earlier = Window.partitionBy("medallion").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    most = F.struct((F.col("before") + F.col("most.under_way")).alias("at_once"), F.col("most.early").alias("early"))
    return (hours.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
            .groupBy("medallion").agg(F.sum("trips").alias("trips"), F.max(most).alias("most")).where("most.at_once >= 2")
            .select("medallion", "trips", F.col("most.at_once").alias("most_at_once"), F.timestamp_micros(-F.col("most.early")).alias("reached_at")))


def shared_vehicle_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle ids that more than one vehicle uses, by the most trips that each had under way at once."""
    return shared_vehicle_ids_from(trips(spark, folder))
