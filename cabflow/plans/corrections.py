"""Jobs that put right what the archive holds or has published: repeated and
faulty trips, and rankings of windows that closed before all trips were in.

Both add their rows under a run of its own and list the run when it is
complete. Readers take the last one listed, so a repeated job replaces the
earlier rows and one that stops half-way changes nothing.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.lines import TRIP_FIELDS
from cabflow.operators import enrich
from cabflow.operators.windows import ARCHIVE_WINDOWS, WINDOW_KEYS, slot_number, slot_time
from cabflow.plans.archive import trips, windowed_in_grid
from cabflow.session import run_folder

#: Rows, one per trip and window, that a task ranks.
TASK_ROWS = 400_000


def _new_run() -> str:
    return f"run=r{time.time_ns():020d}"


def _complete(spark: SparkSession, path: str, run: str) -> None:
    spark.range(1).write.parquet(os.path.join(path, "runs", run))


def _last_run(spark: SparkSession, path: str, table: str) -> DataFrame:
    run = spark.read.parquet(os.path.join(path, "runs")).agg(F.max("run")).first()[0]
    return spark.read.parquet(os.path.join(path, table, f"run={run}"))


# ---------------------------------------------------------------- clean trips

def judged_trips(trip_df: DataFrame) -> DataFrame:
    """Each distinct trip once, under its lowest trip_id: ``received`` (its copies) and ``verdict`` (kept, time or grid).

    Copies are equal in every field but trip_id; grouping treats nulls, NaNs and
    the two zeros as equal.
    """
    distinct = trip_df.groupBy(*TRIP_FIELDS).agg(F.min("trip_id").alias("trip_id"), F.count(F.lit(1)).alias("received"))
    epoch = F.timestamp_micros(F.lit(0))
    timed = F.coalesce((F.col("pickup_datetime") > epoch) & (F.col("dropoff_datetime") > epoch), F.lit(False))
    return enrich.enrich(distinct).withColumns({
        "trip_date": F.to_date("dropoff_datetime"),
        "verdict": F.when(~timed, "time").when(F.coalesce("in_grid", F.lit(False)), "kept").otherwise("grid")})


def write_clean_trips(spark: SparkSession, trip_df: DataFrame, path: str) -> None:
    """Write the clean trips by day, and every other trip_id with the reason it was left out."""
    run = _new_run()
    stored = os.path.join(path, "trips", run)
    columns = ["trip_id", *TRIP_FIELDS, "received", "start_cell_id", "end_cell_id", "route", "fare_plus_tip", "verdict", "trip_date"]
    # Days are split or merged into files of an even size.
    judged_trips(trip_df).select(*columns).hint("rebalance", "verdict", "trip_date").write.partitionBy("verdict", "trip_date").parquet(stored)
    judged = spark.read.parquet(stored).select("trip_id", "verdict")
    (trip_df.select("trip_id").join(judged, "trip_id", "left")
     .select("trip_id", F.coalesce("verdict", F.lit("copy")).alias("reason")).where("reason <> 'kept'")
     .write.parquet(os.path.join(path, "rejects", run)))
    _complete(spark, path, run)


def clean_trips(spark: SparkSession, path: str) -> DataFrame:
    """The clean trips at ``path`` with all their fields."""
    return _last_run(spark, path, "trips").where("verdict = 'kept'").drop("verdict")


def clean_trip_rejects(spark: SparkSession, path: str) -> DataFrame:
    """(trip_id, reason) of the trips left out: copy, time or grid."""
    return _last_run(spark, path, "rejects")


def clean_trip_archive(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Build the clean trip table at ``path`` (by default a new one): each valid in-grid trip once, stored by day."""
    path = path or run_folder(spark, "clean_trips")
    write_clean_trips(spark, trips(spark, folder), path)
    return clean_trips(spark, path).select("trip_id", "trip_date", "received", "start_cell_id", "end_cell_id", "route", "fare_plus_tip")


# ---------------------------------------------------------------- restated rankings

def window_closings(grid_trips: DataFrame) -> DataFrame:
    """(window_end, closed_by): the first trip to arrive, by trip_id, that ended at or after the window's end.

    One row per window with trips that has closed. The only ordered scan is
    over one row per window, whatever the number of trips.
    """
    spec = ARCHIVE_WINDOWS
    slots = grid_trips.groupBy(slot_number("dropoff_datetime", spec).alias("slot")).agg(F.min("trip_id").alias("first_id"))
    steps = slots.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(spec.slides))))
    ends = (steps.groupBy((F.col("slot") + F.col("step")).alias("end_slot"))
            .agg(F.min(F.when(F.col("step") == 0, F.col("first_id"))).alias("first_id")))
    later = Window.orderBy(F.desc("end_slot")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ends.select(slot_time("end_slot", spec).alias("window_end"), F.min("first_id").over(later).alias("closed_by"))
            .where("closed_by is not null"))


def both_rankings(trip_df: DataFrame, k: int = 10, task_rows: int = TASK_ROWS) -> DataFrame:
    """Routes in the top ``k`` of a closed window as published, in the end, or both, with rank and total in each.

    Whole windows are dealt to tasks, about ``task_rows`` rows to each, so more
    trips make more tasks and not larger ones. Counting and both rankings of a
    window need no further shuffle.
    """
    closings = F.broadcast(window_closings(enrich.in_grid_trips(trip_df)))
    windowed = (windowed_in_grid(trip_df).join(closings, "window_end")
                .select(*WINDOW_KEYS, "route", (F.col("trip_id") < F.col("closed_by")).alias("in_time")))
    tasks = max(1, math.ceil(trip_df.count() * ARCHIVE_WINDOWS.slides / task_rows))
    totals = (windowed.repartition(tasks, *WINDOW_KEYS).groupBy(*WINDOW_KEYS, "route")
              .agg(F.count_if("in_time").alias("published_total"), F.count(F.lit(1)).alias("final_total")))
    for kind in ("published", "final"):
        place = F.row_number().over(Window.partitionBy(*WINDOW_KEYS).orderBy(F.desc(f"{kind}_total"), "route"))
        totals = totals.withColumn(f"{kind}_rank", place)
    ranks = {f"{x}_rank": F.when((F.col(f"{x}_rank") <= k) & (F.col(f"{x}_total") > 0), F.col(f"{x}_rank")) for x in ("published", "final")}
    return (totals.withColumns(ranks).where("published_rank is not null or final_rank is not null")
            .select(*WINDOW_KEYS, "route", "published_rank", "final_rank", "published_total", "final_total"))


def _differs() -> Column:
    return ~F.col("published_rank").eqNullSafe(F.col("final_rank")) | (F.col("published_total") != F.col("final_total"))


def restate_top_routes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Correct the top 10 routes of windows that had closed when some of their trips arrived.

    Writes both rankings to ``path`` (by default a new folder), where
    ``current_top_routes`` reads them, and returns the routes whose rank or
    total changed.
    """
    path, run = path or run_folder(spark, "restated_routes"), _new_run()
    both_rankings(trips(spark, folder)).write.parquet(os.path.join(path, "rankings", run))
    _complete(spark, path, run)
    return _last_run(spark, path, "rankings").where(_differs())


def current_top_routes(spark: SparkSession, path: str) -> DataFrame:
    """The ranking of every closed window as it stands: restated where it changed, else as published."""
    rankings = _last_run(spark, path, "rankings")
    return (rankings.where("final_rank is not null")
            .select(*WINDOW_KEYS, F.col("final_rank").alias("rank"), "route", F.col("final_total").alias("total")))
