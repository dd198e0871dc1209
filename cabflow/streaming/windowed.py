"""Windowed stream jobs over the message log.

One stream reads the log. Each micro-batch parses its new messages, adds up
their trips per slide (panes), and publishes the windows that are due:

* every partition of the log has a clock, the latest time it has brought. A
  window closes when the slowest partition has passed it, so partitions may be
  read one after another;
* a trip for a window that has closed already makes a new version of it. The
  highest version of a window counts, so no trip is ever too late;
* at the end of a finite log the windows still open are published from the
  same panes. If the log goes on later, they get new versions too.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabflow.operators import areas, routes
from cabflow.operators.windows import FEED_WINDOWS, WINDOW_KEYS, Sliding, over_windows, slot_number, slot_time
from cabflow.session import use_utc
from cabflow.sources.tables import subfolders
from cabflow.streaming.ingest import StreamSettings, accepted, store_new_messages
from cabflow.streaming.tables import STRETCH_SLOTS, SlotTable, StateTable, newest_versions


def rep_order() -> F.Column:
    """Representative trip of a group: the earliest message by arrival, then partition, then offset."""
    return F.struct("arrival_ts", "part_no", "msg_offset")


_FIRST = "first struct<arrival_ts: timestamp, part_no: int, msg_offset: bigint>"
ROUTE_PANES = f"slot bigint, route string, total bigint, pickup_lat double, pickup_lng double, dropoff_lat double, dropoff_lng double, {_FIRST}"
AREA_PANES = f"slot bigint, area string, is_pickup boolean, profit double, n bigint, {_FIRST}, lat double, lng double"


@dataclass(frozen=True)
class WindowJob:
    """What a job keeps per slide, and the rows it publishes for a window."""

    name: str
    pane_schema: str
    panes: Callable[[DataFrame], DataFrame]      # in-grid trips with ``slot`` -> panes
    rows: Callable[[DataFrame], DataFrame]       # panes of whole windows -> output rows
    time_col: str = "dropoff_datetime"
    spec: Sliding = FEED_WINDOWS


class Clocks:
    """The latest drop-off and arrival that every partition of the log has brought to a run, in microseconds."""

    COLUMNS = ("dropoff_datetime", "arrival_ts")

    def __init__(self, spark: SparkSession, run_dir: str, settings: StreamSettings = StreamSettings()):
        self.spark, self.settings = spark, settings
        self.table = StateTable(spark, os.path.join(run_dir, "clocks"), "part_no int, dropoff_datetime bigint, arrival_ts bigint", ["part_no"])
        self._known: dict[int, dict[int, tuple[int, int]]] = {}

    def before(self, batch_id: int) -> dict[int, tuple[int, int]]:
        """The clocks as the batches before ``batch_id`` left them."""
        if batch_id not in self._known:
            self._known[batch_id] = {part: (dropoff, arrival) for part, dropoff, arrival in self.table.before(batch_id).collect()}
        return self._known[batch_id]

    def advance(self, parsed: DataFrame, batch_id: int) -> None:
        """Set the clocks of the partitions whose trips a batch brings."""
        latest = accepted(parsed).groupBy("part_no").agg(*[F.max(F.unix_micros(c)) for c in self.COLUMNS]).collect()
        before = self.before(batch_id)
        changed = {part: tuple(map(max, times, before.get(part, times))) for part, *times in latest}
        rows = self.spark.createDataFrame([(part, *times) for part, times in changed.items()], self.table.schema)
        self.table.write(rows.coalesce(1), batch_id)
        self._known = {batch_id: before, batch_id + 1: before | changed}

    def closed(self, job: WindowJob, batch_id: int) -> int | None:
        """Windows of ``job`` that end with this slot or earlier had closed before ``batch_id``; None while a partition has brought nothing."""
        times = [clock[self.COLUMNS.index(job.time_col)] for clock in self.before(batch_id).values()]
        if len(times) < self.settings.partitions:
            return None
        # Messages of one partition arrive in order, but their drop-offs may fall behind.
        lateness = self.settings.lateness_secs * 1_000_000 if job.time_col == "dropoff_datetime" else 0
        return (min(times) - lateness) // job.spec.slide_micros


class WindowStore:
    """Panes and published windows of a job in one run."""

    def __init__(self, spark: SparkSession, run_dir: str, job: WindowJob, clocks: Clocks):
        self.spark, self.job, self.clocks, path = spark, job, clocks, os.path.join(run_dir, job.name)
        self.panes = SlotTable(spark, os.path.join(path, "panes"), job.pane_schema)
        self.published = os.path.join(path, "windows")

    def add(self, parsed: DataFrame, batch_id: int) -> DataFrame | None:
        """Take in the new messages of a batch, after the clocks have. Returns the rows of the windows that it closes, or
        changes after they closed."""
        spec = self.job.spec
        trips = accepted(parsed).where("in_grid").withColumn("slot", slot_number(self.job.time_col, spec))
        self.panes.write(self.job.panes(trips), batch_id)
        before, closed = self.clocks.closed(self.job, batch_id), self.clocks.closed(self.job, batch_id + 1)
        if closed is None:
            return None
        closes = F.col("window_end") <= slot_time(F.lit(closed), spec)
        if before is None:
            return self._publish(over_windows(self.panes.read([(None, closed)]), spec).where(closes), 2 * batch_id + 2)
        touched = trips.groupBy(F.floor(F.col("slot") / STRETCH_SLOTS)).agg(F.min("slot"), F.max("slot")).collect()
        near = [(low - spec.slides, high + spec.slides) for _, low, high in touched]
        panes = over_windows(self.panes.read([*near, (before - spec.slides, closed)]), spec).where(closes)
        changed = over_windows(trips.select("slot").distinct(), spec).select("window_end", F.lit(True).alias("_changed")).distinct()
        due = F.coalesce("_changed", F.lit(False)) | (F.col("window_end") > slot_time(F.lit(before), spec))
        return self._publish(panes.join(changed, "window_end", "left").where(due).drop("_changed"), 2 * batch_id + 2)

    def end_log(self) -> DataFrame | None:
        """Rows of the windows that are still open, unless they are published and nothing has come since."""
        last = self.clocks.table.last_batch()
        version, closed = 2 * last + 3, self.clocks.closed(self.job, last + 1)
        if f"version={version}" in subfolders(self.spark, self.published, complete=True):
            return None
        panes = over_windows(self.panes.read([(None if closed is None else closed - self.job.spec.slides, None)]), self.job.spec)
        if closed is not None:
            panes = panes.where(F.col("window_end") > slot_time(F.lit(closed), self.job.spec))
        return self._publish(panes, version)

    def _publish(self, panes: DataFrame, version: int) -> DataFrame:
        path = os.path.join(self.published, f"version={version}")
        self.job.rows(panes).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self._row_schema()).parquet(path)

    def _row_schema(self) -> StructType:
        return self.job.rows(over_windows(self.spark.createDataFrame([], self.job.pane_schema), self.job.spec)).schema

    def results(self) -> DataFrame:
        """Every window as last published."""
        return newest_versions(self.spark, self.published, self._row_schema(), WINDOW_KEYS)


OnRows = Callable[[DataFrame, int], None]


def start_windows(spark: SparkSession, messages: DataFrame, run_dir: str, jobs: Sequence[WindowJob] = (),
                  settings: StreamSettings = StreamSettings(), on_rows: dict[str, OnRows] | None = None,
                  every: str | None = None) -> StreamingQuery:
    """Start reading ``messages``, or go on where the run in ``run_dir`` stopped.

    Each batch of new messages is parsed once and handed to all ``jobs``.
    ``on_rows`` has a function per job name that gets the rows of windows as
    they are published, and a number that grows. With ``every``, such as
    "5 seconds", the stream keeps running; without it, it ends with the log.
    """
    use_utc(spark)
    clocks = Clocks(spark, run_dir, settings)
    stores = [WindowStore(spark, run_dir, job, clocks) for job in jobs]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = store_new_messages(spark, batch, batch_id, run_dir)
        if stores:
            clocks.advance(parsed, batch_id)
        for store in stores:
            rows = store.add(parsed, batch_id)
            if rows is not None and on_rows:
                on_rows[store.job.name](rows, 2 * batch_id + 2)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def end_log(spark: SparkSession, run_dir: str, jobs: Sequence[WindowJob], settings: StreamSettings = StreamSettings(),
            on_rows: dict[str, OnRows] | None = None) -> list[DataFrame]:
    """Publish the windows that are open at the end of a finite log; return the results of all ``jobs``."""
    clocks = Clocks(spark, run_dir, settings)
    stores = [WindowStore(spark, run_dir, job, clocks) for job in jobs]
    for store in stores:
        rows = store.end_log()
        if rows is not None and on_rows:
            on_rows[store.job.name](rows, 2 * clocks.table.last_batch() + 3)
    return [store.results() for store in stores]


# ---------------------------------------------------------------- jobs

def route_panes(trips: DataFrame) -> DataFrame:
    return routes.route_panes(trips, rep_order())


def area_panes(trips: DataFrame) -> DataFrame:
    return areas.area_panes(trips, rep_order=rep_order())


def route_totals(panes: DataFrame) -> DataFrame:
    return panes.groupBy(*WINDOW_KEYS, "route").agg(F.sum("total").alias("total"))


def area_counts_and_medians(panes: DataFrame) -> DataFrame:
    return areas.merge_area_panes(panes, WINDOW_KEYS, with_position=False).select(*WINDOW_KEYS, "area", "pickups", "dropoffs", "median_profit")


def ranked_routes(panes: DataFrame) -> DataFrame:
    return routes.rank_routes(routes.merge_route_panes(panes, WINDOW_KEYS), WINDOW_KEYS, 10)


def ranked_areas(panes: DataFrame) -> DataFrame:
    return areas.rank_areas(areas.with_profitability(areas.merge_area_panes(panes, WINDOW_KEYS)), WINDOW_KEYS, 10)


ROUTE_COUNTS_JOB = WindowJob("route_counts", ROUTE_PANES, route_panes, route_totals)
AREA_STATS_JOB = WindowJob("area_stats", AREA_PANES, area_panes, area_counts_and_medians)
FREQUENT_ROUTES_JOB = WindowJob("frequent_routes", ROUTE_PANES, route_panes, ranked_routes)
PROFITABLE_AREAS_JOB = WindowJob("profitable_areas", AREA_PANES, area_panes, ranked_areas)
ROUTES_BY_ARRIVAL_JOB = WindowJob("frequent_routes_by_arrival", ROUTE_PANES, route_panes, ranked_routes, "arrival_ts")
AREAS_BY_ARRIVAL_JOB = WindowJob("profitable_areas_by_arrival", AREA_PANES, area_panes, ranked_areas, "arrival_ts")
