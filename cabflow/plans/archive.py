"""Queries over the typed trip archive (``trip_records``).

Each public query takes (spark, folder) and reads ``<folder>/trip_records.parquet``.
The ``*_from`` cores take a trip DataFrame so the same logic serves parsed
lines, ingested files and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators import areas, enrich, routes
from cabflow.operators.outputs import line_string_geojson, point_geojson
from cabflow.operators.windows import ARCHIVE_WINDOWS, DAY_WINDOWS, WINDOW_KEYS, Sliding, over_windows, slot_number, with_window_bounds
from cabflow.session import use_utc
from cabflow.sources.tables import read_table

ENRICHED_COLUMNS = ["trip_id", "start_cell_id", "start_cell_x", "start_cell_y", "end_cell_id",
                    "end_cell_x", "end_cell_y", "route", "fare_plus_tip", "in_grid"]


def trips(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "trip_records")


# ---------------------------------------------------------------- cores

def windowed_in_grid(trip_df: DataFrame, time_col: str = "dropoff_datetime",
                     spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    """In-grid trips, one row per sliding window containing the drop-off."""
    return with_window_bounds(enrich.in_grid_trips(trip_df), time_col, spec)


def slotted_in_grid(trip_df: DataFrame, time_col: str = "dropoff_datetime", spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    """In-grid trips with the number of the slide (``slot``) that holds the drop-off."""
    return enrich.in_grid_trips(trip_df).withColumn("slot", slot_number(time_col, spec))


def route_counts_from(trip_df: DataFrame, rep_order: Column | str = "trip_id", time_col: str = "dropoff_datetime",
                      spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    panes = routes.route_panes(slotted_in_grid(trip_df, time_col, spec), rep_order)
    return routes.merge_route_panes(over_windows(panes, spec), WINDOW_KEYS)


def frequent_routes_from(trip_df: DataFrame, rep_order: Column | str = "trip_id", k: int = 10,
                         time_col: str = "dropoff_datetime", spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    return routes.rank_routes(route_counts_from(trip_df, rep_order, time_col, spec), WINDOW_KEYS, k)


def area_profitability_from(trip_df: DataFrame, rep_order: Column | str = "trip_id", approximate: bool = False,
                            time_col: str = "dropoff_datetime", spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    slotted = slotted_in_grid(trip_df, time_col, spec)
    stats = areas.merge_area_panes(over_windows(areas.area_panes(slotted, rep_order=rep_order), spec), WINDOW_KEYS, median=not approximate)
    if approximate:
        stats = stats.join(areas.approximate_medians(over_windows(slotted, spec), WINDOW_KEYS), [*WINDOW_KEYS, "area"], "left")
    return areas.with_profitability(stats)


def profitable_areas_from(trip_df: DataFrame, rep_order: Column | str = "trip_id", k: int = 10,
                          approximate: bool = False, time_col: str = "dropoff_datetime",
                          spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    cands = area_profitability_from(trip_df, rep_order, approximate, time_col, spec)
    return areas.rank_areas(cands, WINDOW_KEYS, k)


# ---------------------------------------------------------------- queries

def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with its start and end cells, route, profit and in-grid flag."""
    return enrich.enrich(trips(spark, folder)).select(*ENRICHED_COLUMNS)


def out_of_grid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips the grid filter drops, with the kind of fault."""
    e = enrich.enrich(trips(spark, folder))
    return e.where(~F.col("in_grid")).select("trip_id", enrich.out_of_grid_reason().alias("reason"))


def mirrored_points(spark: SparkSession, folder: str) -> DataFrame:
    """In-grid trips with a point west or north of the origin (a mirrored cell)."""
    e = enrich.in_grid_trips(trips(spark, folder))
    return (e.select("trip_id", enrich.mirrored_side().alias("side"))
            .where(F.col("side").isNotNull()))


def trip_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every in-grid trip once per sliding window holding its drop-off."""
    return windowed_in_grid(trips(spark, folder)).select("trip_id", *WINDOW_KEYS)


def window_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: in-grid trips and distinct routes, pickup cells, drop-off cells."""
    panes = slotted_in_grid(trips(spark, folder)).groupBy("slot", "route", "start_cell_id", "end_cell_id").agg(F.count(F.lit(1)).alias("n"))
    return over_windows(panes).groupBy(*WINDOW_KEYS).agg(
        F.sum("n").alias("trips"),
        F.count_distinct("route").alias("routes"),
        F.count_distinct("start_cell_id").alias("pickup_cells"),
        F.count_distinct("end_cell_id").alias("dropoff_cells"))


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route and window, with the first trip's coordinates."""
    return route_counts_from(trips(spark, folder))


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 routes in every 30-minute window sliding by 5 minutes."""
    return frequent_routes_from(trips(spark, folder))


def route_segments_from(ranked: DataFrame) -> DataFrame:
    return ranked.select(*WINDOW_KEYS, "rank", "route", "total",
                         line_string_geojson("pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng").alias("geometry"))


def route_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked routes as GeoJSON line segments from pickup to drop-off."""
    return route_segments_from(frequent_routes(spark, folder))


def pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per start cell in every window."""
    panes = slotted_in_grid(trips(spark, folder)).groupBy("slot", F.col("start_cell_id").alias("area")).agg(F.count(F.lit(1)).alias("n"))
    return over_windows(panes).groupBy(*WINDOW_KEYS, "area").agg(F.sum("n").alias("pickups"))


def area_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per window and drop-off cell: drop-offs, pickups and the net empty taxis."""
    panes = areas.area_panes(slotted_in_grid(trips(spark, folder)).withColumn("fare_plus_tip", F.lit(None).cast("double")))
    stats = areas.merge_area_panes(over_windows(panes), WINDOW_KEYS, median=False, with_position=False)
    return (stats.where(F.col("dropoffs") > 0)
            .select(*WINDOW_KEYS, "area", "dropoffs", "pickups",
                    (F.col("dropoffs") - F.col("pickups")).alias("empty_taxis")))


def _area_medians(spark: SparkSession, folder: str, approximate: bool) -> DataFrame:
    slotted, keys = slotted_in_grid(trips(spark, folder)), [*WINDOW_KEYS, "area"]
    panes = over_windows(areas.area_panes(slotted).where("is_pickup"))
    stats = areas.merge_area_panes(panes, WINDOW_KEYS, median=not approximate)
    if approximate:
        stats = stats.join(areas.approximate_medians(over_windows(slotted), WINDOW_KEYS), keys, "left")
    return stats.select(*keys, "lat", "lng", F.col("pickups").alias("trips"), "median_profit")


def area_median_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median of fare + tip per pickup cell and window."""
    return _area_medians(spark, folder, approximate=False)


def area_median_profit_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of fare + tip per pickup cell and window (rank error
    at most ceil(n / 10000))."""
    return _area_medians(spark, folder, approximate=True)


def areas_north_to_south(spark: SparkSession, folder: str) -> DataFrame:
    """The pickup cells of every window, numbered from north to south, with their median profit."""
    order = Window.partitionBy(*WINDOW_KEYS).orderBy(F.col("lat").desc(), "area")
    return area_median_profit(spark, folder).select(*WINDOW_KEYS, F.row_number().over(order).alias("position"), "area", "lat", "lng", "median_profit")


def area_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate cell of every window with its profitability, before the top-10 cut."""
    return area_profitability_from(trips(spark, folder)).select(
        *WINDOW_KEYS, "area", "lat", "lng", "empty_taxis", "median_profit", "profitability")


def profitable_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 cells by median profit per empty taxi in every sliding window."""
    return profitable_areas_from(trips(spark, folder))


def profitable_areas_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As profitable_areas, with approximate medians."""
    return profitable_areas_from(trips(spark, folder), approximate=True)


def area_markers_from(ranked: DataFrame) -> DataFrame:
    return ranked.select(*WINDOW_KEYS, "rank", "area", "profitability",
                         point_geojson("lat", "lng").alias("geometry"))


def area_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked profitable cells as GeoJSON points."""
    return area_markers_from(profitable_areas(spark, folder))


def top_routes_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most travelled routes over the whole archive."""
    counts = routes.route_counts(enrich.in_grid_trips(trips(spark, folder)), [])
    return routes.rank_routes(counts, [], 10)


def cell_census_from(trip_df: DataFrame) -> DataFrame:
    stats = areas.area_stats(enrich.in_grid_trips(trip_df), [], with_position=False)
    return stats.select("area", "pickups", "dropoffs",
                        (F.col("dropoffs") - F.col("pickups")).alias("empty_taxis"), "median_profit")


def cell_census(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups, drop-offs, net empty taxis and median profit per cell, whole archive."""
    return cell_census_from(trips(spark, folder))


def top_areas_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most profitable cells over the whole archive."""
    stats = areas.area_stats(enrich.in_grid_trips(trips(spark, folder)), [])
    return areas.rank_areas(areas.with_profitability(stats), [], 10)


def daily_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 routes of each UTC calendar day."""
    return frequent_routes_from(trips(spark, folder), spec=DAY_WINDOWS)


def top_route_persistence_from(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("route").agg(
        F.count(F.lit(1)).alias("windows"), F.min("rank").alias("best_rank"),
        F.min("window_start").alias("first_window_start"), F.max("window_start").alias("last_window_start"))


def top_route_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how high each route ranks in the sliding-window top 10s."""
    return top_route_persistence_from(frequent_routes(spark, folder))
