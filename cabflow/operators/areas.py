"""Area (grid cell) aggregates for the profitable-areas query.

All per-cell figures come from one aggregation: each trip becomes a pickup
row in its start cell (carrying its profit and position) and a drop-off row
in its end cell. Grouping by (keys, cell) then yields pickups, drop-offs,
the median profit and the representative position in a single shuffle, where
a literal translation needs three aggregations and two joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.ranking import top_k

AREA_COLUMNS = ["area", "lat", "lng", "empty_taxis", "median_profit", "profitability"]


def trip_sides(trips: DataFrame, keys: Sequence[str], rep_order: Column | str = "trip_id") -> DataFrame:
    """One pickup row and one drop-off row per trip."""
    rep = F.col(rep_order) if isinstance(rep_order, str) else rep_order
    null_d = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.lit(True).alias("is_pickup"), F.col("start_cell_id").alias("area"),
                 F.col("fare_plus_tip").alias("profit"), rep.alias("rep"),
                 F.col("pickup_latitude").alias("lat"), F.col("pickup_longitude").alias("lng")),
        F.struct(F.lit(False).alias("is_pickup"), F.col("end_cell_id").alias("area"),
                 null_d.alias("profit"), F.when(F.lit(False), rep).alias("rep"),
                 null_d.alias("lat"), null_d.alias("lng")))
    return trips.select(*keys, F.inline(sides))


def histogram_lower_median(values: DataFrame, keys: Sequence[str], value: str, out: str,
                           weight: str | None = None) -> DataFrame:
    """Exact lower median per ``keys`` from a value histogram.

    Values are first counted per (keys, value) with a plain hash aggregate,
    so a hot group shrinks to one row per distinct value before the shuffle;
    a cumulative count over the sorted histogram then finds the
    ceil(n/2)-th value. NaN sorts above all numbers. ``weight`` names a
    column of counts when the input is already a histogram.
    """
    counted = F.sum(weight) if weight else F.count(F.lit(1))
    hist = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(counted.alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = (hist.withColumn("_n", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (ranked.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
            .groupBy(*keys).agg(F.min(value).alias(out)))


def area_panes(trips: DataFrame, keys: Sequence[str] = ("slot",), rep_order: Column | str = "trip_id") -> DataFrame:
    """Histogram of the trips' sides per (keys, area): how many pickups had each profit, and how many drop-offs
    there were (``n``), with order and position of the first pickup of each. Panes can be merged."""
    return trip_sides(trips, keys, rep_order).groupBy(*keys, "area", "is_pickup", "profit").agg(
        F.count(F.lit(1)).alias("n"), F.min("rep").alias("first"), F.min_by("lat", "rep").alias("lat"), F.min_by("lng", "rep").alias("lng"))


def merge_area_panes(panes: DataFrame, keys: Sequence[str], median: bool = True, with_position: bool = True) -> DataFrame:
    """Per (keys, area): pickups, dropoffs, and optionally median_profit (the lower median) and lat/lng."""
    count = lambda side: F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0))
    aggs = [count(F.col("is_pickup")).alias("pickups"), count(~F.col("is_pickup")).alias("dropoffs")]
    if with_position:
        aggs += [F.min_by("lat", "first").alias("lat"), F.min_by("lng", "first").alias("lng")]
    stats = panes.groupBy(*keys, "area").agg(*aggs)
    if median:
        medians = histogram_lower_median(panes.where("is_pickup"), [*keys, "area"], "profit", "median_profit", weight="n")
        stats = stats.join(medians, [*keys, "area"], "left")
    return stats


def area_stats(trips: DataFrame, keys: Sequence[str], rep_order: Column | str = "trip_id", median: bool = True,
               with_position: bool = True) -> DataFrame:
    """``merge_area_panes`` straight from trips."""
    return merge_area_panes(area_panes(trips, keys, rep_order), keys, median, with_position)


def approximate_medians(trips: DataFrame, keys: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """median_profit per (keys, pickup cell) within a rank error of ceil(n / accuracy)."""
    return trips.groupBy(*keys, F.col("start_cell_id").alias("area")).agg(F.percentile_approx("fare_plus_tip", 0.5, accuracy).alias("median_profit"))


def with_profitability(stats: DataFrame) -> DataFrame:
    """Candidates (a pickup and a drop-off) with empty taxis and profitability.

    Empty taxis is the net flow dropoffs - pickups and may be zero or
    negative; a zero gives a NULL profitability.
    """
    return (stats.where((F.col("pickups") > 0) & (F.col("dropoffs") > 0))
            .withColumn("empty_taxis", F.col("dropoffs") - F.col("pickups"))
            .withColumn("profitability", F.try_divide(F.col("median_profit"), F.col("empty_taxis"))))


def rank_areas(candidates: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """Top k cells by profitability descending, NULLs last, ties by area."""
    ranked = top_k(candidates, keys, [F.col("profitability").desc_nulls_last(), F.col("area").asc()], k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), *AREA_COLUMNS)

