"""Route aggregates: trips per route with a representative trip, and the
most frequent routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.operators.ranking import top_k

ROUTE_COLUMNS = ["route", "total", "pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng"]


def route_counts(trips: DataFrame, keys: Sequence[str], rep_order: Column | str = "trip_id", *more: Column) -> DataFrame:
    """Trips per (keys, route), and ``more`` aggregates; coordinates of the group's first trip by ``rep_order``.

    Counts and ``min_by`` combine map-side, so a hot route costs no more
    shuffle than a cold one.
    """
    rep = F.col(rep_order) if isinstance(rep_order, str) else rep_order
    return (trips.groupBy(*keys, "route").agg(
        F.count(F.lit(1)).alias("total"),
        F.min_by("pickup_latitude", rep).alias("pickup_lat"),
        F.min_by("pickup_longitude", rep).alias("pickup_lng"),
        F.min_by("dropoff_latitude", rep).alias("dropoff_lat"),
        F.min_by("dropoff_longitude", rep).alias("dropoff_lng"), *more))


def route_panes(trips: DataFrame, rep_order: Column | str = "trip_id") -> DataFrame:
    """``route_counts`` per ``slot``, with the order of the first trip as ``first``, so that slots can be merged."""
    rep = F.col(rep_order) if isinstance(rep_order, str) else rep_order
    return route_counts(trips.withColumn("_rep", rep), ["slot"], "_rep", F.min("_rep").alias("first"))


def merge_route_panes(panes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum panes to one row per (keys, route), with the coordinates of the first trip of all."""
    return panes.groupBy(*keys, "route").agg(F.sum("total").alias("total"), *[F.min_by(c, "first").alias(c) for c in ROUTE_COLUMNS[2:]])


def rank_routes(counts: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """Top k routes per key by total descending, ties by route ascending."""
    ranked = top_k(counts, keys, [F.col("total").desc(), F.col("route").asc()], k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), *ROUTE_COLUMNS)
