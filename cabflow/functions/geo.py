"""Grid geometry as Column expressions.

The grid is anchored at a fixed origin and measures unsigned great-circle
distances east and south of it in 500 m steps, so cell (1, 1) has the origin
as its north-west corner. Because distances are unsigned, points west or
north of the origin fold back ("mirror") into the grid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


@dataclass(frozen=True)
class Grid:
    """Grid parameters: origin (degrees), cell size (metres), extent (cells)."""

    origin_lat: float = 41.474937
    origin_lng: float = -74.913585
    cell_metres: float = 500.0
    max_cell: int = 300


DEFAULT_GRID = Grid()


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def degrees_to_radians(c: Column) -> Column:
    return F.radians(c)


def haversine_metres(a: Column) -> Column:
    """Great-circle distance for a haversine term ``a``."""
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_term(lat1: Column, lat2: Column, d_lat: Column, d_lng: Column) -> Column:
    """Haversine term from two latitudes and the two differences, in degrees.

    The grid zeroes one difference at a time while keeping both latitudes, so
    the differences are arguments of their own.
    """
    return (F.pow(F.sin(F.radians(d_lat) / 2), 2)
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(d_lng) / 2), 2))


def grid_x(lat: Column, lng: Column, grid: Grid = DEFAULT_GRID) -> Column:
    """1-based east cell index; NULL for a missing or non-finite point."""
    term = haversine_term(F.lit(grid.origin_lat), lat, F.lit(0.0), lng - F.lit(grid.origin_lng))
    x = (F.floor(haversine_metres(term) / grid.cell_metres) + 1).cast("int")
    return F.when(is_finite(lat) & is_finite(lng), x)


def grid_y(lat: Column, lng: Column, grid: Grid = DEFAULT_GRID) -> Column:
    """1-based south cell index; NULL for a missing or non-finite point."""
    term = F.pow(F.sin(F.radians(lat - F.lit(grid.origin_lat)) / 2), 2)
    y = (F.floor(haversine_metres(term) / grid.cell_metres) + 1).cast("int")
    return F.when(is_finite(lat) & is_finite(lng), y)


def cell_id(x: Column, y: Column) -> Column:
    """Cell id text ``"x.y"``; NULL when either index is NULL."""
    return F.concat(x.cast("string"), F.lit("."), y.cast("string"))


def route_key(start_id: Column, end_id: Column) -> Column:
    """Directed route text ``"start;end"``; NULL when either cell is NULL."""
    return F.concat(start_id, F.lit(";"), end_id)


def fare_plus_tip(fare: Column, tip: Column) -> Column:
    """Profit of a trip: fare plus tip (surcharge, tax and tolls left out)."""
    return fare + tip


def in_range(c: Column, grid: Grid = DEFAULT_GRID) -> Column:
    """Index within 0..max_cell; false (not NULL) for a NULL index."""
    return F.coalesce(c.between(0, grid.max_cell), F.lit(False))


def is_mirrored(lat: Column, lng: Column, grid: Grid = DEFAULT_GRID) -> Column:
    """A point west or north of the origin maps to a mirrored cell."""
    return (lng < grid.origin_lng) | (lat > grid.origin_lat)
