"""Trip enrichment: grid cells, route, profit and the in-grid flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.geo import DEFAULT_GRID, Grid


def enrich(df: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add start/end cells, route, fare_plus_tip and in_grid to a trip frame.

    The file order of coordinates is longitude first; cells take latitude first.
    """
    sx = geo.grid_x(F.col("pickup_latitude"), F.col("pickup_longitude"), grid)
    sy = geo.grid_y(F.col("pickup_latitude"), F.col("pickup_longitude"), grid)
    ex = geo.grid_x(F.col("dropoff_latitude"), F.col("dropoff_longitude"), grid)
    ey = geo.grid_y(F.col("dropoff_latitude"), F.col("dropoff_longitude"), grid)
    # The four indices come out of a one-row generator, so the trigonometry
    # runs once per trip; otherwise the optimizer inlines it into every test
    # and string built from the indices (the grid filter alone uses each one
    # three times).
    cells = F.struct(sx.alias("start_cell_x"), sy.alias("start_cell_y"),
                     ex.alias("end_cell_x"), ey.alias("end_cell_y"))
    out = df.select("*", F.inline(F.array(cells)))
    out = out.withColumns({
        "start_cell_id": geo.cell_id(F.col("start_cell_x"), F.col("start_cell_y")),
        "end_cell_id": geo.cell_id(F.col("end_cell_x"), F.col("end_cell_y")),
    })
    return out.withColumns({
        "route": geo.route_key(F.col("start_cell_id"), F.col("end_cell_id")),
        "fare_plus_tip": geo.fare_plus_tip(F.col("fare_amount"), F.col("tip_amount")),
        "in_grid": in_grid_flag(grid),
    })


def in_grid_flag(grid: Grid = DEFAULT_GRID) -> Column:
    return (geo.in_range(F.col("start_cell_x"), grid) & geo.in_range(F.col("start_cell_y"), grid)
            & geo.in_range(F.col("end_cell_x"), grid) & geo.in_range(F.col("end_cell_y"), grid))


def in_grid_trips(df: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Enrich and keep the trips whose four cell indices lie in 0..max_cell."""
    return enrich(df, grid).where(F.col("in_grid"))


def out_of_grid_reason(grid: Grid = DEFAULT_GRID) -> Column:
    """Why an enriched trip fails the grid filter: missing, no_fix or outside."""
    coords = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    missing = None
    for c in coords:
        bad = ~geo.is_finite(F.col(c))
        missing = bad if missing is None else (missing | bad)
    no_fix = (((F.col("pickup_latitude") == 0) & (F.col("pickup_longitude") == 0))
              | ((F.col("dropoff_latitude") == 0) & (F.col("dropoff_longitude") == 0)))
    return (F.when(missing, F.lit("missing"))
            .when(no_fix, F.lit("no_fix"))
            .otherwise(F.lit("outside")))


def mirrored_side(grid: Grid = DEFAULT_GRID) -> Column:
    """'pickup', 'dropoff', 'both' or NULL for an in-grid trip's mirrored points."""
    p = geo.is_mirrored(F.col("pickup_latitude"), F.col("pickup_longitude"), grid)
    d = geo.is_mirrored(F.col("dropoff_latitude"), F.col("dropoff_longitude"), grid)
    return (F.when(p & d, F.lit("both")).when(p, F.lit("pickup")).when(d, F.lit("dropoff")))
