"""Reference SQL (DuckDB dialect) for the archive queries, over views named
after the tables. Tests run these in DuckDB and compare with the Spark
plans; they restate each query independently of the DataFrame code."""

from __future__ import annotations

# Grid origin (degrees), Earth radius (m) and cell size (m).
ORIGIN_LAT = 41.474937
ORIGIN_LNG = -74.913585
EARTH_RADIUS_M = 6371000.0
CELL_M = 500.0


def _dist(a: str) -> str:
    return f"(2 * {EARTH_RADIUS_M} * atan2(sqrt({a}), sqrt(1 - ({a}))))"


def _cell_x(lat: str, lng: str) -> str:
    a = f"(cos(radians({ORIGIN_LAT})) * cos(radians({lat})) * pow(sin(radians({lng} - ({ORIGIN_LNG})) / 2), 2))"
    return (f"CASE WHEN isfinite({lat}) AND isfinite({lng}) "
            f"THEN CAST(floor({_dist(a)} / {CELL_M}) + 1 AS INTEGER) END")


def _cell_y(lat: str, lng: str) -> str:
    a = f"pow(sin(radians({lat} - {ORIGIN_LAT}) / 2), 2)"
    return (f"CASE WHEN isfinite({lat}) AND isfinite({lng}) "
            f"THEN CAST(floor({_dist(a)} / {CELL_M}) + 1 AS INTEGER) END")


def enriched_cte(source: str = "trip_records") -> str:
    """CTEs ``enriched`` (all trips with cells) and ``grid`` (in-grid trips)."""
    return f"""
cells AS (
  SELECT *,
    {_cell_x('pickup_latitude', 'pickup_longitude')} AS start_cell_x,
    {_cell_y('pickup_latitude', 'pickup_longitude')} AS start_cell_y,
    {_cell_x('dropoff_latitude', 'dropoff_longitude')} AS end_cell_x,
    {_cell_y('dropoff_latitude', 'dropoff_longitude')} AS end_cell_y
  FROM {source}
),
enriched AS (
  SELECT *,
    CAST(start_cell_x AS VARCHAR) || '.' || CAST(start_cell_y AS VARCHAR) AS start_cell_id,
    CAST(end_cell_x AS VARCHAR) || '.' || CAST(end_cell_y AS VARCHAR) AS end_cell_id,
    CAST(start_cell_x AS VARCHAR) || '.' || CAST(start_cell_y AS VARCHAR) || ';' ||
      CAST(end_cell_x AS VARCHAR) || '.' || CAST(end_cell_y AS VARCHAR) AS route,
    fare_amount + tip_amount AS fare_plus_tip,
    COALESCE(start_cell_x BETWEEN 0 AND 300 AND start_cell_y BETWEEN 0 AND 300
         AND end_cell_x BETWEEN 0 AND 300 AND end_cell_y BETWEEN 0 AND 300, false) AS in_grid
  FROM cells
),
grid AS (SELECT * FROM enriched WHERE in_grid)"""


def windows_cte(slide_s: int = 300, length_s: int = 1800, time_col: str = "dropoff_datetime") -> str:
    """CTE ``win``: in-grid trips once per sliding window (epoch-aligned, half-open)."""
    n = length_s // slide_s
    return f"""
win AS (
  SELECT g.*, to_timestamp((CAST(floor(epoch_us({time_col}) / {slide_s * 1000000}) AS BIGINT) - k) * {slide_s}) AS window_start,
         to_timestamp((CAST(floor(epoch_us({time_col}) / {slide_s * 1000000}) AS BIGINT) - k) * {slide_s} + {length_s}) AS window_end
  FROM grid g, range({n}) r(k)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ENRICH_TRIPS_SQL = _with(enriched_cte()) + """
SELECT trip_id, start_cell_id, start_cell_x, start_cell_y, end_cell_id, end_cell_x, end_cell_y,
       route, fare_plus_tip, in_grid FROM enriched"""

OUT_OF_GRID_TRIPS_SQL = _with(enriched_cte()) + """
SELECT trip_id,
  CASE WHEN NOT (COALESCE(isfinite(pickup_latitude), false) AND COALESCE(isfinite(pickup_longitude), false)
             AND COALESCE(isfinite(dropoff_latitude), false) AND COALESCE(isfinite(dropoff_longitude), false)) THEN 'missing'
       WHEN (pickup_latitude = 0 AND pickup_longitude = 0) OR (dropoff_latitude = 0 AND dropoff_longitude = 0) THEN 'no_fix'
       ELSE 'outside' END AS reason
FROM enriched WHERE NOT in_grid"""

MIRRORED_POINTS_SQL = _with(enriched_cte()) + f"""
SELECT trip_id, side FROM (
  SELECT trip_id,
    CASE WHEN (pickup_longitude < {ORIGIN_LNG} OR pickup_latitude > {ORIGIN_LAT})
          AND (dropoff_longitude < {ORIGIN_LNG} OR dropoff_latitude > {ORIGIN_LAT}) THEN 'both'
         WHEN pickup_longitude < {ORIGIN_LNG} OR pickup_latitude > {ORIGIN_LAT} THEN 'pickup'
         WHEN dropoff_longitude < {ORIGIN_LNG} OR dropoff_latitude > {ORIGIN_LAT} THEN 'dropoff' END AS side
  FROM grid) WHERE side IS NOT NULL"""

TRIP_WINDOWS_SQL = _with(enriched_cte(), windows_cte()) + """
SELECT trip_id, window_start, window_end FROM win"""

WINDOW_TRIP_COUNTS_SQL = _with(enriched_cte(), windows_cte()) + """
SELECT window_start, window_end, count(*) AS trips, count(DISTINCT route) AS routes,
       count(DISTINCT start_cell_id) AS pickup_cells, count(DISTINCT end_cell_id) AS dropoff_cells
FROM win GROUP BY 1, 2"""

_ROUTE_COUNTS = """
rc AS (
  SELECT window_start, window_end, route, count(*) AS total,
    arg_min(pickup_latitude, trip_id) AS pickup_lat, arg_min(pickup_longitude, trip_id) AS pickup_lng,
    arg_min(dropoff_latitude, trip_id) AS dropoff_lat, arg_min(dropoff_longitude, trip_id) AS dropoff_lng
  FROM win GROUP BY 1, 2, 3
)"""

ROUTE_COUNTS_SQL = _with(enriched_cte(), windows_cte(), _ROUTE_COUNTS) + """
SELECT * FROM rc"""

FREQUENT_ROUTES_SQL = _with(enriched_cte(), windows_cte(), _ROUTE_COUNTS) + """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, route, total,
       pickup_lat, pickup_lng, dropoff_lat, dropoff_lng
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, route) AS rank FROM rc)
WHERE rank <= 10"""

DAILY_TOP_ROUTES_SQL = _with(enriched_cte(), windows_cte(86400, 86400), _ROUTE_COUNTS) + """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, route, total,
       pickup_lat, pickup_lng, dropoff_lat, dropoff_lng
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, route) AS rank FROM rc)
WHERE rank <= 10"""

TOP_ROUTES_OVERALL_SQL = _with(enriched_cte()) + """
SELECT CAST(rank AS INTEGER) AS rank, route, total, pickup_lat, pickup_lng, dropoff_lat, dropoff_lng FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, route) AS rank FROM (
    SELECT route, count(*) AS total,
      arg_min(pickup_latitude, trip_id) AS pickup_lat, arg_min(pickup_longitude, trip_id) AS pickup_lng,
      arg_min(dropoff_latitude, trip_id) AS dropoff_lat, arg_min(dropoff_longitude, trip_id) AS dropoff_lng
    FROM grid GROUP BY route))
WHERE rank <= 10"""

TOP_ROUTE_PERSISTENCE_SQL = FREQUENT_ROUTES_SQL.replace(
    "SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, route, total,\n       pickup_lat, pickup_lng, dropoff_lat, dropoff_lng\nFROM (",
    "SELECT route, count(*) AS windows, CAST(min(rank) AS INTEGER) AS best_rank, min(window_start) AS first_window_start,\n"
    "       max(window_start) AS last_window_start\nFROM (", 1) + "\nGROUP BY route"

PICKUP_COUNTS_SQL = _with(enriched_cte(), windows_cte()) + """
SELECT window_start, window_end, start_cell_id AS area, count(*) AS pickups FROM win GROUP BY 1, 2, 3"""

_AREA_SIDES = """
ends AS (SELECT window_start, window_end, end_cell_id AS area, count(*) AS dropoffs FROM win GROUP BY 1, 2, 3),
starts AS (
  SELECT window_start, window_end, start_cell_id AS area, count(*) AS pickups,
         quantile_disc(fare_plus_tip, 0.5) AS median_profit,
         arg_min(pickup_latitude, trip_id) AS lat, arg_min(pickup_longitude, trip_id) AS lng
  FROM win GROUP BY 1, 2, 3),
cand AS (
  SELECT e.window_start, e.window_end, e.area, s.lat, s.lng, e.dropoffs - s.pickups AS empty_taxis,
         s.median_profit, s.median_profit / NULLIF(e.dropoffs - s.pickups, 0) AS profitability
  FROM ends e JOIN starts s ON e.window_start = s.window_start AND e.area = s.area)"""

AREA_FLOWS_SQL = _with(enriched_cte(), windows_cte(), _AREA_SIDES) + """
SELECT e.window_start, e.window_end, e.area, e.dropoffs, COALESCE(s.pickups, 0) AS pickups,
       e.dropoffs - COALESCE(s.pickups, 0) AS empty_taxis
FROM ends e LEFT JOIN starts s ON e.window_start = s.window_start AND e.area = s.area"""

AREA_MEDIAN_PROFIT_SQL = _with(enriched_cte(), windows_cte(), _AREA_SIDES) + """
SELECT window_start, window_end, area, lat, lng, pickups AS trips, median_profit FROM starts"""

AREAS_NORTH_TO_SOUTH_SQL = _with(enriched_cte(), windows_cte(), _AREA_SIDES) + """
SELECT window_start, window_end, row_number() OVER (PARTITION BY window_start ORDER BY lat DESC, area) AS position,
       area, lat, lng, median_profit FROM starts"""

AREA_PROFITABILITY_SQL = _with(enriched_cte(), windows_cte(), _AREA_SIDES) + """
SELECT window_start, window_end, area, lat, lng, empty_taxis, median_profit, profitability FROM cand"""

PROFITABLE_AREAS_SQL = _with(enriched_cte(), windows_cte(), _AREA_SIDES) + """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, area, lat, lng, empty_taxis, median_profit, profitability
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY profitability DESC NULLS LAST, area) AS rank
      FROM cand)
WHERE rank <= 10"""

CELL_CENSUS_SQL = _with(enriched_cte()) + """
, starts AS (SELECT start_cell_id AS area, count(*) AS pickups, quantile_disc(fare_plus_tip, 0.5) AS median_profit
             FROM grid GROUP BY 1),
ends AS (SELECT end_cell_id AS area, count(*) AS dropoffs FROM grid GROUP BY 1)
SELECT COALESCE(s.area, e.area) AS area, COALESCE(s.pickups, 0) AS pickups, COALESCE(e.dropoffs, 0) AS dropoffs,
       COALESCE(e.dropoffs, 0) - COALESCE(s.pickups, 0) AS empty_taxis, s.median_profit
FROM starts s FULL OUTER JOIN ends e ON s.area = e.area"""

TOP_AREAS_OVERALL_SQL = _with(enriched_cte()) + """
, starts AS (SELECT start_cell_id AS area, count(*) AS pickups, quantile_disc(fare_plus_tip, 0.5) AS median_profit,
                    arg_min(pickup_latitude, trip_id) AS lat, arg_min(pickup_longitude, trip_id) AS lng
             FROM grid GROUP BY 1),
ends AS (SELECT end_cell_id AS area, count(*) AS dropoffs FROM grid GROUP BY 1),
cand AS (SELECT s.area, s.lat, s.lng, e.dropoffs - s.pickups AS empty_taxis, s.median_profit,
                s.median_profit / NULLIF(e.dropoffs - s.pickups, 0) AS profitability
         FROM starts s JOIN ends e ON s.area = e.area)
SELECT CAST(rank AS INTEGER) AS rank, area, lat, lng, empty_taxis, median_profit, profitability FROM (
  SELECT *, row_number() OVER (ORDER BY profitability DESC NULLS LAST, area) AS rank FROM cand)
WHERE rank <= 10"""
