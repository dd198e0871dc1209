"""Reference SQL (DuckDB dialect) for the correcting jobs."""

from __future__ import annotations

from cabflow.functions.lines import TRIP_FIELDS
from cabflow.plans.archive_sql import enriched_cte, windows_cte

_FIELDS = ", ".join(TRIP_FIELDS)

CLEAN_TRIP_ARCHIVE_SQL = "WITH" + enriched_cte() + f"""
SELECT trip_id, CAST(dropoff_datetime AS DATE) AS trip_date, received, start_cell_id, end_cell_id, route, fare_plus_tip
FROM (SELECT *, count(*) OVER (PARTITION BY {_FIELDS}) AS received,
             row_number() OVER (PARTITION BY {_FIELDS} ORDER BY trip_id) AS copy_no FROM enriched)
WHERE copy_no = 1 AND in_grid AND epoch_us(pickup_datetime) > 0 AND epoch_us(dropoff_datetime) > 0"""

RESTATE_TOP_ROUTES_SQL = "WITH" + enriched_cte() + "," + windows_cte() + """,
ends AS (SELECT DISTINCT window_end FROM win),
closed AS (SELECT window_end, min(trip_id) AS closed_by FROM ends JOIN grid ON dropoff_datetime >= window_end GROUP BY 1),
totals AS (
  SELECT window_start, window_end, route, count(*) FILTER (WHERE trip_id < closed_by) AS published_total, count(*) AS final_total
  FROM win JOIN closed USING (window_end) GROUP BY 1, 2, 3),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY published_total DESC, route) AS p,
            row_number() OVER (PARTITION BY window_end ORDER BY final_total DESC, route) AS f FROM totals),
ranked AS (
  SELECT *, CASE WHEN p <= 10 AND published_total > 0 THEN p END AS published_rank, CASE WHEN f <= 10 THEN f END AS final_rank FROM placed)
SELECT window_start, window_end, route, published_rank, final_rank, published_total, final_total FROM ranked
WHERE (published_rank IS NOT NULL OR final_rank IS NOT NULL)
  AND (published_rank IS DISTINCT FROM final_rank OR published_total <> final_total)"""
