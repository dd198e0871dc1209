"""Reference SQL (DuckDB dialect) for the queries that follow vehicles."""

from __future__ import annotations

from cabflow.plans.archive_sql import enriched_cte

IDLE_TAXIS_SQL = "WITH" + enriched_cte() + """,
t AS (SELECT *, CAST(floor(epoch_us(dropoff_datetime) / 300000000) AS BIGINT) AS slot FROM enriched),
w AS (
  SELECT medallion, (slot + k) * 300 AS end_s, arg_min(end_cell_id, (-epoch_us(dropoff_datetime), trip_id)) AS area,
         arg_min(COALESCE(end_cell_x BETWEEN 0 AND 300 AND end_cell_y BETWEEN 0 AND 300, false),
                 (-epoch_us(dropoff_datetime), trip_id)) AS placed
  FROM t, range(1, 7) r(k) GROUP BY 1, 2)
SELECT to_timestamp(end_s - 1800) AS window_start, to_timestamp(end_s) AS window_end, area, count(*) AS idle_taxis
FROM w WHERE placed AND NOT EXISTS (
  SELECT 1 FROM t WHERE t.medallion = w.medallion AND epoch_us(t.pickup_datetime) < end_s * 1000000
                    AND epoch_us(t.dropoff_datetime) >= end_s * 1000000)
GROUP BY 1, 2, 3"""

SHARED_VEHICLE_IDS_SQL = """
WITH t AS (SELECT DISTINCT medallion, pickup_datetime, dropoff_datetime FROM trip_records WHERE pickup_datetime < dropoff_datetime),
changes AS (
  SELECT medallion, ts, sum(change) AS change
  FROM (SELECT medallion, pickup_datetime AS ts, 1 AS change FROM t UNION ALL SELECT medallion, dropoff_datetime, -1 FROM t) GROUP BY 1, 2),
levels AS (SELECT medallion, ts, sum(change) OVER (PARTITION BY medallion ORDER BY ts) AS under_way FROM changes),
most AS (SELECT medallion, max(under_way) AS most_at_once FROM levels GROUP BY 1 HAVING max(under_way) >= 2),
counts AS (SELECT medallion, count(*) AS trips FROM t GROUP BY 1)
SELECT medallion, trips, CAST(most_at_once AS BIGINT) AS most_at_once, min(ts) AS reached_at
FROM most JOIN levels USING (medallion) JOIN counts USING (medallion) WHERE under_way = most_at_once GROUP BY 1, 2, 3"""
