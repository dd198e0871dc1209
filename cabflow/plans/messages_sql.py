"""Reference SQL (DuckDB dialect) for the message-log queries.

A finite log read in one pass drops no message as late, so the final
result of each windowed stream equals the batch query over all distinct
valid messages with 30-second windows sliding by 5 seconds.
"""

from __future__ import annotations

import re

from cabflow.plans import archive_sql as A
from cabflow.plans import lines_sql as LS

_MESSAGES = "(SELECT DISTINCT part_no, msg_offset, msg_key, msg_value, arrival_ts FROM trip_messages)"
_PARSED = LS.classified_cte(_MESSAGES, "msg_value", "part_no, msg_offset, msg_key, msg_value, arrival_ts")


def _over_messages(sql: str, time_col: str = "dropoff_datetime") -> str:
    body = sql[len("WITH "):]
    body = body.replace("FROM trip_records", "FROM parsed", 1)
    body = body.replace(A.windows_cte(), A.windows_cte(5, 30, time_col))
    body = re.sub(r"arg_min\(([a-z_]+), trip_id\)", r"first(\1 ORDER BY arrival_ts, part_no, msg_offset)", body)
    return "WITH" + _PARSED + "," + body


MESSAGE_SOURCE_SQL = f"SELECT part_no, msg_offset, arrival_ts, msg_key, msg_value FROM {_MESSAGES}"

STREAM_TRIP_INGEST_SQL = _over_messages(A.ENRICH_TRIPS_SQL).replace(
    "SELECT trip_id, start_cell_id, start_cell_x, start_cell_y, end_cell_id, end_cell_x, end_cell_y,\n"
    "       route, fare_plus_tip, in_grid FROM enriched",
    "SELECT part_no, msg_offset, arrival_ts, medallion, pickup_datetime, dropoff_datetime, start_cell_id,\n"
    "       end_cell_id, route, fare_plus_tip, in_grid FROM enriched")

MESSAGE_KEY_COUNTS_SQL = "WITH" + _PARSED + """
SELECT part_no, msg_key, count(*) AS messages, count(*) FILTER (WHERE line_class = 'accepted') AS valid
FROM classified GROUP BY 1, 2"""

MESSAGE_LATENESS_SQL = "WITH" + _PARSED + """
SELECT part_no, msg_offset, arrival_ts, dropoff_datetime,
       (epoch_us(latest) - epoch_us(dropoff_datetime)) // 1000000 AS lag_secs
FROM (SELECT *, max(dropoff_datetime) OVER (ORDER BY arrival_ts, part_no, msg_offset
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM parsed)
WHERE dropoff_datetime < latest"""

WINDOWED_ROUTE_COUNTS_STREAM_SQL = _over_messages(A.ROUTE_COUNTS_SQL).replace(
    "SELECT * FROM rc", "SELECT window_start, window_end, route, total FROM rc")

WINDOWED_AREA_STATS_STREAM_SQL = _over_messages(A.AREA_FLOWS_SQL).replace(
    """SELECT e.window_start, e.window_end, e.area, e.dropoffs, COALESCE(s.pickups, 0) AS pickups,
       e.dropoffs - COALESCE(s.pickups, 0) AS empty_taxis
FROM ends e LEFT JOIN starts s ON e.window_start = s.window_start AND e.area = s.area""",
    """SELECT COALESCE(e.window_start, s.window_start) AS window_start, COALESCE(e.window_end, s.window_end) AS window_end,
       COALESCE(e.area, s.area) AS area, COALESCE(s.pickups, 0) AS pickups, COALESCE(e.dropoffs, 0) AS dropoffs,
       s.median_profit
FROM ends e FULL OUTER JOIN starts s ON e.window_start = s.window_start AND e.area = s.area""")

FREQUENT_ROUTES_STREAM_SQL = _over_messages(A.FREQUENT_ROUTES_SQL)
PROFITABLE_AREAS_STREAM_SQL = _over_messages(A.PROFITABLE_AREAS_SQL)
FREQUENT_ROUTES_BY_ARRIVAL_SQL = _over_messages(A.FREQUENT_ROUTES_SQL, "arrival_ts")
PROFITABLE_AREAS_BY_ARRIVAL_SQL = _over_messages(A.PROFITABLE_AREAS_SQL, "arrival_ts")

LATEST_SNAPSHOT_SINK_SQL = "SELECT * FROM (" + FREQUENT_ROUTES_STREAM_SQL + \
    ") WHERE window_end = (SELECT max(window_end) FROM (" + FREQUENT_ROUTES_STREAM_SQL + "))"

STREAM_LATE_WINDOWS_SQL = _over_messages("WITH " + A.enriched_cte() + "," + A.windows_cte()) + """,
batches AS (SELECT epoch_us(arrival_ts) // 5000000 AS b, max(dropoff_datetime) AS latest FROM grid GROUP BY 1),
clocks AS (SELECT b, max(latest) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM batches)
SELECT window_start, window_end, count(*) AS trips, count(*) FILTER (WHERE window_end <= clock) AS late_trips,
       COALESCE(1 + max((epoch_us(clock) - epoch_us(window_end)) // 1000000) FILTER (WHERE window_end <= clock), 0) AS allowance_secs
FROM win JOIN clocks ON b = epoch_us(arrival_ts) // 5000000
WHERE window_end <= (SELECT max(dropoff_datetime) FROM grid) GROUP BY 1, 2"""

REFRESH_LIVE_MAPS_SQL = f"""
WITH r AS ({FREQUENT_ROUTES_BY_ARRIVAL_SQL}), a AS ({PROFITABLE_AREAS_BY_ARRIVAL_SQL}),
features AS (
  SELECT window_end, 'routes' AS map_name, rank, route AS label, [pickup_lat, pickup_lng, dropoff_lat, dropoff_lng] AS position FROM r
  UNION ALL SELECT window_end, 'areas', rank, area, [lat, lng] FROM a),
due AS (SELECT DISTINCT window_end + to_seconds(5 * k) AS refresh_ts FROM r, range(2) s(k))
SELECT refresh_ts, m.map_name, CAST(count(label) AS INTEGER) AS shown,
       COALESCE(list(label ORDER BY rank) FILTER (WHERE label IS NOT NULL), []) AS labels,
       COALESCE(list(position ORDER BY rank) FILTER (WHERE label IS NOT NULL), []) AS coordinates
FROM due CROSS JOIN (VALUES ('routes'), ('areas')) m(map_name)
LEFT JOIN features f ON f.window_end = refresh_ts AND f.map_name = m.map_name GROUP BY 1, 2"""
