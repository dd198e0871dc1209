"""Reference SQL (DuckDB dialect) for the queries over raw trip lines."""

from __future__ import annotations

import re

from cabflow.plans import archive_sql as A

_WS = "[ \\t\\r\\n]*"
_NUM = f"{_WS}(?:[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity){_WS}"
_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# Shape of a valid line: text, text, time, time, int, five numbers, text, six numbers, then anything.
_SHAPE = ("^[^,]*,[^,]*," + _TIME + "," + _TIME + "," + f"{_WS}[+-]?[0-9]+{_WS}" + ("," + _NUM) * 5
          + ",[^,]*" + ("," + _NUM) * 6 + "(?:,[\\s\\S]*)?$")
_TRIM = "' ' || chr(9) || chr(13) || chr(10)"


def _num(i: int) -> str:
    return f"TRY_CAST(trim(f[{i}], {_TRIM}) AS DOUBLE)"


def _time(i: int) -> str:
    return f"timezone('UTC', try_strptime(f[{i}], '%Y-%m-%d %H:%M:%S'))"


def classified_cte(source: str = "trip_lines", line: str = "line", carry: str = "file_name, line_no") -> str:
    """CTEs ``classified`` (every row with its class and typed fields) and
    ``parsed`` (accepted rows), over ``source`` with the text in ``line``."""
    return f"""
split_lines AS (SELECT {carry}, {line} AS line, string_split({line}, ',') AS f FROM {source}),
typed AS (
  SELECT {carry}, line, length(line) <= 4 AS short, regexp_full_match(line, '{_SHAPE}') AS shape,
    f[1] AS medallion, f[2] AS hack_license, {_time(3)} AS pickup_datetime, {_time(4)} AS dropoff_datetime,
    TRY_CAST(trim(f[5], {_TRIM}) AS INTEGER) AS trip_time_in_secs, {_num(6)} AS trip_distance,
    {_num(7)} AS pickup_longitude, {_num(8)} AS pickup_latitude, {_num(9)} AS dropoff_longitude,
    {_num(10)} AS dropoff_latitude, f[11] AS payment_type, {_num(12)} AS fare_amount, {_num(13)} AS surcharge,
    {_num(14)} AS mta_tax, {_num(15)} AS tip_amount, {_num(16)} AS tolls_amount, {_num(17)} AS total_amount
  FROM split_lines),
classified AS (
  SELECT *, CASE WHEN short THEN 'short'
                 WHEN shape AND pickup_datetime > TIMESTAMPTZ '1970-01-01 00:00:00+00'
                      AND dropoff_datetime > TIMESTAMPTZ '1970-01-01 00:00:00+00'
                      AND trip_time_in_secs IS NOT NULL THEN 'accepted'
                 ELSE 'rejected' END AS line_class
  FROM typed),
parsed AS (SELECT * FROM classified WHERE line_class = 'accepted')"""


CLASSIFIED_CTE = classified_cte()

_FIELDS = ("medallion, hack_license, pickup_datetime, dropoff_datetime, trip_time_in_secs, trip_distance, "
           "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, "
           "surcharge, mta_tax, tip_amount, tolls_amount, total_amount")

PARSE_TRIPS_SQL = "WITH" + CLASSIFIED_CTE + f"\nSELECT file_name, line_no, {_FIELDS} FROM parsed"

DROP_SHORT_LINES_SQL = "SELECT file_name, line_no, line FROM trip_lines WHERE length(line) > 4"

LINE_QUALITY_BY_FILE_SQL = "WITH" + CLASSIFIED_CTE + """,
acc AS (SELECT file_name, line, count(*) AS a FROM classified WHERE line_class = 'accepted' GROUP BY 1, 2),
rep AS (SELECT file_name, sum(a - 1) AS repeated_lines FROM acc GROUP BY 1)
SELECT c.file_name, count(*) AS lines, count(*) FILTER (WHERE line_class = 'short') AS short_lines,
       count(*) FILTER (WHERE line_class = 'rejected') AS rejected_lines,
       count(*) FILTER (WHERE line_class = 'accepted') AS accepted_lines,
       COALESCE(max(r.repeated_lines), 0) AS repeated_lines
FROM classified c LEFT JOIN rep r ON c.file_name = r.file_name GROUP BY c.file_name"""

OUT_OF_ORDER_LINES_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT file_name, line_no, dropoff_datetime,
       (epoch_us(latest) - epoch_us(dropoff_datetime)) // 1000000 AS behind_secs
FROM (SELECT *, max(dropoff_datetime) OVER (PARTITION BY file_name ORDER BY line_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM parsed)
WHERE dropoff_datetime < latest"""

FEED_ANCHOR_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT file_name, line_no, pickup_datetime, dropoff_datetime FROM parsed ORDER BY file_name, line_no LIMIT 1"""

FEED_PROGRESS_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT count(*) AS trips_sent, first(dropoff_datetime ORDER BY file_name, line_no) AS first_dropoff,
       first(dropoff_datetime ORDER BY file_name DESC, line_no DESC) AS last_dropoff
FROM parsed"""


def _by_line_order(sql: str) -> str:
    """Swap the representative trip from the lowest trip_id to the lowest (file, line)."""
    return re.sub(r"arg_min\(([a-z_]+), trip_id\)", r"first(\1 ORDER BY file_name, line_no)", sql)


def _from_parsed(sql: str) -> str:
    body = sql[len("WITH "):] if sql.startswith("WITH ") else sql
    body = body.replace("FROM trip_records", "FROM parsed", 1)
    return _by_line_order("WITH" + CLASSIFIED_CTE + "," + body)


FREQUENT_ROUTES_FROM_FILES_SQL = _from_parsed(A.FREQUENT_ROUTES_SQL)
PROFITABLE_AREAS_FROM_FILES_SQL = _from_parsed(A.PROFITABLE_AREAS_SQL)
