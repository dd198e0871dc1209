"""Reference SQL (DuckDB dialect) for replay time arithmetic over the archive."""

RESCALE_TRIP_TIMES_SQL = """
WITH v AS (
  SELECT trip_id, pickup_datetime AS p, dropoff_datetime AS d FROM trip_records
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND epoch_us(pickup_datetime) > 0 AND epoch_us(dropoff_datetime) > 0),
o AS (SELECT arg_min(p, trip_id) AS p0, arg_min(d, trip_id) AS d0 FROM v)
SELECT trip_id,
  to_timestamp(CAST(floor((epoch_ms(p0) + trunc((epoch_ms(p) - epoch_ms(p0)) / 60.0)) / 1000.0) AS BIGINT)) AS pickup_rescaled,
  to_timestamp(CAST(floor((epoch_ms(d0) + trunc((epoch_ms(d) - epoch_ms(d0)) / 60.0)) / 1000.0) AS BIGINT)) AS dropoff_rescaled
FROM v, o"""

ARRIVAL_GAPS_SQL = """
SELECT trip_id,
  CAST(CASE WHEN prev IS NULL THEN 0
            ELSE greatest(trunc((epoch_ms(dropoff_datetime) - epoch_ms(prev)) / 60.0), 0) END AS BIGINT) AS gap_ms
FROM (SELECT trip_id, dropoff_datetime, lag(dropoff_datetime) OVER (ORDER BY trip_id) AS prev FROM trip_records)"""
