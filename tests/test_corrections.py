"""Clean trips, restated rankings and idle taxis on a few made-up trips with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from cabflow.functions.lines import TRIP_FIELDS
from cabflow.plans import corrections, fleet, lines

#: Made-up trips: cab, pickup and drop-off minute, drop-off longitude.
LINE = "{},H1,2013-01-01 00:{:02d}:00,2013-01-01 00:{:02d}:00,120,1.5,-73.98,40.75,{},40.76,CSH,7.5,0.5,0.5,1.0,0.0,9.5"


def _trips(spark, *rows):
    """Trips numbered from 1 in the order given."""
    texts = [(i + 1, LINE.format(*row)) for i, row in enumerate(rows)]
    parsed = lines.parse_trips_from(spark.createDataFrame(texts, "line_no bigint, line string").withColumn("file_name", F.lit("f")))
    return parsed.withColumnRenamed("line_no", "trip_id").select("trip_id", *TRIP_FIELDS)


def _minutes(time):
    return (time - dt.datetime(2013, 1, 1)).total_seconds() / 60


def test_clean_trips_and_rejects_are_all_trips(spark, scratch_dir):
    rows = _trips(spark, ("A", 1, 3, -73.97), ("A", 1, 3, -73.97), ("B", 1, 3, 10.0), ("C", 1, 3, -73.97), ("D", 1, 4, -73.97))
    rows = rows.withColumn("pickup_datetime", F.when(F.col("trip_id") != 4, F.col("pickup_datetime")))
    for _ in range(2):  # a second run replaces the rows of the first
        corrections.write_clean_trips(spark, rows, scratch_dir)
        clean = corrections.clean_trips(spark, scratch_dir)
        assert sorted((r["trip_id"], r["received"], r["medallion"]) for r in clean.collect()) == [(1, 2, "A"), (5, 1, "D")]
        rejects = corrections.clean_trip_rejects(spark, scratch_dir).collect()
        assert sorted((r["trip_id"], r["reason"]) for r in rejects) == [(2, "copy"), (3, "grid"), (4, "time")]


def test_a_late_trip_changes_only_the_windows_it_missed(spark, scratch_dir):
    # The third trip closes the windows that end by 00:12; the fourth comes after that.
    rows = _trips(spark, ("A", 1, 3, -73.97), ("B", 1, 4, -73.97), ("C", 5, 12, -73.97), ("D", 1, 2, -73.97))
    found = corrections.both_rankings(rows).collect()
    assert sorted((_minutes(r["window_end"]), r["published_total"], r["final_total"]) for r in found) == [(5, 2, 3), (10, 2, 3)]
    rows.write.parquet(scratch_dir + "/trip_records.parquet")
    changed = corrections.restate_top_routes(spark, scratch_dir, scratch_dir + "/out")
    assert {(r["published_rank"], r["final_rank"]) for r in changed.collect()} == {(1, 1)}
    assert [r["total"] for r in corrections.current_top_routes(spark, scratch_dir + "/out").collect()] == [3, 3]


def test_more_trips_are_ranked_by_more_tasks(spark):
    rows = _trips(spark, *[("A", 1, 3 + i % 40, -73.97 + i % 7 / 100) for i in range(100)])
    whole, dealt = corrections.both_rankings(rows), corrections.both_rankings(rows, task_rows=60)
    assert (whole.rdd.getNumPartitions(), dealt.rdd.getNumPartitions()) == (1, 10)
    assert whole.count() > 0 and sorted(whole.collect()) == sorted(dealt.collect())


def test_a_taxi_with_a_trip_under_way_is_not_idle(spark):
    # A is on its second trip at 00:05 and 00:10; B stands since 00:04; C ended outside the grid.
    rows = _trips(spark, ("A", 1, 3, -73.97), ("A", 4, 12, -73.97), ("B", 1, 4, -73.97), ("C", 1, 4, 10.0))
    found = fleet.idle_taxis_from(rows).collect()
    assert [n for _, n in sorted((_minutes(r["window_end"]), r["idle_taxis"]) for r in found)] == [1, 1, 2, 2, 2, 2, 1, 1]
    assert min(_minutes(r["window_end"]) for r in found) == 5
