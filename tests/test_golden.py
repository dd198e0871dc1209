"""Hand-computed cases: grid cells, one window of both ranked queries,
dirty lines, and replay rescaling."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions import lines as L
from cabflow.functions.timefmt import rescale_time
from cabflow.operators import enrich
from cabflow.plans import archive, lines as line_plans

UTC = dt.timezone.utc
TRIP_SCHEMA = ("trip_id bigint, medallion string, hack_license string, pickup_datetime timestamp, "
               "dropoff_datetime timestamp, trip_time_in_secs int, trip_distance double, pickup_longitude double, "
               "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, payment_type string, "
               "fare_amount double, surcharge double, mta_tax double, tip_amount double, tolls_amount double, "
               "total_amount double")

CELLS = [  # latitude, longitude, expected cell id (None when not finite), kept by the grid filter
    (41.474937, -74.913585, "1.1", True),
    (41.471937, -74.913585, "1.1", True),
    (40.75, -73.99, "155.162", True),
    (40.76, -73.98, "157.159", True),
    (40.77, -73.97, "159.157", True),
    (40.78, -73.96, "160.155", True),
    (40.79, -73.95, "162.153", True),
    (40.80, -73.94, "164.151", True),
    (40.75, -75.83717, "155.162", True),
    (42.199874, -73.99, "154.162", True),
    (41.4, -73.5, "236.17", True),
    (40.2, -73.5, "238.284", True),
    (40.126, -73.99, "156.300", True),
    (40.125, -73.99, "156.301", False),
    (40.75, -73.124, "300.162", True),
    (40.75, -73.122, "301.162", False),
    (0.0, 0.0, "14128.9224", False),
    (float("nan"), float("nan"), None, False),
]


def test_grid_cells(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in CELLS], "lat double, lng double")
    got = df.select(geo.cell_id(geo.grid_x(F.col("lat"), F.col("lng")), geo.grid_y(F.col("lat"), F.col("lng"))).alias("c"),
                    (geo.in_range(geo.grid_x(F.col("lat"), F.col("lng"))) &
                     geo.in_range(geo.grid_y(F.col("lat"), F.col("lng")))).alias("kept")).collect()
    assert [(r.c, r.kept) for r in got] == [(c, k) for _, _, c, k in CELLS]


PLACES = {"A": (40.75, -73.99), "A2": (40.7501, -73.9901), "B": (40.76, -73.98), "C": (40.77, -73.97),
          "D": (40.78, -73.96), "E": (40.79, -73.95), "F": (40.80, -73.94), "Z": (0.0, 0.0)}
ONE_WINDOW = [(1, "A", "B", 10, 0), (2, "A2", "B", 18, 2), (3, "B", "A", 6, 0), (4, "C", "B", 8, 1),
              (5, "C", "B", 11, 0), (6, "D", "C", 30, 0), (7, "E", "D", 7, 0), (8, "A", "F", 40, 0),
              (9, "Z", "A", 99, 0)]


def one_window_trips(spark):
    base = dt.datetime(2013, 1, 1, tzinfo=UTC)
    rows = []
    for n, frm, to, fare, tip in ONE_WINDOW:
        (plat, plng), (dlat, dlng) = PLACES[frm], PLACES[to]
        t = base + dt.timedelta(seconds=n)
        rows.append((n, "M", "H", t - dt.timedelta(minutes=5), t, 300, 1.0, plng, plat, dlng, dlat, "CRD",
                     float(fare), 0.0, 0.5, float(tip), 0.0, fare + tip + 0.5))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_one_window_routes(spark):
    res = archive.frequent_routes_from(one_window_trips(spark))
    windows = {r.window_start for r in res.collect()}
    assert len(windows) == 6
    first = res.where(F.col("window_start") == min(windows)).orderBy("rank").collect()
    assert [(r.route, r.total) for r in first] == [
        ("155.162;157.159", 2), ("159.157;157.159", 2), ("155.162;164.151", 1), ("157.159;155.162", 1),
        ("160.155;159.157", 1), ("162.153;160.155", 1)]
    assert (first[0].pickup_lat, first[0].pickup_lng) == (40.75, -73.99)


def test_one_window_areas(spark):
    res = archive.profitable_areas_from(one_window_trips(spark))
    first_start = res.agg(F.min("window_start")).first()[0]
    rows = res.where(F.col("window_start") == first_start).orderBy("rank").collect()
    assert [(r.area, r.empty_taxis, r.median_profit, r.profitability) for r in rows] == [
        ("157.159", 3, 6.0, 2.0), ("159.157", -1, 9.0, -9.0), ("155.162", -2, 20.0, -10.0), ("160.155", 0, 30.0, None)]


SAMPLE = ("AB12CD34,EF56AB78,2013-01-01 00:00:00,2013-01-01 00:02:00,120,0.9,-73.99,40.75,-73.98,40.76,"
          "CRD,10.0,0.5,0.5,2.0,0.0,13.0")


def _with_field(i, value):
    f = SAMPLE.split(",")
    f[i] = value
    return ",".join(f)


DIRTY = [  # made-up lines for the test: (line, expected class)
    ("", "short"), ("a,b", "short"),
    (SAMPLE + ",extra", "accepted"),
    (",".join(SAMPLE.split(",")[:16]), "rejected"),
    (",".join(SAMPLE.split(",")[:16]) + ",", "rejected"),
    (_with_field(11, "abc"), "rejected"),
    (_with_field(4, "12.0"), "rejected"),
    ("medallion,hack_license,pickup_datetime,dropoff_datetime,trip_time_in_secs,trip_distance,a,b,c,d,e,f,g,h,i,j,k",
     "rejected"),
    (_with_field(4, " 120"), "accepted"),
    (_with_field(2, "bad"), "rejected"),
    (_with_field(2, "1970-01-01 00:00:00"), "rejected"),
    (_with_field(2, "2013-02-30 00:00:00"), "rejected"),
    (_with_field(2, "2013-1-01 00:00:00"), "rejected"),
    (_with_field(0, "AB"), "accepted"),
    (SAMPLE + "\r", "accepted"),
    (_with_field(6, "NaN"), "accepted"),
    (_with_field(6, "1.0d"), "rejected"),
    (_with_field(4, "99999999999"), "rejected"),
    (SAMPLE + ",,,", "accepted"),
]


def test_dirty_lines(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(DIRTY)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: r.line_class for r in line_plans.classify(df).collect()}
    assert [got[i + 1] for i in range(len(DIRTY))] == [c for _, c in DIRTY]
    rejects = line_plans.trip_rejects_from(df).collect()
    assert all(r.reason for r in rejects)
    assert len(rejects) == sum(1 for _, c in DIRTY if c == "rejected")


def test_rescale_and_gaps(spark):
    def ts(s):
        return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)
    rows = [(1, ts("2013-01-01 00:00:00"), ts("2013-01-01 00:02:00")),
            (2, ts("2013-01-01 00:10:00"), ts("2013-01-01 00:32:00")),
            (3, ts("2012-12-31 23:59:30"), ts("2013-01-01 00:32:01")),
            (4, ts("2013-01-01 00:20:00"), ts("2013-01-01 00:31:00"))]
    df = spark.createDataFrame(rows, "trip_id bigint, p timestamp, d timestamp")
    o = df.where("trip_id = 1").select(F.col("p").alias("p0"), F.col("d").alias("d0"))
    got = (df.crossJoin(o).select("trip_id", rescale_time(F.col("p"), F.col("p0")).alias("rp"),
                                  rescale_time(F.col("d"), F.col("d0")).alias("rd")).orderBy("trip_id").collect())
    expect = [("00:00:00", "00:02:00"), ("00:00:10", "00:02:30"), ("23:59:59", "00:02:30"), ("00:00:20", "00:02:29")]
    assert [(r.rp.astimezone(UTC).strftime("%H:%M:%S"), r.rd.astimezone(UTC).strftime("%H:%M:%S")) for r in got] == expect
