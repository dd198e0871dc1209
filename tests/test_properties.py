"""Properties: encode then parse is the identity; window membership; sums;
bucketed ordered scans equal a plain window."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabflow.functions import lines as L
from cabflow.operators import ordering
from cabflow.plans import archive, feed
from cabflow.plans import lines as line_plans

UTC = dt.timezone.utc
FIELD_TYPES = ("medallion string, hack_license string, pickup_datetime timestamp, dropoff_datetime timestamp, "
               "trip_time_in_secs int, trip_distance double, pickup_longitude double, pickup_latitude double, "
               "dropoff_longitude double, dropoff_latitude double, payment_type string, fare_amount double, "
               "surcharge double, mta_tax double, tip_amount double, tolls_amount double, total_amount double")

text = st.text(st.characters(blacklist_characters=",\r\n", blacklist_categories=("Cs",)), max_size=12)
num = st.floats(allow_nan=True, allow_infinity=True, width=64)
when = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)).map(
    lambda d: d.replace(microsecond=0, tzinfo=UTC))
trip = st.tuples(text, text, when, when, st.integers(-2**31, 2**31 - 1), num, num, num, num, num, text,
                 num, num, num, num, num, num)


@settings(max_examples=5, deadline=None)
@given(st.lists(trip, min_size=1, max_size=30))
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, FIELD_TYPES).withColumn("trip_id", F.monotonically_increasing_id())
    encoded = feed.export_lines_from(df)
    parsed = line_plans.accepted_trips(encoded.select(F.lit("f").alias("file_name"),
                                                      F.col("trip_id").alias("line_no"), "line"))
    assert parsed.count() == df.count()
    back = parsed.select(*L.TRIP_FIELDS).collect()
    orig = df.select(*L.TRIP_FIELDS).collect()
    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(key, back), key=repr) == sorted(map(key, orig), key=repr)


def test_each_trip_in_six_windows_and_sums(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tw = archive.trip_windows(spark, folder)
    per_trip = tw.groupBy("trip_id").count()
    assert per_trip.where("count != 6").count() == 0
    counts = archive.route_counts(spark, folder).groupBy("window_start").agg(F.sum("total").alias("s"))
    sizes = archive.window_trip_counts(spark, folder).select("window_start", "trips")
    assert counts.join(sizes, "window_start").where("s != trips").count() == 0
    assert counts.count() == sizes.count()
    flows = archive.pickup_counts(spark, folder).groupBy("window_start").agg(F.sum("pickups").alias("p"))
    assert flows.join(sizes, "window_start").where("p != trips").count() == 0


def test_profitable_areas_are_top_of_profitability(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cands = archive.area_profitability(spark, folder)
    w = Window.partitionBy("window_start").orderBy(F.col("profitability").desc_nulls_last(), "area")
    top = cands.withColumn("rank", F.row_number().over(w)).where("rank <= 10").select("window_start", "rank", "area")
    got = archive.profitable_areas(spark, folder).select("window_start", "rank", "area")
    assert top.exceptAll(got).count() == 0 and got.exceptAll(top).count() == 0


def test_bucketed_scans_equal_plain_windows(spark):
    rows = [(f"f{i % 3}", i, float((i * 37) % 101)) for i in range(1, 400)]
    rows += [("f0", 1000, None), ("f1", 1001, 5.0)]  # a null value and a late small value
    df = spark.createDataFrame(rows, "p string, o bigint, v double")
    b = df.withColumn("_bucket", F.floor(F.col("o") / 17))
    w = Window.partitionBy("p").orderBy("o")
    plain = (df.withColumn("mx", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("pv", F.lag("v").over(w)).withColumn("sq", F.row_number().over(w)))
    got = ordering.running_max_before(b, ["p"], [F.col("o")], "v", "_bucket", "mx")
    got = ordering.previous_value(got, ["p"], [F.col("o")], "v", "_bucket", "pv")
    got = ordering.dense_sequence(got, ["p"], [F.col("o")], "_bucket", "sq").drop("_bucket")
    cols = ["p", "o", "v", "mx", "pv", "sq"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(
        map(tuple, plain.select(*cols).collect()), key=repr)


def test_one_far_key_leaves_the_buckets_even(spark):
    df = spark.range(10_000).unionAll(spark.createDataFrame([(10**15,), (None,)], "id bigint"))
    for target in (1000, 20):
        buckets = ordering.with_numeric_bucket(df, F.col("id"), target)
        sizes = [r["count"] for r in buckets.groupBy("_bucket").count().collect()]
        assert max(sizes) <= 400 and len(sizes) >= 10_000 / 400
        before = F.lag("_bucket").over(Window.orderBy("id"))
        assert buckets.withColumn("before", before).where("before > _bucket").count() == 0
    assert ordering.with_numeric_bucket(df.limit(0), F.col("id")).columns == ["id", "_bucket"]
