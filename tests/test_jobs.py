"""Jobs that write: what they publish, what they report as left out, and repeated runs."""

import gzip
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import compare
from cabflow.functions.lines import TRIP_FIELDS
from cabflow.operators.outputs import line_string_geojson, point_geojson
from cabflow.plans import feed, files, lines, messages
from cabflow.sources import transport

#: Made-up trip lines for the test.
LINE = "{},H1,2013-01-01 00:00:00,2013-01-01 00:0{}:00,120,1.5,-73.98,40.75,-73.97,40.76,CSH,7.5,0.5,0.5,1.0,0.0,9.5"


def _archive(spark, folder):
    """Three made-up trips out of order, one of them with a comma in a text field."""
    texts = [(3, LINE.format("CCCC3", 3)), (1, LINE.format("AB", 1)), (2, LINE.format("BBBB2", 2))]
    parsed = lines.parse_trips_from(spark.createDataFrame(texts, "line_no bigint, line string").withColumn("file_name", F.lit("f")))
    trips = parsed.withColumnRenamed("line_no", "trip_id").select("trip_id", *TRIP_FIELDS)
    trips = trips.withColumn("hack_license", F.when(F.col("trip_id") == 2, "a,b").otherwise(F.col("hack_license")))
    trips.write.parquet(os.path.join(folder, "trip_records.parquet"))


def test_export_writes_every_line_and_reports_the_rest(spark, scratch_dir):
    _archive(spark, scratch_dir)
    out = os.path.join(scratch_dir, "out")
    exported = feed.export_trip_csv(spark, scratch_dir, out)
    assert sorted(r["trip_id"] for r in exported.collect()) == [1, 3]
    written = "".join(gzip.open(os.path.join(out, "lines", name), "rt").read()
                      for name in sorted(os.listdir(os.path.join(out, "lines"))) if name.endswith(".gz"))
    assert written.splitlines() == [r["line"] for r in exported.orderBy("trip_id").collect()]
    assert [r["trip_id"] for r in spark.read.parquet(os.path.join(out, "not_written")).collect()] == [2]


def test_archive_messages_are_published_in_order(spark, scratch_dir):
    _archive(spark, scratch_dir)
    out = os.path.join(scratch_dir, "out")
    sent = feed.message_sink(spark, scratch_dir, out)
    assert {(r["trip_id"], r["msg_key"]) for r in sent.collect()} == {(1, "AB"), (3, "CCCC")}
    stored = os.path.join(out, "messages")
    written = sorted(os.path.join(d, name) for d, _, names in os.walk(stored) for name in names if name.endswith(".parquet"))
    in_file_order = [i for path in written for i in pq.read_table(path, partitioning=None)["trip_id"].to_pylist()]
    assert in_file_order == [1, 3]
    assert [r["trip_id"] for r in spark.read.parquet(os.path.join(out, "not_sent")).collect()] == [2]


def test_feed_publishes_messages_rejects_and_progress(spark, scratch_dir):
    rows = [("a", 1, LINE.format("AAAA1", 2)), ("a", 2, "not a trip"), ("a", 3, "x"), ("b", 1, LINE.format("BBBB1", 4))]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(
        os.path.join(scratch_dir, "trip_lines.parquet"))
    out = os.path.join(scratch_dir, "out")
    sent = feed.publish_trip_feed(spark, scratch_dir, out).orderBy("trip_seq").collect()
    # Two minutes between drop-offs, 60 times as fast.
    assert [(r["trip_seq"], r["msg_key"], r["gap_ms"]) for r in sent] == [(1, "AAAA", 0), (2, "BBBB", 2000)]
    assert sent[1]["msg_value"].split(",")[3] == "2013-01-01 00:02:02"
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r["file_name"], r["line_no"]) for r in rejects] == [("a", 2)] and rejects[0]["reason"]
    assert spark.read.parquet(os.path.join(out, "progress")).first()["trips_sent"] == 2


def test_a_stopped_publisher_goes_on_without_gaps_or_repeats(spark, scratch_dir, monkeypatch):
    rows = [("a", i, LINE.format(f"AAA{i}", i)) for i in range(1, 8)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(os.path.join(scratch_dir, "trip_lines.parquet"))
    out, send, sent = os.path.join(scratch_dir, "out"), transport.write_messages, []

    def stop_at_third(part, path, *rest):
        send(part, path, *rest)
        sent.append(os.path.basename(os.path.dirname(path)))
        if len(sent) == 3:
            raise RuntimeError("made-up stop after sending, before the range is logged")

    monkeypatch.setattr(transport, "write_messages", stop_at_third)
    with pytest.raises(RuntimeError):
        feed.publish_trip_feed(spark, scratch_dir, out, range_size=2)
    found = feed.publish_trip_feed(spark, scratch_dir, out, range_size=2)
    assert sorted((r.trip_seq, r.msg_key) for r in found.collect()) == [(i, f"AAA{i}") for i in range(1, 8)]
    assert [int(name[6:]) for name in sent] == [0, 1, 2, 3]
    assert feed.publish_trip_feed(spark, scratch_dir, out, range_size=2).count() == 7 and len(sent) == 4


def test_a_file_sent_again_replaces_its_trips_and_rejects(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")

    def ingest(**texts):
        rows = [(name, 1, gzip.compress(text.encode())) for name, text in texts.items()]
        files.run_ingest(spark, spark.createDataFrame(rows, "file_name string, part_seq int, chunk binary"), table)
        return [sorted((r["file_name"], r["line_no"]) for r in read(spark, table).collect())
                for read in (files.ingested_trips, files.ingested_rejects)]

    good = LINE.format("AAAA1", 1)
    assert ingest(a=f"{good}\nnot a trip\n", b=f"{good}\nbad line\n") == [[("a", 1), ("b", 1)], [("a", 2), ("b", 2)]]
    assert ingest(a=f"{good}\n{good}\n") == [[("a", 1), ("a", 2), ("b", 1)], [("b", 2)]]
    assert ingest(b="") == [[("a", 1), ("a", 2)], []]


def test_a_named_run_goes_on_where_it_stopped(spark, data_root, scratch_dir):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_messages.parquet"))
    stored, run = os.path.join(scratch_dir, "trip_messages.parquet"), os.path.basename(scratch_dir)
    log.where("part_no < 4").write.parquet(stored)
    first = messages.stream_trip_ingest(spark, scratch_dir, run).count()
    log.where("part_no >= 4").write.mode("append").parquet(stored)
    cols, whole = compare.spark_rows(messages.stream_trip_ingest(spark, scratch_dir, run))
    assert 0 < first < len(whole)
    assert whole == compare.spark_rows(messages.stream_trip_ingest(spark, os.path.join(data_root, "sf0.001")))[1]


def test_map_features_put_longitude_first(spark):
    row = spark.sql("SELECT 40.5D AS a, -73.5D AS b, 41.0D AS c, -74.0D AS d").select(
        point_geojson("a", "b").alias("point"), line_string_geojson("a", "b", "c", "d").alias("line")).first()
    assert json.loads(row["point"]) == {"type": "Point", "coordinates": [-73.5, 40.5]}
    assert json.loads(row["line"]) == {"type": "LineString", "coordinates": [[-73.5, 40.5], [-74.0, 41.0]]}
