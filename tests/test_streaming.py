"""Streams: whatever the order and the number of runs in which a log is read,
the result equals the batch SQL over all messages."""

import os

from pyspark.sql import functions as F

import compare
from cabflow.plans import messages, messages_sql
from cabflow.sources.transport import read_message_stream
from cabflow.streaming import ingest, live_maps, sinks, tables, windowed


JOBS = {"windowed_route_counts_stream": windowed.ROUTE_COUNTS_JOB, "profitable_areas_stream": windowed.PROFITABLE_AREAS_JOB,
        "frequent_routes_by_arrival": windowed.ROUTES_BY_ARRIVAL_JOB}


def _expected(data_root, name, cols):
    return compare.duck_rows(compare.duck(os.path.join(data_root, "sf0.001")), getattr(messages_sql, name.upper() + "_SQL"), cols)


def test_a_log_read_partition_by_partition_in_several_runs_equals_one_pass(spark, data_root, scratch_dir):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_messages.parquet"))
    stored, run_dir, jobs = os.path.join(scratch_dir, "trip_messages.parquet"), os.path.join(scratch_dir, "run"), list(JOBS.values())
    published = []
    on_rows = {job.name: lambda rows, version: published.append(version) for job in jobs}
    for part in ("part_no < 3", "part_no between 3 and 7 and pmod(msg_offset, 2) = 0", "part_no >= 3"):
        source.where(part).coalesce(1).write.mode("append").parquet(stored)
        stream = read_message_stream(spark, scratch_dir, max_files_per_trigger=1)
        windowed.start_windows(spark, stream, run_dir, jobs, on_rows=on_rows).awaitTermination()
        results = windowed.end_log(spark, run_dir, jobs, on_rows=on_rows)
    for name, result in zip(JOBS, results):
        cols, got = compare.spark_rows(result)
        want = _expected(data_root, name, cols)
        assert got == want, f"{name}: {compare.diff(got, want)}"
    # Nothing new: nothing is published again.
    count = len(published)
    windowed.start_windows(spark, read_message_stream(spark, scratch_dir), run_dir, jobs, on_rows=on_rows).awaitTermination()
    windowed.end_log(spark, run_dir, jobs, on_rows=on_rows)
    assert len(published) == count


def test_windows_wait_for_the_slowest_partition(spark, scratch_dir):
    # Made-up trips of two partitions, a minute apart.
    settings = ingest.StreamSettings(partitions=2, lateness_secs=60)
    clocks = windowed.Clocks(spark, scratch_dir, settings)
    store = windowed.WindowStore(spark, scratch_dir, windowed.ROUTE_COUNTS_JOB, clocks)

    def add(batch_id, part_no, *minutes):
        rows = spark.createDataFrame([(part_no, m, f"2013-01-01 00:{m:02}:00", "1.1;1.2", "accepted", True) for m in minutes],
                                     "part_no int, msg_offset bigint, t string, route string, status string, in_grid boolean")
        places = {c: F.lit(0.0) for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")}
        rows = rows.withColumns({"dropoff_datetime": F.col("t").cast("timestamp"), "arrival_ts": F.col("t").cast("timestamp"), **places})
        clocks.advance(rows, batch_id)
        found = store.add(rows, batch_id)
        return None if found is None else sorted({(r.window_end.minute, r.total) for r in found.collect()})

    assert add(0, 0, 1, 10) is None
    assert add(1, 1, 2) == []
    assert add(2, 1, 9) == [(1, 1), (2, 1)]
    # A trip for a window that has closed makes a new version of that window only.
    assert add(3, 0, 2) == [(2, 2)]
    assert {(r.window_end.minute, r.total) for r in store.results().collect()} == {(1, 1), (2, 2)}
    store.end_log()
    assert store.results().agg(F.sum("total")).first()[0] == 6 * 5


def test_seen_messages_are_kept_as_ranges(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "FULL_EVERY", 3)
    seen = ingest.SeenMessages(spark, scratch_dir)

    def read(batch_id, offsets):
        batch = spark.createDataFrame([(0, o) for o in offsets], "part_no int, msg_offset bigint")
        new = sorted(r.msg_offset for r in seen.new_in(batch, batch_id).collect())
        seen.add(seen.new_in(batch, batch_id), batch_id)
        return new

    assert read(0, [*range(50, 150), 60, 200]) == [*range(50, 150), 200]
    assert read(1, range(100, 201)) == list(range(150, 200))
    assert read(2, range(99_990, 100_010)) == list(range(99_990, 100_010))
    # A batch that is tried again finds the same messages.
    assert read(2, range(99_990, 100_010)) == list(range(99_990, 100_010))
    for batch_id in range(3, 7):
        assert read(batch_id, [60, 1000 + batch_id]) == [1000 + batch_id]
    kept = {r.block: [tuple(x) for x in r.ranges] for r in seen.table.before(7).collect()}
    assert kept == {0: [(50, 200), (1003, 1006), (99_990, 99_999)], 1: [(100_000, 100_009)]}


def test_an_empty_log_gives_empty_results(spark, data_root, scratch_dir):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_messages.parquet"))
    source.limit(0).write.parquet(os.path.join(scratch_dir, "trip_messages.parquet"))
    for query in (messages.latest_snapshot_sink, messages.frequent_routes_stream, messages.consume_trip_feed, messages.message_source):
        assert query(spark, scratch_dir).count() == 0


def test_snapshots_never_go_back(spark, scratch_dir):
    rows = lambda *ends: spark.sql("SELECT timestamp '2013-01-01' + make_interval(0, 0, 0, 0, 0, t) AS window_end, t FROM (SELECT explode(array(%s)) AS t)"
                                   % ", ".join(map(str, ends)))
    shown = lambda: [r.t for r in sinks.read_snapshot(spark, scratch_dir, rows(1).schema).collect()]
    assert shown() == [] and sinks.replace_snapshot(spark, rows(3, 5), scratch_dir, 1) and shown() == [5]
    assert not sinks.replace_snapshot(spark, rows(4), scratch_dir, 2) and shown() == [5]
    assert not sinks.replace_snapshot(spark, rows(4).limit(0), scratch_dir, 3) and sinks.replace_snapshot(spark, rows(6), scratch_dir, 4) and shown() == [6]


def test_the_consumer_publishes_both_queries_and_exposes_them(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = messages.consume_trip_feed(spark, folder)
    for kind, sql, label in (("routes", messages_sql.FREQUENT_ROUTES_STREAM_SQL, "route"), ("areas", messages_sql.PROFITABLE_AREAS_STREAM_SQL, "area")):
        got = compare.spark_rows(found.where(F.col("query") == kind).select("window_start", "rank", "label"))[1]
        assert got == compare.duck_rows(compare.duck(folder), f"SELECT window_start, rank, {label} AS label FROM ({sql})", ["window_start", "rank", "label"])
    assert spark.table("feed_features").count() == found.count() == spark.table("feed_frequent_routes").count() + spark.table("feed_profitable_areas").count()
    assert spark.table("feed_trips").where("in_grid").count() > 0


def test_rejects_and_late_trips_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rejects, valid = messages.stream_rejects(spark, folder), messages.message_key_counts(spark, folder).agg(F.sum("messages"), F.sum("valid")).first()
    assert rejects.count() == valid[0] - valid[1] and rejects.where("reason is null").count() == 0
    assert messages.late_trip_drops(spark, folder).count() == 0
    late = messages.late_trip_drops(spark, folder, lateness_secs=0)
    assert 0 < late.agg(F.sum("late_messages")).first()[0]


def test_live_maps_survive_a_failed_refresh_and_a_split_log(spark, data_root, scratch_dir, monkeypatch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_messages.parquet"))
    stored, run_dir = os.path.join(scratch_dir, "trip_messages.parquet"), os.path.join(scratch_dir, "run")
    source.where("part_no < 3").coalesce(1).write.parquet(stored)
    draw, calls = live_maps.draw_maps, []

    def fail_once(trips):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made-up failure")
        return draw(trips)

    monkeypatch.setattr(live_maps, "draw_maps", fail_once)
    live_maps.keep_live_maps(spark, scratch_dir, run_dir, every=None, pause_secs=0)
    # Later files bring other partitions of the same hours; the first of them fails once.
    source.where("part_no >= 3").repartition(2, "part_no").write.mode("append").parquet(stored)
    live_maps.keep_live_maps(spark, scratch_dir, run_dir, every=None, max_files_per_trigger=1, pause_secs=0)
    cols, got = compare.spark_rows(live_maps.refreshes(spark, run_dir))
    assert len(calls) == 4
    assert got == compare.duck_rows(compare.duck(os.path.join(data_root, "sf0.001")), messages_sql.REFRESH_LIVE_MAPS_SQL, cols)
    assert [r["shown"] for r in live_maps.live_maps(spark, run_dir).collect()] == [0, 0]
