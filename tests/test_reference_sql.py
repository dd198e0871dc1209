"""Every query with reference SQL returns the same rows as DuckDB running it."""

import importlib
import json
import os

import pytest

import compare
from cabflow.plans import archive, archive_sql

CASES = []
for module, names in {
    "archive": ["enrich_trips", "out_of_grid_trips", "mirrored_points", "trip_windows", "window_trip_counts",
                "route_counts", "frequent_routes", "daily_top_routes", "top_routes_overall",
                "top_route_persistence", "pickup_counts", "area_flows", "area_median_profit", "areas_north_to_south",
                "area_profitability", "profitable_areas", "cell_census", "top_areas_overall"],
    "lines": ["parse_trips", "drop_short_lines", "line_quality_by_file", "out_of_order_lines", "feed_anchor",
              "feed_progress", "frequent_routes_from_files", "profitable_areas_from_files"],
    "feed": ["rescale_trip_times", "arrival_gaps"],
    "messages": ["message_source", "stream_trip_ingest", "message_key_counts", "message_lateness",
                 "windowed_route_counts_stream", "windowed_area_stats_stream", "frequent_routes_stream",
                 "profitable_areas_stream", "latest_snapshot_sink", "frequent_routes_by_arrival",
                 "profitable_areas_by_arrival", "stream_late_windows", "refresh_live_maps"],
    "fleet": ["idle_taxis", "shared_vehicle_ids"],
    "corrections": ["clean_trip_archive", "restate_top_routes"],
}.items():
    for name in names:
        CASES.append((module, name))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql(spark, data_root, folder_name, module, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.exists(os.path.join(folder, "trip_records.parquet")):
        pytest.skip("no trip tables in this folder")
    plan = importlib.import_module(f"cabflow.plans.{module}")
    sql = getattr(importlib.import_module(f"cabflow.plans.{module}_sql"), name.upper() + "_SQL")
    cols, got = compare.spark_rows(getattr(plan, name)(spark, folder))
    want = compare.duck_rows(compare.duck(folder), sql, cols)
    assert got == want, compare.diff(got, want)


@pytest.mark.parametrize("name,exact", [("area_median_profit_approx", "AREA_MEDIAN_PROFIT_SQL"), ("profitable_areas_approx", "PROFITABLE_AREAS_SQL")])
def test_approximate_medians_of_small_groups_are_exact(spark, data_root, name, exact):
    folder = os.path.join(data_root, "sf0.001")
    cols, got = compare.spark_rows(getattr(archive, name)(spark, folder))
    assert got == compare.duck_rows(compare.duck(folder), getattr(archive_sql, exact), cols)


def test_map_features_stand_for_the_ranked_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for features, ranked, label, place in (
            (archive.route_segments, archive.frequent_routes, "route",
             lambda r: {"type": "LineString", "coordinates": [[r.pickup_lng, r.pickup_lat], [r.dropoff_lng, r.dropoff_lat]]}),
            (archive.area_markers, archive.profitable_areas, "area", lambda r: {"type": "Point", "coordinates": [r.lng, r.lat]})):
        want = {(r.window_start, r["rank"]): (r[label], place(r)) for r in ranked(spark, folder).collect()}
        assert {(r.window_start, r["rank"]): (r[label], json.loads(r.geometry)) for r in features(spark, folder).collect()} == want
