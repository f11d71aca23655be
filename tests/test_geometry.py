"""Tests comparing distance joins, connected components, track simplification and map tiles with brute-force results."""

import json
import math
import random

import pytest

from signalbox.jobs import exports
from signalbox.operators import simplify, stations, tracks
from signalbox.operators.components import connected_components
from signalbox.operators.progress import (
    CALLS_PER_SLICE,
    deduplicate_segments,
    build_trip_segments,
    snap_to_paths,
)
from signalbox.operators.proximity import join_stops_within
from signalbox.plans import live, movement
from signalbox.plans.shared_sql import RUNS_CTE
from signalbox.schemas import RUN_KEY
from signalbox.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    great_circle_m,
    group_rows,
    records,
    query_records,
    read_table_rows,
    to_sorted_tuples,
)

FIX_SCHEMA = "train_id string, timestamp bigint, trip_id string, start_date string, latitude double, longitude double"


def test_distance_join_finds_each_pair_once_at_poles_antimeridian_and_equator(spark):
    rng = random.Random(3)

    def generate_points() -> list[tuple[float, float]]:
        polar = [
            (rng.choice([-1, 1]) * (90 - rng.random() / 50), rng.uniform(-180, 180))
            for _ in range(150)
        ]
        antimeridian = [
            (60 + rng.random() / 30, rng.choice([-1, 1]) * (180 - rng.random() / 30))
            for _ in range(150)
        ]
        return [
            *polar,
            *antimeridian,
            *((rng.uniform(-0.02, 0.02), rng.uniform(-0.02, 0.02)) for _ in range(150)),
        ]

    points = generate_points()
    stop_coords = generate_points()
    stops = make_df(
        spark,
        "stop_lat double, stop_lon double",
        [*stop_coords, (None, 0.0), (math.nan, 0.0), (91.0, 0.0)],
    )
    pairs = join_stops_within(
        make_df(spark, "latitude double, longitude double", points), stops, 700
    )
    expected = [
        (*a, *b, distance_m)
        for a in points
        for b in stop_coords
        if (distance_m := great_circle_m(*a, *b)) <= 700
    ]
    assert len(expected) > 3000
    assert_same_rows(pairs, expected)


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1200)]
    labels = records(
        connected_components(
            make_df(
                spark, "a int, b int", [*chain, *star, (-1, -2), (-2, -1), (-9, -9)]
            )
        )
    )
    members = sorted(
        sorted(row["node"] for row in group)
        for group in group_rows(labels, "component").values()
    )
    assert members == [[-2, -1], list(range(401)), list(range(1000, 1200))]


def test_dense_stops_cluster_into_one_complex_without_pairwise_join(spark):
    rng = random.Random(5)
    dense_stops = [
        (f"{n:05d}", "1", None, 10 + rng.random() / 200, 10 + rng.random() / 200)
        for n in range(30_000)
    ]
    result = stations.cluster_interchanges(
        make_df(spark, "stops", [*dense_stops, ("far", "2", None, 10.0079, 10.002)])
    )
    assert to_sorted_tuples(result.select("complex_stop_id", "stops").distinct()) == [
        ("00000", 30_000),
        ("far", 1),
    ]


def test_position_on_out_and_back_path_snaps_to_outbound_leg(spark):
    stops = make_df(
        spark, "stops", [("a", "1", None, 47.31, 8.52), ("b", "1", None, 47.37, 8.61)]
    )
    stop_times = make_df(
        spark,
        "stop_times",
        [("t", "1", n, stop, None, None) for n, stop in enumerate("bab")],
    )
    fixes = make_df(
        spark,
        FIX_SCHEMA,
        [
            ("A", n, "t", None, 47.311 + n / 1000, 8.52 + n * 0.0015)
            for n in range(1, 59)
        ],
    )
    snapped = snap_to_paths(fixes, build_trip_segments(stop_times, stops))
    assert snapped.filter("along_m <= path_m / 2").count() == 58


def test_very_long_trip_does_not_drop_repeated_segments_from_any_trip(spark):
    stops = make_df(
        spark, "stops", [("a", "1", None, 47.31, 8.52), ("b", "1", None, 47.37, 8.61)]
    )
    routes = {"short": "bab", "shuttle": "ab" * CALLS_PER_SLICE}
    stop_times = [
        (trip, "1", n, stop, None, None)
        for trip, route in routes.items()
        for n, stop in enumerate(route)
    ]
    segments = build_trip_segments(make_df(spark, "stop_times", stop_times), stops)
    assert to_sorted_tuples(segments.groupBy("trip_id").count()) == [
        ("short", 2),
        ("shuttle", 2 * CALLS_PER_SLICE - 1),
    ]
    assert to_sorted_tuples(
        deduplicate_segments(segments).select("trip_id", "from_m")
    ) == [("short", 0), ("shuttle", 0)]


def douglas_peucker(points: list[complex], low: int, high: int) -> set[int]:
    def distance_to_segment(index: int) -> float:
        segment = points[high] - points[low]
        offset = points[index] - points[low]
        return (
            abs(offset - segment * min(1, max(0, (offset / segment).real)))
            if segment
            else abs(offset)
        )

    farthest = max(range(low + 1, high), key=distance_to_segment, default=None)
    if farthest is None or distance_to_segment(farthest) <= 50:
        return {low, high}
    return douglas_peucker(points, low, farthest) | douglas_peucker(
        points, farthest, high
    )


def expected_corners(folder: str) -> list[tuple]:
    expected = []
    for (train, trip, date), run in group_rows(
        query_records(folder, f"WITH {RUNS_CTE} FROM runs ORDER BY timestamp"), *RUN_KEY
    ).items():
        scale = math.cos(math.radians(run[0]["latitude"]))
        points = [
            complex(111_195 * fix["longitude"] * scale, 111_195 * fix["latitude"])
            for fix in run
        ]
        for seq, index in enumerate(
            sorted(douglas_peucker(points, 0, len(run) - 1)), 1
        ):
            fix = run[index]
            expected.append(
                (
                    train,
                    fix["timestamp"],
                    trip,
                    date,
                    seq,
                    len(run),
                    fix["latitude"],
                    fix["longitude"],
                )
            )
    return expected


def test_track_simplify_matches_douglas_peucker(spark, folder):
    assert_same_rows(movement.track_simplify(spark, folder), expected_corners(folder))


@pytest.fixture
def tiny_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_simplify_tracks_handles_runs_exceeding_task_and_batch_size(
    spark, odd_folder, tiny_arrow_batches
):
    runs = tracks.run_fixes(read_table(spark, odd_folder, "vehicle_reports"))
    assert_same_rows(
        simplify.simplify_tracks(runs, max_task_fixes=9), expected_corners(odd_folder)
    )


def test_geojson_tiles_contain_trains_sorted_by_id(spark, folder):
    tiles: dict[tuple, list[dict]] = {}
    for train in sorted(
        read_table_rows(folder, "stored_positions"), key=lambda row: row["train_id"]
    ):
        latitude = train["latitude"]
        longitude = train["longitude"]
        if abs(latitude) <= 85 and -180 <= longitude < 180:
            mercator_y = math.asinh(math.tan(math.radians(latitude)))
            tile = int(1024 * (longitude + 180) / 360), int(
                512 * (1 - mercator_y / math.pi)
            )
            properties = {
                key: train[key]
                for key in ("train_id", "trip_id", "timestamp")
                if train[key] is not None
            }
            geometry = {"type": "Point", "coordinates": [longitude, latitude]}
            tiles.setdefault(tile, []).append(
                {"type": "Feature", "geometry": geometry, "properties": properties}
            )
    documents = to_sorted_tuples(live.live_map_export(spark, folder))
    assert len(documents) == len(tiles)
    for x, y, train_count, latest_timestamp, geojson in documents:
        times = [
            feature["properties"]["timestamp"]
            for feature in tiles[x, y]
            if "timestamp" in feature["properties"]
        ]
        assert json.loads(geojson) == {
            "type": "FeatureCollection",
            "features": tiles[x, y],
        }
        assert (train_count, latest_timestamp) == (
            len(tiles[x, y]),
            max(times, default=None),
        )


def test_map_export_writes_geojson_to_tile_path(spark, odd_folder, tmp_path):
    for document in records(
        exports.export_live_map(
            read_table(spark, odd_folder, "stored_positions"), str(tmp_path)
        )
    ):
        assert (
            tmp_path / f"10/{document['tile_x']}/{document['tile_y']}.geojson"
        ).read_text("utf-8") == document["geojson"]
