"""Model tests: holdout accuracy, absence of data leakage, and recovery of synthetic ground truth."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalbox.models import busyness, day_profiles, remaining_time
from signalbox.models.line_inference import predict_holdout_lines
from signalbox.operators import tracks
from signalbox.plans import models
from signalbox.plans.shared_sql import (
    FIXES_CTE,
    LINES_CTE,
    RUNS_CTE,
    TIMEZONES_CTE,
    wall_clock,
)
from signalbox.schemas import RUN_KEY
from signalbox.sources.tables import read_tables
from tests.support import (
    T0,
    assert_same_rows,
    at,
    make_df,
    great_circle_m,
    group_rows,
    records,
    seconds,
    query_records,
    write_tables,
)

HOUR = dt.timedelta(hours=1)


def get_archive_time_range(folder: str) -> tuple[dt.datetime, dt.datetime]:
    return tuple(
        query_records(
            folder, "SELECT min(proctime), max(proctime) FROM vehicle_reports"
        )[0].values()
    )


def load_runs(folder: str) -> dict[tuple, list[dict]]:
    return group_rows(
        query_records(
            folder,
            f"WITH {RUNS_CTE}, {LINES_CTE} FROM runs LEFT JOIN lines USING (route_id) ORDER BY timestamp",
        ),
        *RUN_KEY,
    )


def test_forecast_outperforms_per_line_mean_baseline(spark, folder, sample_folder):
    start, end = (
        timestamp.replace(minute=0, second=0, microsecond=0)
        for timestamp in get_archive_time_range(folder)
    )
    cutoff = end - 24 * HOUR
    hourly_sql = f"""WITH {LINES_CTE}
                 SELECT feed_id, line_id, date_trunc('hour', proctime) AS start, count(DISTINCT train_id) AS trains
                 FROM vehicle_reports JOIN lines USING (route_id) WHERE train_id IS NOT NULL GROUP BY ALL"""
    expected, baseline_errors = [], []
    for line_key, rows in group_rows(
        query_records(folder, hourly_sql), "feed_id", "line_id"
    ).items():
        train_counts = {row["start"]: row["trains"] for row in rows}
        mean = sum(count for hour, count in train_counts.items() if hour < cutoff) / (
            (cutoff - start) / HOUR
        )
        for hour in (cutoff + n * HOUR for n in range(24 if mean else 0)):
            expected.append((*line_key, hour, train_counts.get(hour, 0)))
            baseline_errors.append(abs(mean - train_counts.get(hour, 0)))
    forecast = records(models.line_busyness_forecast(spark, folder))
    assert_same_rows([list(row.values())[:4] for row in forecast], expected)
    assert all(0 <= row["predicted"] < math.inf for row in forecast)
    if folder == sample_folder:
        assert sum(
            abs(row["predicted"] - row["actual"]) for row in forecast
        ) <= 0.8 * sum(baseline_errors)


def test_forecast_ignores_holdout_reports(spark, sample_folder):
    reports_df, *timetable_dfs = read_tables(
        spark, sample_folder, "vehicle_reports", "routes", "agencies"
    )
    cutoff = (
        get_archive_time_range(sample_folder)[1].replace(
            minute=0, second=0, microsecond=0
        )
        - 24 * HOUR
    )
    modified_df = reports_df.withColumn(
        "train_id",
        F.expr(f"if(proctime >= TIMESTAMP_NTZ '{cutoff}', 'same', train_id)"),
    )
    assert_same_rows(
        *(
            busyness.forecast_holdout(df, *timetable_dfs).drop("actual")
            for df in (reports_df, modified_df)
        )
    )


def test_remaining_time_halves_median_baseline_error(spark, folder, sample_folder):
    cutoff = seconds(get_archive_time_range(folder)[1]) - 86_400
    runs = load_runs(folder)
    remaining_by_run = {
        key: [
            (fix["timestamp"], run[-1]["timestamp"] - fix["timestamp"]) for fix in run
        ]
        for key, run in runs.items()
    }
    expected = [
        (key[0], timestamp, *key[1:], remaining_s)
        for key, fixes in remaining_by_run.items()
        if fixes[0][0] >= cutoff
        for timestamp, remaining_s in fixes
    ]
    predictions = records(models.remaining_time_model(spark, folder))
    assert_same_rows([list(row.values())[:5] for row in predictions], expected)
    assert all(0 <= row["predicted_s"] < math.inf for row in predictions)
    if folder == sample_folder:
        median = statistics.median(
            remaining_s
            for fixes in remaining_by_run.values()
            if fixes[-1][0] < cutoff
            for _, remaining_s in fixes
        )
        model_error = sum(
            abs(row["predicted_s"] - row["actual_s"]) for row in predictions
        )
        assert model_error <= 0.5 * sum(
            abs(median - row["actual_s"]) for row in predictions
        )


def test_remaining_time_does_not_use_future_fixes(spark, sample_folder):
    reports_df, *timetable_dfs = read_tables(
        spark, sample_folder, "vehicle_reports", "stop_times", "stops"
    )
    end = seconds(get_archive_time_range(sample_folder)[1])
    runs_df = tracks.run_fixes(reports_df)
    history_filter = F.col("timestamp") < end - 3000
    full_df, truncated_df = (
        remaining_time.predict_holdout_remaining_time(
            df, *timetable_dfs, F.lit(end - 86_400)
        )
        for df in (runs_df, runs_df.filter(history_filter))
    )
    assert_same_rows(
        full_df.filter(history_filter).drop("actual_s"), truncated_df.drop("actual_s")
    )


def test_remaining_time_distinguishes_elapsed_times_over_24_hours(spark):
    hours, cutoff = (0, 25, 30, 40), T0 + 50 * 3600
    start_times = {f"past-{n}": T0 for n in range(5)} | {"new": cutoff}
    schema = "train_id string, timestamp bigint, trip_id string, start_date string, latitude double, longitude double"
    fixes = [
        (train, start + h * 3600, "t", "20250403", 1.0, 2.0)
        for train, start in start_times.items()
        for h in hours
    ]
    empty_timetable_dfs = make_df(spark, "stop_times", []), make_df(spark, "stops", [])
    predictions_df = remaining_time.predict_holdout_remaining_time(
        make_df(spark, schema, fixes), *empty_timetable_dfs, F.lit(cutoff)
    )
    assert_same_rows(
        predictions_df.select("train_id", "predicted_s"),
        [("new", (40 - h) * 3600.0) for h in hours],
    )


def test_lines_are_inferred_from_positions(spark, folder, sample_folder):
    cutoff = seconds(get_archive_time_range(folder)[1]) - 86_400
    runs = load_runs(folder)
    labels = {
        key: next(
            (fix["line_id"] for fix in reversed(run) if fix["line_id"] is not None),
            None,
        )
        for key, run in runs.items()
    }
    training_keys = {
        key
        for key, run in runs.items()
        if labels[key] is not None and run[0]["timestamp"] < cutoff
    }
    predictions = records(models.line_inference(spark, folder))
    assert_same_rows(
        [list(row.values())[:4] for row in predictions],
        [(*key, labels[key]) for key in runs.keys() - training_keys],
    )
    assert {row["predicted_line"] for row in predictions} <= {
        labels[key] for key in training_keys
    }
    if folder == sample_folder:
        assert (
            statistics.mean(
                row["predicted_line"] == row["actual_line"]
                for row in predictions
                if row["actual_line"]
            )
            >= 0.85
        )


def test_line_inference_ignores_route_ids_of_holdout_runs(spark, sample_folder):
    reports_df, routes_df = read_tables(
        spark, sample_folder, "vehicle_reports", "routes"
    )
    runs_df = tracks.run_fixes(reports_df, "route_id")
    cutoff = seconds(get_archive_time_range(sample_folder)[1]) - 86_400
    masked_df = runs_df.withColumn(
        "route_id", F.when(F.col("timestamp") < cutoff + 7200, F.col("route_id"))
    )
    assert_same_rows(
        *(
            predict_holdout_lines(df, routes_df, F.lit(cutoff)).drop("actual_line")
            for df in (runs_df, masked_df)
        )
    )


def test_profile_clusters_are_a_fixed_point_of_k_means(spark, folder):
    local_hours_sql = f"""WITH {FIXES_CTE}, {LINES_CTE}, {TIMEZONES_CTE}
                SELECT feed_id, line_id, hour({wall_clock("make_timestamp(timestamp * 1000000)")}) AS local_hour
                FROM fixes JOIN lines USING (route_id) LEFT JOIN zones USING (feed_id)"""
    fixes = group_rows(query_records(folder, local_hours_sql), "feed_id", "line_id")
    lines = records(models.line_profile_clusters(spark, folder))
    assert len(lines) == len(fixes)
    counts = np.array(
        [
            np.bincount(
                [f["local_hour"] for f in fixes[row["feed_id"], row["line_id"]]],
                minlength=24,
            )
            for row in lines
        ]
    )
    assert [(row["fixes"], row["peak_hour"]) for row in lines] == list(
        zip(counts.sum(axis=1), counts.argmax(axis=1))
    )

    profiles = counts / counts.sum(axis=1, keepdims=True)
    cluster_ids = np.array([row["cluster_id"] for row in lines])
    assert set(cluster_ids) == {0, 1, 2}
    distances = np.stack(
        [
            np.linalg.norm(profiles - profiles[cluster_ids == n].mean(axis=0), axis=1)
            for n in range(3)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(lines)), cluster_ids]
    assert [row["center_distance"] for row in lines] == pytest.approx(
        assigned_distances
    )
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    assert (assigned_distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, distinct):
    peak_hour = F.least(F.col("id"), F.lit(distinct - 1))
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda hour: (hour == peak_hour).cast("double")
    )
    profiles_df = spark.range(40).select(
        F.lit("1").alias("feed_id"),
        F.col("id").alias("line_id"),
        profile.alias("profile"),
    )
    actual_df = (
        day_profiles.cluster_profiles(profiles_df)
        .select("cluster_id", "center_distance")
        .distinct()
    )
    assert_same_rows(actual_df, [(cluster_id, 0.0) for cluster_id in range(distinct)])


def horseshoe(fraction: float) -> tuple[float, float]:
    """Return (latitude, longitude) at `fraction` along a U-shaped track of about 16 km crossing the antimeridian."""
    angle = 1.5 * math.pi * fraction
    return 0.03 * math.sin(angle), (0.03 * math.cos(angle) + 360) % 360 - 180


@pytest.fixture(scope="module")
def horseshoe_folder(tmp_path_factory) -> str:
    rng, reports = random.Random(11), []
    for run_index, trip in enumerate(
        ["slow", "halts", "off_track", *map(str, range(80))]
    ):
        fractions = [
            min(1, max(0, (step + rng.random() / 9 - run_index % 7 / 7) / 16))
            for step in range(18)
        ]
        fractions = (
            fractions[:8] + [fractions[8]] * 9 + fractions[8:]
            if trip == "halts"
            else fractions
        )
        for step, fraction in enumerate(
            fractions if run_index % 2 else reversed(fractions)
        ):
            latitude, longitude = horseshoe(fraction)
            is_off_track = (trip == "off_track" and 4 < step < 13) or (
                trip == "5" and step == 9
            )
            timestamp = T0 + run_index * 5000 + step * (150 if trip == "slow" else 60)
            reports.append(
                {
                    "msg_offset": len(reports),
                    "entity_pos": 0,
                    "proctime": at(timestamp),
                    "timestamp": timestamp,
                    "train_id": "A",
                }
                | {
                    "trip_id": trip,
                    "start_date": "20250404",
                    "route_id": "1-U-x-1",
                    "longitude": longitude,
                }
                | {
                    "latitude": latitude
                    + rng.gauss(0, 0.00005)
                    + (0.08 if is_off_track else 0)
                }
            )
    stops = [
        ("mid", "1", "Middle", *horseshoe(0.5)),
        ("away", "1", "Away", 1.0, 179.0),
        ("other", "2", "Middle", *horseshoe(0.5)),
    ]
    routes = [{"route_id": "1-U-x-1", "feed_id": "1"}]
    return write_tables(
        tmp_path_factory.mktemp("horseshoe"),
        vehicle_reports=reports,
        routes=routes,
        stops=stops,
    )


def test_unusual_runs_match_injected_anomalies(spark, horseshoe_folder):
    anomalies_df = (
        models.unusual_runs(spark, horseshoe_folder)
        .filter("unusual")
        .select("trip_id", "reason")
    )
    assert_same_rows(
        anomalies_df, [(reason, reason) for reason in ("slow", "halts", "off_track")]
    )


def test_inferred_shape_follows_ground_truth_track_in_order(spark, horseshoe_folder):
    points = records(
        models.route_shape_inference(spark, horseshoe_folder).orderBy("point_no")
    )
    ground_truth = [(n / 1000, horseshoe(n / 1000)) for n in range(1001)]
    nearest = [
        min(
            (great_circle_m(p["latitude"], p["longitude"], *coords), fraction)
            for fraction, coords in ground_truth
        )
        for p in points
    ]
    fractions = [fraction for _, fraction in nearest]
    assert [point["point_no"] for point in points] == list(range(1, len(points) + 1))
    assert max(distance_m for distance_m, _ in nearest) < 30
    assert fractions in (sorted(fractions), sorted(fractions, reverse=True))
    assert (
        min(fractions) < 0.02
        and max(fractions) > 0.98
        and np.abs(np.diff(fractions)).max() < 0.04
    )
    assert [
        (p["stop_id"], round(fraction, 1))
        for p, fraction in zip(points, fractions)
        if p["stop_id"]
    ] == [("mid", 0.5)]


@pytest.mark.parametrize("query", [models.unusual_runs, models.route_shape_inference])
def test_dirty_input_produces_only_finite_values(spark, folder, query):
    float_values = [
        value
        for row in records(query(spark, folder))
        for value in row.values()
        if isinstance(value, float)
    ]
    assert float_values and all(map(math.isfinite, float_values))


def test_inferred_shape_includes_rarely_served_branches(spark, tmp_path):
    def make_fix(run: int, step: int) -> dict:
        lon_offset = (step + run % 7 / 7) * 0.01
        lat_offset = max(lon_offset - 0.1, 0) * (-0.7 if run < 3 else 0.7)
        return {
            "latitude": 47 + lat_offset,
            "longitude": 8 + lon_offset,
            "timestamp": T0 + 3600 * run + 60 * step,
        }

    base_report = {
        "train_id": "A",
        "route_id": "1-Y",
        "start_date": "20250404",
        "proctime": at(T0),
    }
    reports = [
        base_report
        | make_fix(run, step)
        | {"trip_id": str(run), "msg_offset": run, "entity_pos": step}
        for run in range(200)
        for step in range(25)
    ]
    folder = write_tables(
        tmp_path, vehicle_reports=reports, routes=[{"route_id": "1-Y", "feed_id": "1"}]
    )
    points = records(models.route_shape_inference(spark, folder))
    south, north = (
        [p["branch"] for p in points if sign * (p["latitude"] - 47) > 0.02]
        for sign in (-1, 1)
    )
    assert (
        len(south) >= 10
        and len(north) >= 10
        and {*south, *north} == {1, 2}
        and not set(south) & set(north)
    )
