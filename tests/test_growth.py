"""Tests that partition sizes stay bounded as the input grows and that plans avoid unnecessary shuffles."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.jobs import history, snapshots
from signalbox.models import remaining_time
from signalbox.operators import (
    delays,
    groups,
    lines,
    maps,
    positions,
    progress,
    report_audit,
    tracks,
)
from signalbox.plans import movement
from signalbox.sources.tables import read_tables
from tests.support import T0, make_df, report, to_sorted_tuples, write_tables

ROWS_PER_TASK = 100


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(progress, "CALLS_PER_TASK", ROWS_PER_TASK, raising=False)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def reports(spark) -> DataFrame:
    rows = [
        report(n, f"train {n // 2}", 450 * n) | {"route_id": "1-S"} for n in range(2000)
    ]
    return make_df(spark, "vehicle_reports", rows)


def max_partition_size(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


def shuffle_partition_counts(plan: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    ]


def test_fixes_and_trip_segments_have_bounded_partition_sizes(
    spark, small_tasks, reports
):
    stops = make_df(
        spark, "stops", [("a", "1", None, 47.31, 8.52), ("b", "1", None, 47.37, 8.61)]
    )
    stop_times = [
        (f"trip {trip}", "1", n, stop, None, None)
        for trip in range(700)
        for n, stop in enumerate("aba")
    ]
    assert (
        max_partition_size(
            progress.build_trip_segments(
                make_df(spark, "stop_times", stop_times), stops
            )
        )
        <= 2 * ROWS_PER_TASK
    )
    assert max_partition_size(tracks.fixes(reports)) <= 2 * ROWS_PER_TASK


def test_skewed_key_is_pre_aggregated_correctly_before_shuffle(spark, small_tasks):
    df = spark.range(3000, numPartitions=6).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )

    def count_by_key(subset: DataFrame) -> DataFrame:
        return (
            subset.withColumn("task", F.spark_partition_id())
            .groupBy("key")
            .agg(F.count("*"), F.collect_set("task"))
        )

    counts = {
        key: (n, len(tasks))
        for key, n, tasks in to_sorted_tuples(
            groups.reduce_in_partitions(df, ["key"], count_by_key)
        )
    }
    assert counts == {None: (1000, 6)} | {key: (1, 1) for key in range(3000) if key % 3}


def test_fixes_deduplicate_repeated_timestamp_to_latest_report(spark, small_tasks):
    rows = [report(n, "frozen", 0, f"trip {n}") for n in range(500)] + [
        report(500, "moving", 7)
    ]
    fixes = tracks.fixes(make_df(spark, "vehicle_reports", rows), "trip_id")
    assert to_sorted_tuples(fixes) == [
        ("frozen", T0, 1.0, 2.0, "trip 499"),
        ("moving", T0 + 7, 1.0, 2.0, "t"),
    ]


def test_off_path_fixes_are_retained_without_extra_join(spark, plan_of):
    stops = make_df(
        spark,
        "stops",
        [(stop, "1", None, 1.0, 2.0 + n / 50) for n, stop in enumerate("abc")],
    )
    times = [("8:00:00", "8:00:00"), ("8:05:00", "8:06:00"), ("8:10:00", "8:10:00")]
    stop_times = make_df(
        spark,
        "stop_times",
        [("t", "1", n, stop, *times[n]) for n, stop in enumerate("abc")],
    )
    fixes = [("t", 2.0), ("t", 2.01), ("t", 2.02), ("t", 3.0), ("unplanned", 2.0)]
    rows = [
        report(n, "A", n, trip) | {"longitude": lon, "start_date": "20250404"}
        for n, (trip, lon) in enumerate(fixes)
    ]
    features = remaining_time._build_features(
        tracks.run_fixes(make_df(spark, "vehicle_reports", rows)), stop_times, stops
    )
    assert not re.search(r"Join \[timestamp", plan_of(features))
    assert [
        planned
        for _, planned in to_sorted_tuples(features.select("timestamp", "planned_s"))
    ] == [600, 450, 240, None, None]


@pytest.fixture
def plain_session(spark):
    """Simulate a caller-provided session, with automatic broadcast joins disabled to mimic a large timetable."""
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def write_northbound_tables(folder, rows: list[dict]) -> str:
    """Write ``rows`` as vehicle reports, plus a trip "t" that crosses three grid cells from latitude 1.0 to 1.2."""
    stops = [(stop, "1", None, 1.0 + n / 10, 2.0) for n, stop in enumerate("abc")]
    stop_times = [
        ("t", "1", n, stop, None, None) for n, stop in enumerate(["a", "b", None, "c"])
    ]
    return write_tables(
        folder, vehicle_reports=rows, stop_times=stop_times, stops=stops
    )


def test_snapped_fixes_are_not_shuffled_again(plain_session, plan_of, tmp_path):
    fixes = [
        ("t", 1.0),
        ("t", 1.1),
        ("t", 1.15),
        ("t", 1.205),
        ("t", 1.5),
        ("t", None),
        (None, 1.1),
        ("u", 1.1),
    ]
    rows = [
        report(n, "A", n, trip) | {"latitude": lat}
        for n, (trip, lat) in enumerate(fixes)
    ]
    rows += [*rows, report(20, None, 0), report(21, "A", 0) | {"latitude": 1.19}]
    snapped = movement.trip_progress(
        plain_session, write_northbound_tables(tmp_path, rows)
    )
    assert "Exchange" not in plan_of(snapped).split("Join")[0]
    actual = to_sorted_tuples(
        snapped.select("timestamp", F.round(F.col("along_m") / 111_195, 6))
    )
    assert actual == [(T0, 0.19), (T0 + 1, 0.1), (T0 + 2, 0.15), (T0 + 3, 0.2)]


def test_snapping_splits_skewed_cell_across_tasks(plain_session, plan_of, tmp_path):
    plain_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    plain_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    rows = [report(n, f"train {n}", n) | {"latitude": 1.1} for n in range(2000)]
    snapped = movement.trip_progress(
        plain_session, write_northbound_tables(tmp_path, rows)
    )
    assert [row.along_m for row in snapped.collect()] == pytest.approx(
        [11_119.5] * 2000
    )
    assert "skew=true" in plan_of(snapped)


def test_backfill_deduplicates_in_one_shuffle_and_not_again_on_read(
    spark, plan_of, tmp_path
):
    archive = make_df(
        spark, "vehicle_reports", [report(n, "A", n // 2) for n in range(4)] * 2
    )
    assert (
        len(shuffle_partition_counts(plan_of(positions.position_history(archive)))) == 1
    )
    table = history.open_history(spark, str(tmp_path))
    history.backfill(table, archive)
    stored = table.read().select("msg_offset", "arrivals")
    assert to_sorted_tuples(stored.collect()) == [(1, 2), (3, 2)]
    assert "max_by" not in plan_of(stored).split("== Initial Plan ==")[0]


def test_id_conflicts_scale_shuffle_partitions_with_row_count(
    small_tasks, reports, plan_of
):
    plan = plan_of(report_audit.find_id_conflicts(reports))
    report_exchanges = "\n".join(
        re.findall(r"Exchange hashpartitioning.*(?:msg_offset|timestamp).*", plan)
    )
    assert shuffle_partition_counts(report_exchanges) == [2000 // ROWS_PER_TASK] * 2


def test_line_activity_scales_shuffle_partitions_with_row_count(
    small_tasks, reports, plan_of
):
    counts = lines.count_activity_by_window(
        reports.withColumns({"feed_id": F.lit("1"), "line_id": F.col("route_id")}),
        900,
        900,
    )
    assert shuffle_partition_counts(plan_of(counts))[-1] == 2000 // ROWS_PER_TASK
    assert to_sorted_tuples(counts.groupBy("trains", "reports").count()) == [
        (1, 2, 1000)
    ]


def test_stop_times_are_not_materialized_when_no_stop_repeats(spark, tmp_path):
    stop_time_rows = [
        ("t", "1", n, stop, "8:00:00", "8:00:00") for n, stop in enumerate("ab")
    ]
    stop_rows = [("a", "1", None, 1.0, 2.0), ("b", "1", None, 1.0, 2.1)]
    report_rows = [report(0, "A", 5) | {"start_date": "20250404"}]
    folder = write_tables(
        tmp_path,
        vehicle_reports=report_rows,
        stop_times=stop_time_rows,
        stops=stop_rows,
    )
    archive, stop_times, stops = read_tables(
        spark, folder, "vehicle_reports", "stop_times", "stops"
    )
    arrivals = delays.match_arrivals_to_calls(
        tracks.run_fixes(archive), stop_times, stops
    )
    assert set(stop_times.inputFiles()) <= set(arrivals.inputFiles())
    assert to_sorted_tuples(arrivals.select("stop_id", "came_at")) == [("a", T0 + 5)]


def test_bunching_limits_replication_and_finds_pairs_across_cell_boundaries(
    spark, monkeypatch
):
    replication_factors = []

    def salted_join_spy(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        replication_factors.append(left.count() / right.count())
        return groups.salted_join(left, right, keys)

    monkeypatch.setattr(maps, "salted_join", salted_join_spy)
    rows = [
        (
            train,
            T0 + 131 * n + 60 * train_index,
            45 + n / 900 + train_index / 250,
            9 + n / 700,
            train,
        )
        for n in range(1000)
        for train_index, train in enumerate("tu")
    ]
    fixes = make_df(
        spark,
        "train_id string, timestamp bigint, latitude double, longitude double, trip_id string",
        rows,
    )
    result = maps.find_bunched_trips(
        fixes,
        make_df(
            spark, "trips", [(trip, "1", "1-S", "daily", None, 0) for trip in "tu"]
        ),
    )
    assert result.agg(F.sum("close_pairs")).first()[0] == 1000
    assert replication_factors[0] < 1.7
