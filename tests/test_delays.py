"""Tests for delay incidents and live departure boards, using a shuttle with three stops ten minutes apart."""

import datetime as dt
import json

import pytest

from signalbox.operators.timetable import WEEKDAYS
from signalbox.plans import punctuality
from signalbox.streaming import boards
from tests.support import (
    T0,
    at,
    group_rows,
    report_to_entity,
    records,
    to_sorted_tuples,
    write_tables,
)

LONGITUDES = {"a": 8.0, "b": 8.1, "c": 8.2}


def shuttle(path: str = "abc", **starts: int) -> dict[str, list]:
    """Build timetable tables for the stops in ``path``. ``starts`` maps trip IDs to start minutes after midnight."""
    stop_times = [
        (
            trip,
            "1",
            seq,
            stop,
            *[f"{(minute + 10 * seq) // 60}:{(minute + 10 * seq) % 60:02d}:00"] * 2,
        )
        for trip, minute in starts.items()
        for seq, stop in enumerate(path)
    ]
    dates = {"start_date": dt.date(2025, 4, 4), "end_date": dt.date(2025, 4, 4)}
    return {
        "stops": [
            (stop, "1", stop, 47.0, longitude) for stop, longitude in LONGITUDES.items()
        ],
        "trips": [(trip, "1", "1-S-x-1", "daily", "c", 0) for trip in starts],
        "calendars": [
            {"service_id": "daily", "feed_id": "1"} | dict.fromkeys(WEEKDAYS, 1) | dates
        ],
        "stop_times": stop_times,
    }


def make_report(train_id: str, trip_id: str, minute: int, longitude: float) -> dict:
    position = {"latitude": 47.0, "longitude": longitude, "timestamp": T0 + 60 * minute}
    return {
        "train_id": train_id,
        "trip_id": trip_id,
        "start_date": "20250404",
    } | position


def test_knock_on_delay_is_attributed_to_originating_trip(spark, tmp_path):
    starts = {
        "fine": 450,
        "cause": 480,
        "second": 505,
        "third": 530,
        "recovered": 555,
        "again": 600,
        "x": 480,
        "y": 485,
    }
    minutes_late = {
        ("A", "fine"): (0, 0, 1),
        ("A", "cause"): (0, 12, 12),
        ("A", "second"): (8, 8, 7),
        ("A", "third"): (3, 3, 3),
        ("A", "recovered"): (0, 0, 0),
        ("A", "again"): (6, 6, 6),
        ("shared", "x"): (9, 9, 9),
        ("shared", "y"): (7, 7, 7),
    }
    positions = [
        make_report(train, trip, starts[trip] + 10 * seq + delay, longitude)
        for (train, trip), delays in minutes_late.items()
        for seq, (delay, longitude) in enumerate(zip(delays, LONGITUDES.values()))
    ]
    reports = [
        row | {"msg_offset": n, "entity_pos": 0, "proctime": at(row["timestamp"])}
        for n, row in enumerate(positions)
    ]
    incidents = punctuality.knock_on_delays(
        spark, write_tables(tmp_path, vehicle_reports=reports, **shuttle(**starts))
    )
    metric_cols = ["knock_on_trips", "late_trips", "inherited_delay_s", "total_delay_s"]
    assert to_sorted_tuples(
        incidents.select("trip_id", "last_trip_id", *metric_cols)
    ) == [
        ("again", "again", 0, 1, 0, 360),
        ("cause", "third", 2, 2, 660, 1320),
        ("x", "x", 0, 1, 0, 540),
        ("y", "y", 0, 1, 0, 420),
    ]


def test_incidents_are_consistent_on_dirty_input(spark, folder):
    incidents = records(punctuality.knock_on_delays(spark, folder))
    assert (
        0
        < len(incidents)
        == len(group_rows(incidents, "train_id", "trip_id", "service_date"))
    )
    assert all(1 <= row["late_trips"] <= row["knock_on_trips"] + 1 for row in incidents)
    assert all(row["total_delay_s"] >= 300 * row["late_trips"] for row in incidents)


def test_boards_are_ordered_on_dirty_input(spark, folder):
    stations = group_rows(
        records(punctuality.live_departure_boards(spark, folder).orderBy("place")),
        "feed_id",
        "stop_id",
    )
    assert stations
    for board in stations.values():
        assert [row["place"] for row in board] == list(range(1, len(board) + 1))
        assert [row["expected_at"] for row in board] == sorted(
            row["expected_at"] for row in board
        )
        assert all(
            row["expected_at"]
            == row["planned_at"] + (row["delay_s"] or 0)
            >= row["planned_at"]
            for row in board
        )


def test_delay_is_matched_to_correct_call_when_trip_revisits_stop(spark, tmp_path):
    visits = {
        "late": [
            ("a", 0),
            ("a", 1),
            ("b", 10),
            ("c", 20),
            ("b", 40),
            ("a", 55),
            ("a", 56),
        ],
        "punctual": [("a", 0), ("b", 10), ("c", 20), ("b", 30), ("a", 40)],
        "picked_up": [("c", 20), ("a", 47)],
    }
    positions = [
        make_report(trip, trip, 480 + minute, LONGITUDES[stop])
        for trip in visits
        for stop, minute in visits[trip]
    ]
    reports = [
        row | {"msg_offset": n, "entity_pos": 0, "proctime": at(T0)}
        for n, row in enumerate(positions)
    ]
    folder = write_tables(
        tmp_path,
        vehicle_reports=reports,
        **shuttle("abcba", **dict.fromkeys(visits, 480)),
    )
    incidents = punctuality.knock_on_delays(spark, folder)
    assert to_sorted_tuples(incidents.select("trip_id", "total_delay_s")) == [
        ("late", 900),
        ("picked_up", 420),
    ]


@pytest.mark.parametrize(
    ("path", "trips", "expected"),
    [
        (
            "abc",
            {
                "late": (330, [(515, 8.05)]),
                "fast_clock": (505, [(517, 8.05)]),
                "unplaced": (506, [(515, None)]),
            },
            [
                ("fast_clock", 1, "live", 300),
                ("late", 1, "live", 10_800),
                ("unplaced", 1, "scheduled", None),
            ],
        ),
        (
            "abcba",
            {
                "returning": (490, [(515, 8.15)]),
                "late_outbound": (480, [(513, 8.13), (515, 8.15)]),
            },
            [
                ("late_outbound", 2, "live", 1200),
                ("late_outbound", 3, "live", 1200),
                ("returning", 3, "live", 0),
            ],
        ),
    ],
    ids=["any reporting trip is shown", "the pass follows direction and plan"],
)
def test_board_snapshot_has_expected_status_and_delay(
    spark, tmp_path, path, trips, expected
):
    entities = [
        report_to_entity(make_report(trip, trip, *fix))
        for trip, (_, fixes) in trips.items()
        for fix in fixes
    ]
    timetable = shuttle(path, **{trip: start for trip, (start, _) in trips.items()})
    folder = write_tables(
        tmp_path,
        feed_messages=[(1, json.dumps(entities), at(T0 + 60 * 515))],
        **timetable,
    )
    board = punctuality.live_departure_boards(spark, folder)
    assert (
        to_sorted_tuples(board.select("trip_id", "stop_sequence", "status", "delay_s"))
        == expected
    )


def test_connection_requires_min_transfer_time_for_scheduled_and_actual_times(
    spark, tmp_path
):
    starts = {"in": 480, "too_soon": 481, "held": 482, "missed": 495, "too_late": 496}
    arrivals = {"in": 505, "too_soon": 510, "held": 507, "missed": 506, "too_late": 510}
    timetable = shuttle(**starts) | {
        "trips": [
            (trip, "1", f"1-{trip == 'in'}-x", "daily", "c", 0) for trip in starts
        ]
    }
    meta = {"msg_offset": 0, "proctime": at(T0)}
    reports = [
        make_report(trip, trip, arrivals[trip], 8.1) | meta | {"entity_pos": n}
        for n, trip in enumerate(starts)
    ]
    result = punctuality.connection_reliability(
        spark, write_tables(tmp_path, vehicle_reports=reports, **timetable)
    )
    assert to_sorted_tuples(result) == [("1", "b", "1-True", "1-False", 2, 1, 0.5)]
