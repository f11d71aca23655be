"""Test task-local and join-based graph algorithms against reference implementations."""

import datetime as dt
import itertools
from collections import Counter

import numpy as np
import pytest

from signalbox.operators import journeys, network, timetable
from signalbox.plans import timetable as queries
from signalbox.plans.shared_sql import STOP_TIMES_CTE, SERVICE_DATES_CTE
from signalbox.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, group_rows, query_records

TIMED_STOP_FILTER = (
    "stop_id IS NOT NULL AND arrival_s IS NOT NULL AND departure_s IS NOT NULL"
)
MORNING_S = 8 * 3600


def load_stop_times_by_feed(folder: str, condition: str) -> dict[tuple, list[dict]]:
    return group_rows(
        query_records(
            folder,
            f"WITH {STOP_TIMES_CTE} FROM calls WHERE {condition} ORDER BY stop_sequence",
        ),
        "feed_id",
    )


def consecutive_stop_pairs(stop_times: list[dict]) -> list[tuple[dict, dict]]:
    return [
        pair
        for trip in group_rows(stop_times, "trip_id").values()
        for pair in itertools.pairwise(trip)
    ]


def expected_hub_times(folder: str) -> list[tuple]:
    expected = []
    for (feed,), stop_times in load_stop_times_by_feed(
        folder, TIMED_STOP_FILTER
    ).items():
        visit_counts = Counter(stop_time["stop_id"] for stop_time in stop_times)
        hub = min(visit_counts, key=lambda stop: (-visit_counts[stop], stop))
        edges = {
            (a["stop_id"], b["stop_id"], b["arrival_s"] - a["departure_s"])
            for a, b in consecutive_stop_pairs(stop_times)
        }
        shortest_paths = {hub: (0, 0)}
        for _, (origin, target, travel_s) in itertools.product(visit_counts, edges):
            if origin in shortest_paths and travel_s > 0:
                candidate = (
                    shortest_paths[origin][0] + travel_s,
                    shortest_paths[origin][1] + 1,
                )
                shortest_paths[target] = min(
                    candidate, shortest_paths.get(target, candidate)
                )
        expected += [(feed, stop, hub, *path) for stop, path in shortest_paths.items()]
    return expected


def expected_importance(folder: str, damping: float = 0.85) -> list[tuple]:
    expected = []
    for (feed,), stop_times in load_stop_times_by_feed(
        folder, "stop_id IS NOT NULL"
    ).items():
        visit_counts = Counter(stop_time["stop_id"] for stop_time in stop_times)
        stops, num_stops = list(visit_counts), len(visit_counts)
        weights = np.zeros((num_stops, num_stops))
        for a, b in consecutive_stop_pairs(stop_times):
            weights[stops.index(a["stop_id"]), stops.index(b["stop_id"])] += (
                a["stop_id"] != b["stop_id"]
            )
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = weights / weights.sum(axis=1, keepdims=True)
        scores = np.linalg.solve(
            np.eye(num_stops) - damping * transition_matrix.T,
            np.full(num_stops, (1 - damping) / num_stops),
        )
        expected += [
            (feed, stop, visit_counts[stop], float(score))
            for stop, score in zip(stops, scores)
        ]
    return expected


def expected_journeys(folder: str) -> list[tuple]:
    active_stop_times_sql = f"""
        WITH {STOP_TIMES_CTE}, {SERVICE_DATES_CTE}
        SELECT trips.feed_id, trip_id, stop_id, arrival_s, departure_s
        FROM trips JOIN service_dates USING (feed_id, service_id) JOIN calls USING (trip_id)
        WHERE service_date = DATE '2025-04-07' AND {TIMED_STOP_FILTER} ORDER BY stop_sequence"""
    expected = []
    for (feed,), stop_times in group_rows(
        query_records(folder, active_stop_times_sql), "feed_id"
    ).items():
        pairs = (
            pair
            for trip in group_rows(stop_times, "trip_id").values()
            for pair in itertools.combinations(trip, 2)
        )
        legs = [
            (a["stop_id"], a["departure_s"], b["stop_id"], b["arrival_s"])
            for a, b in pairs
        ]
        for origin in {stop_time["stop_id"] for stop_time in stop_times}:
            best_arrivals: dict[str, tuple[int, int]] = {}
            for num_legs in itertools.count(1):
                previous_arrivals = dict(best_arrivals)
                earliest_boarding = {
                    stop: arrival + 120 for stop, (arrival, _) in best_arrivals.items()
                } | {origin: MORNING_S}
                for from_stop, departure_s, to_stop, arrival_s in legs:
                    if (
                        from_stop in earliest_boarding
                        and earliest_boarding[from_stop] <= departure_s < arrival_s
                    ):
                        best_arrivals[to_stop] = min(
                            (arrival_s, num_legs),
                            best_arrivals.get(to_stop, (arrival_s, num_legs)),
                        )
                if best_arrivals == previous_arrivals:
                    break
            expected += [
                (feed, origin, stop, *journey)
                for stop, journey in best_arrivals.items()
                if stop != origin
            ]
    return expected


def test_hub_travel_times(spark, folder):
    assert_same_rows(
        queries.hub_travel_times(spark, folder), expected_hub_times(folder)
    )


def test_station_importance(spark, folder):
    assert_same_rows(
        queries.station_importance(spark, folder), expected_importance(folder)
    )


def test_earliest_arrivals(spark, folder):
    assert_same_rows(
        queries.earliest_arrivals(spark, folder), expected_journeys(folder)
    )


def test_hub_travel_times_for_feeds_exceeding_task_limit(spark, odd_folder):
    travel_times_df = network.compute_hub_travel_times(
        read_table(spark, odd_folder, "stop_times"), max_task_links=25
    )
    assert_same_rows(travel_times_df, expected_hub_times(odd_folder))


def test_pagerank_for_feeds_exceeding_task_limit(spark, odd_folder):
    scores_df = network.compute_stop_pagerank(
        read_table(spark, odd_folder, "stop_times"),
        0.5,
        tolerance=1e-8,
        max_task_links=38,
    )
    assert_same_rows(scores_df, expected_importance(odd_folder, 0.5))


@pytest.mark.parametrize(
    ("max_task_calls", "cells"),
    [(25, 10**6), (10**6, 60)],
    ids=["by joins", "origins shared out"],
)
def test_earliest_arrivals_for_large_feeds(
    spark, odd_folder, monkeypatch, max_task_calls, cells
):
    monkeypatch.setattr(journeys, "_CELLS_PER_TASK", cells)
    monkeypatch.setattr(journeys, "_CELLS_AT_ONCE", cells // 2)
    trips_df = timetable.filter_trips_by_date(
        *read_tables(spark, odd_folder, "trips", "calendars", "calendar_dates"),
        dt.date(2025, 4, 7),
    )
    actual_df = journeys.find_earliest_arrivals(
        trips_df,
        read_table(spark, odd_folder, "stop_times"),
        MORNING_S,
        max_task_calls=max_task_calls,
    )
    assert_same_rows(actual_df, expected_journeys(odd_folder))
