"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

from signalbox.plans import lines, quality
from tests.support import (
    group_rows,
    seconds,
    query_records,
    read_table_rows,
    to_sorted_tuples,
)

REPORTS_WITH_FEED_SQL = "SELECT DISTINCT r.*, feed_id, proctime::DATE AS day FROM vehicle_reports r JOIN routes USING (route_id)"


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_ids = defaultdict(lambda: (set(), set()))
    for report in query_records(folder, REPORTS_WITH_FEED_SQL):
        for key in (
            (feed, period)
            for feed in (report["feed_id"], "(all)")
            for period in (str(report["day"]), "(all)")
        ):
            exact_ids[key][0].add(report["train_id"])
            exact_ids[key][1].add(report["trip_id"])
    estimates = to_sorted_tuples(lines.approx_distinct_trains(spark, folder))
    assert sorted(row[:2] for row in estimates) == sorted(exact_ids)
    for feed, period, *counts in estimates:
        for count, ids in zip(counts, exact_ids[feed, period]):
            assert abs(count - len(ids - {None})) <= 0.05 * len(ids - {None})


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = group_rows(
        query_records(folder, f"{REPORTS_WITH_FEED_SQL} WHERE timestamp > 0"),
        "feed_id",
        "day",
    )
    estimates = to_sorted_tuples(quality.approx_report_lag(spark, folder))
    assert len(estimates) == len(groups)
    for feed, day, count, *quantiles in estimates:
        lags = sorted(
            seconds(report["proctime"]) - report["timestamp"]
            for report in groups[feed, day]
        )
        assert count == len(lags)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = max(1, math.floor((q - 0.005) * count))
            high = min(count, math.ceil((q + 0.005) * count) + 1)
            assert lags[low - 1] <= estimate <= lags[high - 1]


def test_heavy_hitters_include_frequent_ids_and_exclude_rare_ids(spark, folder):
    reports = [
        report
        for report in read_table_rows(folder, "vehicle_reports")
        if report["train_id"] is not None
    ]
    daily_totals = Counter(report["proctime"].date() for report in reports)
    exact_counts = Counter(
        (report["proctime"].date(), report["train_id"]) for report in reports
    )
    estimates = {
        (day, train): counts
        for day, train, *counts in to_sorted_tuples(
            quality.heavy_train_ids(spark, folder)
        )
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.02 * daily_totals[key[0]]
    } <= estimates.keys()
    for key, (day_total, estimate) in estimates.items():
        assert day_total == daily_totals[key[0]]
        assert exact_counts[key] >= 0.01 * day_total
        assert abs(estimate - exact_counts[key]) <= 0.005 * day_total
