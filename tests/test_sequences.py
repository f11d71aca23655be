"""Test that sliced operations exactly match an unsliced window partitioned by key."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalbox.operators import groups, progress, sequences
from signalbox.operators.sequences import SLICE
from signalbox.plans.catalog import QUERIES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    group_rows,
    records,
)


def window_by_key():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    positions = rng.sample(range(-500, 3000), 600)
    data = [
        (
            rng.choice(["hot", "hot", "hot", "", f"k{p % 40}"]),
            p,
            rng.choice([1, 1, 1, 2, 5, None]),
        )
        for p in positions
    ]
    return make_df(spark, "key string, position bigint, value bigint", data)


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(progress, "CALLS_PER_SLICE", 3)


@pytest.mark.parametrize("width", [1, 40, 10_000])
def test_neighbours_match_lag_and_lead_across_slices(rows, width):
    actual_df = sequences.with_neighbours(
        rows, ["key"], ["position"], F.floor(F.col("position") / width), ["position"]
    )
    expected_df = rows.select(
        "position",
        F.lag("position").over(window_by_key()),
        F.lead("position").over(window_by_key()),
    )
    assert_same_rows(
        actual_df.selectExpr(
            "position", "previous.position AS a", "next.position AS b"
        ),
        expected_df,
    )


@pytest.mark.parametrize("width", [1, 40, 10_000])
def test_consecutive_states_are_merged_across_slices(rows, width):
    sliced_df = rows.dropna().withColumn(SLICE, F.floor(F.col("position") / width))
    actual_df = sequences.group_consecutive_states(
        sliced_df,
        ["key"],
        ["position"],
        "value",
        first=(F.min("position"), F.min),
        size=(F.count("*"), F.sum),
    )
    expected = [
        (key, value, run_rows[0]["position"], len(run_rows))
        for (key,), group in group_rows(
            records(sliced_df.orderBy("position")), "key"
        ).items()
        for value, run_rows in (
            (value, list(run))
            for value, run in itertools.groupby(group, lambda row: row["value"])
        )
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("heavy_keys", [1, 10_000])
def test_running_aggregates_propagate_across_slices(
    rows, small_slices, monkeypatch, heavy_keys
):
    monkeypatch.setattr(sequences, "MAX_HEAVY_KEYS", heavy_keys)
    sliced_df = sequences.slice_skewed_keys(rows, ["key"], "position")
    assert (
        sliced_df.filter("key = 'hot'")
        .groupBy(SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 15
    )
    value = F.col("value")
    actual_df = sequences.with_running_aggregates(
        sliced_df,
        ["key"],
        ["position"],
        {"a": ("sum", value), "b": ("max", value)},
        {"c": ("min", value)},
    )
    preceding = window_by_key().rowsBetween(Window.unboundedPreceding, -1)
    following = window_by_key().rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.select(
        "position",
        F.sum(value).over(preceding),
        F.max(value).over(preceding),
        F.min(value).over(following),
    )
    assert_same_rows(actual_df.select("position", "a", "b", "c"), expected_df)


@pytest.mark.parametrize(
    "name", ["live_table_changelog", "stale_reports_stream", "trip_progress"]
)
def test_slicing_skewed_keys_preserves_query_results(
    spark, odd_folder, small_slices, name
):
    assert_matches_sql(QUERIES[name](spark, odd_folder), odd_folder, name)


def test_histogram_ranks_match_window_rank(rows):
    counts_df = rows.groupBy("key").count()
    ranked_df = counts_df.join(
        groups.rank_counts(counts_df, [], "count", "place"), "count"
    ).select("key", "place")
    assert_same_rows(
        ranked_df,
        counts_df.select("key", F.rank().over(Window.orderBy(F.desc("count")))),
    )
