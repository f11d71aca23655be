"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox import workspace
from signalbox.operators.groups import salted_join
from signalbox.plans.catalog import QUERIES
from tests.support import assert_matches_sql, report, to_sorted_tuples, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_latest_positions_use_partial_aggregation_and_single_shuffle(
    spark, odd_folder, plan_of
):
    plan = plan_of(QUERIES["latest_positions"](spark, odd_folder))
    assert plan.count("hashpartitioning") == 1 and "partial_max_by" in plan
    assert "IsNotNull(train_id)" in plan and "record_id" not in plan


def test_collection_queries_prune_content_column(spark, odd_folder, plan_of):
    for name in ("collection_window", "collection_coverage"):
        assert "content" not in plan_of(QUERIES[name](spark, odd_folder))


@pytest.mark.parametrize("name", ["train_speeds", "track_resample"])
def test_windows_over_fixes_are_partitioned_by_day(spark, odd_folder, plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\(([^)]*)", plan_of(QUERIES[name](spark, odd_folder))
    )
    assert windows and all("slice" in window for window in windows)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert workspace.new_scratch_path(spark, "a").startswith(
        workspace.shared_folder(spark)
    )
    assert workspace.new_scratch_path(spark, "a") != workspace.new_scratch_path(
        spark, "a"
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_removes_temp_folder_at_exit(monkeypatch):
    exit_hooks = []
    monkeypatch.setattr(
        workspace.atexit,
        "register",
        lambda func, *args, **_: exit_hooks.append(lambda: func(*args)),
    )
    context = SimpleNamespace(
        master="local[1]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda _: None,
    )
    folder = Path(
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    )
    assert folder.is_dir() and len(exit_hooks) == 1
    exit_hooks[0]()
    assert not folder.exists()


def test_loop_state_retains_only_latest_iteration(spark):
    state = workspace.LoopState(spark)
    df = spark.range(3)
    files = []
    for _ in range(3):
        df = state.replace(df.select((F.col("id") + 1).alias("id")))
        files.append(Path(urlsplit(df.inputFiles()[0]).path))
    assert to_sorted_tuples(df) == [(3,), (4,), (5,)]
    assert [path.exists() for path in files] == [False, False, True]


def test_salted_join_returns_all_pairs_and_spreads_skewed_key(spark):
    df = spark.range(2010).select((F.col("id") >= 2000).alias("key"), "id")
    pairs = salted_join(df, df.toDF("key", "other"), ["key"], rows_per_salt=50)
    partition_sizes = [
        count
        for _, count in to_sorted_tuples(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 2000**2 + 10**2
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_train_bunching_matches_reference_sql_on_skewed_location(spark, tmp_path):
    reports = [report(n, f"train {n}", n % 100, "tu"[n % 2]) for n in range(1500)]
    trips = [(trip, "1", "1-S", "daily", None, 0) for trip in "tu"]
    folder = write_tables(tmp_path, vehicle_reports=reports, trips=trips)
    assert_matches_sql(
        QUERIES["train_bunching"](spark, folder), folder, "train_bunching"
    )
