"""Tests for mutable tables and the jobs that maintain them."""

import datetime as dt

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from signalbox.jobs import exports, history, live_table
from signalbox.operators import positions
from signalbox.schemas import ARRIVAL_ORDER, TRACKED_POSITION_SCHEMA, parse_column_types
from signalbox.sources.tables import read_table, read_tables
from signalbox.sources.versioned import VersionedTable
from signalbox.streaming import live
from tests.support import T0, at, make_df, report, to_sorted_tuples

SCHEMA = "part string, value int"


class FakeJdbcConnection:
    """Fake JDBC connection that runs the production SQL statements in DuckDB."""

    def __init__(self, spark):
        self._spark = spark
        self._connection = duckdb.connect()

    def columns(self, table: str) -> list[str]:
        query = "SELECT column_name FROM duckdb_columns() WHERE table_name = ? ORDER BY column_index"
        return [name for (name,) in self._connection.execute(query, [table]).fetchall()]

    def read(self, table: str):
        schema = ", ".join(
            f"{name} {parse_column_types(TRACKED_POSITION_SCHEMA)[name]}"
            for name in self.columns(table)
        )
        return make_df(
            self._spark, schema, self._connection.sql(f'FROM "{table}"').fetchall()
        )

    def append(self, table: str, df) -> None:
        self._connection.register("incoming", df.toArrow())
        self.execute(f'CREATE TABLE IF NOT EXISTS "{table}" AS FROM incoming LIMIT 0')
        self.execute(f'INSERT INTO "{table}" FROM incoming')

    def execute(self, sql: str) -> None:
        try:
            self._connection.execute(sql)
        except duckdb.ConstraintException as error:
            raise PySparkException(str(error)) from error


@pytest.fixture
def database_url(spark, monkeypatch) -> str:
    connection = FakeJdbcConnection(spark)
    monkeypatch.setattr(live_table, "Database", lambda *_: connection)
    return "jdbc:postgresql://db.example/rail"


@pytest.fixture
def database(spark, database_url):
    return live_table.open_live_table(spark, database_url)


@pytest.fixture(params=["folder", "database"])
def table(request, spark, tmp_path):
    if request.param == "database":
        return request.getfixturevalue("database")
    return live_table.open_live_table(spark, str(tmp_path / "live"))


def stored(spark, *rows: tuple[str, int | None]):
    defaults = {
        "latitude": 1.0,
        "longitude": 2.0,
        "trip_id": "stored",
        "processing_time": at(T0 + 0.123),
    }
    return make_df(
        spark,
        "stored_positions",
        [
            defaults | {"train_id": train_id, "timestamp": timestamp}
            for train_id, timestamp in rows
        ],
    )


def test_reads_are_snapshot_isolated_and_failed_writes_are_not_committed(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "part")
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    old_version_df = table.read()
    table.replace(make_df(spark, SCHEMA, [("a", 2)]), clear=["b"])
    with pytest.raises(Exception, match="staged"):
        table.replace(
            table.read().withColumn(
                "value", F.raise_error("failure staged by the test").cast("int")
            )
        )
    assert to_sorted_tuples(old_version_df) == [("a", 1), ("b", 1), ("c", 1)]
    assert to_sorted_tuples(table.read()) == [("a", 2), ("c", 1)]


def test_concurrent_write_conflict_fails_without_losing_updates(
    spark, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (
        VersionedTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args):
        fast_writer.replace(make_df(spark, SCHEMA, [("fast", 1)]))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(OSError, match="another writer"):
        slow_writer.replace(make_df(spark, SCHEMA, [("slow", 1)]))
    assert to_sorted_tuples(slow_writer.read()) == [("fast", 1)]


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA, "part").replace(
        make_df(spark, SCHEMA, [("a", 0)])
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "part", keep_versions=2)
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    for value in (2, 3, 4):
        table.replace(make_df(spark, SCHEMA, [("a", value)]))
    assert to_sorted_tuples(table.read()) == [("a", 4), ("b", 1)]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path)).select("part", "value")
    ) == [("a", 0), ("a", 3), ("a", 4), ("b", 1)]


def test_history_upserts_are_immediately_visible_and_stored_as_plain_parquet(
    spark, tmp_path
):
    table = history.open_history(spark, str(tmp_path))
    batches = [
        [("a", 5), ("b", 5), ("c", 5)],
        [("a", 4), ("b", 6)],
        [("b", 2), ("d", 1)],
        [("d", 3)],
        [("d", 3)],
    ]
    max_offsets = {}
    for batch in batches:
        reports_df = make_df(
            spark,
            "vehicle_reports",
            [report(offset, train_id, 0) for train_id, offset in batch],
        )
        table.upsert(positions.position_history(reports_df), ARRIVAL_ORDER)
        max_offsets |= {
            train_id: max(offset, max_offsets.get(train_id, offset))
            for train_id, offset in batch
        }
        assert to_sorted_tuples(
            table.read().select("train_id", "msg_offset")
        ) == sorted(max_offsets.items())
    assert not list(tmp_path.rglob("*.json"))
    appended_df = spark.read.parquet(str(tmp_path)).select("train_id", "msg_offset")
    assert to_sorted_tuples(appended_df) == sorted(
        row for batch in batches for row in batch
    )
    history.backfill(
        table, make_df(spark, "vehicle_reports", [report(0, "c", 0), report(0, "d", 0)])
    )
    table.upsert(
        positions.position_history(
            make_df(spark, "vehicle_reports", [report(1, "c", 0)])
        ),
        ARRIVAL_ORDER,
    )
    assert to_sorted_tuples(table.read().select("train_id", "msg_offset")) == [
        ("c", 1),
        ("d", 0),
    ]


@pytest.mark.parametrize("guarded", [False, True])
def test_merge_is_idempotent(spark, table, guarded):
    live_table.seed_live_table(
        table,
        stored(
            spark,
            ("newer", T0 + 9),
            ("equal", T0),
            ("untimed", None),
            ("timed", T0),
            ("quiet", T0),
        ),
    )
    rows = [report(0, "newer", 0), report(1, "equal", 0), report(2, "new", 0)]
    rows += [
        report(3, "untimed", 0) | {"timestamp": None},
        report(4, "timed", 0) | {"timestamp": None},
    ]
    reports_df = make_df(
        spark, "vehicle_reports", [row | {"trip_id": None} for row in rows]
    )
    stale_action = "skipped" if guarded else "updated"
    expected_actions = {
        "newer": stale_action,
        "timed": stale_action,
        "equal": "updated",
        "untimed": "updated",
        "new": "inserted",
        "quiet": "kept",
    }
    assert (
        dict(to_sorted_tuples(live_table.merge_reports(table, reports_df, guarded)))
        == expected_actions
    )
    rows_after_first_merge = to_sorted_tuples(table.read())
    expected_trips = {
        train_id: "stored" if action in ("skipped", "kept") else None
        for train_id, action in expected_actions.items()
    }
    assert (
        dict(to_sorted_tuples(table.read().select("train_id", "trip_id")))
        == expected_trips
    )
    live_table.merge_reports(table, reports_df, guarded)
    assert to_sorted_tuples(table.read()) == rows_after_first_merge


def test_merge_fails_after_three_retries(spark, database, monkeypatch):
    original_upsert, attempts = database.upsert, []

    def upsert_with_duplicates(df, guard):
        attempts.append(1)
        original_upsert(df.union(df), guard)

    monkeypatch.setattr(database, "upsert", upsert_with_duplicates)
    with pytest.raises(PySparkException, match="duplicate key"):
        live_table.merge_reports(
            database,
            make_df(spark, "vehicle_reports", [report(0, "A", 0)]),
            retry_delay_s=0,
        )
    assert (len(attempts), database.read().count()) == (4, 0)


def test_interrupted_expiry_recovers_without_data_loss_or_duplicates(
    spark, table, tmp_path, monkeypatch
):
    live_table.seed_live_table(
        table,
        stored(
            spark,
            ("gone", T0 - 86_401),
            ("just in time", T0 - 86_400),
            ("untimed", None),
        ),
    )
    archive = live_table.open_archive(spark, str(tmp_path / "archive"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "delete", lambda _: 1 / 0)
        live_table.expire(table, archive)
    for _ in range(2):
        live_table.expire(table, archive)
        assert to_sorted_tuples(table.read().select("train_id")) == [
            ("just in time",),
            ("untimed",),
        ]
        assert to_sorted_tuples(archive.read().select("train_id")) == [("gone",)]


def test_backfill_overwrites_only_input_dates(spark, tmp_path):
    table = history.open_history(spark, str(tmp_path))
    history.backfill(
        table,
        make_df(
            spark,
            "vehicle_reports",
            [report(1, "yesterday", -1), report(2, "replaced", 0)],
        ),
    )
    history.backfill(table, make_df(spark, "vehicle_reports", [report(3, "today", 5)]))
    assert to_sorted_tuples(table.read().select("train_id")) == [
        ("today",),
        ("yesterday",),
    ]


def test_backfill_clears_hours_without_reports_on_input_dates(spark, tmp_path):
    def make_out_of_range_report(offset: int, train_id: str, hour: int) -> dict:
        return report(offset, train_id, 0) | {"timestamp": 10**15 + 3600 * hour}

    table = history.open_history(spark, str(tmp_path))
    initial_reports = [
        report(1, "yesterday", -1),
        report(2, "evening", 23 * 3600),
        make_out_of_range_report(3, "no date", 0),
    ]
    history.backfill(table, make_df(spark, "vehicle_reports", initial_reports))
    table.upsert(
        positions.position_history(
            make_df(spark, "vehicle_reports", [report(4, "buffered", 7200)])
        ),
        ARRIVAL_ORDER,
    )
    history.backfill(
        table,
        make_df(
            spark,
            "vehicle_reports",
            [report(5, "today", 5), make_out_of_range_report(6, "still none", 1)],
        ),
    )
    assert to_sorted_tuples(table.read().select("train_id")) == [
        ("still none",),
        ("today",),
        ("yesterday",),
    ]


def test_upserting_late_reports_does_not_rewrite_existing_files(spark, tmp_path):
    table = history.open_history(spark, str(tmp_path))
    history.backfill(
        table,
        make_df(
            spark, "vehicle_reports", [report(n, "A", 1800 * n) for n in range(48)]
        ),
    )
    files_before = set(table.read().inputFiles())
    late_df = make_df(
        spark, "vehicle_reports", [report(98, "A", 43_200), report(99, "A", 43_260)]
    )
    table.upsert(positions.position_history(late_df), ARRIVAL_ORDER)
    files_after = set(table.read().inputFiles())
    assert files_before < files_after
    assert to_sorted_tuples(
        spark.read.parquet(*files_after - files_before).select("msg_offset")
    ) == [(98,), (99,)]
    assert table.read().count() == 49


def test_downsampling_rewrites_each_old_partition_once(spark, odd_folder, tmp_path):
    store = history.open_fix_store(spark, str(tmp_path))
    history.upsert_fixes(store, read_table(spark, odd_folder, "vehicle_reports"))
    fix_count = store.read().count()
    recent_files = set(store.read(["2025-04-05", "2025-04-07"]).inputFiles())
    history.downsample_fixes(store, dt.date(2025, 4, 5))
    files_after_first_run = set(store.read().inputFiles())
    history.downsample_fixes(store, dt.date(2025, 4, 5))
    assert recent_files < files_after_first_run == set(store.read().inputFiles())
    assert (
        store.read().count()
        < fix_count
        == store.read().agg(F.sum("stands_for")).first()[0]
    )


def test_late_fix_is_merged_with_stored_fixes_and_counted_once(spark, tmp_path):
    def upsert_and_downsample(*reports: dict, cutoff_day: int = 1) -> list[tuple]:
        history.upsert_fixes(store, make_df(spark, "vehicle_reports", reports))
        history.downsample_fixes(store, dt.date(2025, 4, cutoff_day))
        return to_sorted_tuples(
            store.read().selectExpr(f"timestamp - {T0}", "stands_for")
        )

    store = history.open_fix_store(spark, str(tmp_path))
    first_day_reports = [report(n, "A", 10 * n) for n in range(100)]
    upsert_and_downsample(*first_day_reports)
    assert (
        len(upsert_and_downsample(report(200, "A", 86_400), report(201, "A", 5))) == 102
    )
    assert upsert_and_downsample(cutoff_day=5) == [(590, 61), (86_400, 1), (990, 40)]
    late_reports = [report(300, "A", 7), report(301, "A", 595)]
    assert upsert_and_downsample(*late_reports, cutoff_day=5) == [
        (595, 63),
        (86_400, 1),
        (990, 40),
    ]
    assert upsert_and_downsample(*first_day_reports, *late_reports, cutoff_day=5) == [
        (595, 63),
        (86_400, 1),
        (990, 40),
    ]


def test_rollup_overwrites_only_input_dates(spark, odd_folder, tmp_path):
    reports_df, routes_df = read_tables(spark, odd_folder, "vehicle_reports", "routes")
    other_date_rows = to_sorted_tuples(
        exports.write_daily_rollup(reports_df, routes_df, str(tmp_path)).filter(
            "report_date <> '2025-04-04'"
        )
    )
    rollup_df = exports.write_daily_rollup(
        make_df(spark, "vehicle_reports", [report(1, "A", 0)]), routes_df, str(tmp_path)
    )
    assert (
        to_sorted_tuples(rollup_df.filter("report_date <> '2025-04-04'"))
        == other_date_rows
    )
    assert to_sorted_tuples(
        rollup_df.filter("report_date = '2025-04-04'").select("grain", "fixes")
    ) == [
        ("feed", 1),
        ("line", 1),
        ("total", 1),
    ]
