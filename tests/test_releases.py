"""Test timetable release processing against a reference built on Python's csv module."""

import csv
import datetime as dt
import hashlib
import itertools
import re

from pyspark.sql import functions as F

from signalbox.jobs import timetables
from signalbox.operators.releases import ROUTES, STOPS, TIMETABLE_FILES, TimetableFile
from signalbox.plans import releases
from signalbox.sources import versioned
from signalbox.sources.tables import read_table
from signalbox.sources.objects import fetch_objects, list_objects
from tests.support import (
    assert_same_rows,
    make_df,
    group_rows,
    read_table_rows,
    to_sorted_tuples,
)

COLUMNS = {
    column: type_name
    for kind in TIMETABLE_FILES
    for column, type_name in kind.columns.items()
}


def load_named_files(folder: str) -> list[dict]:
    files = sorted(
        read_table_rows(folder, "static_files"),
        key=lambda file: (file["released_on"], file["file_id"]),
    )
    source_files = [
        file for file in files if file["file_path"].startswith(file["source_dir"])
    ]
    return [
        file | {"name": name}
        for file in source_files
        if (name := file["file_path"][len(file["source_dir"]) :])
    ]


def load_files_by_kind(folder: str, kind: TimetableFile) -> list[dict]:
    return [
        file for file in load_named_files(folder) if file["name"] == f"{kind.name}.txt"
    ]


def cast_value(text: str, type_name: str):
    parsers = {
        "string": str,
        "int": int,
        "double": float,
        "date": lambda t: dt.datetime.strptime(t, "%Y%m%d").date(),
    }
    try:
        return parsers[type_name](text) if text else None
    except ValueError:
        return None


def parse_file(file: dict, kind: TimetableFile) -> list[dict]:
    lines = [
        line for line in re.split(r"\r?\n", file["content"].decode("utf-8-sig")) if line
    ]
    header, *rows = list(csv.reader(lines)) or [[]]
    parsed = []
    for row in rows:
        fields = dict(zip(header, row)) if len(row) == len(header) else {}
        values = {
            column: cast_value(fields.get(column), type_name)
            for column, type_name in COLUMNS.items()
        }
        violations = {
            "bad_shape": not fields,
            "bad_value": any(
                fields.get(column) and value is None for column, value in values.items()
            ),
            "no_key": any(values[column] is None for column in kind.required),
        }
        parsed.append(
            values
            | {
                "status": next(
                    (status for status, failed in violations.items() if failed), "ok"
                )
            }
        )
    return parsed


def index_rows_by_key(file: dict, kind: TimetableFile) -> dict[tuple, dict]:
    rows_by_key = {
        tuple(row[c] for c in kind.key): row
        for row in parse_file(file, kind)
        if row["status"] != "bad_shape"
    }
    return {key: row for key, row in rows_by_key.items() if None not in key}


def release(spark, *files: tuple[str, str, bytes]):
    rows = [
        (n, feed, dt.date(2025, 5, 1), "in/", f"in/{name}", content)
        for n, (feed, name, content) in enumerate(files)
    ]
    return make_df(spark, "static_files", rows)


def test_every_record_is_loaded_with_its_status(spark, folder):
    expected = [
        (
            file["file_id"],
            row_number,
            kind.name,
            file["feed_id"],
            file["released_on"],
            row["status"],
            *map(row.get, COLUMNS),
        )
        for kind in TIMETABLE_FILES
        for file in load_files_by_kind(folder, kind)
        for row_number, row in enumerate(parse_file(file, kind), 1)
    ]
    assert_same_rows(releases.static_feed_load(spark, folder), expected)


def test_load_writes_valid_records_and_quarantines_invalid_ones(
    spark, odd_folder, tmp_path
):
    files_df = read_table(spark, odd_folder, "static_files")
    for overlapping_filter in (
        "released_on <= '2025-04-12'",
        "released_on >= '2025-04-12'",
    ):
        timetables.load(files_df.filter(overlapping_filter), str(tmp_path))
    statuses_by_kind = {
        kind: [
            row["status"]
            for file in load_files_by_kind(odd_folder, kind)
            for row in parse_file(file, kind)
        ]
        for kind in TIMETABLE_FILES
    }
    for kind, statuses in statuses_by_kind.items():
        assert timetables.open_loaded_table(
            spark, str(tmp_path), kind
        ).read().count() == statuses.count("ok")
    quarantine_df = (
        timetables.open_quarantine(spark, str(tmp_path)).read().filter("raw_line <> ''")
    )
    expected = [
        (kind.name, status)
        for kind, statuses in statuses_by_kind.items()
        for status in statuses
        if status != "ok"
    ]
    assert_same_rows(quarantine_df.select("table_name", "status"), expected)


def test_new_release_does_not_rewrite_earlier_month_partitions(spark, tmp_path):
    first_df = release(spark, ("1", "stops.txt", b"stop_id\na"))
    stops_table = timetables.open_loaded_table(spark, str(tmp_path), STOPS)
    timetables.load(first_df, str(tmp_path))
    original_files = set(stops_table.read().inputFiles())
    second_df = first_df.withColumns(
        {"file_id": F.col("file_id") + 1, "released_on": F.add_months("released_on", 1)}
    )
    timetables.load(second_df, str(tmp_path))
    assert (
        original_files < set(stops_table.read().inputFiles())
        and stops_table.read().count() == 2
    )


def test_latest_release_replaces_existing_feed_rows(spark, folder):
    def format_value(value) -> str | None:
        return (
            value.strftime("%Y%m%d")
            if isinstance(value, dt.date)
            else None if value is None else str(value)
        )

    expected = []
    for kind, label_column in zip(
        TIMETABLE_FILES,
        ("agency_name", "route_long_name", "stop_name", "end_date", "exception_type"),
    ):
        rows_by_feed = {
            feed: (None, group)
            for (feed,), group in group_rows(
                read_table_rows(folder, kind.table), "feed_id"
            ).items()
        }
        rows_by_feed |= {
            file["feed_id"]: (file["file_id"], index_rows_by_key(file, kind).values())
            for file in load_files_by_kind(folder, kind)
        }
        expected += [
            (
                kind.table,
                feed,
                (
                    "|".join(format_value(row[column]) for column in kind.key)
                    if kind.key
                    else feed
                ),
                format_value(row[label_column]),
                file_id,
            )
            for feed, (file_id, group) in rows_by_feed.items()
            for row in group
        ]
    assert_same_rows(releases.static_feed_publish(spark, folder), expected)


def test_republishing_rewrites_only_released_feeds(spark, tmp_path):
    initial_files = [
        (feed, "stops.txt", b"stop_id\nold") for feed in ("1", "01", "", "a/b c")
    ]
    timetables.publish(release(spark, *initial_files), str(tmp_path))
    table = timetables.open_published_table(spark, str(tmp_path), STOPS)
    unchanged_files = table.read(["01", ""]).inputFiles()
    for _ in range(2):
        timetables.publish(
            release(
                spark,
                ("1", "stops.txt", b"stop_id\nnew\na,b"),
                ("a/b c", "stops.txt", b""),
            ),
            str(tmp_path),
        )
        assert to_sorted_tuples(
            table.read().select("feed_id", "stop_id")
        ) == to_sorted_tuples([("1", "new"), ("01", "old"), ("", "old")])
    assert sorted(table.read(["01", ""]).inputFiles()) == sorted(unchanged_files)
    assert to_sorted_tuples(
        timetables.open_quarantine(spark, str(tmp_path))
        .read()
        .select("status", "raw_line")
    ) == [("bad_shape", "a,b")]


def test_many_small_feeds_are_listed_and_read_in_few_tasks(
    spark, monkeypatch, tmp_path
):
    feeds = [str(n) for n in range(39)] + [""]
    # Synthetic records: a duplicate ID, a missing ID, a missing name and an extra field.
    content = b"stop_id,stop_name\na,first\na,last\n,keyless\nb,\nc,too,wide"
    timetables.publish(
        release(spark, *((feed, "stops.txt", content) for feed in feeds)), str(tmp_path)
    )
    read_session = spark.newSession()
    sc = spark.sparkContext
    read_session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.threshold")
    read_session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        read_session.conf.get("spark.sql.files.openCostInBytes"),
    )
    table = timetables.open_published_table(read_session, str(tmp_path), STOPS)
    tracker = sc.statusTracker()

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    stops_df = table.read().select("feed_id", "stop_id", "stop_name")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert to_sorted_tuples(stops_df) == to_sorted_tuples(
        [(feed, *stop) for feed in feeds for stop in (("a", "last"), ("b", None))]
    )
    (listing_job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    assert (
        tracker.getStageInfo(listing_job.stageIds[0]).numTasks == sc.defaultParallelism
    )
    assert stops_df.rdd.getNumPartitions() == sc.defaultParallelism
    assert read_session.conf.get(versioned.LISTING_TASKS_SETTING) == spark.conf.get(
        versioned.LISTING_TASKS_SETTING
    )

    monkeypatch.setattr(versioned, "FILES_PER_TASK", 5)
    assert table.read().rdd.getNumPartitions() == len(feeds) // 5


def test_large_feed_among_small_feeds_is_read_by_multiple_tasks(
    spark, monkeypatch, tmp_path
):
    read_session = spark.newSession()
    read_session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        read_session.conf.get("spark.sql.files.openCostInBytes"),
    )
    table = versioned.VersionedTable(
        read_session,
        str(tmp_path),
        "feed_id string, id bigint",
        "feed_id",
        ["feed_id", "id"],
    )
    table.replace(
        read_session.range(20_000).withColumn(
            "feed_id", F.when(F.col("id") < 30, F.col("id").cast("string"))
        )
    )
    monkeypatch.setattr(versioned, "SMALL_FILE_BYTES", 2000)
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            table.read().groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000


def test_uploaded_objects_match_latest_files(spark, folder):
    latest_files = {
        f"{file['feed_id']}/{file['name']}".replace("\\", "/"): file
        for file in load_named_files(folder)
    }
    expected = [
        (key, f["file_id"], len(f["content"]), hashlib.sha256(f["content"]).hexdigest())
        for key, f in latest_files.items()
    ]
    assert_same_rows(releases.static_files_upload(spark, folder), expected)


def test_upload_overwrites_reports_failures_and_rejects_path_traversal(spark, tmp_path):
    bucket = tmp_path / "bucket"
    timetables.upload_latest_files(
        release(spark, ("1", "a", b"old"), ("1", "same", b"x")), str(bucket)
    )
    original_mtime = (bucket / "1/same").stat().st_mtime_ns
    files = [
        ("1", "a", b"new"),
        ("1", "same", b"x"),
        ("1", "same/below", b""),
        ("1", "../../escaped", b""),
    ]
    report_df = timetables.upload_latest_files(release(spark, *files), str(bucket))
    assert to_sorted_tuples(report_df.dropna(subset="error").select("object_key")) == [
        ("1/../../escaped",),
        ("1/same/below",),
    ]
    assert (bucket / "1/a").read_bytes() == b"new"
    assert (bucket / "1/same").stat().st_mtime_ns == original_mtime
    assert not (tmp_path / "escaped").exists()


def test_upload_stores_path_incompatible_keys_and_records_failures(spark, tmp_path):
    names = [
        "docs",
        "docs/a.txt",
        "sub//b.txt",
        "sub/b.txt",
        "sub/%/b.txt",
        "./c.txt",
        "c.txt",
        "end/",
    ]
    bucket = str(tmp_path / "bucket")
    failures_path = str(tmp_path / "failures")
    timetables.upload_latest_files(
        release(spark, *(("1", name, name.encode()) for name in names)),
        bucket,
        failures_path,
    )
    ((failed_key, _, reason),) = to_sorted_tuples(
        timetables.open_upload_failures(spark, failures_path).read()
    )
    assert failed_key in ("1/docs", "1/docs/a.txt") and reason
    stored_objects = dict(
        to_sorted_tuples(fetch_objects(list_objects(spark, bucket), bucket))
    )
    assert stored_objects == {
        f"1/{name}": name.encode() for name in names if f"1/{name}" != failed_key
    }


def test_stop_changes_between_releases(spark, folder):
    expected = []
    for (feed,), files in group_rows(
        load_files_by_kind(folder, STOPS), "feed_id"
    ).items():
        for old_file, new_file in itertools.pairwise(files):
            old_stops = index_rows_by_key(old_file, STOPS)
            new_stops = index_rows_by_key(new_file, STOPS)
            for key in old_stops | new_stops:
                old, new = old_stops.get(key, {}), new_stops.get(key, {})
                names = old.get("stop_name"), new.get("stop_name")
                moved = (
                    any(repr(old[c]) != repr(new[c]) for c in ("stop_lat", "stop_lon"))
                    if old and new
                    else None
                )
                change = "added" if not old else "removed" if not new else "changed"
                if change != "changed" or moved or names[0] != names[1]:
                    expected.append(
                        (
                            new_file["file_id"],
                            *key,
                            feed,
                            new_file["released_on"],
                            change,
                            *names,
                            moved,
                        )
                    )
    assert_same_rows(releases.stop_release_diff(spark, folder), expected)


def test_route_versions(spark, folder):
    expected = []
    for (feed,), files in group_rows(
        load_files_by_kind(folder, ROUTES), "feed_id"
    ).items():
        routes_by_date = {
            file["released_on"]: index_rows_by_key(file, ROUTES) for file in files
        }
        for key in set().union(*routes_by_date.values()):
            attrs_by_date = {
                date: key in routes
                and tuple(
                    routes[key][c]
                    for c in ("route_short_name", "route_long_name", "route_color")
                )
                for date, routes in routes_by_date.items()
            }
            periods = [
                (attrs, next(dates))
                for attrs, dates in itertools.groupby(attrs_by_date, attrs_by_date.get)
            ]
            versions = [
                (*attrs, start, end)
                for (attrs, start), (_, end) in zip(
                    periods, [*periods[1:], (None, None)]
                )
                if attrs
            ]
            expected += [
                (feed, *key, version, *period)
                for version, period in enumerate(versions, 1)
            ]
    assert_same_rows(releases.route_versions(spark, folder), expected)
