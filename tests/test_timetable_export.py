"""Compare the timetable export with a reference implementation and validate its CSV output."""

import csv
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from signalbox.jobs.timetable_export import (
    FILE_NAMES,
    export,
    open_rejected_records,
    read_export,
)
from signalbox.plans import releases
from signalbox.sources.csv_files import read_csv_files, write_csv_files
from signalbox.sources.tables import read_table
from tests.support import (
    group_rows,
    records,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)


def usable_rows(folder: str) -> dict[str, list[dict]]:
    tables = {name: read_table_rows(folder, name) for name in FILE_NAMES}

    def semi_join(
        left_rows: list[dict], right_rows: list[dict], join_key: str
    ) -> list[dict]:
        right_keys = {
            (row["feed_id"], row[join_key])
            for row in right_rows
            if row[join_key] is not None
        }
        return [
            row for row in left_rows if (row["feed_id"], row[join_key]) in right_keys
        ]

    def has_valid_coordinates(stop: dict) -> bool:
        latitude = stop["stop_lat"]
        longitude = stop["stop_lon"]
        return (
            None not in (latitude, longitude)
            and abs(latitude) <= 90
            and abs(longitude) <= 180
        )

    def is_valid_trip(trip_stops: list[dict]) -> bool:
        trip_stops = sorted(
            trip_stops, key=lambda stop_time: stop_time["stop_sequence"]
        )
        raw_times = [
            stop_time[column] or ""
            for stop_time in trip_stops
            for column in ("arrival_time", "departure_time")
        ]
        times = [
            text.zfill(8)
            for text in raw_times
            if re.fullmatch("[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9]", text)
        ]
        return len(trip_stops) >= 2 and times == sorted(times)

    stop_times = semi_join(
        tables["stop_times"],
        list(filter(has_valid_coordinates, tables["stops"])),
        "stop_id",
    )
    trips = semi_join(tables["trips"], tables["routes"], "route_id")
    trips = semi_join(
        trips, tables["calendars"] + tables["calendar_dates"], "service_id"
    )
    trip_groups = group_rows(stop_times, "feed_id", "trip_id").values()
    trips = semi_join(
        trips,
        [trip_stops[0] for trip_stops in trip_groups if is_valid_trip(trip_stops)],
        "trip_id",
    )
    stop_times = semi_join(stop_times, trips, "trip_id")
    join_keys = {
        "agencies": "feed_id",
        "routes": "route_id",
        "calendars": "service_id",
        "calendar_dates": "service_id",
    }
    referenced_tables = {
        name: semi_join(tables[name], trips, join_key)
        for name, join_key in join_keys.items()
    }
    return referenced_tables | {
        "trips": trips,
        "stop_times": stop_times,
        "stops": semi_join(tables["stops"], stop_times, "stop_id"),
    }


def as_text(value) -> str:
    return (
        ""
        if value is None
        else (
            value.isoformat().replace("-", "")
            if isinstance(value, dt.date)
            else str(value)
        )
    )


def test_export_contains_exactly_the_usable_rows(spark, folder):
    exported = group_rows(
        records(releases.timetable_export(spark, folder)),
        "feed_id",
        "file_name",
        "row_key",
    )
    expected = [
        (name, row) for name, rows in usable_rows(folder).items() for row in rows
    ]
    assert 0 < len(expected) == len(exported)
    for name, row in expected:
        key = [
            next(iter(row.values())),
            *(row[column] for column in ("stop_sequence", "date") if column in row),
        ]
        (exported_row,) = exported[
            row.pop("feed_id"), FILE_NAMES[name], "|".join(map(as_text, key))
        ]
        (fields,) = csv.reader(io.StringIO(exported_row["record"], newline=""))
        for text, value in zip(fields, row.values(), strict=True):
            assert (
                float(text) == value
                if isinstance(value, float)
                else text == as_text(value)
            )


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, tmp_path):
    def run_export(stop_name: str) -> list[tuple]:
        times_by_trip = {
            "good": ["8:00:00", None, "8:10:00"],
            "falls": ["9:00:00", None, "8:59:59"],
            "short": ["9:00:00"],
        }
        folder = write_tables(
            tmp_path / str(len(stop_name)),
            routes=[{"route_id": "r", "feed_id": "a/.."}],
            stops=[
                ("s", "a/..", stop_name, 1.0, 2.0),
                ("idle", "a/..", None, 1.0, 2.0),
            ],
            calendar_dates=[("once", "a/..", dt.date(2025, 4, 4), 1)],
            trips=[
                (trip_id, "a/..", "r", "once", None, 0) for trip_id in times_by_trip
            ],
            stop_times=[
                (trip_id, "a/..", n, "s", time, time)
                for trip_id in times_by_trip
                for n, time in enumerate(times_by_trip[trip_id])
            ],
        )
        object_keys = export(
            {table: read_table(spark, folder, table) for table in FILE_NAMES},
            str(output_dir),
            f"{tmp_path}/left",
        )
        return to_sorted_tuples(
            read_export(object_keys, str(output_dir))
            .filter("file_name = 'stops.txt'")
            .drop("file_name")
        )

    output_dir = tmp_path / "files"
    run_export("old")
    assert run_export('Zürich "HB",\r\n"') == [
        ("a/..", "s", '"s","Zürich ""HB"",\r\n""","1.0","2.0"')
    ]
    (feed_dir,) = output_dir.iterdir()
    assert {path.name for path in feed_dir.iterdir()} == set(FILE_NAMES.values())
    with open(feed_dir / "stops.txt", newline="", encoding="utf-8") as file:
        assert [row["stop_name"] for row in csv.DictReader(file)] == [
            'Zürich "HB",\r\n"'
        ]
    assert to_sorted_tuples(
        open_rejected_records(spark, f"{tmp_path}/left")
        .read()
        .groupBy("file_name", "reason")
        .count()
    ) == [
        ("stop_times.txt", "trip_left_out", 4),
        ("stops.txt", "unused", 1),
        ("trips.txt", "times_fall", 1),
        ("trips.txt", "too_few_calls", 1),
    ]


def test_large_csv_is_written_in_order_and_read_across_partitions(spark, tmp_path):
    lines = [f'"{n:05}","Zürich ""HB"",\r\n{n}"' for n in range(6000)]
    rows = [
        ("feed/calls.txt", line == "id,name", line)
        for line in [*reversed(lines), "id,name"]
    ]
    rows = spark.createDataFrame(
        rows, "object_key string, is_header boolean, record string"
    )
    files = write_csv_files(rows, str(tmp_path))
    assert (tmp_path / "feed/calls.txt").read_bytes() == "\r\n".join(
        ["id,name", *lines, ""]
    ).encode()
    actual_rows = records(
        read_csv_files(files, str(tmp_path)).withColumn("task", F.spark_partition_id())
    )
    assert sorted(row["record"] for row in actual_rows) == lines
    assert max(map(len, group_rows(actual_rows, "task").values())) < len(lines) / 2
