"""Generate small input tables dominated by edge cases. All data, including corrupt text, is synthetic.

Networks lie on the antimeridian, near the pole and at (0, 0). Trips span midnight and a daylight saving
transition, time gaps fall exactly on the thresholds, and one skewed train ID accounts for a third of the reports.
"""

import datetime as dt
import json
import math
import random

from signalbox.operators.releases import TIMETABLE_FILES
from signalbox.operators.timetable import WEEKDAYS
from tests import wire
from tests.support import T0, at, group_rows, report_to_entity

NAN = float("nan")
SECONDS_PER_DAY = 86_400

# Time zone and first stop coordinates for each feed.
FEEDS = {
    "1": ("Australia/Adelaide", -34.9, 138.6),
    "01": ("Australia/Adelaide", -34.9005, 138.6),
    "2": ("Pacific/Auckland", -16.8, 179.985),
    "10": ("Mars/Olympus", 89.9, 20.0),
    "é 3": (None, -0.004, -0.011),
}


def build(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = _generate_timetable(rng)
    reports = _generate_reports(rng, tables)
    return tables | {
        "vehicle_reports": rng.sample(
            reports + reports[::9], len(reports) + len(reports[::9])
        ),
        "feed_messages": _generate_messages(rng, reports),
        "feed_snapshots": _generate_snapshots(rng, reports),
        "stored_positions": _generate_stored_positions(rng, reports),
        "static_files": _generate_static_files(rng, tables),
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases, rate: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _offset_coordinates(
    latitude: float, longitude: float, north_m: float, east_m: float
) -> tuple[float, float]:
    east_deg = east_m / 111_195 / math.cos(math.radians(latitude))
    return latitude + north_m / 111_195, (longitude + east_deg + 180) % 360 - 180


def _format_gtfs_time(seconds: int) -> str:
    return f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def _generate_timetable(rng: random.Random) -> dict[str, list[dict]]:
    tables = {
        name: []
        for name in (
            "agencies",
            "routes",
            "stops",
            "calendars",
            "calendar_dates",
            "trips",
            "stop_times",
        )
    }

    def add_row(table: str, **row) -> None:
        tables[table].append({"feed_id": feed_id} | row)

    for feed_id, (timezone, latitude, longitude) in FEEDS.items():
        if timezone:
            add_row(
                "agencies",
                agency_id="A",
                agency_name=_maybe_edge_case(rng, f"Rail {feed_id}, Ltd", None),
                agency_timezone=timezone,
            )
        route_ids = [
            f"{feed_id}-N-x-1",
            f"{feed_id}-N-x-2",
            f"{feed_id}-N-y-3",
            f"{feed_id}-S",
            f"plain{feed_id}",
        ]
        for route_id in route_ids:
            add_row(
                "routes",
                route_id=route_id,
                agency_id=_maybe_edge_case(rng, "A", "B", None),
                route_short_name=rng.choice(["North", "north", "", None]),
                route_long_name=rng.choice(['To "Yard", via Öst', None]),
                route_type=2,
                route_color=rng.choice(
                    ["00a1B2", "#00A1B2", "012345", "012345\n", None]
                ),
            )
        for number in range(9):
            coordinates = _offset_coordinates(
                latitude,
                longitude,
                number * 150 + rng.uniform(-90, 90),
                number * 400 + rng.uniform(-150, 150),
            )
            add_row(
                "stops",
                stop_id=f"{number * 3}",
                stop_name=rng.choice(
                    [f"Öst {number}", f" ÖST  {number} ", "Halt", " ", None]
                ),
                stop_lat=_maybe_edge_case(rng, coordinates[0], None, NAN, 91.0),
                stop_lon=coordinates[1],
            )
        add_row("stops", **(tables["stops"][-3] | {"stop_id": "twin"}))
        for service_id, start_day, end_day in (
            ("ALL", 1, 9),
            ("SOME", 3, 7),
            ("BACKWARDS", 8, 2),
            ("OPEN", 1, None),
        ):
            weekday_flags = {
                day: 1 if service_id == "ALL" else rng.choice([0, 1, 1, 2, None])
                for day in WEEKDAYS
            }
            date_range = {
                "start_date": dt.date(2025, 4, start_day),
                "end_date": end_day and dt.date(2025, 4, end_day),
            }
            add_row("calendars", service_id=service_id, **weekday_flags, **date_range)
        for service_id in ("SOME", "EXTRA"):
            for day in rng.sample(range(2, 9), 5):
                add_row(
                    "calendar_dates",
                    service_id=service_id,
                    date=dt.date(2025, 4, day),
                    exception_type=rng.choice([1, 1, 2, 3, None]),
                )
        for number in range(24):
            trip_id = f"{feed_id}.{number}"
            if number:
                add_row(
                    "trips",
                    trip_id=trip_id,
                    route_id=_maybe_edge_case(
                        rng, rng.choice(route_ids), "9-X-x-1", None
                    ),
                    service_id=rng.choice(
                        ["ALL", "ALL", "ALL", "SOME", "EXTRA", "NONE", None]
                    ),
                    trip_headsign=_maybe_edge_case(rng, "Öst", None),
                    direction_id=_maybe_edge_case(rng, number % 2, None),
                )
            arrival_s = rng.choice([8, 8, 8, 14, 23, 25, 49]) * 3600 + 60 * rng.randint(
                -3, 12
            )
            stop_numbers = sorted(
                rng.choices(range(9), k=rng.choice([0, 1, 3, 4, 6])),
                reverse=number % 2 == 1,
            )
            for index, stop_number in enumerate(stop_numbers):
                departure_s = arrival_s + rng.choice([0, 60])
                add_row(
                    "stop_times",
                    trip_id=trip_id,
                    stop_sequence=(index - 1) * (40_000 if number % 3 else 5),
                    stop_id=_maybe_edge_case(
                        rng, f"{stop_number * 3}", "nowhere", None, rate=0.05
                    ),
                    arrival_time=_maybe_edge_case(
                        rng, _format_gtfs_time(arrival_s), None, "soon", "8:5:00"
                    ),
                    departure_time=_maybe_edge_case(
                        rng, _format_gtfs_time(departure_s).zfill(8), None, ""
                    ),
                )
                arrival_s = departure_s + rng.choice([60, 120, 120, 180, 0, -120])
    return tables


def _generate_reports(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    events = []
    for trip in tables["trips"] * 2:
        feed_id = trip["feed_id"]
        train_id = (
            "0000"
            if rng.random() < 1 / 3
            else rng.choice(
                [f"{feed_id}A", f"{feed_id}a", f"{feed_id}A ", "", "Å" * 51]
            )
        )
        event_time = (
            T0
            + rng.choice(
                [0, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY - 27_000, 3 * SECONDS_PER_DAY]
            )
            - 60 * rng.randint(0, 20)
        )
        start_date = _maybe_edge_case(
            rng, at(event_time).strftime("%Y%m%d"), "2025-04-04", "20250231", "20250406"
        )
        east_m = rng.choice([0, 0, 400])
        for _ in range(rng.choice([1, 2, 8, 14])):
            north_m = east_m * 0.375 + _maybe_edge_case(
                rng, rng.uniform(-9, 9), 9000, -700, rate=0.06
            )
            latitude, longitude = _offset_coordinates(
                *FEEDS[feed_id][1:], north_m, east_m
            )
            report = {
                "record_id": _maybe_edge_case(rng, "e", None),
                "train_id": _maybe_edge_case(rng, train_id, None, rate=0.03),
                "trip_id": _maybe_edge_case(
                    rng, trip["trip_id"], None, "x" * 101, rate=0.04
                ),
                "route_id": _maybe_edge_case(
                    rng, trip["route_id"], None, "", "1-N-x-1"
                ),
                "latitude": _maybe_edge_case(
                    rng, latitude, None, NAN, 90.5, -math.inf, rate=0.04
                ),
                "longitude": _maybe_edge_case(
                    rng, longitude, None, 180.0, -180.0, 181.0, rate=0.02
                ),
                "bearing": rng.choice([None, NAN, 359.996, 90.125, 1.005, -0.004]),
                "timestamp": _maybe_edge_case(
                    rng,
                    event_time,
                    None,
                    0,
                    -5,
                    2**32,
                    2**40,
                    event_time - 2 * SECONDS_PER_DAY,
                    rate=0.05,
                ),
                "start_time": rng.choice(["25:10:00", None]),
                "start_date": _maybe_edge_case(rng, start_date, None, rate=0.03),
            }
            report = _maybe_edge_case(
                rng, report, report | {"latitude": 0.0, "longitude": 0.0}, rate=0.01
            )
            ingest_time = event_time + _maybe_edge_case(rng, 0, 600, 660, -660, 5000)
            events.append((ingest_time, report))
            if rng.random() < 0.15:
                events.append(
                    (
                        ingest_time + 60,
                        rng.choice([report, report | {"latitude": latitude - 0.001}]),
                    )
                )
            event_time += rng.choice(
                [1, 30, 60, 60, 60, 120, 120, 120, 300, 300, 599, 600, 601, 1799, 1800]
            )
            east_m += rng.choice([0, 0, 0, 200, 400, 400])

    reports, offset = [], 100
    end_time = T0 + 3 * SECONDS_PER_DAY + 1800
    polls = group_rows(
        (
            {"poll": -(-min(ingest_time, end_time) // 60) * 60} | report
            for ingest_time, report in events
        ),
        "poll",
    )
    for (poll_time,), entities in sorted(polls.items()):
        offset += rng.choice([1, 7, 5000])
        proctime = at(poll_time + rng.choice([0, 0, 0.000001, 0.999999]))
        for position, entity in enumerate(entities):
            reports.append(
                entity
                | {"msg_offset": offset, "entity_pos": position, "proctime": proctime}
            )
    return reports


def _generate_messages(rng: random.Random, reports: list[dict]) -> list[dict]:
    def to_fuzzed_entity(report: dict) -> dict:
        numeric_fields = {}
        for field in ("latitude", "longitude", "bearing", "timestamp"):
            if (value := report[field]) is not None:
                json_value = value if math.isfinite(value) else json.dumps(value)
                numeric_fields[field] = _maybe_edge_case(
                    rng,
                    json_value,
                    f" {json.dumps(value)} ",
                    "",
                    "1d",
                    "inf",
                    True,
                    [1],
                    {"a": 1},
                    "9" * 20,
                )
        return report_to_entity(report | numeric_fields) | _maybe_edge_case(
            rng, {}, {"extra": {"deep": {"er": None}, "list": []}}, {"vehicle": 5}
        )

    edge_case_payloads = [
        *(
            None,
            "",
            "[]",
            "null",
            "[7]",
            "[null]",
            '[{"id": "cut"',
            "[] []",
            '{"content": "none"}',
            '{"Content": []}',
        ),
        '{"Updates": "No train services are live", "Time": "2025-04-06 01:45:00.250000"}',
        '{"Updates": "", "Time": "yesterday"}',
        '{"Updates": 1, "Time": "2025-04-06 01:45:00"}',
    ]
    messages = []
    for (offset, proctime), group in group_rows(
        reports, "msg_offset", "proctime"
    ).items():
        entities = [to_fuzzed_entity(report) for report in group]
        payload = rng.choice(["", " \n"]) + json.dumps(
            rng.choice([entities, {"content": entities}])
        )
        messages.append(
            {"msg_offset": 2 * offset, "payload": payload, "proctime": proctime}
        )
        if rng.random() < 0.3:
            extra_payload = rng.choice(
                [*edge_case_payloads, rng.choice(messages)["payload"]]
            )
            messages.append(
                {
                    "msg_offset": 2 * offset + 1,
                    "payload": extra_payload,
                    "proctime": proctime,
                }
            )
    return messages


def _generate_snapshots(rng: random.Random, reports: list[dict]) -> list[dict]:
    encodable_reports = [
        report for report in reports if (report["timestamp"] or 0) >= 0
    ]
    encodable_reports += [
        report | {"timestamp": 2**63 + 5} for report in encodable_reports[:40]
    ]
    # Protobuf field 31 encoded as a varint. It is not in the schema, so the decoder skips it.
    unknown_field = b"\xf8\x01\x07"
    snapshot_ids = iter(rng.sample(range(100_000), 5000))
    snapshots = []
    for feed_id in FEEDS:
        content, is_failing = b"", False
        for start_time in (
            T0 + 5 * 3600 - 300,
            T0 + SECONDS_PER_DAY - 600,
            T0 + 2 * SECONDS_PER_DAY - 28_000,
            T0 + 2 * SECONDS_PER_DAY - 24_400,
            T0 + 4 * SECONDS_PER_DAY,
        ):
            fetch_time = start_time
            for _ in range(rng.choice([0, 25, 40])):
                fetch_time += rng.choice([0, 30, 30, 60, 29.5])
                is_failing ^= rng.random() < 0.2
                if rng.random() < 0.5:
                    entities = [
                        report_to_entity(report)
                        for report in rng.sample(
                            encodable_reports, rng.choice([0, 1, 4])
                        )
                    ]
                    header = _maybe_edge_case(
                        rng,
                        {
                            "version": "2.0",
                            "timestamp": int(fetch_time) - rng.randint(-5, 90),
                        },
                        {},
                    )
                    content = wire.encode(
                        {"header": header, "entity": entities}
                    ) + rng.choice([b"", unknown_field])
                failure_responses = [
                    (503, content),
                    (None, None),
                    (200, None),
                    (200, content[:-1]),
                    (200, b"<html>"),
                    (200, b""),
                ]
                status, body = (
                    rng.choice(failure_responses) if is_failing else (200, content)
                )
                snapshots.append(
                    {
                        "snapshot_id": next(snapshot_ids),
                        "feed_id": feed_id,
                        "fetched_at": at(fetch_time),
                        "http_status": status,
                        "content": body,
                    }
                )
    return snapshots


def _generate_stored_positions(rng: random.Random, reports: list[dict]) -> list[dict]:
    train_ids = sorted({report["train_id"] for report in reports} - {None})[2:] + [
        "retired",
        "\U0001f686",
        "\uffee",
    ]
    return [
        {
            "train_id": train_id,
            "latitude": rng.choice([-34.9, -34.9, -34.9, 85.0, 85.1, NAN]),
            "longitude": rng.choice([138.6, 138.6, 138.6, -180.0, 180.0]),
            "timestamp": rng.choice(
                [
                    None,
                    T0 - SECONDS_PER_DAY,
                    T0 - SECONDS_PER_DAY - 1,
                    T0 + 50,
                    2**32,
                    2**40,
                ]
            ),
            "trip_id": rng.choice(['a "b"', None]),
            "processing_time": at(
                T0 + rng.choice([0.999, -SECONDS_PER_DAY, -3 * SECONDS_PER_DAY])
            ),
        }
        for train_id in train_ids
    ]


def _generate_static_files(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    def format_csv_field(value) -> str:
        text = (
            ""
            if value is None
            else value.strftime("%Y%m%d") if isinstance(value, dt.date) else str(value)
        )
        text = _maybe_edge_case(
            rng, text.replace("\n", ""), "", "tbc", "20250231", rate=0.04
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if {'"', ","} & set(text) or rng.random() < 0.5
            else text
        )

    def generate_csv(columns: list[str], rows: list[dict]) -> bytes:
        header = rng.sample(
            [*columns, "remark", "route_type"][: len(columns) + 1],
            len(columns) + rng.choice([0, 1, 1]),
        )
        lines = [
            ",".join(format_csv_field(row.get(column)) for column in header)
            + _maybe_edge_case(rng, "", ",x", rate=0.05)
            for row in rows
        ]
        lines = _maybe_edge_case(
            rng, ["", ",".join(header), *lines, "", ""], [",".join(header)], []
        )
        return (
            rng.choice(["", "\ufeff"])
            + rng.choice(["\n", "\r\n"]).join(lines[rng.randint(0, 1) :])
        ).encode()

    file_ids = iter(rng.sample(range(10_000), 1000))
    files = []
    for feed_id in list(FEEDS)[1:]:
        for day in (10, 12, 12, 15, 20):
            source_dir = rng.choice([f"drop/{feed_id}/", f"C:\\drop\\{feed_id}\\"])
            contents = {
                ".hidden": rng.randbytes(9),
                "_READY": b"",
                "old\\stops.txt": b"stop_id\n1",
                "a b/é.gz": b"x",
            }
            for file_spec in TIMETABLE_FILES:
                rows = [
                    row
                    for row in tables[file_spec.table]
                    if row["feed_id"] == feed_id and rng.random() < 0.9
                ]
                contents[f"{file_spec.name}.txt"] = generate_csv(
                    list(file_spec.columns), rows + rows[:2]
                )
            for name, content in rng.sample(list(contents.items()), 7):
                path = _maybe_edge_case(
                    rng, source_dir + name, f"elsewhere/{name}", source_dir, rate=0.05
                )
                metadata = {
                    "file_id": next(file_ids),
                    "feed_id": feed_id,
                    "released_on": dt.date(2025, 4, day),
                }
                files.append(
                    metadata
                    | {"source_dir": source_dir, "file_path": path, "content": content}
                )
    return files
