"""End-to-end CLI tests, from raw input files to output tables."""

import pytest

from signalbox import cli
from signalbox.jobs import live_table, timetables
from signalbox.operators.releases import STOPS
from signalbox.sources.tables import get_table_path
from tests import wire
from tests.support import report_to_entity, to_sorted_tuples


def run(command: str, *flags: str, **options) -> int:
    return cli.main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_saved_responses_are_loaded_into_live_table_and_exported_to_map(
    spark, tmp_path
):
    (tmp_path / "bodies").mkdir()
    entity = report_to_entity(
        {"train_id": "A", "latitude": -37.8, "longitude": 144.95206}
    )
    (tmp_path / "bodies/1.pb").write_bytes(wire.encode({"entity": [entity]}))
    # Simulate an HTML error page returned instead of a protobuf feed.
    (tmp_path / "bodies/2.pb").write_bytes(b"<html>")
    topic = tmp_path / "topic"
    table = tmp_path / "live"
    run(
        "publish-feed",
        "--drain",
        snapshots=tmp_path / "bodies",
        raw_feed="1",
        topic=topic,
        rejected=tmp_path / "bad",
        progress=tmp_path / "a",
    )
    run(
        "live-positions",
        "--drain",
        topic=topic,
        table=table,
        start="earliest",
        progress=tmp_path / "b",
    )
    run("export-map", table=table, destination=tmp_path / "map")
    run("expire", table=table, destination=tmp_path / "expired")
    assert to_sorted_tuples(
        live_table.open_live_table(spark, str(table))
        .read()
        .select("train_id", "longitude")
    ) == [("A", 144.95206)]
    assert (tmp_path / "map/10/924/628.geojson").exists()


def test_uploads_and_publishes_timetable_folder(spark, tmp_path):
    files = {
        "stops.txt": b"stop_id,stop_name\r\n007,Central\r\n",
        ".hidden": b"x",
        "_READY": b"",
        "old/stops.txt": b"stop_id\n1",
    }
    (tmp_path / "release/old").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "release" / name).write_bytes(content)
    assert (
        run(
            "upload-timetables",
            source=tmp_path / "release",
            raw_feed="north",
            destination=tmp_path / "bucket",
        )
        == 0
    )
    assert {
        name: (tmp_path / "bucket/north" / name).read_bytes() for name in files
    } == files
    assert (
        run(
            "upload-timetables",
            source=tmp_path / "release",
            raw_feed="..",
            destination=tmp_path / "bucket",
        )
        == 1
    )
    run(
        "publish-timetables",
        source=tmp_path / "release",
        raw_feed="north",
        destination=tmp_path / "out",
    )
    stops = timetables.open_published_table(spark, str(tmp_path / "out"), STOPS).read()
    assert to_sorted_tuples(stops.select("feed_id", "stop_id", "stop_name")) == [
        ("north", "007", "Central")
    ]


@pytest.mark.parametrize(
    "line",
    [
        "publish-slots --snapshots {snapshots} --topic {out} --progress {work}/p",
        "feed-to-live-table --snapshots {snapshots} --topic {work}/t --rejected {work}/r --table {out} {drained}",
        "dashboard --topic {messages} --start earliest --tables {tables} --destination {out} {drained}",
        "departure-boards --topic {messages} --start earliest --tables {tables} --destination {out} {drained}",
        "archive-topic --topic {messages} --start 2025-04-05T00:00 --destination {out} {drained}",
        "archive-reports --topic {messages} --start earliest --destination {out} {drained}",
        "archive-entities --topic {messages} --start earliest --destination {out} {drained}",
        "topic-traffic --topic {messages} --start earliest --destination {out} {drained}",
        "position-history --topic {messages} --start earliest --rejected {work}/r --destination {out} {drained}",
        "line-activity --reports {reports} --tables {tables} --destination {out} {drained}",
        "train-sessions --reports {reports} --destination {out} {drained}",
        "stop-visits --reports {reports} --tables {tables} --destination {out} {drained}",
        "stale-reports --reports {reports} --destination {out} {drained}",
        "silence-alerts --reports {reports} --destination {out} {drained}",
        "merge-reports --reports {reports} --table {out}",
        "backfill-history --reports {reports} --destination {out}",
        "thin-history --reports {reports} --destination {out} --before 2025-04-05",
        "replay-reports --reports {reports} --topic {out}",
        "load-timetables --source {files} --destination {out}",
        "export-timetables --tables {tables} --destination {work}/files --rejected {out}",
        "query --name busiest_lines --tables {tables} --output {out}",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output(spark, odd_folder, tmp_path, line):
    input_tables = {
        "snapshots": "feed_snapshots",
        "messages": "feed_messages",
        "reports": "vehicle_reports",
        "files": "static_files",
    }
    input_paths = {
        name: get_table_path(odd_folder, table) for name, table in input_tables.items()
    }
    template_args = {
        "tables": odd_folder,
        "out": tmp_path / "out",
        "work": tmp_path,
        "drained": f"--drain --progress {tmp_path}/p",
    }
    assert cli.main(line.format(**input_paths, **template_args).split()) == 0
    assert any((tmp_path / "out").rglob("*.parquet"))
