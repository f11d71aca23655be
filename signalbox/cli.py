"""Run a job or a query: ``python -m signalbox <command>``, or ``spark-submit`` with ``__main__.py``."""

import argparse
import datetime as dt
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs import (
    exports,
    history,
    live_table,
    snapshots,
    timetable_export,
    timetables,
)
from signalbox.plans.catalog import QUERIES
from signalbox.schemas import TABLE_SCHEMAS
from signalbox.session import build_session
from signalbox.sources.keyed import KeyedTable
from signalbox.sources.raw_files import scan_release, stream_raw_snapshots
from signalbox.sources.tables import BATCH_BYTES, read_table, stream_files
from signalbox.sources.topics import Start, Topic, open_topic
from signalbox.streaming import (
    activity,
    alerts,
    archive,
    boards,
    live,
    publish,
    spells,
    traffic,
)
from signalbox.streaming.runner import StreamSettings

# Read database credentials from the environment to keep them out of process listings.
_DB_CREDENTIAL_ENV_VARS = {
    "user": "SIGNALBOX_DB_USER",
    "password": "SIGNALBOX_DB_PASSWORD",
}


def _start(text: str) -> Start:
    return text if text in ("earliest", "latest") else dt.datetime.fromisoformat(text)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, os.path.expandvars(value)


# An option is required unless it has a default or is a boolean flag.
_OPTIONS = {
    "snapshots": {"help": "Parquet files in the shape of feed_snapshots"},
    "reports": {"help": "Parquet files in the shape of vehicle_reports"},
    "source": {"help": "Parquet files in the shape of static_files"},
    "raw-feed": {
        "default": None,
        "metavar": "FEED_ID",
        "help": "the input is a folder of this feed's raw files",
    },
    "released-on": {
        "default": None,
        "type": dt.date.fromisoformat,
        "help": "date of a raw release (today)",
    },
    "tables": {"help": "folder with one <name>.parquet per input table"},
    "topic": {"help": "kafka://host:port/name, or a folder"},
    "group": {"default": None, "help": "Kafka consumer group"},
    "client": {
        "default": [],
        "action": "append",
        "type": _setting,
        "metavar": "KEY=VALUE",
        "help": "a setting of the Kafka client; may be repeated, and $NAME in a value is read from the environment",
    },
    "table": {"help": "the live table: a jdbc: URL, or a folder"},
    "destination": {"help": "folder or bucket for the output"},
    "rejected": {"help": "folder for input that is set aside"},
    "failures": {
        "default": None,
        "help": "folder for a table of the copies that failed",
    },
    "progress": {
        "help": "folder in which progress is saved; use the same one to resume"
    },
    "start": {
        "default": "latest",
        "type": _start,
        "help": "latest (default), earliest or a UTC time",
    },
    "interval": {
        "default": 30.0,
        "type": float,
        "help": "seconds between batches (30)",
    },
    "batch-bytes": {
        "default": BATCH_BYTES,
        "type": int,
        "help": "about how much input a batch takes (1 GiB)",
    },
    "drain": {"action": "store_true", "help": "handle what has arrived, then exit"},
    "by-event-time": {
        "action": "store_true",
        "help": "never let a stale report replace a newer position",
    },
    "strict": {"action": "store_true", "help": "fail on an unreadable number"},
    "before": {"type": dt.date.fromisoformat, "help": "the first date to keep in full"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "output": {
        "default": None,
        "help": "new Parquet folder for the result; otherwise its first rows are shown",
    },
}
_TOPIC_OPTIONS = ("topic", "group", "client")
_STREAM_OPTIONS = ("progress", "interval", "batch-bytes", "drain")

Command = Callable[[SparkSession, argparse.Namespace], int | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return decorator


def _get_stream_settings(args: argparse.Namespace) -> StreamSettings:
    return StreamSettings(args.progress, args.drain, args.interval)


def _open_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    client_config = dict(args.client) | ({"group.id": args.group} if args.group else {})
    return open_topic(
        spark, args.topic, client_config, getattr(args, "batch_bytes", BATCH_BYTES)
    )


def _read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _read_report_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_files(
        spark, args.reports, TABLE_SCHEMAS["vehicle_reports"], args.batch_bytes
    )


def _read_snapshot_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.raw_feed:
        return stream_raw_snapshots(
            spark, args.snapshots, args.raw_feed, args.batch_bytes
        )
    return stream_files(
        spark, args.snapshots, TABLE_SCHEMAS["feed_snapshots"], args.batch_bytes
    )


def _read_release_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.raw_feed:
        return scan_release(
            spark, args.source, args.raw_feed, args.released_on or dt.date.today()
        )
    return _read_table(spark, args.source, "static_files")


def _open_live_table(spark: SparkSession, args: argparse.Namespace) -> KeyedTable:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _DB_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return live_table.open_live_table(spark, args.table, credentials)


@_register_command(
    "snapshots", "raw-feed", *_TOPIC_OPTIONS, "rejected", *_STREAM_OPTIONS
)
def publish_feed(spark, args):
    """Publish snapshots to the topic as they arrive."""
    snapshots_df = _read_snapshot_stream(spark, args)
    publish.publish_snapshots(
        snapshots_df,
        _open_topic(spark, args),
        args.rejected,
        _get_stream_settings(args),
        args.raw_feed,
    )


@_register_command("snapshots", *_TOPIC_OPTIONS, "progress")
def publish_slots(spark, args):
    """Publish the schedule slots that have arrived since the last run, then exit."""
    publish.publish_slots(
        _read_table(spark, args.snapshots, "feed_snapshots"),
        _open_topic(spark, args),
        args.progress,
    )


@_register_command(
    *_TOPIC_OPTIONS, "table", "start", "by-event-time", "strict", *_STREAM_OPTIONS
)
def live_positions(spark, args):
    """Stream positions from the topic into the live table; a table created by another consumer is reused as is."""
    topic = _open_topic(spark, args)
    table = _open_live_table(spark, args)
    live.track_live_positions(
        topic,
        table,
        _get_stream_settings(args),
        args.start,
        args.by_event_time,
        args.strict,
    )


@_register_command(
    "snapshots", "raw-feed", *_TOPIC_OPTIONS, "rejected", "table", *_STREAM_OPTIONS
)
def feed_to_live_table(spark, args):
    """Publish snapshots and update the live table in a single process."""
    snapshots_df = _read_snapshot_stream(spark, args)
    topic = _open_topic(spark, args)
    table = _open_live_table(spark, args)
    live.run_feed_to_live_table(
        snapshots_df,
        topic,
        args.rejected,
        table,
        _get_stream_settings(args),
        args.raw_feed,
    )


@_register_command(*_TOPIC_OPTIONS, "tables", "destination", "start", *_STREAM_OPTIONS)
def dashboard(spark, args):
    """Maintain the dashboard table of active trains and busy lines."""
    routes_df = read_table(spark, args.tables, "routes")
    live.serve_dashboard(
        _open_topic(spark, args),
        routes_df,
        args.destination,
        _get_stream_settings(args),
        args.start,
    )


@_register_command(*_TOPIC_OPTIONS, "tables", "destination", "start", *_STREAM_OPTIONS)
def departure_boards(spark, args):
    """Maintain the departure board for each station."""
    topic = _open_topic(spark, args)
    timetable = boards.Timetable.read(spark, args.tables)
    boards.serve_departure_boards(
        topic, timetable, args.destination, _get_stream_settings(args), args.start
    )


@_register_command(*_TOPIC_OPTIONS, "destination", "start", *_STREAM_OPTIONS)
def archive_topic(spark, args):
    """Archive the topic's messages by arrival date."""
    archive.archive_messages(
        _open_topic(spark, args),
        args.destination,
        _get_stream_settings(args),
        args.start,
    )


@_register_command(*_TOPIC_OPTIONS, "destination", "start", *_STREAM_OPTIONS)
def archive_reports(spark, args):
    """Archive the topic's entities using the vehicle_reports schema."""
    archive.archive_reports(
        _open_topic(spark, args),
        args.destination,
        _get_stream_settings(args),
        args.start,
    )


@_register_command(*_TOPIC_OPTIONS, "destination", "start", *_STREAM_OPTIONS)
def archive_entities(spark, args):
    """Archive the topic's entities with all their fields."""
    archive.archive_entities(
        _open_topic(spark, args),
        args.destination,
        _get_stream_settings(args),
        args.start,
    )


@_register_command(*_TOPIC_OPTIONS, "destination", "start", *_STREAM_OPTIONS)
def topic_traffic(spark, args):
    """Maintain topic traffic counts per five-minute window."""
    table = traffic.open_traffic_table(spark, args.destination)
    traffic.track_traffic(
        _open_topic(spark, args), table, _get_stream_settings(args), args.start
    )


@_register_command(
    *_TOPIC_OPTIONS, "destination", "rejected", "start", *_STREAM_OPTIONS
)
def position_history(spark, args):
    """Stream positions from the topic into the position history."""
    table = history.open_history(spark, args.destination)
    archive.track_history(
        _open_topic(spark, args),
        table,
        args.rejected,
        _get_stream_settings(args),
        args.start,
    )


@_register_command("reports", "tables", "destination", *_STREAM_OPTIONS)
def line_activity(spark, args):
    """Maintain sliding-window train counts per line."""
    routes_df = read_table(spark, args.tables, "routes")
    activity.track_line_activity(
        _read_report_stream(spark, args),
        routes_df,
        args.destination,
        _get_stream_settings(args),
    )


@_register_command("reports", "destination", *_STREAM_OPTIONS)
def train_sessions(spark, args):
    """Maintain the table of activity sessions per train."""
    spells.track_sessions(
        _read_report_stream(spark, args), args.destination, _get_stream_settings(args)
    )


@_register_command("reports", "tables", "destination", *_STREAM_OPTIONS)
def stop_visits(spark, args):
    """Maintain the table of station visits."""
    stops_df = read_table(spark, args.tables, "stops")
    spells.track_visits(
        _read_report_stream(spark, args),
        stops_df,
        args.destination,
        _get_stream_settings(args),
    )


@_register_command("reports", "destination", *_STREAM_OPTIONS)
def stale_reports(spark, args):
    """Log stale reports that would overwrite a newer position."""
    alerts.flag_stale_reports(
        _read_report_stream(spark, args), args.destination, _get_stream_settings(args)
    )


@_register_command("reports", "destination", *_STREAM_OPTIONS)
def silence_alerts(spark, args):
    """Raise and resolve alerts for trains that stop reporting."""
    alerts.raise_silence_alerts(
        _read_report_stream(spark, args), args.destination, _get_stream_settings(args)
    )


@_register_command("reports", "table", "by-event-time")
def merge_reports(spark, args):
    """Upsert a batch of reports into the live table."""
    reports_df = _read_table(spark, args.reports, "vehicle_reports")
    live_table.merge_reports(
        _open_live_table(spark, args), reports_df, args.by_event_time
    ).groupBy("action").count().show()


@_register_command("table", "destination")
def expire(spark, args):
    """Move trains not seen for a day from the live table to an archive."""
    live_table.expire(
        _open_live_table(spark, args), live_table.open_archive(spark, args.destination)
    )


@_register_command("table", "destination")
def export_map(spark, args):
    """Export the live table as one GeoJSON document per map tile."""
    exports.export_live_map(_open_live_table(spark, args).read(), args.destination)


@_register_command("reports", "destination")
def backfill_history(spark, args):
    """Backfill the position history for the dates covered by a report archive."""
    history.backfill(
        history.open_history(spark, args.destination),
        _read_table(spark, args.reports, "vehicle_reports"),
    )


@_register_command("reports", "destination", "before")
def thin_history(spark, args):
    """Upsert GPS fixes from a report archive into the fix store, then downsample older date partitions."""
    store = history.open_fix_store(spark, args.destination)
    history.upsert_fixes(store, _read_table(spark, args.reports, "vehicle_reports"))
    history.downsample_fixes(store, args.before)


@_register_command("reports", *_TOPIC_OPTIONS)
def replay_reports(spark, args):
    """Replay a report archive to a topic."""
    snapshots.replay_reports(
        _read_table(spark, args.reports, "vehicle_reports"), _open_topic(spark, args)
    )


@_register_command("source", "raw-feed", "released-on", "destination", "failures")
def upload_timetables(spark, args):
    """Upload timetable files to a bucket; exit with status 1 if any upload fails."""
    failures_df = timetables.upload_latest_files(
        _read_release_files(spark, args), args.destination, args.failures
    ).dropna(subset="error")
    for failure in failures_df.toLocalIterator():
        print(f"failed: {failure.object_key}: {failure.error}")
    return 0 if failures_df.isEmpty() else 1


@_register_command("source", "raw-feed", "released-on", "destination")
def load_timetables(spark, args):
    """Load releases into five typed tables, quarantining invalid records."""
    timetables.load(_read_release_files(spark, args), args.destination).groupBy(
        "table_name", "status"
    ).count().show()


@_register_command("source", "raw-feed", "released-on", "destination")
def publish_timetables(spark, args):
    """Replace each feed's published timetable with its latest release."""
    timetables.publish(_read_release_files(spark, args), args.destination)


@_register_command("tables", "destination", "rejected")
def export_timetables(spark, args):
    """Export each feed's valid timetable records as a directory of GTFS files."""
    tables = {
        name: read_table(spark, args.tables, name)
        for name in timetable_export.FILE_NAMES
    }
    timetable_export.export(tables, args.destination, args.rejected)


@_register_command("name", "tables", "output")
def query(spark, args):
    """Run a predefined query."""
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="signalbox", description="Spark jobs for live train positions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for option in options:
            spec = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required=not {"default", "action"} & spec.keys(), **spec
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit status."""
    args = build_parser().parse_args(argv)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
