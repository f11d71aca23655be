"""Maintain current train positions in the live table and the dashboard from the vehicle topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from signalbox.operators import lines, positions
from signalbox.operators.messages import parse_reports
from signalbox.operators.sequences import get_latest_per_key
from signalbox.schemas import ARRIVAL_ORDER, TRACKED_POSITION_SCHEMA
from signalbox.sources.keyed import (
    ConditionalUpsertTable,
    KeyedTable,
    ParquetKeyedTable,
)
from signalbox.sources.topics import Start, Topic
from signalbox.sources.versioned import VersionedTable
from signalbox.streaming.clock import advance_clock, clock_to_timestamp
from signalbox.streaming.publish import build_snapshot_publisher
from signalbox.streaming.runner import (
    StreamSettings,
    build_foreach_batch_writer,
    run_batches,
    run_streams,
)

DASHBOARD = (
    "train_id string, latitude double, longitude double, timestamp bigint, feed_id string, line_id string, "
    "route_name string, route_color string, line_trains bigint, line_rank int"
)
_LAST_REPORTS = (
    "train_id string, latitude double, longitude double, timestamp bigint, route_id string, "
    "proctime timestamp_ntz, msg_offset bigint, entity_pos int"
)


def _build_live_table_writer(
    messages: DataFrame,
    table: KeyedTable,
    settings: StreamSettings,
    order: Sequence[str],
    strict: bool = False,
) -> DataStreamWriter:
    if not set(order) <= set(table.columns):
        state_path = f"{settings.progress}/applied"
        table = ConditionalUpsertTable(
            table,
            ParquetKeyedTable(
                messages.sparkSession, state_path, TRACKED_POSITION_SCHEMA, ["train_id"]
            ),
        )

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        table.upsert(positions.latest_positions(batch_df, order), guard=order)

    return build_foreach_batch_writer(
        parse_reports(messages, positions.POSITION_FIELDS, strict),
        upsert_batch,
        settings,
    )


def track_live_positions(
    topic: Topic,
    table: KeyedTable,
    settings: StreamSettings,
    start: Start = "latest",
    by_event_time: bool = False,
    strict: bool = False,
) -> None:
    """Upsert each train's latest position into ``table`` as messages arrive.

    The last report to arrive is kept even if it is stale, unless ``by_event_time`` is set. The ordering columns
    are persisted, so replayed or reordered batches do not change the result. They are stored in ``table`` if it
    has those columns, and otherwise in the job's progress folder. Malformed messages and incomplete entities are
    skipped; with ``strict``, an unparseable number fails the job.
    """
    messages = topic.subscribe(settings.progress, start)
    order = positions.EVENT_TIME_ORDER if by_event_time else ARRIVAL_ORDER
    run_streams(
        settings, _build_live_table_writer(messages, table, settings, order, strict)
    )


def run_feed_to_live_table(
    snapshots: DataFrame,
    topic: Topic,
    rejected: str,
    table: KeyedTable,
    settings: StreamSettings,
    raw_feed: str | None = None,
) -> None:
    """Publish a stream of snapshots and consume the topic into ``table``, with a separate checkpoint for each query.

    The latest poll by fetch time and then ID takes precedence, even if an earlier poll is published after it.
    """
    producer = build_snapshot_publisher(
        snapshots, topic, rejected, settings.part("producer"), raw_feed
    )
    messages = topic.subscribe(settings.part("consumer").progress, "earliest")
    polls = messages.withColumn("msg_offset", F.coalesce("snapshot_id", "msg_offset"))
    run_streams(
        settings,
        producer,
        _build_live_table_writer(
            polls, table, settings.part("consumer"), ["proctime", *ARRIVAL_ORDER]
        ),
    )


def open_dashboard_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table that :func:`serve_dashboard` maintains in ``folder``."""
    return VersionedTable(spark, f"{folder}/dashboard", DASHBOARD)


def serve_dashboard(
    topic: Topic,
    routes: DataFrame,
    folder: str,
    settings: StreamSettings,
    start: Start = "latest",
) -> None:
    """Overwrite the dashboard after every batch with the active trains and their per-line counts.

    The latest report is retained for inactive trains too, so that an older message cannot reactivate a train.
    """
    spark = routes.sparkSession
    last_reports = ParquetKeyedTable(
        spark, f"{folder}/last_reports", _LAST_REPORTS, ["train_id"]
    )
    dashboard = open_dashboard_table(spark, folder)

    def refresh_dashboard(messages: DataFrame, _: str) -> None:
        clock = advance_clock(last_reports, messages)
        reports = parse_reports(
            messages, ["train_id", "latitude", "longitude", "timestamp", "route_id"]
        )
        last_reports.upsert(
            get_latest_per_key(
                positions.filter_valid_reports(reports), ["train_id"], ARRIVAL_ORDER
            ),
            ARRIVAL_ORDER,
            clock=clock,
        )
        dashboard.replace(
            lines.dashboard(
                positions.filter_by_max_age(
                    last_reports.read(), clock_to_timestamp(clock)
                ),
                routes,
            )
        )

    run_batches(topic.subscribe(settings.progress, start), refresh_dashboard, settings)
