"""Publish polled snapshots to the vehicle topic, either all of them or one per schedule slot."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from signalbox.operators import slots
from signalbox.operators.decoding import decode_snapshots, get_failed_snapshots
from signalbox.operators.messages import build_snapshot_messages
from signalbox.operators.sequences import get_latest_per_key
from signalbox.schemas import MESSAGE_SCHEMA, parse_column_types
from signalbox.sources.folders import HadoopFolder
from signalbox.sources.logs import BatchLog
from signalbox.sources.raw_files import read_empty_snapshots
from signalbox.sources.topics import Topic, with_offsets
from signalbox.streaming.runner import (
    StreamSettings,
    parse_batch_id,
    build_foreach_batch_writer,
    run_streams,
)
from signalbox.workspace import cached

POLL_ORDER = ("proctime", "snapshot_id")
PUBLISHED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, snapshot_id bigint, feed_id string, kind string, entity_count int, heartbeat_time string"
SLOT_RECORD_SCHEMA = "feed_id string, slot_start timestamp_ntz, attempts int, snapshot_id bigint, outcome string, entity_count int"


def build_snapshot_publisher(
    snapshots: DataFrame,
    topic: Topic,
    rejected_path: str,
    settings: StreamSettings,
    raw_feed: str | None = None,
) -> DataStreamWriter:
    """Build the stream writer for :func:`publish_snapshots` without starting it."""
    topic.create()
    rejected_log = BatchLog(snapshots.sparkSession, rejected_path)

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            if raw_feed is not None:
                empty_snapshots = read_empty_snapshots(
                    batch_df, settings.checkpoint, parse_batch_id(batch_name), raw_feed
                )
                batch_df = batch_df.unionByName(
                    build_snapshot_messages(decode_snapshots(empty_snapshots))
                )
            messages = with_offsets(
                batch_df.filter(F.col("failure").isNull()), topic, POLL_ORDER
            )
            topic.publish(
                batch_name,
                messages.select(*parse_column_types(PUBLISHED_MESSAGE_SCHEMA)),
            )
            rejected_log.append(batch_name, get_failed_snapshots(batch_df))

    return build_foreach_batch_writer(
        build_snapshot_messages(decode_snapshots(snapshots)), publish_batch, settings
    )


def publish_snapshots(
    snapshots: DataFrame,
    topic: Topic,
    rejected_path: str,
    settings: StreamSettings,
    raw_feed: str | None = None,
) -> None:
    """Publish one JSON message per valid snapshot, and log the rest to ``rejected_path`` with a failure reason.

    Offsets increase across batches, and by fetch time and ID within a batch. Set ``raw_feed`` to the feed ID
    when streaming saved response bodies.
    """
    run_streams(
        settings,
        build_snapshot_publisher(snapshots, topic, rejected_path, settings, raw_feed),
    )


def publish_slots(snapshots: DataFrame, topic: Topic, state_path: str) -> DataFrame:
    """Publish each schedule slot newly resolved by ``snapshots``, and return the latest record for every slot.

    Intended to be run by an external scheduler. Each run first persists its outcomes and messages under
    ``state_path`` and then publishes any not yet marked as sent, so a repeated or interrupted run never
    publishes a slot twice. A failed slot stays pending until its retry arrives.
    """
    spark = snapshots.sparkSession
    run_log = BatchLog(spark, f"{state_path}/runs")
    sent_markers = HadoopFolder(spark, f"{state_path}/sent")
    schema = f"{SLOT_RECORD_SCHEMA}, payload string, proctime timestamp_ntz"

    run_number = len(run_log.batches()) + 1
    recorded_slots = run_log.read(schema).drop("payload")
    if run_number > 1:
        snapshots = slots.filter_pending_snapshots(snapshots, recorded_slots)
    resolved_slots = slots.resolve_slot_attempts(snapshots, recorded_slots)
    run_log.append(
        f"run-{run_number:010d}-{uuid.uuid4().hex}",
        resolved_slots.select(*parse_column_types(schema)),
    )

    topic.create()
    for batch_name in sorted(set(run_log.batches()) - set(sent_markers.names())):
        unsent_messages = run_log.read(schema, batch_name).filter(
            F.col("outcome") != "failed"
        )
        topic.publish(
            batch_name,
            with_offsets(unsent_messages, topic, [*POLL_ORDER, "slot_start"]),
        )
        sent_markers.write_note(batch_name, {})
    return get_latest_per_key(
        run_log.read(SLOT_RECORD_SCHEMA), slots.SLOT_KEY, ["attempts"]
    )
