"""Queries for decoding and publishing polled feed snapshots and monitoring feed health."""

from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs import snapshots
from signalbox.operators import decoding, feed_health
from signalbox.plans.scratch import create_drain_run
from signalbox.sources.tables import read_table, read_tables, stream_table
from signalbox.sources.topics import FolderTopic
from signalbox.streaming import publish
from signalbox.workspace import new_scratch_path


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid snapshots into one flat, typed row per entity, and quarantine the invalid ones."""
    return snapshots.decode_archive(
        read_table(spark, folder, "feed_snapshots"), new_scratch_path(spark, "rejected")
    )


def rejected_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshots excluded from publishing, each with its rejection reason."""
    return decoding.get_failed_snapshots(
        decoding.decode_snapshots(
            read_table(spark, folder, "feed_snapshots"), fields=()
        )
    )


def feed_publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each valid snapshot as an entity list or a heartbeat, and return the published messages."""
    output_dir, settings = create_drain_run(spark, "publish")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    publish.publish_snapshots(
        stream_table(spark, folder, "feed_snapshots"),
        topic,
        f"{output_dir}/rejected",
        settings,
    )
    return topic.read(publish.PUBLISHED_MESSAGE_SCHEMA).select(
        "snapshot_id", "kind", "entity_count", "heartbeat_time", "payload"
    )


def scheduled_feed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each feed once per schedule slot, with one retry, and return each slot's outcome."""
    output_dir = new_scratch_path(spark, "slots")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    return publish.publish_slots(
        read_table(spark, folder, "feed_snapshots"), topic, f"{output_dir}/ledger"
    )


def collection_window(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the archive to the first snapshot per schedule slot, in each feed's local time."""
    return feed_health.get_first_snapshot_per_slot(
        *read_tables(spark, folder, "feed_snapshots", "agencies")
    )


def collection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute collection schedule coverage per feed and day."""
    return feed_health.compute_schedule_coverage(
        read_table(spark, folder, "feed_snapshots")
    )


def feed_health_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count the polls that failed, were empty or contained trains, per feed and hour."""
    return feed_health.compute_hourly_health(
        read_table(spark, folder, "feed_snapshots")
    )


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a feed failed or reported no trains."""
    return feed_health.detect_outages(read_table(spark, folder, "feed_snapshots"))


def frozen_feed_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a feed responded successfully but kept returning identical content."""
    return feed_health.detect_frozen_periods(
        read_table(spark, folder, "feed_snapshots")
    )


def snapshot_fleet_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find trains added to or removed from a feed between consecutive valid snapshots."""
    return feed_health.detect_fleet_changes(read_table(spark, folder, "feed_snapshots"))
