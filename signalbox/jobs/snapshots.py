"""Reprocess archived data: batch-decode snapshots and replay reports to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.decoding import (
    FAILED_SNAPSHOTS_SCHEMA,
    decode_snapshots,
    get_failed_snapshots,
    flatten_snapshot_entities,
)
from signalbox.operators.messages import rebuild_report_messages
from signalbox.sources.topics import Topic
from signalbox.sources.versioned import VersionedTable


def decode_archive(snapshots_df: DataFrame, rejected_path: str) -> DataFrame:
    """Write failed snapshots and their failure reasons to ``rejected_path``, and return the decoded entities.

    Validating a payload is much cheaper than extracting its entities or persisting them for reuse, so
    failures are detected in a separate pass and the entities are evaluated lazily.
    """
    rejected_table = VersionedTable(
        snapshots_df.sparkSession, rejected_path, FAILED_SNAPSHOTS_SCHEMA
    )
    rejected_table.replace(
        get_failed_snapshots(decode_snapshots(snapshots_df, fields=()))
    )
    return flatten_snapshot_entities(decode_snapshots(snapshots_df))


def replay_reports(reports_df: DataFrame, topic: Topic) -> None:
    """Publish one message per offset in a report archive. Replays are idempotent for file-based topics."""
    min_offset, max_offset, row_count = reports_df.agg(
        F.min("msg_offset"), F.max("msg_offset"), F.count("*")
    ).first()
    topic.create()
    topic.publish(
        f"replay-{min_offset}-{max_offset}-{row_count}",
        rebuild_report_messages(reports_df),
    )
