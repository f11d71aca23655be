"""Queries for train position history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs import history
from signalbox.operators import positions, tracks
from signalbox.plans.scratch import create_drain_run
from signalbox.schemas import POSITION_COLUMNS, parse_column_types
from signalbox.sources.tables import read_table, stream_table, get_table_path
from signalbox.sources.topics import FolderTopic
from signalbox.streaming import archive, spells
from signalbox.workspace import new_scratch_path


def position_history_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the history table, keyed by train and report time."""
    output_dir, settings = create_drain_run(spark, "history")
    table = history.open_history(spark, f"{output_dir}/table")
    topic = FolderTopic(spark, get_table_path(folder, "feed_messages"))
    archive.track_history(topic, table, f"{output_dir}/overlong", settings)
    return table.read().select(*POSITION_COLUMNS)


def position_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the history table by date from the report archive."""
    table = history.open_history(spark, new_scratch_path(spark, "history"))
    history.backfill(table, read_table(spark, folder, "vehicle_reports"))
    return table.read().select(*POSITION_COLUMNS, "report_date", "arrivals")


def history_thinning(spark: SparkSession, folder: str, full_days: int = 2) -> DataFrame:
    """Keep all fixes from the last ``full_days`` and downsample older ones to one per train per ten minutes."""
    reports = read_table(spark, folder, "vehicle_reports")
    store = history.open_fix_store(spark, new_scratch_path(spark, "fixes"))
    history.upsert_fixes(store, reports)
    if latest_date := reports.agg(F.max("proctime").cast("date")).first()[0]:
        history.downsample_fixes(store, before=latest_date - dt.timedelta(full_days))
    return store.read().select(*parse_column_types(history.STORED_FIXES_SCHEMA))


def live_table_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the live table's changelog from the archive, so that any past state can be reconstructed."""
    return positions.build_changelog(read_table(spark, folder, "vehicle_reports"))


def fleet_playback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train's position at five-minute intervals for replaying the live map."""
    return tracks.build_playback_frames(read_table(spark, folder, "vehicle_reports"))


def train_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Group streaming reports into activity sessions per train."""
    output_dir, settings = create_drain_run(spark, "sessions")
    spells.track_sessions(
        stream_table(spark, folder, "vehicle_reports"), output_dir, settings
    )
    return spells.open_sessions_table(spark, output_dir).read().drop("end_hour")
