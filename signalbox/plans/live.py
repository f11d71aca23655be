"""Queries for current train positions: the live table and the outputs derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs import exports, live_table
from signalbox.operators import lines, positions
from signalbox.plans.scratch import create_drain_run
from signalbox.schemas import POSITION_COLUMNS
from signalbox.sources.keyed import KeyedTable
from signalbox.sources.tables import (
    read_table,
    read_tables,
    stream_table,
    get_table_path,
)
from signalbox.sources.topics import FolderTopic
from signalbox.streaming import live
from signalbox.workspace import checkpoint_df, new_scratch_path


def _stored_table(spark: SparkSession, folder: str) -> KeyedTable:
    table = live_table.open_live_table(spark, new_scratch_path(spark, "live"))
    live_table.seed_live_table(table, read_table(spark, folder, "stored_positions"))
    return table


def _merge_into_live_table(
    spark: SparkSession, folder: str, guarded: bool
) -> DataFrame:
    table = _stored_table(spark, folder)
    actions = live_table.merge_reports(
        table, read_table(spark, folder, "vehicle_reports"), guarded
    )
    return table.read().select(*POSITION_COLUMNS).join(actions, "train_id")


def live_positions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: consume the topic from the earliest offset and return the live table, one row per train."""
    output_path, settings = create_drain_run(spark, "live")
    table = live_table.open_live_table(spark, f"{output_path}/table")
    live.track_live_positions(
        FolderTopic(spark, get_table_path(folder, "feed_messages")),
        table,
        settings,
        "earliest",
    )
    return table.read().select(*POSITION_COLUMNS)


def live_table_takeover_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert from the topic into an eight-column live table created by another consumer, preserving its schema."""
    output_path, settings = create_drain_run(spark, "takeover")
    existing_table = live_table.open_live_table(
        spark, f"{output_path}/table", tracked=False
    )
    live_table.seed_live_table(
        existing_table, read_table(spark, folder, "stored_positions")
    )
    table = live_table.open_live_table(spark, f"{output_path}/table")
    live.track_live_positions(
        FolderTopic(spark, get_table_path(folder, "feed_messages")),
        table,
        settings,
        "earliest",
    )
    return table.read()


def feed_to_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the live table by publishing binary feed snapshots to a topic and consuming it."""
    output_path, settings = create_drain_run(spark, "feed-to-live")
    topic = FolderTopic(spark, f"{output_path}/topic")
    table = live_table.open_live_table(spark, f"{output_path}/table")
    snapshots = stream_table(spark, folder, "feed_snapshots")
    live.run_feed_to_live_table(
        snapshots, topic, f"{output_path}/rejected", table, settings
    )
    return table.read().select(*POSITION_COLUMNS)


def live_dashboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return the final dashboard: each active train with its line's train count."""
    output_path, settings = create_drain_run(spark, "dashboard")
    topic = FolderTopic(spark, get_table_path(folder, "feed_messages"))
    live.serve_dashboard(
        topic, read_table(spark, folder, "routes"), output_path, settings, "earliest"
    )
    return live.open_dashboard_table(spark, output_path).read()


def processed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reports with a train ID and a position, using the live table's schema and precision."""
    return positions.processed_positions(read_table(spark, folder, "vehicle_reports"))


def latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train's latest position in the archive, by both arrival order and event time."""
    return positions.get_latest_by_each_ordering(
        read_table(spark, folder, "vehicle_reports")
    )


def live_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trains active at the end of the archive, with their latest position and its age."""
    position_cols = ["latitude", "longitude", "bearing"]
    trip_cols = ["trip_id", "route_id"]
    trains = positions.get_live_trains(
        read_table(spark, folder, "vehicle_reports"), position_cols + trip_cols
    )
    return positions.round_positions(trains).select(
        "train_id", *position_cols, "timestamp", *trip_cols, "age_s"
    )


def busiest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rank lines by the number of active trains at the end of the archive."""
    reports, routes = read_tables(spark, folder, "vehicle_reports", "routes")
    return lines.rank_lines(
        checkpoint_df(
            lines.count_trains_per_line(
                positions.get_live_trains(reports, ["route_id"]), routes
            )
        )
    )


def live_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each train's last-received report into the stored live table and return all rows with their action."""
    return _merge_into_live_table(spark, folder, guarded=False)


def live_table_guarded_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge reports into the stored live table without overwriting newer positions, and return the result."""
    return _merge_into_live_table(spark, folder, guarded=True)


def live_table_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Move trains not seen for a day from the live table to the archive table, and return the union of both."""
    tables = {
        "live": _stored_table(spark, folder),
        "archive": live_table.open_archive(spark, new_scratch_path(spark, "expired")),
    }
    now_s = live_table.expire(tables["live"], tables["archive"])
    age = F.try_subtract(F.lit(now_s).cast("bigint"), positions.stored_time_s()).alias(
        "age_s"
    )
    live_df, archived_df = (
        table.read().select(*POSITION_COLUMNS, age, F.lit(name).alias("held_in"))
        for name, table in tables.items()
    )
    return live_df.union(archived_df)


def live_map_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored live table as one GeoJSON document per map tile, and return the documents."""
    return exports.export_live_map(
        read_table(spark, folder, "stored_positions"), new_scratch_path(spark, "map")
    )
