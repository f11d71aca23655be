"""Manage the live table (one row per train): open it, upsert reports and expire old rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import DAY_S, to_epoch_seconds
from signalbox.operators import positions
from signalbox.retries import run_with_retries
from signalbox.schemas import ARRIVAL_ORDER, POSITION_SCHEMA, TRACKED_POSITION_SCHEMA
from signalbox.sources.folders import create_empty_df
from signalbox.sources.jdbc import Database, JdbcKeyedTable
from signalbox.sources.keyed import KeyedTable, ParquetKeyedTable
from signalbox.sources.versioned import VersionedTable
from signalbox.workspace import checkpoint_df

# Dashboards query the live table in the database by this name.
DATABASE_TABLE = "live_vehicle_positions"

_ARCHIVE_KEY = ["train_id", "processing_time"]


def open_live_table(
    spark: SparkSession,
    location: str,
    properties: dict[str, str] | None = None,
    tracked: bool = True,
) -> KeyedTable:
    """Open the live table at ``location``, either a ``jdbc:`` URL or a directory path.

    An existing table keeps its schema, even if another consumer created it with only the eight position
    columns. A new table also gets three arrival metadata columns if ``tracked`` is true.
    """

    def resolve_schema(existing_cols: list[str]) -> str:
        return (
            TRACKED_POSITION_SCHEMA
            if ("msg_offset" in existing_cols if existing_cols else tracked)
            else POSITION_SCHEMA
        )

    if location.startswith("jdbc:"):
        database = Database(spark, location, properties)
        return JdbcKeyedTable(
            database,
            DATABASE_TABLE,
            resolve_schema(database.columns(DATABASE_TABLE)),
            ["train_id"],
        )
    existing_cols = VersionedTable(spark, location, POSITION_SCHEMA).stored_columns()
    return ParquetKeyedTable(
        spark, location, resolve_schema(existing_cols), ["train_id"]
    )


def open_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open the archive of expired positions. A train that reappears and expires again gets another row."""
    return ParquetKeyedTable(spark, path, POSITION_SCHEMA, _ARCHIVE_KEY)


def seed_live_table(table: KeyedTable, seed_df: DataFrame) -> None:
    """Load positions from another system. They have no arrival metadata, so any report counts as a later arrival."""
    table.upsert(
        create_empty_df(seed_df.sparkSession, TRACKED_POSITION_SCHEMA).unionByName(
            seed_df, allowMissingColumns=True
        )
    )


def merge_reports(
    table: KeyedTable,
    reports: DataFrame,
    guarded: bool = False,
    retries: int = 3,
    retry_delay_s: float = 1,
) -> DataFrame:
    """Upsert each train's latest report and return the ``action`` taken per ``train_id``.

    By default, the last report to arrive is applied regardless of event time. If ``guarded`` is true, the
    latest report by event time is applied, unless the stored position is newer.
    """
    updates_df = checkpoint_df(
        positions.latest_positions(
            reports, positions.EVENT_TIME_ORDER if guarded else ARRIVAL_ORDER
        )
    )
    actions_df = checkpoint_df(
        positions.classify_merge_actions(table.read(), updates_df, guarded)
    )
    run_with_retries(
        lambda: table.upsert(updates_df, ["timestamp"] if guarded else []),
        retries,
        retry_delay_s,
    )
    return actions_df


def expire(live: KeyedTable, archive: KeyedTable, max_age_s: int = DAY_S) -> int | None:
    """Move rows older than ``max_age_s`` to the archive and return the reference time in epoch seconds.

    Rows are deleted only once archived, and the reference time is the latest ``processing_time`` across both
    tables, so retrying after a partial failure neither loses nor duplicates rows.
    """
    processing_times_df = (
        live.read()
        .select("processing_time")
        .union(archive.read().select("processing_time"))
    )
    reference_time_s = processing_times_df.agg(
        to_epoch_seconds(F.max("processing_time"))
    ).first()[0]
    if reference_time_s is not None:
        is_expired = positions.stored_time_s() < reference_time_s - max_age_s
        archive.upsert(live.read().filter(is_expired))
        live.delete(
            live.read()
            .filter(is_expired)
            .join(archive.read(), _ARCHIVE_KEY, "left_semi")
        )
    return reference_time_s
