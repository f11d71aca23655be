"""Position history, partitioned by UTC event date."""

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import utc_date
from signalbox.operators import positions, tracks
from signalbox.operators.sequences import get_latest_per_key
from signalbox.schemas import ARRIVAL_ORDER, TRACKED_POSITION_SCHEMA, parse_column_types
from signalbox.sources.folders import HadoopFolder, create_empty_df
from signalbox.sources.versioned import VersionedTable, get_partition_values

# Only a backfill sees every report for a key, so `arrivals` is null in rows written by the streaming job.
HISTORY_SCHEMA = (
    f"{TRACKED_POSITION_SCHEMA}, report_date date, report_hour int, arrivals bigint"
)
STORED_FIXES_SCHEMA = (
    "train_id string, timestamp bigint, latitude double, longitude double, trip_id string, tier string, "
    "stands_for bigint"
)
# A downsampled row records dropped fixes as offsets in seconds before its own timestamp, to prevent double counting.
FIX_STORE_SCHEMA = f"{STORED_FIXES_SCHEMA}, dropped_s array<int>, msg_offset bigint, entity_pos int, report_date date"


class PositionHistory:
    """Append-only Parquet table partitioned by date and hour, deduplicated on read to the latest row per key.

    Rows are written under the latest backfill number. A backfill supersedes all earlier rows for the dates it covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.columns = list(parse_column_types(HISTORY_SCHEMA))
        self._spark = spark
        self._folder = HadoopFolder(spark, path)

    def read(self) -> DataFrame:
        if not self._folder.names():
            return create_empty_df(self._spark, HISTORY_SCHEMA)
        raw_df = self._spark.read.schema(
            f"{HISTORY_SCHEMA}, backfill int, streamed int"
        ).parquet(self._folder.path)
        latest_backfills_df = (
            raw_df.filter("streamed = 0")
            .groupBy("report_date")
            .agg(F.max("backfill"))
            .toDF("date", "latest")
        )
        is_superseded = F.col("report_date").eqNullSafe(F.col("date")) & (
            F.col("backfill") < F.col("latest")
        )
        current_df = raw_df.join(
            F.broadcast(latest_backfills_df), is_superseded, "left_anti"
        )
        # Date and hour are derived from the timestamp; including them in the key enables partition pruning.
        key_cols = ["timestamp", "train_id", "report_date", "report_hour"]
        # Keys are unique within a backfill, so only hours appended to since then need deduplication.
        streamed_hours_df = (
            current_df.filter("streamed = 1")
            .select("report_date", "report_hour")
            .distinct()
            .toDF("date", "hour")
        )
        is_same_hour = F.col("report_date").eqNullSafe(F.col("date")) & F.col(
            "report_hour"
        ).eqNullSafe(F.col("hour"))
        unchanged_df = current_df.filter("streamed = 0").join(
            F.broadcast(streamed_hours_df), is_same_hour, "left_anti"
        )
        changed_df = current_df.join(
            F.broadcast(streamed_hours_df), is_same_hour, "left_semi"
        )
        deduplicated_df = get_latest_per_key(
            changed_df, key_cols, [*ARRIVAL_ORDER, "backfill", "streamed"]
        )
        return unchanged_df.unionByName(deduplicated_df).select(*self.columns)

    def upsert(self, df: DataFrame, guard: Sequence[str] = ARRIVAL_ORDER) -> None:
        """Append ``df``, superseding earlier arrivals with the same key. Repeated calls do not change read results."""
        if list(guard) != list(ARRIVAL_ORDER):
            raise ValueError("the history is kept in order of arrival")
        self._append(df, f"backfill={self._latest_backfill()}", streamed=1)

    def replace_dates(self, df: DataFrame) -> None:
        """Replace all rows for the dates in ``df``, committing with a single rename. Keys must be unique."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        self._append(df, staging_dir, streamed=0)
        self._folder.rename(staging_dir, f"backfill={self._latest_backfill() + 1}")

    def _latest_backfill(self) -> int:
        return max(
            (
                int(dir_name.removeprefix("backfill="))
                for dir_name in self._folder.names()
            ),
            default=0,
        )

    def _append(self, df: DataFrame, dir_name: str, streamed: int) -> None:
        rebalanced_df = df.select(*self.columns).hint(
            "rebalance", "report_date", "report_hour"
        )
        writer = rebalanced_df.withColumn("streamed", F.lit(streamed)).write.mode(
            "append"
        )
        writer.partitionBy("streamed", "report_date", "report_hour").parquet(
            f"{self._folder.path}/{dir_name}"
        )


def open_history(spark: SparkSession, path: str) -> PositionHistory:
    """Open the full position history (one row per train and timestamp), shared by streaming and backfill jobs."""
    return PositionHistory(spark, path)


def open_fix_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the long-term store of plausible GPS fixes, which are downsampled as they age."""
    return VersionedTable(spark, path, FIX_STORE_SCHEMA, "report_date")


def backfill(history: PositionHistory, reports_df: DataFrame) -> None:
    """Rebuild all hours of the date partitions covered by ``reports_df``, leaving other dates unchanged."""
    history.replace_dates(positions.position_history(reports_df))


def upsert_fixes(store: VersionedTable, reports_df: DataFrame) -> None:
    """Idempotently upsert the GPS fixes in ``reports_df`` into their date partitions.

    An existing fix takes the position from its latest arrival. Fixes dropped by downsampling are not reinserted.
    """
    metadata_cols = {
        "tier": F.lit("full"),
        "stands_for": F.lit(1).cast("bigint"),
        "dropped_s": F.array().cast("array<int>"),
        "report_date": utc_date(F.col("timestamp")),
    }
    incoming_df = (
        tracks.filter_plausible_reports(reports_df)
        .withColumns(metadata_cols)
        .select(*store.columns)
    )
    key_cols = ["timestamp", "train_id"]
    existing_df = store.read(
        get_partition_values(incoming_df, "report_date") if store.exists() else ()
    )
    dropped_keys_df = existing_df.select(
        "train_id", F.explode(positions.dropped_timestamps()).alias("timestamp")
    )
    combined_df = existing_df.unionByName(
        incoming_df.join(dropped_keys_df, key_cols, "left_anti")
    )
    downsampling_cols = ["tier", "stands_for", "dropped_s"]
    merged_df = get_latest_per_key(
        combined_df,
        key_cols,
        ARRIVAL_ORDER,
        record=F.max_by(F.struct(*downsampling_cols), F.col("tier") == "thinned"),
    )
    store.replace(
        merged_df.withColumns(
            {name: F.col("record")[name] for name in downsampling_cols}
        )
    )


def downsample_fixes(
    store: VersionedTable, before: dt.date, bucket_s: int = 600
) -> None:
    """Keep one fix per train and time bucket for dates earlier than ``before``, skipping fully downsampled dates."""
    old_fixes_df = store.read(
        date for date in store.partitions() if date < before.isoformat()
    )
    pending_dates = get_partition_values(
        old_fixes_df.filter(F.col("tier") == "full"), "report_date"
    )
    if pending_dates:
        store.replace(positions.thinned(store.read(pending_dates), bucket_s))
