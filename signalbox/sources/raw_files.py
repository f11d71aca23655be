"""Read raw files as input tables: saved feed responses and timetable release folders."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import to_utc_ntz
from signalbox.sources.folders import HadoopFolder
from signalbox.sources.objects import fetch_objects, list_objects
from signalbox.sources.tables import BATCH_BYTES, build_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_raw_snapshots(
    spark: SparkSession, folder: str, feed_id: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the response bodies that a poller saves to ``folder``, using the ``feed_snapshots`` schema.

    Each file's modification time is used as its fetch time. For zero-byte files, see :func:`read_empty_snapshots`.
    """
    files = (
        build_file_stream_reader(spark, _BINARY_FILE_SCHEMA, batch_bytes, nested=True)
        .format("binaryFile")
        .load(folder)
    )
    return _to_snapshots(
        files.withColumn("path", F.col("_metadata.file_path")), feed_id
    )


def read_empty_snapshots(
    batch_df: DataFrame, checkpoint: str, batch_id: int, feed_id: str
) -> DataFrame:
    """Return the zero-byte snapshots (feeds with no trains) missing from a :func:`stream_raw_snapshots` batch.

    Spark assigns these files to a batch and records them in the checkpoint, but the scan produces no rows for them.
    """
    spark = batch_df.sparkSession
    source_log = HadoopFolder(spark, f"{checkpoint}/sources/0")
    log_file = str(batch_id) if source_log.has(str(batch_id)) else f"{batch_id}.compact"
    log_entries = spark.read.schema(
        "path string, timestamp bigint, batchId bigint"
    ).json(f"{source_log.path}/{log_file}")
    files = log_entries.filter(F.col("batchId") == batch_id).withColumns(
        {"modificationTime": F.timestamp_millis("timestamp"), "content": F.lit(b"")}
    )
    return _to_snapshots(files, feed_id).join(
        batch_df.select("snapshot_id"), "snapshot_id", "left_anti"
    )


def _to_snapshots(files: DataFrame, feed_id: str) -> DataFrame:
    return files.select(
        F.xxhash64(F.regexp_replace("path", "^[^/]*:/+", "")).alias("snapshot_id"),
        F.lit(feed_id).alias("feed_id"),
        to_utc_ntz(F.col("modificationTime")).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        "content",
    )


def scan_release(
    spark: SparkSession, folder: str, feed_id: str, released_on: dt.date
) -> DataFrame:
    """Read all files under ``folder``, including hidden and empty ones, using the ``static_files`` schema."""
    source_dir = F.lit(f"{folder.rstrip('/')}/")
    return fetch_objects(list_objects(spark, folder), folder).select(
        F.xxhash64(F.lit(feed_id), F.lit(released_on), "object_key").alias("file_id"),
        F.lit(feed_id).alias("feed_id"),
        F.lit(released_on).alias("released_on"),
        source_dir.alias("source_dir"),
        F.concat(source_dir, "object_key").alias("file_path"),
        "content",
    )
