"""Upload timetable releases to a bucket, load them into typed tables and publish them per feed."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators import releases
from signalbox.operators.releases import TIMETABLE_FILES, TimetableFile
from signalbox.schemas import TABLE_SCHEMAS
from signalbox.sources.objects import put_objects
from signalbox.sources.versioned import VersionedTable, get_partition_values
from signalbox.workspace import checkpoint_df

QUARANTINE_SCHEMA = (
    "file_id bigint, record_no int, table_name string, feed_id string, released_on date, status string, "
    "raw_line string, release_month date"
)
ROUTE_VERSIONS_SCHEMA = (
    "feed_id string, route_id string, version int, route_short_name string, route_long_name string, "
    "route_color string, valid_from date, valid_to date"
)


def open_upload_failures(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of files that failed in the last upload, with their errors."""
    return VersionedTable(
        spark, path, "object_key string, file_id bigint, error string"
    )


def upload_latest_files(
    files: DataFrame, bucket: str, failures_path: str | None = None
) -> DataFrame:
    """Copy the latest file for each object key to ``bucket``, byte for byte, and return a per-file report.

    The report has ``object_key``, ``file_id`` and ``error``, which is null unless the upload failed: a key must not
    resolve outside the bucket, and a folder cannot contain a file and a subfolder with the same name. Failures are
    also written to the table at ``failures_path``, if given.
    """
    latest_files_df = releases.get_latest_files(
        releases.with_object_key(files), ["object_key"]
    )
    report_df = put_objects(
        latest_files_df.select("object_key", "file_id", "content"), bucket
    )
    if failures_path:
        open_upload_failures(files.sparkSession, failures_path).replace(
            report_df.dropna(subset="error")
        )
    return report_df


def open_quarantine(spark: SparkSession, destination: str) -> VersionedTable:
    """Open the table of records quarantined while loading or publishing to ``destination``."""
    return VersionedTable(
        spark, f"{destination}/quarantine", QUARANTINE_SCHEMA, "release_month"
    )


def open_loaded_table(
    spark: SparkSession, destination: str, file_kind: TimetableFile
) -> VersionedTable:
    """Open the table of valid records for one file kind, across all releases."""
    schema = f"{TABLE_SCHEMAS[file_kind.table]}, released_on date, file_id bigint, record_no int, release_month date"
    return VersionedTable(
        spark, f"{destination}/{file_kind.name}", schema, "release_month"
    )


def load(files: DataFrame, destination: str) -> DataFrame:
    """Load the valid records of ``files`` into five typed tables, quarantine the rest, and return all records.

    Reloading a file replaces its existing records; records from other files are preserved.
    """
    spark = files.sparkSession
    records_df = checkpoint_df(releases.read_records(files))
    is_valid = F.col("status") == "ok"

    def load_table(file_kind: TimetableFile) -> None:
        valid_df = records_df.filter(is_valid & (F.col("table_name") == file_kind.name))
        _replace_file_records(
            open_loaded_table(spark, destination, file_kind), valid_df, files
        )

    _write_tables(load_table, records_df.filter(~is_valid), files, destination)
    return records_df


def open_published_table(
    spark: SparkSession, destination: str, file_kind: TimetableFile
) -> VersionedTable:
    """Open a current timetable table, partitioned by feed. ``file_id`` identifies each row's source file."""
    schema = f"{TABLE_SCHEMAS[file_kind.table]}, file_id bigint"
    return VersionedTable(
        spark,
        f"{destination}/{file_kind.table}",
        schema,
        "feed_id",
        spread_by=["feed_id", *file_kind.key],
    )


def publish(
    files: DataFrame,
    destination: str,
    initial_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Overwrite each feed's partition with its latest file for that table, leaving other feeds unchanged.

    A table that does not exist yet is seeded from ``initial_tables``.
    """
    spark = files.sparkSession
    latest_files_df = checkpoint_df(
        releases.get_latest_files(
            releases.filter_files_by_kind(files, TIMETABLE_FILES),
            ["feed_id", "table_name"],
        )
    )
    records_df = checkpoint_df(releases.read_records(latest_files_df))

    def publish_table(file_kind: TimetableFile) -> None:
        table = open_published_table(spark, destination, file_kind)
        released_files_df = latest_files_df.filter(
            F.col("table_name") == file_kind.name
        )
        publishable_df = releases.get_publishable_records(records_df, file_kind)
        if table.exists():
            # A file with no valid records still overwrites its feed's partition.
            table.replace(
                publishable_df, clear=get_partition_values(released_files_df, "feed_id")
            )
            return
        if initial_tables:
            seed_df = initial_tables[file_kind.table].join(
                released_files_df, "feed_id", "left_anti"
            )
            publishable_df = publishable_df.unionByName(
                seed_df, allowMissingColumns=True
            )
        table.replace(publishable_df)

    skip_reasons = [
        F.when(F.col("table_name") == file_kind.name, releases.skip_reason(file_kind))
        for file_kind in TIMETABLE_FILES
    ]
    skipped_df = records_df.withColumn("status", F.coalesce(*skip_reasons)).dropna(
        subset="status"
    )
    _write_tables(publish_table, skipped_df, latest_files_df, destination)


def write_route_versions(files: DataFrame, path: str) -> DataFrame:
    """Rebuild the table of route versions from all releases, and return it."""
    table = VersionedTable(files.sparkSession, path, ROUTE_VERSIONS_SCHEMA)
    table.replace(releases.build_route_history(files))
    return table.read()


def _replace_file_records(
    table: VersionedTable, rows: DataFrame, files: DataFrame
) -> None:
    """Replace the records previously loaded from ``files`` with ``rows``.

    Only the files' release month partitions, and any other partitions containing their records, are rewritten.
    """
    release_month = F.trunc("released_on", "month")
    file_ids_df = files.select("file_id")
    affected_months = set()
    if table.exists():
        existing_months_df = (
            table.read()
            .join(file_ids_df, "file_id", "left_semi")
            .select("release_month")
        )
        affected_months = get_partition_values(
            existing_months_df.union(files.select(release_month)), "release_month"
        )
    retained_df = table.read(affected_months).join(file_ids_df, "file_id", "left_anti")
    table.replace(
        retained_df.unionByName(
            rows.withColumn("release_month", release_month).select(*table.columns)
        ),
        clear=affected_months,
    )


def _write_tables(
    write_table: Callable[[TimetableFile], None],
    quarantined_df: DataFrame,
    files: DataFrame,
    destination: str,
) -> None:
    """Write the five tables and the quarantine concurrently, so that small writes do not wait for large ones."""
    spark = quarantined_df.sparkSession
    write_jobs = [partial(write_table, file_kind) for file_kind in TIMETABLE_FILES]
    write_jobs.append(
        partial(
            _replace_file_records,
            open_quarantine(spark, destination),
            quarantined_df,
            files,
        )
    )
    with ThreadPoolExecutor(len(write_jobs)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job)) for job in write_jobs
        ]:
            future.result()
