"""Queries over raw timetable releases."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.parsing import format_compact_date
from signalbox.jobs import timetables
from signalbox.jobs.timetable_export import FILE_NAMES, export, read_export
from signalbox.operators import releases
from signalbox.operators.releases import TIMETABLE_FILES, TimetableFile
from signalbox.sources.objects import fetch_objects
from signalbox.sources.tables import read_table
from signalbox.workspace import new_scratch_path

# Column used as the row label when listing each published table.
_LABELS = {
    "agencies": "agency_name",
    "routes": "route_long_name",
    "stops": "stop_name",
    "calendars": "end_date",
    "calendar_dates": "exception_type",
}


def _list_published_rows(df: DataFrame, kind: TimetableFile) -> DataFrame:
    def to_string(column: str) -> Column:
        return (
            format_compact_date(F.col(column))
            if kind.columns.get(column) == "date"
            else F.col(column).cast("string")
        )

    return df.select(
        F.lit(kind.table).alias("table_name"),
        "feed_id",
        F.concat_ws("|", *map(to_string, kind.key or ["feed_id"])).alias("row_key"),
        to_string(_LABELS[kind.table]).alias("label"),
        "file_id",
    )


def static_files_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Upload every timetable folder to a bucket, and return the size and SHA-256 digest of each stored object."""
    bucket = new_scratch_path(spark, "bucket")
    upload_results = timetables.upload_latest_files(
        read_table(spark, folder, "static_files"), bucket, f"{bucket}-failures"
    )
    stored_objects = fetch_objects(
        upload_results.filter(F.col("error").isNull()), bucket
    )
    size = F.length("content").cast("bigint")
    digest = F.sha2("content", 256)
    return stored_objects.select(
        "object_key", "file_id", size.alias("size_bytes"), digest.alias("sha256")
    )


def static_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five timetable files of every release into typed tables, and return each record's status."""
    return timetables.load(
        read_table(spark, folder, "static_files"), new_scratch_path(spark, "loaded")
    ).drop("raw_line")


def static_feed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each feed's latest release over the current timetable, and list every published row."""
    destination = new_scratch_path(spark, "published")
    current_tables = {
        kind.table: read_table(spark, folder, kind.table) for kind in TIMETABLE_FILES
    }
    timetables.publish(
        read_table(spark, folder, "static_files"), destination, current_tables
    )
    listings = [
        _list_published_rows(
            timetables.open_published_table(spark, destination, kind).read(), kind
        )
        for kind in TIMETABLE_FILES
    ]
    return reduce(DataFrame.union, listings)


def stop_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stops added, removed, renamed or moved in each timetable release."""
    return releases.detect_stop_changes(read_table(spark, folder, "static_files"))


def route_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dated version history of each route's names and colour across releases."""
    return timetables.write_route_versions(
        read_table(spark, folder, "static_files"), new_scratch_path(spark, "routes")
    )


def timetable_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each feed's valid timetable records as CSV for journey planners, and return the records read back."""
    output_path = new_scratch_path(spark, "export")
    tables = {name: read_table(spark, folder, name) for name in FILE_NAMES}
    return read_export(
        export(tables, f"{output_path}/files", f"{output_path}/left-out"),
        f"{output_path}/files",
    )
