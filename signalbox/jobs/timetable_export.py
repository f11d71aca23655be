"""Export each feed's usable timetable as a folder of GTFS files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.parsing import format_compact_date
from signalbox.operators.usable_timetable import with_rejection_reasons
from signalbox.schemas import TABLE_SCHEMAS, parse_column_types
from signalbox.sources.csv_files import read_csv_files, write_csv_files
from signalbox.sources.versioned import VersionedTable
from signalbox.workspace import materialize_to_parquet

# Standard GTFS file name for each table.
FILE_NAMES = {
    "agencies": "agency.txt",
    "routes": "routes.txt",
    "stops": "stops.txt",
    "calendars": "calendar.txt",
    "calendar_dates": "calendar_dates.txt",
    "trips": "trips.txt",
    "stop_times": "stop_times.txt",
}
_COMPOSITE_KEY_FILES = (FILE_NAMES["stop_times"], FILE_NAMES["calendar_dates"])
_FIRST_TWO_FIELDS_PATTERN = r'^"((?:[^"]++|"")*+)","((?:[^"]++|"")*+)"'


def open_rejected_records(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of records rejected by the last export, with their rejection reasons."""
    return VersionedTable(
        spark, path, "feed_id string, file_name string, record string, reason string"
    )


def export(
    tables: Mapping[str, DataFrame], destination: str, rejected_path: str
) -> DataFrame:
    """Write all seven GTFS files to ``<feed>/<name>`` for each feed with a usable trip.

    Existing files are overwritten, and the prefix is the URL-encoded feed ID. Rejected rows go to the table at
    ``rejected_path``. Returns each file's ``object_key`` and the byte ``ranges`` that :func:`read_export` reads.
    """
    records_df = materialize_to_parquet(
        reduce(
            DataFrame.union,
            (_to_csv_records(*item) for item in with_rejection_reasons(tables).items()),
        )
    )
    open_rejected_records(records_df.sparkSession, rejected_path).replace(
        records_df.filter("reason IS NOT NULL")
    )
    valid_df = records_df.filter("reason IS NULL").drop("reason")
    header_structs = [
        F.struct(
            F.lit(file_name).alias("file_name"),
            F.lit(",".join(_get_export_column_types(table_name))).alias("record"),
        )
        for table_name, file_name in FILE_NAMES.items()
    ]
    headers_df = (
        valid_df.select("feed_id")
        .distinct()
        .select("feed_id", F.inline(F.array(*header_structs)))
    )
    lines_df = headers_df.withColumn("is_header", F.lit(True)).union(
        valid_df.withColumn("is_header", F.lit(False))
    )
    prefix = F.replace(F.url_encode("feed_id"), F.lit(".."), F.lit("%2E%2E"))
    object_key = F.concat_ws("/", prefix, "file_name").alias("object_key")
    return write_csv_files(
        lines_df.select(object_key, "is_header", "record"), destination
    )


def read_export(keys_df: DataFrame, destination: str) -> DataFrame:
    """Read the exported files in ``keys_df`` as ``feed_id``, ``file_name``, ``row_key`` and raw ``record`` text."""
    feed_id = F.url_decode(F.substring_index("object_key", "/", 1))
    file_name = F.substring_index("object_key", "/", -1)
    first_field, second_field = (
        F.regexp_replace(
            F.regexp_extract("record", _FIRST_TWO_FIELDS_PATTERN, n), '""', '"'
        )
        for n in (1, 2)
    )
    natural_key = F.concat_ws(
        "|", first_field, F.when(file_name.isin(*_COMPOSITE_KEY_FILES), second_field)
    )
    row_key = F.when(file_name == FILE_NAMES["agencies"], feed_id).otherwise(
        natural_key
    )
    records_df = read_csv_files(keys_df, destination)
    return records_df.select(
        feed_id.alias("feed_id"),
        file_name.alias("file_name"),
        row_key.alias("row_key"),
        "record",
    )


def _get_export_column_types(table_name: str) -> dict[str, str]:
    return {
        column: data_type
        for column, data_type in parse_column_types(TABLE_SCHEMAS[table_name]).items()
        if column != "feed_id"
    }


def _to_csv_records(table_name: str, df: DataFrame) -> DataFrame:
    def quote_field(column: str, data_type: str) -> Column:
        text = (
            format_compact_date(F.col(column))
            if data_type == "date"
            else F.col(column).cast("string")
        )
        return F.concat_ws(
            "", F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )

    record = F.concat_ws(
        ",",
        *(quote_field(*field) for field in _get_export_column_types(table_name).items())
    )
    return df.select(
        "feed_id",
        F.lit(FILE_NAMES[table_name]).alias("file_name"),
        record.alias("record"),
        "reason",
    )
