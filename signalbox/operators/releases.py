"""Parse the CSV files of raw timetable releases into typed rows and detect changes between releases."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.names import file_name, object_key
from signalbox.functions.parsing import split_csv_line, csv_value, parse_as
from signalbox.operators.sequences import get_latest_per_key, with_neighbours
from signalbox.schemas import TABLE_SCHEMAS, parse_column_types

RELEASE_ORDER = ("released_on", "file_id")
LINEAGE_COLUMNS = ("file_id", "record_no", "table_name", "feed_id", "released_on")


@dataclass(frozen=True)
class TimetableFile:
    """A GTFS file type: its name without ``.txt``, its target table and its required fields."""

    name: str
    table: str
    required: tuple[str, ...]

    @property
    def columns(self) -> dict[str, str]:
        return {
            column: dtype
            for column, dtype in parse_column_types(TABLE_SCHEMAS[self.table]).items()
            if column != "feed_id"
        }

    @property
    def key(self) -> tuple[str, ...]:
        """The primary key of a published row within its feed. Empty for agencies, as a feed has only one."""
        return () if self.table == "agencies" else self.required


AGENCY = TimetableFile("agency", "agencies", ("agency_id",))
ROUTES = TimetableFile("routes", "routes", ("route_id",))
STOPS = TimetableFile("stops", "stops", ("stop_id",))
CALENDAR = TimetableFile("calendar", "calendars", ("service_id",))
CALENDAR_DATES = TimetableFile(
    "calendar_dates", "calendar_dates", ("service_id", "date")
)
TIMETABLE_FILES = (AGENCY, ROUTES, STOPS, CALENDAR, CALENDAR_DATES)


def _name() -> Column:
    return file_name(F.col("file_path"), F.col("source_dir"))


def _any(conditions: Sequence[Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, True) for condition in conditions), F.lit(False)
    )


def with_object_key(files: DataFrame) -> DataFrame:
    """Add each file's ``object_key`` under its feed's prefix, dropping files outside their source directory."""
    return files.withColumn("object_key", object_key(F.col("feed_id"), _name())).dropna(
        subset="object_key"
    )


def get_latest_files(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest released file per key. Ranking uses only metadata to avoid shuffling file content."""
    latest_ids = files.groupBy(*keys).agg(
        F.max(F.struct(*RELEASE_ORDER))["file_id"].alias("file_id")
    )
    return files.join(latest_ids.select("file_id"), "file_id", "left_semi")


def filter_files_by_kind(files: DataFrame, kinds: Sequence[TimetableFile]) -> DataFrame:
    """Keep the files of the given kinds at the top level of their source directory, and add ``table_name``."""
    matching_files = files.filter(_name().isin(*(f"{kind.name}.txt" for kind in kinds)))
    return matching_files.withColumn("table_name", F.substring_index(_name(), ".", 1))


def read_records(
    files: DataFrame, kinds: Sequence[TimetableFile] = TIMETABLE_FILES
) -> DataFrame:
    """Return one row per CSV record, with lineage, ``status``, the typed columns of all ``kinds`` and ``raw_line``.

    Fields are mapped using each file's own header. ``status`` is ok, bad_shape (wrong number of fields),
    bad_value (unparseable number or date) or no_key (missing required field).
    """
    column_types = {
        column: dtype for kind in kinds for column, dtype in kind.columns.items()
    }
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), r"^\x{FEFF}", ""
    )
    lines = F.array_remove(F.split(text, r"\r?\n"), "")
    header_indexes = F.transform(
        F.lit(list(column_types)),
        lambda column: F.array_position("header", column).cast("int") - 1,
    )

    def cast_values(raw_values: Column) -> Column:
        return F.struct(
            *(
                parse_as(raw_values[index], dtype).alias(column)
                for index, (column, dtype) in enumerate(column_types.items())
            )
        )

    def validate_record(raw_values: Column, values: Column) -> Column:
        parse_errors = [
            raw_values[index].isNotNull() & values[column].isNull()
            for index, column in enumerate(column_types)
        ]
        missing_keys = [
            (F.col("table_name") == kind.name) & values[key].isNull()
            for kind in kinds
            for key in kind.required
        ]
        status = (
            F.when(raw_values.isNull(), "bad_shape")
            .when(_any(parse_errors), "bad_value")
            .when(_any(missing_keys), "no_key")
        )
        return F.struct(status.otherwise("ok").alias("status"), values.alias("values"))

    def align_to_schema(fields: Column) -> Column:
        raw_values = F.transform(
            "places", lambda index: F.when(index >= 0, csv_value(fields[index]))
        )
        return F.when(F.array_size(fields) == F.col("width"), raw_values)

    # Wrap each intermediate result in a one-element array to bind it to a lambda variable and evaluate it only once.
    raw_rows = F.transform(F.array(split_csv_line(F.col("raw_line"))), align_to_schema)
    record = F.flatten(
        F.transform(
            raw_rows,
            lambda row: F.transform(
                F.array(cast_values(row)), lambda values: validate_record(row, values)
            ),
        )
    )
    return (
        filter_files_by_kind(files, kinds)
        .withColumn("lines", lines)
        .withColumn("header", F.transform(split_csv_line(F.get("lines", 0)), csv_value))
        .withColumns({"width": F.array_size("header"), "places": header_indexes})
        .select("*", F.posexplode_outer("lines").alias("record_no", "raw_line"))
        .filter(F.col("record_no") > 0)
        .select(*LINEAGE_COLUMNS, "width", "places", "raw_line")
        # A single task splits each file into lines, so rebalance to parse large files in parallel.
        .hint("rebalance")
        .select("*", F.inline_outer(record))
        .select(*LINEAGE_COLUMNS, "status", "values.*", "raw_line")
    )


def skip_reason(kind: TimetableFile) -> Column:
    """Return why a record cannot be published, or null if it can. Unparseable non-key values are published as null."""
    has_null_key = _any([F.col(column).isNull() for column in kind.key])
    return F.when(F.col("status") == "bad_shape", "bad_shape").when(
        has_null_key, "no_key"
    )


def get_publishable_records(records: DataFrame, kind: TimetableFile) -> DataFrame:
    """Return the publishable records of one kind, deduplicated to the last line per key in each file."""
    publishable = records.filter(
        (F.col("table_name") == kind.name) & skip_reason(kind).isNull()
    )
    return get_latest_per_key(
        publishable.select(*LINEAGE_COLUMNS, *kind.columns),
        ["file_id", *kind.key],
        ["record_no"],
    )


def detect_stop_changes(files: DataFrame) -> DataFrame:
    """Return the stops added, removed, renamed or moved in each release, compared with the feed's previous one."""
    release_columns = ["file_id", "feed_id", "released_on"]
    releases = with_neighbours(
        filter_files_by_kind(files, [STOPS]).select(*release_columns),
        ["feed_id"],
        RELEASE_ORDER,
        F.col("released_on"),
        release_columns,
    )
    # Each release is used in two comparisons: as the new side of its own and the old side of the next.
    comparison_sides = F.array(
        F.struct(
            F.when(F.col("previous").isNotNull(), F.struct(*release_columns)).alias(
                "newer"
            ),
            F.lit(True).alias("is_new"),
        ),
        F.struct(F.col("next").alias("newer"), F.lit(False).alias("is_new")),
    )
    comparisons = releases.select("file_id", F.inline(comparison_sides)).filter(
        F.col("newer").isNotNull()
    )
    stop = F.struct("stop_name", F.struct("stop_lat", "stop_lon").alias("place"))
    old, new = F.col("old"), F.col("new")
    return (
        get_publishable_records(read_records(files, [STOPS]), STOPS)
        .join(comparisons, "file_id")
        .groupBy("newer", "stop_id")
        .agg(
            F.max(F.when(~F.col("is_new"), stop)).alias("old"),
            F.max(F.when(F.col("is_new"), stop)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "newer.file_id",
            "stop_id",
            "newer.feed_id",
            "newer.released_on",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old["stop_name"].alias("old_name"),
            new["stop_name"].alias("new_name"),
            (old["place"] != new["place"]).alias("moved"),
        )
    )


def build_route_history(files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 route history: one version per run of consecutive releases with the same names and colour.

    Only one release is used per feed and date, so every window partition is bounded by the number of dates.
    """
    tracked_columns = ["route_short_name", "route_long_name", "route_color"]
    feed_window = Window.partitionBy("feed_id").orderBy("released_on")
    releases = (
        filter_files_by_kind(files, [ROUTES])
        .groupBy("feed_id", "released_on")
        .agg(F.max("file_id").alias("file_id"))
        .select("file_id", F.lead("released_on").over(feed_window).alias("replaced_on"))
    )
    route_window = Window.partitionBy("feed_id", "route_id").orderBy("released_on")
    previous_state = F.lag(
        F.struct(F.col("replaced_on").alias("released_on"), *tracked_columns)
    ).over(route_window)
    return (
        get_publishable_records(read_records(files, [ROUTES]), ROUTES)
        .join(releases, "file_id")
        .withColumn(
            "begins",
            ~previous_state.eqNullSafe(F.struct("released_on", *tracked_columns)),
        )
        .withColumn("version", F.count_if("begins").over(route_window).cast("int"))
        .groupBy("feed_id", "route_id", "version", *tracked_columns)
        .agg(
            F.min("released_on").alias("valid_from"),
            F.max_by("replaced_on", "released_on").alias("valid_to"),
        )
    )
