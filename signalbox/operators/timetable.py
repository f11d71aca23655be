"""Scheduled service: trip service dates, stop times and departures."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.names import extract_line_id
from signalbox.functions.parsing import format_compact_date, parse_duration
from signalbox.functions.times import DAY_S, HOUR_S, service_day_start, utc_date
from signalbox.operators.sequences import with_neighbours

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
SERVICE_KEY = ["feed_id", "service_id"]

# Values of calendar_dates.exception_type.
_ADDED, _REMOVED = 1, 2
# The hour field of a timetable time has at most two digits.
_LATEST_CALL_S = 100 * HOUR_S
# Splits the 32-bit stop_sequence evenly: 16 bits for the slice and 16 for the position within it.
_CALLS_PER_SLICE = 65_536


def with_timezone(df: DataFrame, agencies: DataFrame) -> DataFrame:
    """Add the feed's time zone as ``zone``, defaulting to UTC if it is missing or unknown to Spark."""
    java = agencies.sparkSession._jvm.java
    valid_zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    zones = agencies.select("feed_id", F.col("agency_timezone").alias("zone"))
    return df.join(
        zones.filter(F.find_in_set("zone", F.lit(valid_zone_ids)) > 0),
        "feed_id",
        "left",
    ).fillna("UTC", "zone")


def expand_service_days(
    calendars: DataFrame,
    calendar_dates: DataFrame,
    date_range: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Return one row per service and active date, with its ``origin`` (weekly calendar or added exception).

    If ``date_range`` is given, calendar ranges are clipped to it before they are expanded.
    """
    calendar_ranges = calendars.dropna(subset=["start_date", "end_date"])
    exceptions = calendar_dates.select(
        *SERVICE_KEY, F.col("date").alias("service_date"), "exception_type"
    )
    if date_range:
        calendar_ranges = calendar_ranges.withColumns(
            {
                "start_date": F.greatest("start_date", date_range[0]),
                "end_date": F.least("end_date", date_range[1]),
            }
        )
        exceptions = exceptions.filter(F.col("service_date").between(*date_range))
    weekly_dates = (
        calendar_ranges.filter(F.col("start_date") <= F.col("end_date"))
        .withColumn("service_date", F.explode(F.sequence("start_date", "end_date")))
        .filter(F.get(F.array(*WEEKDAYS), F.weekday("service_date")) == 1)
        .select(*SERVICE_KEY, "service_date", F.lit(True).alias("weekly"))
    )
    grouped_dates = weekly_dates.unionByName(
        exceptions, allowMissingColumns=True
    ).groupBy(*SERVICE_KEY, "service_date")
    exception_type = F.col("exception_type")
    return (
        grouped_dates.agg(
            F.max("weekly").alias("weekly"),
            F.max(exception_type).alias("exception_type"),
        )
        .filter(
            (F.col("weekly") & ~exception_type.eqNullSafe(_REMOVED))
            | (exception_type == _ADDED)
        )
        .select(
            *SERVICE_KEY,
            "service_date",
            F.when(F.col("weekly"), "calendar").otherwise("added").alias("origin"),
        )
    )


def with_call_seconds(stop_times: DataFrame) -> DataFrame:
    """Add ``arrival_s`` and ``departure_s`` in seconds since the start of the service day; null if unparseable."""
    return stop_times.withColumns(
        {
            "arrival_s": parse_duration(F.col("arrival_time")),
            "departure_s": parse_duration(F.col("departure_time")),
        }
    )


def filter_timed_calls(stop_times: DataFrame) -> DataFrame:
    """Keep calls that have a ``stop_id`` and parseable arrival and departure times."""
    return with_call_seconds(stop_times).dropna(
        subset=["stop_id", "arrival_s", "departure_s"]
    )


def call_slice() -> Column:
    """Return the slice index of a call within its trip, derived from ``stop_sequence``."""
    return F.floor(F.col("stop_sequence") / _CALLS_PER_SLICE)


def with_adjacent_calls(
    calls: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding ``columns`` from the trip's adjacent calls."""
    return with_neighbours(calls, keys, ["stop_sequence"], call_slice(), columns)


def get_trip_starts(stop_times: DataFrame) -> DataFrame:
    """Return each trip's first departure time (``start_s``) and last stop sequence (``last_call``)."""
    return stop_times.groupBy("trip_id").agg(
        F.min_by(parse_duration(F.col("departure_time")), "stop_sequence").alias(
            "start_s"
        ),
        F.max("stop_sequence").alias("last_call"),
    )


def compute_line_frequency(
    trips: DataFrame, stop_times: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Count planned trips per line, service date and start hour, pre-aggregating before the date join fans out."""
    start_hours = get_trip_starts(stop_times).withColumn(
        "start_hour", F.floor(F.col("start_s") / HOUR_S).cast("int")
    )
    return (
        trips.join(start_hours, "trip_id")
        .dropna(subset=["route_id", "start_hour"])
        .groupBy(
            *SERVICE_KEY,
            extract_line_id(F.col("route_id")).alias("line_id"),
            "start_hour",
        )
        .agg(F.count("*").alias("trips"))
        .join(service_days, SERVICE_KEY)
        .groupBy("feed_id", "line_id", "service_date", "start_hour")
        .agg(F.sum("trips").alias("trips"))
    )


def compute_peak_fleet(
    trips: DataFrame, stop_times: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Compute the peak number of concurrent planned trips per line and service date, and when it first occurs.

    Trip starts and ends are netted per second before the date join fans out, so the running total covers at
    most one row per second of a service day.
    """
    trip_intervals = (
        with_call_seconds(stop_times)
        .groupBy("trip_id")
        .agg(F.min("departure_s").alias("start_s"), F.max("arrival_s").alias("end_s"))
        .filter(F.col("start_s") < F.col("end_s"))
    )
    deltas = F.explode(F.create_map("start_s", F.lit(1), "end_s", F.lit(-1))).alias(
        "at_s", "change"
    )
    line_day_key = ["feed_id", "line_id", "service_date"]
    return (
        trips.dropna(subset="route_id")
        .join(trip_intervals, "trip_id")
        .select(
            *SERVICE_KEY, extract_line_id(F.col("route_id")).alias("line_id"), deltas
        )
        .groupBy(*SERVICE_KEY, "line_id", "at_s")
        .agg(F.sum("change").alias("change"))
        .join(service_days, SERVICE_KEY)
        .groupBy(*line_day_key, "at_s")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "running",
            F.sum("change").over(Window.partitionBy(*line_day_key).orderBy("at_s")),
        )
        .groupBy(*line_day_key)
        .agg(
            F.max("running").alias("peak_trains"),
            F.min_by("at_s", F.struct(-F.col("running"), "at_s")).alias("peak_from_s"),
        )
    )


def get_departure_calls(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return departure calls joined to their trips. A trip's last call is arrival-only and is excluded."""
    calls = (
        with_call_seconds(stop_times)
        .select("trip_id", "stop_sequence", "stop_id", "departure_s")
        .dropna()
    )
    return calls.join(
        trips.join(get_trip_starts(stop_times), "trip_id"), "trip_id"
    ).filter("stop_sequence < last_call")


def with_day_start(df: DataFrame, agencies: DataFrame) -> DataFrame:
    """Add ``day_start``, the start of the service day in epoch seconds, using the feed's time zone."""
    day_start = service_day_start(F.col("service_date"), F.col("zone"))
    return with_timezone(df, agencies).withColumn("day_start", day_start).drop("zone")


def to_departures(calls: DataFrame) -> DataFrame:
    """Convert dated calls to departures, offsetting ``day_start`` to get ``departs_at`` and the trip's ``starts_at``."""
    return calls.select(
        *(
            "feed_id",
            "stop_id",
            "trip_id",
            "service_date",
            "stop_sequence",
            "trip_headsign",
            "day_start",
        ),
        (F.col("day_start") + F.col("start_s")).alias("starts_at"),
        (F.col("day_start") + F.col("departure_s")).alias("departs_at"),
    )


def get_planned_departures(
    trips: DataFrame,
    stop_times: DataFrame,
    calendars: DataFrame,
    calendar_dates: DataFrame,
    agencies: DataFrame,
    from_s: int,
    to_s: int,
) -> DataFrame:
    """Return the planned departures between ``from_s`` and ``to_s`` (epoch seconds, inclusive)."""
    date_range = utc_date(F.lit(from_s - _LATEST_CALL_S - DAY_S)), utc_date(
        F.lit(to_s + DAY_S)
    )
    service_days = with_day_start(
        expand_service_days(calendars, calendar_dates, date_range).select(
            *SERVICE_KEY, "service_date"
        ),
        agencies,
    )
    departures = to_departures(
        get_departure_calls(trips, stop_times).join(service_days, SERVICE_KEY)
    )
    return departures.filter(F.col("departs_at").between(from_s, to_s))


def get_first_departures(departures: DataFrame, time_col: str, limit: int) -> DataFrame:
    """Return the first ``limit`` departures per stop by ``time_col``. Spark applies the limit before the shuffle."""
    stop_window = Window.partitionBy("feed_id", "stop_id").orderBy(
        time_col, "trip_id", "service_date", "stop_sequence"
    )
    return departures.withColumn("place", F.row_number().over(stop_window)).filter(
        F.col("place") <= limit
    )


def filter_trips_by_date(
    trips: DataFrame, calendars: DataFrame, calendar_dates: DataFrame, date: dt.date
) -> DataFrame:
    """Keep the trips that run on the given service date."""
    return trips.join(
        expand_service_days(calendars, calendar_dates, (F.lit(date), F.lit(date))),
        SERVICE_KEY,
        "left_semi",
    )


def flag_reported_trips(
    reports: DataFrame,
    trips: DataFrame,
    calendars: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Flag whether any train ``reported`` each planned trip, for dates fully covered by the archive."""
    processing_date = F.col("proctime").cast("date")
    covered_range = tuple(
        reports.agg(bound).scalar()
        for bound in (F.min(processing_date) + 1, F.max(processing_date) - 1)
    )
    service_days = expand_service_days(calendars, calendar_dates, covered_range).filter(
        F.col("service_date").between(*covered_range)
    )
    planned_trips = trips.join(
        service_days.withColumn(
            "start_date", format_compact_date(F.col("service_date"))
        ),
        SERVICE_KEY,
    )
    reported_trips = (
        reports.select("trip_id", "start_date")
        .distinct()
        .withColumn("reported", F.lit(True))
    )
    flagged_trips = planned_trips.join(
        reported_trips, ["trip_id", "start_date"], "left"
    ).fillna(False, "reported")
    return flagged_trips.select(
        "trip_id", "service_date", "feed_id", "route_id", "service_id", "reported"
    )


def compute_service_delivery(flagged_trips: DataFrame) -> DataFrame:
    """Compute the count and share of planned trips that were reported, per line and service date."""
    return (
        flagged_trips.dropna(subset="route_id")
        .groupBy(
            "feed_id",
            extract_line_id(F.col("route_id")).alias("line_id"),
            "service_date",
        )
        .agg(F.count("*").alias("planned"), F.count_if("reported").alias("reported"))
        .withColumn("delivered_share", F.col("reported") / F.col("planned"))
    )
