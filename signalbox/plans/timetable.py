"""Queries over the scheduled service and its network."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from signalbox.functions.times import DAY_S, HOUR_S
from signalbox.operators import integrity, journeys, lines, network, timetable
from signalbox.sources.tables import read_table, read_tables

BOARD_TIME = dt.datetime(2025, 4, 4, 14, tzinfo=dt.UTC)
JOURNEY_DATE = dt.date(2025, 4, 7)

_CALENDARS = ("calendars", "calendar_dates")


def static_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report referential integrity violations and invalid values in the timetable tables."""
    tables = read_tables(
        spark, folder, "agencies", "routes", "stops", *_CALENDARS, "trips", "stop_times"
    )
    return integrity.count_integrity_violations(*tables)


def service_days(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each service's weekly pattern and exceptions into the dates on which it runs."""
    return timetable.expand_service_days(*read_tables(spark, folder, *_CALENDARS))


def line_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate route variants into one row per line, with a display name, colour and operator."""
    return lines.build_line_catalog(
        *read_tables(spark, folder, "routes", "agencies", "trips")
    )


def scheduled_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count scheduled trips per line, service day and hour."""
    return timetable.compute_line_frequency(
        *read_tables(spark, folder, "trips", "stop_times"), service_days(spark, folder)
    )


def planned_peak_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent trains per line and service day, and when that peak begins."""
    return timetable.compute_peak_fleet(
        *read_tables(spark, folder, "trips", "stop_times"), service_days(spark, folder)
    )


def next_departures(
    spark: SparkSession, folder: str, now: dt.datetime = BOARD_TIME
) -> DataFrame:
    """Return each station's next three scheduled departures within a day of ``now``."""
    now_s = int(now.timestamp())
    tables = read_tables(spark, folder, "trips", "stop_times", *_CALENDARS, "agencies")
    departures_df = timetable.get_first_departures(
        timetable.get_planned_departures(*tables, now_s, now_s + DAY_S), "departs_at", 3
    )
    return departures_df.select(
        "feed_id",
        "stop_id",
        "place",
        "trip_id",
        "service_date",
        "departs_at",
        "trip_headsign",
    )


def hub_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest scheduled in-vehicle time from each feed's hub to all its stations."""
    return network.compute_hub_travel_times(read_table(spark, folder, "stop_times"))


def station_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's PageRank in its feed's scheduled network."""
    return network.compute_stop_pagerank(read_table(spark, folder, "stop_times"))


def earliest_arrivals(
    spark: SparkSession,
    folder: str,
    date: dt.date = JOURNEY_DATE,
    leave_at_s: int = 8 * HOUR_S,
) -> DataFrame:
    """Find the earliest arrival for every station pair in each feed on ``date``, allowing transfers."""
    active_trips_df = timetable.filter_trips_by_date(
        *read_tables(spark, folder, "trips", *_CALENDARS), date
    )
    return journeys.find_earliest_arrivals(
        active_trips_df, read_table(spark, folder, "stop_times"), leave_at_s
    )
