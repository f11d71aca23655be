"""Punctuality queries that compare observed train runs with the timetable."""

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators import connections, delays, timetable, tracks
from signalbox.plans.scratch import create_drain_run
from signalbox.sources.tables import read_table, read_tables, get_table_path
from signalbox.sources.topics import FolderTopic
from signalbox.streaming import boards


def _read_runs(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.run_fixes(read_table(spark, folder, "vehicle_reports"))


def _read_flagged_trips(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(
        spark, folder, "vehicle_reports", "trips", "calendars", "calendar_dates"
    )
    return timetable.flag_reported_trips(*tables)


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and scheduled arrival times at each scheduled stop where a train was observed."""
    return delays.compute_arrival_delays(
        _read_runs(spark, folder),
        *read_tables(spark, folder, "stop_times", "stops", "agencies")
    )


def line_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of trips that reach their destination on time, per line and service day."""
    return delays.compute_punctuality(
        _read_runs(spark, folder),
        *read_tables(spark, folder, "trips", "stop_times", "stops", "agencies")
    )


def missed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return scheduled trips with no vehicle reports, which were either cancelled or untracked."""
    return _read_flagged_trips(spark, folder).filter("NOT reported").drop("reported")


def service_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of scheduled trips that were observed running, per line and service day."""
    return timetable.compute_service_delivery(_read_flagged_trips(spark, folder))


def recovered_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match reports with a missing or unknown trip ID to a scheduled trip by route, start time and service day."""
    reports, trips, stop_times = read_tables(
        spark, folder, "vehicle_reports", "trips", "stop_times"
    )
    service_days = timetable.expand_service_days(
        *read_tables(spark, folder, "calendars", "calendar_dates")
    )
    return delays.recover_trip_ids(reports, trips, stop_times, service_days)


def segment_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median, p90 and maximum travel times between consecutive stops to identify bottlenecks."""
    return delays.compute_segment_times(
        _read_runs(spark, folder), *read_tables(spark, folder, "stop_times", "stops")
    )


def connection_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the success rate of scheduled connections, per station and pair of lines."""
    return connections.compute_connection_reliability(
        _read_runs(spark, folder),
        *read_tables(spark, folder, "trips", "stop_times", "stops")
    )


def knock_on_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per delay incident: the originating trip and the delay propagated to the train's later trips."""
    run_delays = delays.compute_run_delays(
        _read_runs(spark, folder),
        *read_tables(spark, folder, "stop_times", "stops", "agencies")
    )
    return delays.trace_delay_incidents(run_delays, read_table(spark, folder, "trips"))


def live_departure_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return each station's final departure board, with live delays and likely cancellations."""
    output_path, settings = create_drain_run(spark, "boards")
    topic = FolderTopic(spark, get_table_path(folder, "feed_messages"))
    boards.serve_departure_boards(
        topic, boards.Timetable.read(spark, folder), output_path, settings, "earliest"
    )
    return boards.open_departure_boards_table(spark, output_path).read()
