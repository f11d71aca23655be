"""Departure boards updated from live train positions."""

from dataclasses import dataclass, fields
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import HOUR_S
from signalbox.operators import boards, timetable, tracks
from signalbox.operators.messages import parse_reports
from signalbox.operators.progress import build_trip_segments
from signalbox.sources.tables import read_tables
from signalbox.sources.topics import Start, Topic
from signalbox.sources.versioned import VersionedTable
from signalbox.streaming.clock import advance_clock, clock_to_epoch_seconds
from signalbox.streaming.runner import StreamSettings, run_batches
from signalbox.workspace import checkpoint_df, materialize_to_parquet

DEPARTURE_BOARD_SCHEMA = (
    "feed_id string, stop_id string, place int, trip_id string, service_date date, stop_sequence int, "
    "trip_headsign string, train_id string, planned_at bigint, expected_at bigint, delay_s bigint, status string"
)
_TRIP_POSITION_SCHEMA = (
    "trip_id string, service_date date, train_id string, timestamp bigint, latitude double, longitude double, "
    "placed boolean, msg_offset bigint, entity_pos int"
)


@dataclass(frozen=True)
class Timetable:
    """The static GTFS tables used to build departure boards."""

    trips: DataFrame
    stop_times: DataFrame
    stops: DataFrame
    calendars: DataFrame
    calendar_dates: DataFrame
    agencies: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Timetable":
        return cls(*read_tables(spark, folder, *(field.name for field in fields(cls))))


def open_departure_boards_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table that :func:`serve_departure_boards` maintains in ``folder``."""
    return VersionedTable(spark, f"{folder}/boards", DEPARTURE_BOARD_SCHEMA)


def serve_departure_boards(
    topic: Topic,
    schedule: Timetable,
    folder: str,
    settings: StreamSettings,
    start: Start = "latest",
    max_departures: int = 5,
    lookahead_s: int = 12 * HOUR_S,
) -> None:
    """Refresh each station's next ``max_departures`` departures within ``lookahead_s`` after every batch.

    The timetable is expanded once per hour of stream time, not once per batch. A trip that is reporting keeps
    its remaining stops regardless of delay. It is evicted once it stops reporting and is past its scheduled end.
    """
    spark = schedule.trips.sparkSession
    trip_positions = VersionedTable(
        spark, f"{folder}/trip_positions", _TRIP_POSITION_SCHEMA
    )
    boards_table = open_departure_boards_table(spark, folder)
    calls = materialize_to_parquet(
        timetable.get_departure_calls(schedule.trips, schedule.stop_times)
    )
    segments = materialize_to_parquet(
        build_trip_segments(schedule.stop_times, schedule.stops)
    )

    @lru_cache(maxsize=1)
    def get_departures_for_hour(hour: int) -> DataFrame:
        tables = (
            schedule.trips,
            schedule.stop_times,
            schedule.calendars,
            schedule.calendar_dates,
            schedule.agencies,
        )
        return checkpoint_df(
            timetable.get_planned_departures(
                *tables, hour * HOUR_S, (hour + 1) * HOUR_S + lookahead_s
            )
        )

    def refresh_boards(messages: DataFrame, _: str) -> None:
        clock = advance_clock(trip_positions, messages)
        if clock is None:
            return
        now_s = clock_to_epoch_seconds(clock)
        trip_key = boards.DATED_TRIP_KEY
        reports = parse_reports(
            messages,
            ["train_id", "timestamp", *tracks.COORDINATES, *tracks.TRIP_COLUMNS],
        )
        observations = trip_positions.read().union(
            boards.extract_trip_observations(reports).select(*trip_positions.columns)
        )
        latest = checkpoint_df(boards.get_latest_observations(observations))
        dated_calls = timetable.with_day_start(
            latest.select(*trip_key).distinct().join(calls, "trip_id"),
            schedule.agencies,
        )
        tracked_departures = checkpoint_df(timetable.to_departures(dated_calls))
        reporting_trips = boards.filter_recent_observations(latest, now_s).select(
            *trip_key
        )
        unfinished_trips = (
            tracked_departures.filter(F.col("departs_at") >= now_s)
            .select(*trip_key)
            .union(reporting_trips)
        )
        trip_positions.replace(
            latest.join(unfinished_trips, trip_key, "left_semi"), clock=clock
        )

        schedule_only_departures = get_departures_for_hour(now_s // HOUR_S).join(
            reporting_trips, trip_key, "left_anti"
        )
        departures = checkpoint_df(
            tracked_departures.join(reporting_trips, trip_key, "left_semi").unionByName(
                schedule_only_departures
            )
        )
        predictions = boards.predict_departures(
            departures, trip_positions.read(), segments, now_s
        )
        boards_table.replace(
            timetable.get_first_departures(
                predictions.filter(F.col("expected_at") <= now_s + lookahead_s),
                "expected_at",
                max_departures,
            )
        )

    run_batches(topic.subscribe(settings.progress, start), refresh_boards, settings)
