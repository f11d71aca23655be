"""Incrementally sessionize reports into train duty sessions and station visits.

An arbitrarily late report may extend a session or merge two, which a watermarked session window cannot handle.
Sessions are stored in a table instead, partitioned by end hour. Each batch rewrites only the partitions
containing sessions it could affect, usually the last one or two.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import HOUR_S
from signalbox.operators import positions, spells, tracks
from signalbox.operators.proximity import join_stops_within
from signalbox.operators.spells import SessionSpec
from signalbox.operators.stations import AT_STOP_M
from signalbox.schemas import STOP_KEY
from signalbox.sources.logs import HourlyLog
from signalbox.sources.versioned import VersionedTable
from signalbox.streaming.hours import get_hourly_ranges
from signalbox.streaming.runner import StreamSettings, run_batches
from signalbox.workspace import cached

SESSION_SCHEMA = "train_id string, session_start bigint, session_end bigint, reports bigint, trips bigint, end_hour bigint"
VISIT_SCHEMA = (
    "train_id string, feed_id string, stop_id string, arrived_at bigint, departed_at bigint, reports bigint, "
    "end_hour bigint"
)
_SESSION_TRIP_SCHEMA = (
    "train_id string, session_start bigint, trip_id string, end_hour bigint"
)

# Takes the updated sessions and their hour partitions, and adds any remaining columns the table needs.
_Finalizer = Callable[[DataFrame, set[str]], DataFrame]


class _SessionWindowStore:
    """A table of session windows, with a log of already counted events for deduplication."""

    def __init__(self, table: VersionedTable, seen_log: HourlyLog, kind: SessionSpec):
        self._table = table
        self._seen = seen_log
        self._kind = kind

    def absorb(
        self,
        events: DataFrame,
        batch_name: str,
        finalize: _Finalizer = lambda df, _: df,
    ) -> None:
        """Merge events, identified by the session keys and ``timestamp``, into the table.

        The batch name is committed with the data, and events are logged only after the commit, so a replay
        does not double-count them.
        """
        event_key = [*self._kind.keys, "timestamp"]
        with cached(events.select(*event_key).distinct()) as distinct_events:
            ranges = get_hourly_ranges(distinct_events)
            if not ranges:
                return
            if self._table.properties().get("batch") != batch_name:
                hours = set(map(str, ranges)) | self._hours_in_reach(
                    distinct_events, list(ranges.values())
                )
                new_events = distinct_events.join(
                    self._seen.read(ranges), event_key, "left_anti"
                )
                with cached(
                    spells.extend_sessions(
                        self._table.read(hours), new_events, self._kind
                    )
                ) as updated_sessions:
                    self._table.replace(
                        finalize(updated_sessions, hours), clear=hours, batch=batch_name
                    )
            self._seen.append(distinct_events)

    def _hours_in_reach(
        self, events: DataFrame, ranges: list[tuple[int, int]]
    ) -> set[str]:
        """Return the partitions with sessions that match the batch's keys and that its time ranges could extend."""
        gap_s = self._kind.gap_s
        candidate_hours = {
            hour
            for hour in self._table.partitions()
            if int(hour) >= (min(ranges)[0] - gap_s) // HOUR_S
        }
        candidate_sessions = self._table.read(candidate_hours).filter(
            F.col(self._kind.start) < max(ranges)[1] + gap_s
        )
        matching_sessions = candidate_sessions.join(
            events, list(self._kind.keys), "left_semi"
        )
        bounds = matching_sessions.groupBy("end_hour").agg(
            F.min(self._kind.start), F.max(self._kind.end)
        )
        return {
            str(hour)
            for hour, start, end in bounds.collect()
            if any(
                min_ts - gap_s < end and start < max_ts + gap_s
                for min_ts, max_ts in ranges
            )
        }


def open_sessions_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table that :func:`track_sessions` maintains in ``folder``."""
    return VersionedTable(spark, f"{folder}/sessions", SESSION_SCHEMA, "end_hour")


def track_sessions(
    reports: DataFrame, folder: str, settings: StreamSettings, gap_s: int = 1800
) -> None:
    """Maintain one row per session: a train's consecutive reports less than ``gap_s`` apart."""
    spark = reports.sparkSession
    seen_log = HourlyLog(spark, f"{folder}/seen", "train_id string, timestamp bigint")
    spec = SessionSpec(("train_id",), "session_start", "session_end", gap_s)
    store = _SessionWindowStore(open_sessions_table(spark, folder), seen_log, spec)
    trips_table = VersionedTable(
        spark, f"{folder}/session_trips", _SESSION_TRIP_SCHEMA, "end_hour"
    )

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        def count_trips(sessions: DataFrame, hours: set[str]) -> DataFrame:
            trips_table.replace(
                spells.session_trips(
                    sessions, trips_table.read(hours), batch_df, gap_s
                ),
                clear=hours,
            )
            return spells.with_trip_counts(sessions, trips_table.read(hours))

        store.absorb(batch_df, batch_name, count_trips)

    valid_reports = positions.filter_valid_reports(reports).filter(
        tracks.has_plausible_time()
    )
    run_batches(
        valid_reports.select("train_id", "trip_id", "timestamp"), merge_batch, settings
    )


def open_visits_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table that :func:`track_visits` maintains in ``folder``."""
    return VersionedTable(spark, f"{folder}/visits", VISIT_SCHEMA, "end_hour")


def track_visits(
    reports: DataFrame,
    stops: DataFrame,
    folder: str,
    settings: StreamSettings,
    gap_s: int = 600,
) -> None:
    """Maintain one row per visit: a train's consecutive reports at one stop less than ``gap_s`` apart."""
    spark = reports.sparkSession
    seen_log = HourlyLog(
        spark,
        f"{folder}/seen",
        "train_id string, feed_id string, stop_id string, timestamp bigint",
    )
    spec = SessionSpec(("train_id", *STOP_KEY), "arrived_at", "departed_at", gap_s)
    store = _SessionWindowStore(open_visits_table(spark, folder), seen_log, spec)
    plausible_reports = tracks.filter_plausible_reports(reports).select(
        "train_id", "timestamp", *tracks.COORDINATES
    )

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        store.absorb(join_stops_within(batch_df, stops, AT_STOP_M), batch_name)

    run_batches(plausible_reports, merge_batch, settings)
