"""Gap-based sessionization of events. Existing sessions are extended incrementally with new reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.times import (
    epoch_day,
    epoch_hour,
    to_epoch_seconds,
    floor_to,
    interval,
)
from signalbox.operators.sequences import merge_intervals
from signalbox.schemas import ARRIVAL_ORDER

# Columns retained from a train's last report in each activity period.
LAST_SEEN_COLUMNS = ("trip_id", "latitude", "longitude", *ARRIVAL_ORDER)


@dataclass(frozen=True)
class SessionSpec:
    """A session's grouping keys, start and end column names, and the inactivity gap that ends it."""

    keys: tuple[str, ...]
    start: str
    end: str
    gap_s: int


def extend_sessions(
    sessions: DataFrame, new_events: DataFrame, spec: SessionSpec
) -> DataFrame:
    """Merge ``new_events`` into ``sessions`` and add ``end_hour``. Events must be distinct and not already counted."""
    new_intervals = new_events.groupBy(
        *spec.keys, floor_to(F.col("timestamp"), spec.gap_s)
    ).agg(
        F.min("timestamp").alias(spec.start),
        F.max("timestamp").alias(spec.end),
        F.count("*").alias("reports"),
    )
    columns = [*spec.keys, spec.start, spec.end, "reports"]
    intervals = sessions.select(*columns).union(new_intervals.select(*columns))
    merged = merge_intervals(
        intervals, spec.keys, spec.start, spec.end, spec.gap_s, reports=F.sum("reports")
    )
    return merged.withColumn("end_hour", epoch_hour(F.col(spec.end)))


def session_trips(
    sessions: DataFrame, existing_trips: DataFrame, reports: DataFrame, gap_s: int
) -> DataFrame:
    """Return one row per session and distinct trip, combining ``existing_trips`` with new ``reports``.

    An existing trip is matched on its previous session start, which any merged session still covers. Including
    the day in the join key keeps that range join small for any train.
    """
    trip_buckets = reports.dropna(subset="trip_id").groupBy(
        "train_id", "trip_id", floor_to(F.col("timestamp"), gap_s)
    )
    trip_events = (
        trip_buckets.agg(F.min("timestamp").alias("at"))
        .select("train_id", "trip_id", "at")
        .union(existing_trips.select("train_id", "trip_id", "session_start"))
    )
    start = F.col("session_start")
    end = F.col("session_end")
    return (
        trip_events.withColumn("day", epoch_day(F.col("at")))
        .join(
            sessions.withColumn(
                "day", F.explode(F.sequence(epoch_day(start), epoch_day(end)))
            ),
            ["train_id", "day"],
        )
        .filter(F.col("at").between(start, end))
        .select("train_id", "session_start", "trip_id", "end_hour")
        .distinct()
    )


def with_trip_counts(sessions: DataFrame, trips: DataFrame) -> DataFrame:
    """Add each session's trip count, given ``trips`` from :func:`session_trips`."""
    counts = trips.groupBy("train_id", "session_start").agg(F.count("*").alias("trips"))
    return sessions.join(counts, ["train_id", "session_start"], "left").fillna(
        0, "trips"
    )


def compute_activity_periods(reports: DataFrame, timeout_s: int) -> DataFrame:
    """Return each train's first and last arrival time per time bucket. Buckets are too short to contain a timeout."""
    last_report = F.max_by(
        F.struct(*LAST_SEEN_COLUMNS), F.struct("proctime", *ARRIVAL_ORDER)
    )
    periods = reports.groupBy(
        floor_to(to_epoch_seconds(F.col("proctime")), timeout_s), "train_id"
    ).agg(
        F.min("proctime").alias("first_heard_at"),
        F.max("proctime").alias("last_heard_at"),
        last_report.alias("last"),
    )
    return periods.select("train_id", "first_heard_at", "last_heard_at", "last.*")


def sessionize_periods(periods: DataFrame, now: Column, timeout_s: int) -> DataFrame:
    """Merge periods at most ``timeout_s`` apart, recording whether each session timed out and when reporting resumed."""
    max_gap = interval(timeout_s)
    merged = merge_intervals(
        periods,
        ["train_id"],
        "first_heard_at",
        "last_heard_at",
        gap=max_gap + F.expr("INTERVAL '0.000001' SECOND"),
        last=F.max_by(
            F.struct(*LAST_SEEN_COLUMNS), F.struct("last_heard_at", *ARRIVAL_ORDER)
        ),
    )
    resumed_at = F.lead("first_heard_at").over(
        Window.partitionBy("train_id").orderBy("first_heard_at")
    )
    sessions = merged.select("*", "last.*", resumed_at.alias("resumed_at")).drop("last")
    return sessions.withColumn(
        "silent", F.coalesce("resumed_at", now) - F.col("last_heard_at") > max_gap
    )
