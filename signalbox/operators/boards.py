"""Departure predictions from the timetable and live train positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.geo import has_valid_coordinates, position
from signalbox.functions.times import to_epoch_seconds
from signalbox.operators.delays import with_service_date
from signalbox.operators.positions import MAX_LIVE_AGE_S
from signalbox.operators.progress import advance_m, due_s, snap_to_paths
from signalbox.operators.sequences import get_latest_per_key
from signalbox.operators.stations import AT_STOP_M
from signalbox.operators.tracks import (
    COORDINATES,
    STATIONARY_RADIUS_M,
    has_plausible_time,
)
from signalbox.schemas import ARRIVAL_ORDER

DATED_TRIP_KEY = ["trip_id", "service_date"]
# Grace period after the scheduled start before an unreported trip on an active feed is treated as cancelled.
CANCELLED_AFTER_S = 300


def extract_trip_observations(reports: DataFrame) -> DataFrame:
    """Return reports with a trip id and service date, flagged as ``placed`` if train id, time and position are valid.

    Missing, implausible or future timestamps are replaced with the processing time.
    """
    is_valid_fix = (
        F.col("train_id").isNotNull()
        & has_plausible_time()
        & has_valid_coordinates(position())
    )
    event_time = F.least(
        F.when(has_plausible_time(), F.col("timestamp")),
        to_epoch_seconds(F.col("proctime")),
    )
    trip_reports = with_service_date(reports).dropna(subset="trip_id")
    return trip_reports.withColumns(
        {"placed": F.coalesce(is_valid_fix, F.lit(False)), "timestamp": event_time}
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return each dated trip's latest two ``placed`` observations, which give its direction, and latest two others."""
    latest_first_window = Window.partitionBy(*DATED_TRIP_KEY, "placed").orderBy(
        F.desc("timestamp")
    )
    deduplicated = get_latest_per_key(
        observations, [*DATED_TRIP_KEY, "placed", "timestamp"], ARRIVAL_ORDER
    )
    return (
        deduplicated.withColumn("age", F.row_number().over(latest_first_window))
        .filter(F.col("age") <= 2)
        .drop("age")
    )


def filter_recent_observations(observations: DataFrame, now_s: int) -> DataFrame:
    """Keep observations that are at most ``MAX_LIVE_AGE_S`` old at ``now_s``."""
    return observations.filter(F.col("timestamp") >= now_s - MAX_LIVE_AGE_S)


def _estimate_trip_progress(
    trip_positions: DataFrame, day_starts: DataFrame, segments: DataFrame, now_s: int
) -> DataFrame:
    """Estimate each active trip's ``next_call`` and the scheduled time at its current position.

    If a trip covers the same track more than once, prefer segments that match the train's latest direction
    of travel, then the one whose scheduled time is closest.
    """
    trip_window = Window.partitionBy(*DATED_TRIP_KEY).orderBy("timestamp")
    with_previous = trip_positions.filter("placed").withColumns(
        {
            "before": F.lag(F.struct(*COORDINATES)).over(trip_window),
            "is_last": F.lead("timestamp").over(trip_window).isNull(),
        }
    )
    latest = filter_recent_observations(with_previous.filter("is_last"), now_s).join(
        day_starts, DATED_TRIP_KEY
    )
    observed_s = (F.col("timestamp") - F.col("day_start")).alias("seen_s")
    is_opposite_direction = F.coalesce(
        advance_m(position("before")) < -STATIONARY_RADIUS_M, F.lit(False)
    )
    is_at_segment_start = F.col("along_m") - F.col("from_m") <= AT_STOP_M
    return snap_to_paths(
        latest.select(*DATED_TRIP_KEY, "train_id", observed_s, "before", *COORDINATES),
        segments,
        doubt=F.struct(
            is_opposite_direction, due_s().isNull(), F.abs(F.col("seen_s") - due_s())
        ),
        next_call=F.when(is_at_segment_start, F.col("start.stop_sequence")).otherwise(
            F.col("end.stop_sequence")
        ),
        due_s=F.round(due_s()).cast("bigint"),
    )


def predict_departures(
    departures: DataFrame, trip_positions: DataFrame, segments: DataFrame, now_s: int
) -> DataFrame:
    """Return upcoming departures as of ``now_s``, with ``expected_at``, ``delay_s`` and a ``status``.

    * ``live``: the train was recently observed on its path. Its delay is measured against the scheduled time
      at that position and clamped at zero, as trains do not depart early. Calls already passed are dropped.
    * ``cancelled``: the trip should have started but has no observations, although its feed is reporting.
    * ``scheduled``: no live data is available, so the scheduled time is used.
    """
    recent_observations = filter_recent_observations(trip_positions, now_s)
    progress = _estimate_trip_progress(
        trip_positions,
        departures.select(*DATED_TRIP_KEY, "day_start").distinct(),
        segments,
        now_s,
    )
    trip_last_seen = trip_positions.groupBy(*DATED_TRIP_KEY).agg(
        F.max("timestamp").alias("trip_heard_at")
    )
    feed_last_seen = (
        departures.join(recent_observations, DATED_TRIP_KEY)
        .groupBy("feed_id")
        .agg(F.max("timestamp").alias("feed_heard_at"))
    )

    is_live = F.col("train_id").isNotNull()
    is_cancelled = F.col("trip_heard_at").isNull() & (
        F.col("feed_heard_at") > F.col("starts_at") + CANCELLED_AFTER_S
    )
    delay_s = F.greatest(F.col("seen_s") - F.col("due_s"), F.lit(0))
    planned_at = F.col("planned_at")
    return (
        departures.withColumnRenamed("departs_at", "planned_at")
        .join(progress, DATED_TRIP_KEY, "left")
        .join(trip_last_seen, DATED_TRIP_KEY, "left")
        .join(feed_last_seen, "feed_id", "left")
        .filter(
            F.when(is_live, F.col("stop_sequence") >= F.col("next_call")).otherwise(
                planned_at >= now_s
            )
        )
        .withColumn(
            "expected_at",
            F.when(is_live, F.greatest(planned_at + delay_s, F.lit(now_s))).otherwise(
                planned_at
            ),
        )
        .withColumns(
            {
                "delay_s": F.when(is_live, F.col("expected_at") - planned_at),
                "status": F.when(is_live, "live")
                .when(is_cancelled, "cancelled")
                .otherwise("scheduled"),
            }
        )
    )
