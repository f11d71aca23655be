"""Sliding-window counts of trains per line.

Spark does not support distinct counts on a stream, and a watermark would drop late reports. Observations
are therefore logged by hour, and each batch recomputes only the windows it affects. The counts are the
same regardless of batch order or replays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import HOUR_S, epoch_hour, to_epoch_seconds
from signalbox.operators import lines, positions
from signalbox.schemas import LINE_KEY
from signalbox.sources.logs import HourlyLog
from signalbox.sources.versioned import VersionedTable
from signalbox.streaming.hours import get_hourly_ranges, get_overlapping_hours
from signalbox.streaming.runner import StreamSettings, run_batches
from signalbox.workspace import cached

ACTIVITY_WINDOW_SCHEMA = "feed_id string, line_id string, window_start bigint, trains bigint, reports bigint, window_hour bigint"
_OBSERVATION_SCHEMA = (
    "feed_id string, line_id string, train_id string, timestamp bigint"
)


def open_activity_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table of windowed counts that :func:`track_line_activity` maintains in ``folder``."""
    return VersionedTable(
        spark, f"{folder}/windows", ACTIVITY_WINDOW_SCHEMA, "window_hour"
    )


def track_line_activity(
    reports: DataFrame,
    routes: DataFrame,
    folder: str,
    settings: StreamSettings,
    window_s: int = 900,
    slide_s: int = 300,
    max_skew_s: int = 600,
) -> None:
    """Count trains and reports per line and window, using reports timestamped within ``max_skew_s`` of arrival."""
    spark = reports.sparkSession
    activity_table = open_activity_table(spark, folder)
    observation_log = HourlyLog(spark, f"{folder}/sightings", _OBSERVATION_SCHEMA)
    event_time = F.col("timestamp")
    arrival_time = to_epoch_seconds(F.col("proctime"))
    timely_reports = positions.filter_valid_reports(reports).filter(
        event_time.between(arrival_time - max_skew_s, arrival_time + max_skew_s)
    )

    def recompute_windows(batch_df: DataFrame, _: str) -> None:
        with cached(
            lines.with_line(batch_df, routes).select(*LINE_KEY, "train_id", "timestamp")
        ) as observations:
            ranges = get_hourly_ranges(observations).values()
            if not ranges:
                return
            min_ts, max_ts = min(ranges)[0], max(ranges)[1]
            hours = get_overlapping_hours(ranges, window_s - 1, 0)
            window_hour = epoch_hour(F.col("window_start"))
            is_affected = F.col("window_start").between(
                min_ts - window_s + 1, max_ts
            ) & window_hour.isin(hours)
            history = observation_log.read(
                get_overlapping_hours(
                    [(h * HOUR_S, (h + 1) * HOUR_S - 1) for h in hours], 0, window_s
                )
            )
            history_in_range = history.filter(
                event_time.between(min_ts - window_s, max_ts + window_s)
            )
            counts = lines.count_activity_by_window(
                observations.unionByName(history_in_range), window_s, slide_s
            ).filter(is_affected)
            unchanged = activity_table.read(map(str, hours)).filter(~is_affected)
            activity_table.replace(
                unchanged.unionByName(counts.withColumn("window_hour", window_hour))
            )
            observation_log.append(observations)

    run_batches(
        timely_reports.select("route_id", "train_id", "timestamp"),
        recompute_windows,
        settings,
    )
