"""Train movement derived from GPS fixes.

A *fix* is a plausible train position at a given second, deduplicated by keeping the last report to arrive.
A *run* is the sequence of fixes for one train, trip and service day. A train has at most 86,400 fixes per
day, so one day of any train or run fits in a single task regardless of how many reports share its ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.geo import (
    compass_point,
    distance_m,
    initial_bearing,
    has_valid_coordinates,
    position,
    speed_kmh,
)
from signalbox.functions.times import ceil_to, epoch_day, epoch_hour, floor_to
from signalbox.operators.groups import reduce_in_partitions
from signalbox.operators.sequences import (
    SLICE,
    get_latest_per_key,
    group_consecutive_states,
    with_neighbours,
    with_recent_previous,
)
from signalbox.schemas import ARRIVAL_ORDER, RUN_KEY

COORDINATES = ("latitude", "longitude")
TRIP_COLUMNS = ("trip_id", "start_date")
MAX_STEP_S = 600
MAX_SPEED_KMH = 200
STATIONARY_RADIUS_M = 30


def has_plausible_time() -> Column:
    """Check that ``timestamp`` is positive and fits the unsigned 32-bit range used by receivers."""
    return (F.col("timestamp") > 0) & (F.col("timestamp") < 2**32)


def filter_plausible_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a ``train_id``, a plausible timestamp and valid coordinates. Does not deduplicate."""
    return reports.filter(
        F.col("train_id").isNotNull()
        & has_plausible_time()
        & has_valid_coordinates(position())
    )


def fixes(reports: DataFrame, *columns: str) -> DataFrame:
    """Return one fix per ``train_id`` and ``timestamp``, with its coordinates and ``columns``."""
    candidates = filter_plausible_reports(reports).select(
        "train_id", "timestamp", *COORDINATES, *columns, *ARRIVAL_ORDER
    )
    # Partitioning by train and hour lets later steps pre-aggregate runs before a shuffle, and compresses well.
    hourly = candidates.withColumn("hour", epoch_hour(F.col("timestamp")))
    partition_keys = ["train_id", "hour"]
    latest = reduce_in_partitions(
        hourly,
        partition_keys,
        lambda df: get_latest_per_key(
            df, [*partition_keys, "timestamp"], ARRIVAL_ORDER
        ),
    )
    return latest.drop("hour", *ARRIVAL_ORDER)


def run_fixes(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the fixes that belong to a run, i.e. have a ``trip_id`` and ``start_date``."""
    return fixes(reports, *TRIP_COLUMNS, *columns).dropna(subset=list(TRIP_COLUMNS))


def _fix_struct() -> Column:
    return F.struct("timestamp", *COORDINATES)


def _metres_between(from_fix: str, to_fix: str) -> Column:
    return distance_m(position(from_fix), position(to_fix))


def _seconds_between(from_fix: str, to_fix: str) -> Column:
    return F.col(f"{to_fix}.timestamp") - F.col(f"{from_fix}.timestamp")


def _speed_between(from_fix: str, to_fix: str) -> Column:
    return speed_kmh(
        _metres_between(from_fix, to_fix), _seconds_between(from_fix, to_fix)
    )


def with_steps(fixes_df: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Add ``elapsed_s``, ``distance_m`` and ``speed_kmh`` since the ``previous`` fix; null after a long gap."""
    lagged = with_recent_previous(fixes_df, keys, COORDINATES, MAX_STEP_S)
    steps = lagged.withColumns(
        {
            "elapsed_s": F.col("timestamp") - F.col("previous.timestamp"),
            "distance_m": distance_m(position("previous"), position()),
        }
    )
    return steps.withColumn(
        "speed_kmh", speed_kmh(F.col("distance_m"), F.col("elapsed_s"))
    )


def compute_speeds(runs: DataFrame, min_heading_m: float = 20) -> DataFrame:
    """Compute the speed and compass heading of each step. Steps shorter than ``min_heading_m`` have no heading."""
    heading = compass_point(initial_bearing(position("previous"), position()))
    steps = with_steps(runs).filter(F.col("previous").isNotNull())
    return steps.select(
        "train_id",
        "timestamp",
        *TRIP_COLUMNS,
        "elapsed_s",
        "distance_m",
        "speed_kmh",
        (F.col("speed_kmh") <= MAX_SPEED_KMH).alias("plausible"),
        F.when(F.col("distance_m") >= min_heading_m, heading).alias("heading"),
    )


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Summarise each run's time range, distance, last known route, tracking gaps and position jumps.

    Each day is aggregated separately; steps that cross a day boundary are added when the days are merged.
    """

    def build_step_metrics(from_fix: str, to_fix: str) -> dict[str, Column]:
        is_jump = _speed_between(from_fix, to_fix) > MAX_SPEED_KMH
        return {
            "gap": _seconds_between(from_fix, to_fix),
            "jump": is_jump,
            "metres": F.when(~is_jump, _metres_between(from_fix, to_fix)).otherwise(
                0.0
            ),
        }

    day_window = Window.partitionBy(*RUN_KEY, SLICE).orderBy("timestamp")
    daily_stats = (
        runs.withColumns({SLICE: epoch_day(F.col("timestamp")), "fix": _fix_struct()})
        .withColumn("previous", F.lag("fix").over(day_window))
        .withColumns(build_step_metrics("previous", "fix"))
        .groupBy(*RUN_KEY, SLICE)
        .agg(
            F.min("fix").alias("first"),
            F.max("fix").alias("last"),
            F.max(
                F.when(F.col("route_id").isNotNull(), F.struct("timestamp", "route_id"))
            ).alias("route"),
            F.count("*").alias("day_fixes"),
            F.max("gap").alias("day_gap"),
            F.count_if("jump").alias("day_jumps"),
            F.sum("metres").alias("day_metres"),
        )
    )
    return (
        daily_stats.withColumn(
            "previous", F.lag("last").over(Window.partitionBy(*RUN_KEY).orderBy(SLICE))
        )
        .withColumns(build_step_metrics("previous", "first"))
        .groupBy(*RUN_KEY)
        .agg(
            F.max("route")["route_id"].alias("route_id"),
            F.sum("day_fixes").alias("fixes"),
            F.min("first.timestamp").alias("first_timestamp"),
            F.max("last.timestamp").alias("last_timestamp"),
            F.max(F.greatest("gap", "day_gap")).alias("max_gap_s"),
            (F.sum("day_jumps") + F.count_if("jump")).alias("jumps"),
            F.sum(F.col("day_metres") + F.col("metres")).alias("distance_m"),
        )
    )


def compute_daily_distances(fixes_df: DataFrame) -> DataFrame:
    """Compute distance, active seconds, trip count and cumulative distance per train and UTC date."""
    is_plausible = F.col("speed_kmh") <= MAX_SPEED_KMH
    daily_stats = (
        with_steps(fixes_df, ["train_id"])
        .groupBy("train_id", SLICE)
        .agg(
            F.count_distinct("trip_id").alias("trips"),
            F.sum(F.when(is_plausible, F.col("elapsed_s")).otherwise(0)).alias(
                "active_s"
            ),
            (
                F.sum(F.when(is_plausible, F.col("distance_m")).otherwise(0.0)) / 1000
            ).alias("distance_km"),
        )
    )
    return daily_stats.select(
        "train_id",
        F.date_from_unix_date(F.col(SLICE).cast("int")).alias("report_date"),
        "trips",
        "active_s",
        "distance_km",
        F.sum("distance_km")
        .over(Window.partitionBy("train_id").orderBy(SLICE))
        .alias("total_km"),
    )


def detect_spikes(runs: DataFrame) -> DataFrame:
    """Find outlier fixes with implausible speeds in and out, but a plausible speed between their neighbours."""
    adjacent_fixes = with_neighbours(
        runs,
        RUN_KEY,
        ["timestamp"],
        epoch_day(F.col("timestamp")),
        ["timestamp", *COORDINATES],
    )
    speeds = adjacent_fixes.withColumn("fix", _fix_struct()).withColumns(
        {
            "speed_in_kmh": _speed_between("previous", "fix"),
            "speed_out_kmh": _speed_between("fix", "next"),
        }
    )
    return speeds.filter(
        (F.col("speed_in_kmh") > MAX_SPEED_KMH)
        & (F.col("speed_out_kmh") > MAX_SPEED_KMH)
        & (_speed_between("previous", "next") <= MAX_SPEED_KMH)
    ).select(
        "train_id",
        "timestamp",
        "trip_id",
        *COORDINATES,
        "speed_in_kmh",
        "speed_out_kmh",
    )


def detect_stalls(runs: DataFrame, min_duration_s: int = 300) -> DataFrame:
    """Find periods of consecutive stationary steps lasting at least ``min_duration_s``."""
    steps = with_steps(runs).withColumn(
        "still", F.coalesce(F.col("distance_m") <= STATIONARY_RADIUS_M, F.lit(False))
    )
    periods = group_consecutive_states(
        steps,
        RUN_KEY,
        ["timestamp"],
        "still",
        first=(F.min("previous"), F.min),
        to_timestamp=(F.max("timestamp"), F.max),
        steps=(F.count("*"), F.sum),
    )
    return periods.filter(
        F.col("still")
        & (F.col("to_timestamp") - F.col("first.timestamp") >= min_duration_s)
    ).select(
        "train_id",
        F.col("first.timestamp").alias("from_timestamp"),
        "to_timestamp",
        *TRIP_COLUMNS,
        (F.col("steps") + 1).alias("fixes"),
        "first.latitude",
        "first.longitude",
    )


def _multiples(low: Column, high: Column, step: int) -> Column:
    first = ceil_to(low, step)
    last = floor_to(high, step)
    return F.when(first <= last, F.sequence(first, last, F.lit(step)))


def resample_tracks(runs: DataFrame, interval_s: int = 60) -> DataFrame:
    """Resample each run at multiples of ``interval_s`` using linear interpolation. Long gaps are not filled."""
    timestamp = F.col("timestamp")
    prev_timestamp = F.col("previous.timestamp")
    samples = with_recent_previous(runs, RUN_KEY, COORDINATES, MAX_STEP_S).withColumn(
        "sample_time",
        F.explode(
            _multiples(F.coalesce(prev_timestamp + 1, timestamp), timestamp, interval_s)
        ),
    )
    is_interpolated = F.col("sample_time") != timestamp
    fraction = (F.col("sample_time") - prev_timestamp) / (timestamp - prev_timestamp)

    def interpolate(name: str) -> Column:
        start = F.col(f"previous.{name}")
        return (
            F.when(is_interpolated, start + (F.col(name) - start) * fraction)
            .otherwise(F.col(name))
            .alias(name)
        )

    return samples.select(
        *RUN_KEY,
        "sample_time",
        *map(interpolate, COORDINATES),
        is_interpolated.alias("interpolated"),
    )


def build_playback_frames(
    reports: DataFrame, interval_s: int = 300, max_age_s: int = 600
) -> DataFrame:
    """Return each train's latest fix as of every frame, ignoring fixes older than ``max_age_s``.

    Only the last fix before a frame can be shown, so reports are reduced to those before the explode.
    """
    output_cols = ["train_id", "timestamp", *COORDINATES, "bearing", "trip_id"]
    timestamp = F.col("timestamp")
    frame_key = ["frame_time", "train_id"]
    bucketed = filter_plausible_reports(reports).select(
        ceil_to(timestamp, interval_s).alias("frame_time"), *output_cols, *ARRIVAL_ORDER
    )
    frame_times = F.explode(
        _multiples(timestamp, timestamp + max_age_s, interval_s)
    ).alias("frame_time")
    exploded = get_latest_per_key(
        bucketed, frame_key, ["timestamp", *ARRIVAL_ORDER]
    ).select(frame_times, *output_cols)
    return get_latest_per_key(exploded, frame_key, ["timestamp"])


def find_turnarounds(
    runs: DataFrame, max_wait_s: int = 3600, same_place_radius_m: float = 500
) -> DataFrame:
    """Pair each run with the same train's next run, if that starts at most ``max_wait_s`` after it ends."""
    endpoints = runs.groupBy(*RUN_KEY).agg(
        F.min(_fix_struct()).alias("first"), F.max(_fix_struct()).alias("last")
    )
    endpoints = endpoints.withColumn("started_at", F.col("first.timestamp"))
    adjacent_runs = with_neighbours(
        endpoints,
        ["train_id"],
        ["started_at"],
        epoch_day(F.col("started_at")),
        [*TRIP_COLUMNS, "first"],
    )
    return adjacent_runs.select(
        *RUN_KEY,
        F.col("last.timestamp").alias("ended_at"),
        F.col("next.trip_id").alias("next_trip_id"),
        F.col("next.start_date").alias("next_start_date"),
        _seconds_between("last", "next.first").alias("turnaround_s"),
        (_metres_between("last", "next.first") <= same_place_radius_m).alias(
            "same_place"
        ),
    ).filter(F.col("turnaround_s") <= max_wait_s)
