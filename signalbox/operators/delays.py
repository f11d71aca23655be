"""Compare observed times with the timetable. A train is at a call while it has a fix near the call's stop."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.names import extract_line_id
from signalbox.functions.parsing import parse_compact_date, parse_duration
from signalbox.functions.times import epoch_day, service_day_start
from signalbox.operators.groups import exact_percentiles
from signalbox.operators.proximity import join_stops_within
from signalbox.operators.sequences import (
    get_latest_per_key,
    with_neighbours,
    with_running_aggregates,
)
from signalbox.operators.stations import AT_STOP_M
from signalbox.operators.timetable import (
    SERVICE_KEY,
    get_trip_starts,
    with_adjacent_calls,
    with_call_seconds,
    with_timezone,
)
from signalbox.schemas import ARRIVAL_ORDER, RUN_KEY, STOP_KEY
from signalbox.workspace import checkpoint_df, materialize_to_parquet

LATE_THRESHOLD_S = 300


def compute_dwell_intervals(
    runs: DataFrame, calls: DataFrame, stops: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return the observed calls of each run (or other ``keys`` group), with ``came_at`` and ``left_at`` times.

    Fixes are aggregated to one row per stop before the join to calls, even if a trip calls there repeatedly.
    """
    fixes_at_stops = join_stops_within(
        runs, stops.select(*STOP_KEY, "stop_lat", "stop_lon"), AT_STOP_M
    )
    dwells = fixes_at_stops.groupBy(*keys, *STOP_KEY).agg(
        F.min("timestamp").alias("came_at"), F.max("timestamp").alias("left_at")
    )
    return dwells.join(calls, ["trip_id", *STOP_KEY])


def with_service_date(df: DataFrame) -> DataFrame:
    """Parse ``start_date`` into ``service_date``, dropping rows without a valid date."""
    return df.withColumn(
        "service_date", parse_compact_date(F.col("start_date"))
    ).dropna(subset="service_date")


def recover_trip_ids(
    reports: DataFrame, trips: DataFrame, stop_times: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Match reports whose trip id is missing or unknown to a scheduled trip.

    GTFS-Realtime also identifies a trip by its route, start time and service day. A report is matched only
    if exactly one scheduled trip has that key.
    """
    match_key = ["route_id", "start_s", "service_date"]
    has_trip_id = F.col("trip_id").isNotNull()
    # Null trip ids bypass the join to avoid skew, as they would all shuffle to one partition.
    unmatched_reports = (
        reports.filter(has_trip_id)
        .join(trips, "trip_id", "left_anti")
        .unionByName(reports.filter(~has_trip_id))
    )
    keyed_reports = with_service_date(unmatched_reports).withColumn(
        "start_s", parse_duration(F.col("start_time"))
    )
    reports_to_match = checkpoint_df(
        keyed_reports.select(
            *ARRIVAL_ORDER, "train_id", "trip_id", *match_key
        ).distinct()
    )
    matches = (
        reports_to_match.select(*match_key)
        .distinct()
        .join(
            trips.join(get_trip_starts(stop_times), "trip_id"), ["route_id", "start_s"]
        )
        .join(service_days, [*SERVICE_KEY, "service_date"])
        .groupBy(*match_key)
        .agg(
            F.count("*").alias("candidates"), F.min("trip_id").alias("planned_trip_id")
        )
        .filter(F.col("candidates") == 1)
    )
    return reports_to_match.join(matches, match_key).select(
        *ARRIVAL_ORDER, "train_id", "trip_id", "service_date", "planned_trip_id"
    )


def _planned_time(seconds_col: str) -> Column:
    return service_day_start(F.col("service_date"), F.col("zone")) + F.col(seconds_col)


def _observed_arrivals(
    track: DataFrame, calls: DataFrame, stops: DataFrame
) -> DataFrame:
    dwells = compute_dwell_intervals(
        track,
        with_call_seconds(calls).dropna(subset="arrival_s"),
        stops,
        ["trip_id", "start_date"],
    )
    return with_service_date(dwells).withColumnRenamed("came_at", "observed_at")


def compute_arrival_delays(
    track: DataFrame, stop_times: DataFrame, stops: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Return the scheduled arrival, first observed arrival and delay for each observed call and service date."""
    arrivals = with_timezone(_observed_arrivals(track, stop_times, stops), agencies)
    return arrivals.select(
        "trip_id",
        "service_date",
        "stop_sequence",
        *STOP_KEY,
        _planned_time("arrival_s").alias("planned_at"),
        "observed_at",
    ).withColumn("delay_s", F.col("observed_at") - F.col("planned_at"))


def compute_punctuality(
    track: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    agencies: DataFrame,
) -> DataFrame:
    """Count the trips that reached their last call less than five minutes late, per line and service date."""
    last_calls = get_latest_per_key(stop_times, ["trip_id"], ["stop_sequence"])
    lines = trips.dropna(subset="route_id").select(
        "trip_id", "feed_id", extract_line_id(F.col("route_id")).alias("line_id")
    )
    arrivals = (
        _observed_arrivals(track, last_calls, stops)
        .drop("feed_id")
        .join(with_timezone(lines, agencies), "trip_id")
    )
    on_time_count = F.count_if(F.col("delay_s") < LATE_THRESHOLD_S)
    return (
        arrivals.withColumn(
            "delay_s", F.col("observed_at") - _planned_time("arrival_s")
        )
        .groupBy("line_id", "service_date")
        .agg(
            F.count("*").alias("arrivals"),
            on_time_count.alias("on_time"),
            (on_time_count / F.count("*")).alias("on_time_share"),
            F.avg("delay_s").alias("mean_delay_s"),
        )
    )


def compute_segment_times(
    runs: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Compute the median, 90th percentile and maximum observed running time between consecutive calls."""
    calls = with_adjacent_calls(
        stop_times.select("trip_id", "stop_sequence", *STOP_KEY), ["stop_sequence"]
    )
    calls = calls.select(
        "trip_id",
        "stop_sequence",
        *STOP_KEY,
        F.col("previous.stop_sequence").alias("came_from"),
    )
    # A leg is keyed by its first call. Each dwell ends the previous leg and starts the next.
    leg_endpoints = F.array(
        F.struct(F.col("stop_sequence").alias("leg"), F.lit(True).alias("leaving")),
        F.struct(F.col("came_from").alias("leg"), F.lit(False).alias("leaving")),
    )
    legs = (
        compute_dwell_intervals(runs, calls, stops)
        .select("*", F.inline(leg_endpoints))
        .dropna(subset="leg")
        .groupBy(*RUN_KEY, "leg")
        .agg(
            F.max(F.when(F.col("leaving"), F.struct("left_at", *STOP_KEY))).alias(
                "left"
            ),
            F.min(F.when(~F.col("leaving"), F.struct("came_at", "stop_id"))).alias(
                "reached"
            ),
        )
    )
    running_times = legs.select(
        "left.feed_id",
        F.col("left.stop_id").alias("from_stop_id"),
        F.col("reached.stop_id").alias("to_stop_id"),
        (F.col("reached.came_at") - F.col("left.left_at")).alias("seconds"),
    ).filter(F.col("seconds") > 0)
    percentiles = {"median_s": 50, "p90_s": 90, "max_s": 100}
    return exact_percentiles(
        running_times, ["feed_id", "from_stop_id", "to_stop_id"], "seconds", percentiles
    )


def _detect_stop_visits(runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each run's stop visits, with ``came_at`` taken from the first of each series of consecutive fixes there."""
    numbered_fixes = runs.withColumn(
        "fix", F.row_number().over(Window.partitionBy(*RUN_KEY).orderBy("timestamp"))
    )
    fixes_at_stops = join_stops_within(
        numbered_fixes, stops.select(*STOP_KEY, "stop_lat", "stop_lon"), AT_STOP_M
    )
    is_same_visit = (
        F.lag("fix")
        .over(Window.partitionBy(*RUN_KEY, *STOP_KEY).orderBy("fix"))
        .eqNullSafe(F.col("fix") - 1)
    )
    arrivals = fixes_at_stops.withColumn("stayed", is_same_visit).filter("NOT stayed")
    return arrivals.select(*RUN_KEY, *STOP_KEY, F.col("timestamp").alias("came_at"))


def match_arrivals_to_calls(
    runs: DataFrame, calls: DataFrame, stops: DataFrame
) -> DataFrame:
    """Match each run's observed arrivals (``came_at``) to its calls, handling trips that serve a stop more than once.

    Calls at stops that the trip serves only once act as anchors. After each observed anchor, visits to
    a repeated stop are matched in order with the calls at that stop.
    """
    trip_stop_key = ["trip_id", *STOP_KEY]
    repeated_stops = materialize_to_parquet(
        calls.groupBy(*trip_stop_key).count().filter(F.col("count") > 1).drop("count")
    )
    if repeated_stops.isEmpty():
        return compute_dwell_intervals(runs, calls, stops).drop("left_at")
    runs = checkpoint_df(runs)
    repeated_calls = materialize_to_parquet(
        calls.join(repeated_stops, trip_stop_key, "left_semi")
    )
    anchors = checkpoint_df(
        compute_dwell_intervals(
            runs, calls.join(repeated_stops, trip_stop_key, "left_anti"), stops
        ).drop("left_at")
    )
    visits = checkpoint_df(
        _detect_stop_visits(runs.join(repeated_calls, "trip_id", "left_semi"), stops)
    )
    expected_calls = (
        visits.select(*RUN_KEY, *STOP_KEY)
        .distinct()
        .join(repeated_calls, ["trip_id", *STOP_KEY])
    )

    def rank_after_anchor(df: DataFrame, order_col: str) -> DataFrame:
        anchor_rows = anchors.select(
            *RUN_KEY, order_col, F.col("stop_sequence").alias("mark")
        ).join(repeated_calls, "trip_id", "semi")
        last_anchor = F.coalesce(
            F.max("mark").over(Window.partitionBy(*RUN_KEY).orderBy(order_col)),
            F.lit(-math.inf),
        )
        anchored_df = (
            df.unionByName(anchor_rows, allowMissingColumns=True)
            .withColumn("passed", last_anchor)
            .filter("mark IS NULL")
        )
        visit_number = F.row_number().over(
            Window.partitionBy(*RUN_KEY, *STOP_KEY, "passed").orderBy(order_col)
        )
        return anchored_df.withColumn("turn", visit_number).drop("mark")

    matched = rank_after_anchor(visits, "came_at").join(
        rank_after_anchor(expected_calls, "stop_sequence"),
        [*RUN_KEY, *STOP_KEY, "passed", "turn"],
    )
    return anchors.union(matched.select(*anchors.columns))


def compute_run_delays(
    runs: DataFrame, stop_times: DataFrame, stops: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Return the stop, arrival time and delay of each run's ``first`` and ``last`` observed call."""
    calls = (
        with_call_seconds(stop_times)
        .select("trip_id", "stop_sequence", *STOP_KEY, "arrival_s")
        .dropna()
    )
    arrivals = match_arrivals_to_calls(runs, calls, stops).withColumnRenamed(
        "came_at", "at"
    )
    arrival_delays = with_timezone(with_service_date(arrivals), agencies).withColumn(
        "delay_s", F.col("at") - _planned_time("arrival_s")
    )
    call = F.struct("stop_sequence", *STOP_KEY, "at", "delay_s")
    return arrival_delays.groupBy("train_id", "trip_id", "service_date").agg(
        F.min(call).alias("first"), F.max(call).alias("last")
    )


def trace_delay_incidents(
    delays: DataFrame,
    trips: DataFrame,
    min_inherited_s: int = 120,
    max_layover_s: int = 1800,
) -> DataFrame:
    """Trace late runs back to the run where the delay originated, and aggregate totals per incident.

    A run is late if its final delay is at least ``LATE_THRESHOLD_S``. It inherits delay if it starts at least
    ``min_inherited_s`` late, within ``max_layover_s`` of the same train's previous run ending at least that late.
    Runs that overlap or change feed belong to different vehicles sharing an id and do not inherit delay. An
    incident is an originating run plus the chain of runs that inherit from it, and must include a late run.
    """
    train_key, order_cols = ["train_id"], ["began_at"]
    runs = delays.withColumn("began_at", F.col("first.at"))
    runs_with_neighbours = with_neighbours(
        runs, train_key, order_cols, epoch_day(F.col("began_at")), ["last"]
    )
    inherited_delay = F.least("previous.last.delay_s", "first.delay_s")
    is_inherited = (
        (F.col("began_at") - F.col("previous.last.at")).between(0, max_layover_s)
        & (F.col("previous.last.feed_id") == F.col("first.feed_id"))
        & (inherited_delay >= min_inherited_s)
    )
    # Drop runs that cannot be in an incident: no inherited delay, and too little final delay to be late or propagate.
    candidate_runs = checkpoint_df(
        runs_with_neighbours.withColumn(
            "inherited_s", F.when(is_inherited, inherited_delay)
        )
        .filter(
            F.col("inherited_s").isNotNull()
            | (F.col("last.delay_s") >= min(min_inherited_s, LATE_THRESHOLD_S))
        )
        .drop("previous", "next")
    )
    incident_start = F.when(F.col("inherited_s").isNull(), F.col("began_at"))
    runs_with_origin = with_running_aggregates(
        candidate_runs,
        train_key,
        order_cols,
        before={"last_origin": ("max", incident_start)},
    )
    origin = F.struct(
        "began_at", "trip_id", "service_date", "first.feed_id", "last.delay_s"
    )
    incident_totals = runs_with_origin.groupBy(
        "train_id", F.coalesce(incident_start, "last_origin")
    ).agg(
        F.min(origin).alias("origin"),
        F.max("last.at").alias("ended_at"),
        F.max_by("trip_id", "began_at").alias("last_trip_id"),
        F.count("inherited_s").alias("knock_on_trips"),
        F.count_if(F.col("last.delay_s") >= LATE_THRESHOLD_S).alias("late_trips"),
        F.coalesce(F.sum("inherited_s"), F.lit(0)).alias("inherited_delay_s"),
        F.sum(F.greatest("last.delay_s", F.lit(0))).alias("total_delay_s"),
    )
    lines = trips.select("trip_id", extract_line_id(F.col("route_id")).alias("line_id"))
    return (
        incident_totals.filter(F.col("late_trips") > 0)
        .join(lines, F.col("origin.trip_id") == F.col("trip_id"), "left")
        .select(
            *(
                "train_id",
                "origin.trip_id",
                "origin.service_date",
                "origin.feed_id",
                "line_id",
            ),
            *(
                "origin.began_at",
                "ended_at",
                "last_trip_id",
                F.col("origin.delay_s").alias("first_delay_s"),
            ),
            *("knock_on_trips", "late_trips", "inherited_delay_s", "total_delay_s"),
        )
    )
