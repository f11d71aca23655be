"""Reliability of scheduled connections between trains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.names import extract_line_id
from signalbox.operators.delays import compute_dwell_intervals
from signalbox.operators.groups import salted_join
from signalbox.operators.timetable import with_call_seconds
from signalbox.schemas import STOP_KEY
from signalbox.workspace import materialize_to_parquet


def compute_connection_reliability(
    track: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    min_transfer_s: int = 120,
    max_wait_s: int = 900,
) -> DataFrame:
    """Count scheduled ``connections`` where both trains were observed, and how many ``held``, per stop and line pair.

    A connection departs ``min_transfer_s`` to ``max_wait_s`` after a train on another line arrives. It holds if
    the observed departure is at least ``min_transfer_s`` after the observed arrival. Calls are joined on time
    buckets the size of that window to avoid pairing all of a station's calls for the day.
    """
    stop_sequence = F.col("stop_sequence")
    trip_bounds = stop_times.groupBy("trip_id").agg(
        F.min(stop_sequence).alias("first"), F.max(stop_sequence).alias("last")
    )
    lines = trips.dropna(subset="route_id").select(
        "trip_id", extract_line_id(F.col("route_id")).alias("line_id")
    )
    calls = with_call_seconds(stop_times).join(
        trip_bounds.join(lines, "trip_id"), "trip_id"
    )
    dwells = materialize_to_parquet(
        compute_dwell_intervals(
            track.dropna(subset="start_date"), calls, stops, ["trip_id", "start_date"]
        )
    )

    stop_day_key = [*STOP_KEY, "start_date"]
    bucket_size_s = max_wait_s - min_transfer_s + 1
    arrival = F.col("arrival_s")
    candidate_buckets = F.sequence(
        F.floor((arrival + min_transfer_s) / bucket_size_s),
        F.floor((arrival + max_wait_s) / bucket_size_s),
    )
    incoming = dwells.filter("stop_sequence > first").select(
        *stop_day_key,
        F.col("line_id").alias("from_line_id"),
        arrival,
        "came_at",
        F.explode(candidate_buckets).alias("period")
    )
    departure_bucket = F.floor(F.col("departure_s") / bucket_size_s).alias("period")
    outgoing = dwells.filter("stop_sequence < last AND departure_s IS NOT NULL").select(
        *stop_day_key,
        F.col("line_id").alias("to_line_id"),
        "departure_s",
        "left_at",
        departure_bucket
    )
    return (
        salted_join(incoming, outgoing, [*stop_day_key, "period"])
        .filter(F.col("from_line_id") != F.col("to_line_id"))
        .filter((F.col("departure_s") - arrival).between(min_transfer_s, max_wait_s))
        .groupBy(*STOP_KEY, "from_line_id", "to_line_id")
        .agg(
            F.count("*").alias("connections"),
            F.count_if(F.col("left_at") - F.col("came_at") >= min_transfer_s).alias(
                "held"
            ),
        )
        .withColumn("held_share", F.col("held") / F.col("connections"))
    )
