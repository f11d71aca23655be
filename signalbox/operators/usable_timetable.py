"""Validate a timetable for journey planning by identifying valid trips and the rows they reference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.proximity import located
from signalbox.operators.sequences import SLICE, with_running_aggregates
from signalbox.operators.timetable import SERVICE_KEY, call_slice, with_call_seconds
from signalbox.schemas import STOP_KEY
from signalbox.workspace import materialize_to_parquet

_TRIP = ["feed_id", "trip_id"]
_ROUTE = ["feed_id", "route_id"]


def _flag_unmatched(
    df: DataFrame, reference_df: DataFrame, join_keys: list[str], reason: str
) -> DataFrame:
    """Set ``reason`` on rows with no match in ``reference_df``, preserving any existing reason."""
    joined = df.join(
        reference_df.select(*join_keys, F.lit(True).alias("found")).distinct(),
        join_keys,
        "left",
    )
    return joined.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("found").isNull(), reason))
    ).drop("found")


def _summarise_trip_calls(calls: DataFrame) -> DataFrame:
    """Count ``calls`` per trip and set ``falls`` if any parseable time is earlier than a preceding one."""
    arrival = F.col("arrival_s")
    departure = F.col("departure_s")
    call_times = with_call_seconds(calls).select(
        *_TRIP, "stop_sequence", arrival, departure, call_slice().alias(SLICE)
    )
    running_max_df = with_running_aggregates(
        call_times,
        _TRIP,
        ["stop_sequence"],
        {"latest": ("max", F.greatest(arrival, departure))},
    )
    is_out_of_order = (departure < arrival) | (
        F.least(arrival, departure) < F.col("latest")
    )
    return running_max_df.groupBy(*_TRIP).agg(
        F.count("*").alias("calls"), (F.count_if(is_out_of_order) > 0).alias("falls")
    )


def with_rejection_reasons(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a rejection ``reason`` to each of the seven timetable tables; null for usable rows.

    A valid trip has a route, a service, and at least two calls at stops with coordinates, with non-decreasing times.
    Other rows are usable only if a valid trip needs them. Revalidating the usable rows rejects nothing further.
    """
    dfs = {
        name: table.withColumn("reason", F.lit(None).cast("string"))
        for name, table in tables.items()
    }
    calls = materialize_to_parquet(
        _flag_unmatched(
            dfs["stop_times"], located(dfs["stops"]), list(STOP_KEY), "stop_not_located"
        )
    )
    trip_stats = materialize_to_parquet(
        _summarise_trip_calls(calls.filter("reason IS NULL"))
    )
    services = (
        dfs["calendars"]
        .select(*SERVICE_KEY)
        .union(dfs["calendar_dates"].select(*SERVICE_KEY))
    )
    trips = _flag_unmatched(dfs["trips"], dfs["routes"], _ROUTE, "unknown_route")
    trips = _flag_unmatched(trips, services, SERVICE_KEY, "unknown_service")
    trips = _flag_unmatched(
        trips, trip_stats.filter("calls >= 2"), _TRIP, "too_few_calls"
    )
    trips = materialize_to_parquet(
        _flag_unmatched(trips, trip_stats.filter("NOT falls"), _TRIP, "times_fall")
    )
    valid_trips = trips.filter("reason IS NULL")
    calls = materialize_to_parquet(
        _flag_unmatched(calls, valid_trips, _TRIP, "trip_left_out")
    )
    return {
        "agencies": _flag_unmatched(
            dfs["agencies"], valid_trips, ["feed_id"], "unused"
        ),
        "routes": _flag_unmatched(dfs["routes"], valid_trips, _ROUTE, "unused"),
        "stops": _flag_unmatched(
            dfs["stops"], calls.filter("reason IS NULL"), list(STOP_KEY), "unused"
        ),
        "calendars": _flag_unmatched(
            dfs["calendars"], valid_trips, SERVICE_KEY, "unused"
        ),
        "calendar_dates": _flag_unmatched(
            dfs["calendar_dates"], valid_trips, SERVICE_KEY, "unused"
        ),
        "trips": trips,
        "stop_times": calls,
    }
