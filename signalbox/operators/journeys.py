"""Earliest arrivals between all pairs of stops in a feed, including transfers.

The search adds one ride per round, as in RAPTOR (Delling, Pajor and Werneck, 2012), so the last round to
improve an arrival gives its minimum number of rides. A feed whose daily calls fit in one task is searched
with numpy, with its origins sharded across tasks. Larger feeds are searched with iterative joins.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.groups import split_by_size
from signalbox.operators.sequences import SLICE, with_running_aggregates
from signalbox.operators.timetable import call_slice, filter_timed_calls
from signalbox.schemas import STOP_KEY
from signalbox.workspace import LoopState, checkpoint_df, materialize_to_parquet

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel later than any timetable time, whose hour field has at most two digits.
_NEVER = 1 << 20
# Number of matrix cells (origins x calls) that one task searches in total, and holds in memory per batch.
_CELLS_PER_TASK = 50_000_000
_CELLS_AT_ONCE = 2_000_000

_JOURNEYS = (
    "feed_id string, from_stop_id string, to_stop_id string, arrival_s int, rides int"
)


def find_earliest_arrivals(
    trips: DataFrame,
    stop_times: DataFrame,
    depart_at_s: int,
    transfer_s: int = 120,
    max_task_calls: int = 1_000_000,
) -> DataFrame:
    """Return the earliest arrival for each stop pair connected by ``trips``, departing at or after ``depart_at_s``."""
    calls = (
        filter_timed_calls(stop_times)
        .drop("feed_id")
        .join(trips.select("trip_id", "feed_id"), "trip_id")
    )
    # Drop calls that end before the departure time; they can be neither boarded nor reached.
    calls = calls.where(F.greatest("arrival_s", "departure_s") >= depart_at_s)
    calls = checkpoint_df(
        calls.select(*STOP_KEY, "trip_id", "stop_sequence", "arrival_s", "departure_s")
    )
    small_feeds, large_feeds = split_by_size(calls, ["feed_id"], max_task_calls)

    def search_shard(feed: pd.DataFrame) -> pd.DataFrame:
        return _search_in_task(feed, depart_at_s, transfer_s)

    num_shards = F.ceil(F.count("*") * F.count_distinct("stop_id") / _CELLS_PER_TASK)
    shard_counts = checkpoint_df(
        small_feeds.groupBy("feed_id").agg(num_shards.alias("shares"))
    )
    extra_tasks = shard_counts.agg(F.sum(F.col("shares") - 1)).first()[0] or 0
    journeys = (
        small_feeds.join(shard_counts, "feed_id")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        # Set the partition count explicitly: the search is far more expensive than its input size suggests.
        .repartition(
            trips.sparkSession.sparkContext.defaultParallelism + extra_tasks,
            "feed_id",
            "share",
        )
        .groupBy("feed_id", "share")
        .applyInPandas(search_shard, _JOURNEYS)
    )
    return (
        journeys
        if large_feeds is None
        else journeys.unionByName(
            _search_by_joins(
                materialize_to_parquet(large_feeds), depart_at_s, transfer_s
            )
        )
    )


def _search_in_task(
    feed: pd.DataFrame, depart_at_s: int, transfer_s: int
) -> pd.DataFrame:
    feed = feed.sort_values(["trip_id", "stop_sequence"], ignore_index=True)
    (stop_idx, stop_ids), (trip_idx, trip_ids) = pd.factorize(
        feed["stop_id"]
    ), pd.factorize(feed["trip_id"])
    arrivals = feed["arrival_s"].to_numpy(np.int64)
    departures = feed["departure_s"].to_numpy(np.int64)

    def scan_trips(ready_at: np.ndarray, improved_stops: np.ndarray) -> np.ndarray:
        """Return the earliest arrival per origin and stop using one trip that calls at an improved stop."""
        marked_trips = np.zeros(len(trip_ids), bool)
        marked_trips[trip_idx[improved_stops[stop_idx]]] = True
        calls = np.flatnonzero(marked_trips[trip_idx])
        # Offset each trip below all preceding trips so a single cumulative minimum resets at trip boundaries.
        offsets = trip_idx[calls] * np.int64(2 * _NEVER)
        boardable = np.where(
            departures[calls] >= ready_at[:, stop_idx[calls]], departures[calls], _NEVER
        )
        boarded_at = (
            np.minimum.accumulate(boardable - offsets, axis=1)[:, :-1] + offsets[1:]
        )
        origin, alight = np.nonzero(arrivals[calls[1:]] > boarded_at)
        candidates = np.full(ready_at.shape, _NEVER)
        np.minimum.at(
            candidates.ravel(),
            origin * len(stop_ids) + stop_idx[calls[1:]][alight],
            arrivals[calls[1:]][alight],
        )
        return candidates

    def search_from(origins: np.ndarray) -> pd.DataFrame:
        improved = np.arange(len(stop_ids)) == origins[:, None]
        best = np.where(improved, depart_at_s - transfer_s, _NEVER)
        rides = np.zeros(improved.shape, np.int32)
        ride_count = 0
        while improved.any():
            ride_count += 1
            candidates = scan_trips(best + transfer_s, improved.any(axis=0))
            improved = candidates < best
            best[improved], rides[improved] = candidates[improved], ride_count
        row, dest = np.nonzero(rides)
        columns = {
            "from_stop_id": stop_ids[origins[row]],
            "to_stop_id": stop_ids[dest],
            "arrival_s": best[row, dest],
        }
        return pd.DataFrame(
            columns | {"rides": rides[row, dest], "feed_id": feed.at[0, "feed_id"]}
        )

    # Stops are indexed in trip order, so the origins in a batch are close together and share trips.
    shard_origins = np.array_split(np.arange(len(stop_ids)), feed.at[0, "shares"])[
        feed.at[0, "share"]
    ]
    num_batches = np.clip(
        len(shard_origins) * len(feed) // _CELLS_AT_ONCE, 1, max(len(shard_origins), 1)
    )
    return pd.concat(map(search_from, np.array_split(shard_origins, num_batches)))


def _search_by_joins(calls: DataFrame, depart_at_s: int, transfer_s: int) -> DataFrame:
    """Find earliest arrivals with iterative joins, expanding from the stops improved in the previous round."""
    journey_key = ["feed_id", "from_stop_id", "stop_id"]
    trip_key = ["feed_id", "from_stop_id", "trip_id"]
    best = calls.select(
        "feed_id", F.col("stop_id").alias("from_stop_id"), "stop_id"
    ).distinct()
    best = materialize_to_parquet(
        best.withColumns(
            {"arrival_s": F.lit(depart_at_s - transfer_s), "rides": F.lit(0)}
        )
    )
    ride_count = 0
    state = LoopState(calls.sparkSession)
    while not (frontier := best.where(F.col("rides") == ride_count)).isEmpty():
        ride_count += 1
        boardings = (
            frontier.join(calls.drop("arrival_s"), list(STOP_KEY))
            .where(F.col("departure_s") >= F.col("arrival_s") + transfer_s)
            .select(
                *trip_key, "stop_sequence", "departure_s", call_slice().alias(SLICE)
            )
        )
        # Boarding at a later stop on the same trip is redundant, unless the trip's times are out of order.
        with_min = with_running_aggregates(
            boardings,
            trip_key,
            ["stop_sequence"],
            {"sooner": ("min", F.col("departure_s"))},
        )
        pruned_boardings = with_min.where(
            F.col("sooner").isNull() | (F.col("departure_s") < F.col("sooner"))
        ).select(
            *trip_key,
            F.col("stop_sequence").alias("boarded_call"),
            F.col("departure_s").alias("boarded_s"),
        )
        candidates = (
            pruned_boardings.join(calls, ["feed_id", "trip_id"])
            .where(
                (F.col("stop_sequence") > F.col("boarded_call"))
                & (F.col("arrival_s") > F.col("boarded_s"))
            )
            .select(*journey_key, "arrival_s", F.lit(ride_count).alias("rides"))
        )
        earliest = (
            best.union(candidates)
            .groupBy(*journey_key)
            .agg(F.min(F.struct("arrival_s", "rides")).alias("best"))
        )
        best = state.replace(earliest.select(*journey_key, "best.*"))
    return best.where(F.col("rides") > 0).withColumnRenamed("stop_id", "to_stop_id")
