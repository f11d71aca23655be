"""Graph metrics for each feed's scheduled network.

Spark aggregates the stop times into one link per pair of stops. Feeds are independent, so each feed whose
links fit in a single task is processed there, in parallel and without a shuffle per iteration. Larger feeds
fall back to iterative joins, which give the same result.
"""

import heapq
import math
import sys
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.groups import split_by_size
from signalbox.operators.timetable import filter_timed_calls, with_adjacent_calls
from signalbox.schemas import STOP_KEY
from signalbox.workspace import LoopState, checkpoint_df, materialize_to_parquet

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TASK_LINKS = 1_000_000

_STOP_KEY = list(STOP_KEY)
_TRIP_KEY = ("feed_id", "trip_id")


def compute_hub_travel_times(
    stop_times: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Compute the shortest ride times from each feed's most served stop, breaking ties by fewest links."""
    calls = filter_timed_calls(stop_times).select(
        *_TRIP_KEY, "stop_sequence", "stop_id", "arrival_s", "departure_s"
    )
    travel_s = (F.col("next.arrival_s") - F.col("departure_s")).cast("bigint")
    # Keep calls without a usable outgoing link, with a null target, because they count towards hub selection.
    links = checkpoint_df(
        with_adjacent_calls(calls, ["stop_id", "arrival_s"], _TRIP_KEY)
        .groupBy(*STOP_KEY, F.when(travel_s > 0, F.col("next.stop_id")).alias("target"))
        .agg(
            F.count("*").alias("calls"),
            F.coalesce(F.min(travel_s), F.lit(0)).alias("seconds"),
        )
    )
    hubs = (
        links.groupBy(*STOP_KEY)
        .agg(F.sum("calls").alias("calls"))
        .groupBy("feed_id")
        .agg(
            F.min_by("stop_id", F.struct(-F.col("calls"), "stop_id")).alias(
                "hub_stop_id"
            )
        )
    )
    small_feeds, large_feeds = split_by_size(links, ["feed_id"], max_task_links)
    schema = (
        "feed_id string, stop_id string, hub_stop_id string, ride_s bigint, links int"
    )
    times = (
        small_feeds.join(hubs, "feed_id")
        .groupBy("feed_id")
        .applyInPandas(_dijkstra, schema)
    )
    return (
        times
        if large_feeds is None
        else times.unionByName(
            _bellman_ford(large_feeds, hubs.join(large_feeds, "feed_id", "left_semi"))
        )
    )


def _dijkstra(feed: pd.DataFrame) -> pd.DataFrame:
    feed_id = feed.at[0, "feed_id"]
    hub = feed.at[0, "hub_stop_id"]
    adjacency = defaultdict(list)
    for link in feed.dropna(subset="target").itertuples():
        adjacency[link.stop_id].append((link.seconds, link.target))
    visited, queue = {}, [(0, 0, hub)]
    while queue:
        ride_s, link_count, stop = heapq.heappop(queue)
        if stop not in visited:
            visited[stop] = (feed_id, stop, hub, ride_s, link_count)
            for seconds, target in adjacency[stop]:
                heapq.heappush(queue, (ride_s + seconds, link_count + 1, target))
    return pd.DataFrame(visited.values())


def _bellman_ford(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute shortest paths by relaxing the outgoing links of improved stops until convergence."""
    links = materialize_to_parquet(
        links.dropna(subset="target").select(*STOP_KEY, "target", "seconds")
    )
    state = LoopState(links.sparkSession)
    best_paths = state.replace(
        hubs.selectExpr(
            "feed_id",
            "hub_stop_id AS stop_id",
            "hub_stop_id",
            "0L AS ride_s",
            "0 AS links",
            "true AS improved",
        )
    )
    while not (frontier := best_paths.where("improved")).isEmpty():
        candidates = frontier.join(links, _STOP_KEY).selectExpr(
            "feed_id",
            "target",
            "hub_stop_id",
            "ride_s + seconds",
            "links + 1",
            "improved",
        )
        # On a tie the existing path sorts first, so only a strictly better path counts as an improvement.
        all_paths = best_paths.withColumn("improved", F.lit(False)).union(candidates)
        shortest = all_paths.groupBy(*STOP_KEY, "hub_stop_id").agg(
            F.min(F.struct("ride_s", "links", "improved")).alias("path")
        )
        best_paths = state.replace(shortest.select(*STOP_KEY, "hub_stop_id", "path.*"))
    return best_paths.drop("improved")


def compute_stop_pagerank(
    stop_times: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Compute the PageRank of each stop within its feed, with links weighted by the trips that use them.

    Iteration stops when the total absolute change in a feed's scores is below ``tolerance``.
    """
    calls = stop_times.select(*_TRIP_KEY, "stop_sequence", "stop_id").dropna(
        subset="stop_id"
    )
    next_stop = F.when(F.col("next.stop_id") != F.col("stop_id"), F.col("next.stop_id"))
    links = checkpoint_df(
        with_adjacent_calls(calls, ["stop_id"], _TRIP_KEY)
        .groupBy(*STOP_KEY, next_stop.alias("target"))
        .agg(F.count("*").alias("calls"))
    )
    # Each iteration shrinks the error by the damping factor, so this bound guarantees convergence.
    max_iter = math.ceil(math.log(tolerance / 2) / math.log(damping))
    small_feeds, large_feeds = split_by_size(links, ["feed_id"], max_task_links)

    def score_feed(feed: pd.DataFrame) -> pd.DataFrame:
        return _pagerank_in_task(feed, damping, tolerance, max_iter)

    scores = small_feeds.groupBy("feed_id").applyInPandas(
        score_feed, "feed_id string, stop_id string, calls bigint, score double"
    )
    return (
        scores
        if large_feeds is None
        else scores.unionByName(
            _pagerank_by_joins(large_feeds, damping, tolerance, max_iter)
        )
    )


def _pagerank_in_task(
    feed: pd.DataFrame, damping: float, tolerance: float, max_iter: int
) -> pd.DataFrame:
    stops = feed.groupby(["feed_id", "stop_id"], as_index=False)["calls"].sum()
    links = feed.dropna(subset="target")
    stop_index = pd.Index(stops["stop_id"])
    stop_count = len(stops)
    source = stop_index.get_indexer(links["stop_id"])
    target = stop_index.get_indexer(links["target"])
    weights = links["calls"].to_numpy(float)
    damped_weights = (
        damping * weights / np.bincount(source, weights, stop_count)[source]
    )
    scores = np.full(stop_count, 1 / stop_count)
    for _ in range(max_iter):
        contributions = np.bincount(target, scores[source] * damped_weights, stop_count)
        scores, previous_scores = (
            contributions + (1 - contributions.sum()) / stop_count,
            scores,
        )
        if np.abs(scores - previous_scores).sum() < tolerance:
            break
    return stops.assign(score=scores)


def _pagerank_by_joins(
    links: DataFrame, damping: float, tolerance: float, max_iter: int
) -> DataFrame:
    """Compute PageRank by power iteration. Rank not propagated along a link is spread uniformly over the feed."""
    valid_links = links.dropna(subset="target")
    out_weights = valid_links.groupBy(*STOP_KEY).agg(F.sum("calls").alias("leaving"))
    transitions = materialize_to_parquet(
        valid_links.join(out_weights, _STOP_KEY).select(
            *STOP_KEY,
            "target",
            (damping * F.col("calls") / F.col("leaving")).alias("share"),
        )
    )
    state = LoopState(links.sparkSession)

    def apply_teleportation(stops: DataFrame) -> DataFrame:
        teleport_scores = stops.groupBy("feed_id").agg(
            ((1 - F.sum("carried")) / F.count("*")).alias("jump")
        )
        scored = stops.join(teleport_scores, "feed_id").withColumn(
            "score", F.col("carried") + F.col("jump")
        )
        return state.replace(scored.select(*STOP_KEY, "calls", "score", "before"))

    stops = links.groupBy(*STOP_KEY).agg(F.sum("calls").alias("calls"))
    scores = apply_teleportation(
        stops.withColumns({"carried": F.lit(0.0), "before": F.lit(0.0)})
    )
    for _ in range(max_iter):
        incoming = scores.join(transitions, _STOP_KEY).groupBy(
            "feed_id", F.col("target").alias("stop_id")
        )
        contributions = incoming.agg(
            F.sum(F.col("score") * F.col("share")).alias("carried")
        )
        scores = apply_teleportation(
            scores.withColumn("before", F.col("score"))
            .join(contributions, _STOP_KEY, "left")
            .fillna(0.0, "carried")
        )
        residuals = scores.groupBy("feed_id").agg(
            F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved")
        )
        if residuals.where(F.col("moved") >= tolerance).isEmpty():
            break
    return scores.drop("before")
