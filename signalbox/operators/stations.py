"""Station matching and clustering, and proximity joins between trains and stops."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.geo import (
    to_cartesian,
    distance_m,
    has_valid_coordinates,
    position,
    stop_position,
)
from signalbox.functions.names import name_key
from signalbox.operators.components import with_component
from signalbox.operators.groups import salted_join
from signalbox.operators.proximity import (
    cell_id_at,
    join_stops_within,
    located,
    explode_to_nearby_cells,
    with_cell,
)
from signalbox.schemas import RUN_KEY, STOP_KEY
from signalbox.workspace import checkpoint_df

AT_STOP_M = 200

_STOP_TO_POSITION_COLUMNS = {"stop_lat": "latitude", "stop_lon": "longitude"}


def find_nearest_stops(
    track: DataFrame, stops: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Find the nearest stop to each fix across all feeds, with nulls if none is within ``radius_m``."""
    # Deduplicate co-located stops: only the lowest key can be selected, however many share a default position.
    stop_locations = stops.groupBy("stop_lat", "stop_lon").agg(
        F.min(F.struct(*STOP_KEY, "stop_name")).alias("stop")
    )
    candidates = join_stops_within(track, stop_locations, radius_m, how="left")
    nearest = candidates.groupBy("timestamp", "train_id").agg(
        F.min(F.struct("distance_m", "stop")).alias("best")
    )
    return nearest.select("train_id", "timestamp", "best.stop.*", "best.distance_m")


def find_busiest_stops(runs: DataFrame, stops: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each feed's ``top_n`` stops by the number of runs that came near them, including ties."""
    # Co-located stops have the same traffic, so count it once per location.
    location_key = ["stop_lat", "stop_lon"]
    visits = (
        join_stops_within(runs, stops.select(*location_key).distinct(), AT_STOP_M)
        .select(*location_key, *RUN_KEY)
        .distinct()
    )
    return (
        visits.groupBy(*location_key)
        .agg(F.count("*").alias("runs"), F.count_distinct("train_id").alias("trains"))
        .join(stops, location_key)
        .withColumn(
            "feed_rank",
            F.rank().over(Window.partitionBy("feed_id").orderBy(F.desc("runs"))),
        )
        .filter(F.col("feed_rank") <= top_n)
        .select(*STOP_KEY, "stop_name", "runs", "trains", "feed_rank")
    )


def shared(stops: DataFrame, radius_m: float = 500) -> DataFrame:
    """Find pairs of stops from different feeds within ``radius_m`` whose names match, ignoring case and spacing."""
    named_stops = (
        located(stops)
        .withColumn("name_key", name_key(F.col("stop_name")))
        .filter(F.col("name_key") != "")
    )
    stops_a, stops_b = (
        named_stops.drop("stop_name").withColumnsRenamed(
            {c: f"{c}_{side}" for c in STOP_KEY}
        )
        for side in "ab"
    )
    stops_a = with_cell(
        stops_a.withColumnsRenamed(_STOP_TO_POSITION_COLUMNS), position(), radius_m
    )
    pairs = salted_join(
        explode_to_nearby_cells(stops_b, stop_position(), radius_m),
        stops_a,
        ["name_key", "cell"],
    )
    with_distance = pairs.withColumn(
        "distance_m", distance_m(position(), stop_position())
    )
    return with_distance.filter(
        (F.col("feed_id_a") < F.col("feed_id_b")) & (F.col("distance_m") <= radius_m)
    ).select(
        "feed_id_a", "stop_id_a", "feed_id_b", "stop_id_b", "name_key", "distance_m"
    )


def cluster_interchanges(stops: DataFrame, max_walk_m: float = 300) -> DataFrame:
    """Assign each stop to an interchange: a connected component of stops linked by walks of at most ``max_walk_m``.

    Stops in a cubic grid cell whose diagonal is under ``max_walk_m`` are all connected, so cells are the graph
    nodes. This avoids generating every pair of stops in dense areas.
    """
    cell_size_m = 0.999 * max_walk_m / math.sqrt(3)
    stop_cells = stops.withColumn(
        "cube",
        F.when(
            has_valid_coordinates(stop_position()),
            cell_id_at(stop_position(), cell_size_m),
        ),
    )
    locations = (
        stop_cells.select("cube", "stop_lat", "stop_lon")
        .dropna(subset="cube")
        .distinct()
    )
    stop_components = checkpoint_df(
        with_component(
            stop_cells.select(*STOP_KEY, "cube"),
            "cube",
            _find_walkable_cell_links(locations, max_walk_m),
        )
    )
    component_stats = (
        stop_components.dropna(subset="component")
        .groupBy("component")
        .agg(
            F.min(F.struct(*STOP_KEY)).alias("lowest"),
            F.count("*").alias("stops"),
            F.count_distinct("feed_id").alias("feeds"),
        )
    )
    return stop_components.join(component_stats, "component", "left").select(
        *STOP_KEY,
        *(
            F.coalesce(f"lowest.{column}", column).alias(f"complex_{column}")
            for column in STOP_KEY
        ),
        *(F.coalesce(column, F.lit(1)).alias(column) for column in ("stops", "feeds")),
    )


def _find_walkable_cell_links(locations: DataFrame, max_walk_m: float) -> DataFrame:
    """Return edges ``a`` - ``b`` between cells containing a pair of locations at most ``max_walk_m`` apart.

    Each location is checked only against cells whose bounding box is in range; the semi-join stops at the first match.
    """
    axes = dict(zip("xyz", to_cartesian(stop_position())))
    bounding_boxes = locations.groupBy(F.col("cube").alias("b")).agg(
        F.min(F.struct("stop_lat", "stop_lon")).alias("member"),
        *(
            F.struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(name)
            for name, axis in axes.items()
        ),
    )
    origins = locations.withColumnsRenamed({"cube": "a"} | _STOP_TO_POSITION_COLUMNS)
    axis_distances = [
        F.greatest(
            F.col(f"{name}.low") - axis, axis - F.col(f"{name}.high"), F.lit(0.0)
        )
        for name, axis in zip(axes, to_cartesian(position()))
    ]
    candidates = (
        join_stops_within(
            origins, bounding_boxes.select("b", "member.*", *axes), 2 * max_walk_m
        )
        .filter(
            (F.col("a") < F.col("b"))
            & (
                sum(delta * delta for delta in axis_distances)
                <= (max_walk_m + 0.01) ** 2
            )
        )
        .select("a", "b", "latitude", "longitude")
    )
    join_condition = (F.col("b") == F.col("cube")) & (
        distance_m(position(), stop_position()) <= max_walk_m
    )
    return candidates.join(locations, join_condition, "left_semi").select("a", "b")
