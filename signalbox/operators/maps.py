"""Map layers for train positions, traffic density, halt hotspots and bunching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.geo import (
    distance_m,
    map_tile,
    is_within_tile_bounds,
    position,
)
from signalbox.functions.times import DAY_S, HOUR_S, utc_date
from signalbox.operators.components import with_component
from signalbox.operators.groups import salted_join
from signalbox.operators.lines import filter_directed_trips
from signalbox.operators.proximity import explode_to_nearby_cells, with_cell
from signalbox.operators.tracks import STATIONARY_RADIUS_M, with_steps
from signalbox.workspace import checkpoint_df

# Few trains on one line and direction share a cell, so cells can be wide, which limits replication to adjacent cells.
_BUNCH_EDGE_IN_RADII = 24
_BUNCH_PERIOD_IN_GAPS = 8


def build_geojson_tiles(positions: DataFrame, zoom: int = 10) -> DataFrame:
    """Build one GeoJSON FeatureCollection of trains per map tile.

    Each document is a single value and must fit in one task's memory; increase ``zoom`` for smaller documents.
    """
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array("longitude", "latitude").alias("coordinates"),
        ).alias("geometry"),
        F.struct("train_id", "trip_id", "timestamp").alias("properties"),
    )
    serialized = F.struct(
        "train_id", F.to_json(feature, {"ignoreNullFields": "true"}).alias("json")
    )
    features = F.array_join(F.sort_array(F.collect_list(serialized))["json"], ",")
    return (
        positions.filter(is_within_tile_bounds(position()))
        .withColumns(map_tile(position(), zoom))
        .groupBy("tile_x", "tile_y")
        .agg(
            F.count("*").alias("trains"),
            F.max("timestamp").alias("newest_timestamp"),
            F.concat(
                F.lit('{"type":"FeatureCollection","features":['), features, F.lit("]}")
            ).alias("geojson"),
        )
    )


def compute_tile_density(
    track: DataFrame, zooms: Sequence[int] = (6, 10, 14)
) -> DataFrame:
    """Compute the fix count, train count and peak UTC hour per map tile.

    Tile coordinates are computed only at the highest zoom; lower zooms are derived by right-shifting them.
    """
    max_zoom = max(zooms)
    tile_key = ["zoom", "tile_x", "tile_y"]
    zoom_tiles = [
        F.struct(
            F.lit(zoom).alias("zoom"),
            *(F.shiftright(axis, max_zoom - zoom).alias(axis) for axis in tile_key[1:]),
        )
        for zoom in zooms
    ]
    hour = F.floor(F.col("timestamp") % DAY_S / HOUR_S).cast("int").alias("hour")
    tiled_fixes = track.filter(is_within_tile_bounds(position())).withColumns(
        map_tile(position(), max_zoom)
    )
    counts = (
        tiled_fixes.select("train_id", hour, F.inline(F.array(*zoom_tiles)))
        .groupingSets(
            [[*tile_key, "train_id"], [*tile_key, "hour"]],
            *tile_key,
            "train_id",
            "hour",
        )
        .count()
    )
    is_hourly = F.col("hour").isNotNull()
    return counts.groupBy(*tile_key).agg(
        F.sum(F.when(is_hourly, F.col("count"))).alias("fixes"),
        F.count("train_id").alias("trains"),
        F.max_by("hour", F.col("count") * 24 - F.col("hour")).alias("peak_hour"),
    )


def find_halt_hotspots(
    runs: DataFrame, cells_per_degree: int = 500, min_halts: int = 3
) -> DataFrame:
    """Find clusters of adjacent grid cells that each have at least ``min_halts`` train halts."""
    cell = F.struct(
        F.floor(cells_per_degree * F.col("latitude")).cast("int").alias("cell_y"),
        F.floor(cells_per_degree * F.col("longitude")).cast("int").alias("cell_x"),
    )
    halts = checkpoint_df(
        with_steps(runs)
        .filter(F.col("distance_m") <= STATIONARY_RADIUS_M)
        .groupBy(cell.alias("cell"), "train_id")
        .agg(
            F.count("*").alias("halts"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
        )
    )
    dense = (
        halts.groupBy("cell")
        .agg(F.sum("halts").alias("total"))
        .filter(F.col("total") >= min_halts)
        .select("cell")
    )
    # Edges are undirected, so only four of the eight neighbours are needed.
    neighbours = [
        F.struct(
            (F.col("cell.cell_y") + dy).alias("cell_y"),
            (F.col("cell.cell_x") + dx).alias("cell_x"),
        )
        for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = dense.select(
        F.col("cell").alias("a"), F.explode(F.array(*neighbours)).alias("b")
    )
    components = with_component(
        dense, "cell", edges.join(dense.toDF("b"), "b", "left_semi")
    )
    return (
        halts.join(components, "cell")
        .groupBy("component")
        .agg(
            F.min("cell").alias("lowest"),
            F.count_distinct("cell").alias("cells"),
            F.sum("halts").alias("halts"),
            F.count_distinct("train_id").alias("trains"),
            (F.sum("latitudes") / F.sum("halts")).alias("latitude"),
            (F.sum("longitudes") / F.sum("halts")).alias("longitude"),
        )
        .select("lowest.*", "cells", "halts", "trains", "latitude", "longitude")
    )


def find_bunched_trips(
    track: DataFrame, trips: DataFrame, within_s: int = 60, within_m: float = 500
) -> DataFrame:
    """Find pairs of trips on the same line and direction whose trains were close in both time and space.

    Fixes are joined within a grid cell and time bucket rather than across the whole line, and salting
    spreads skewed cells across tasks.
    """
    service_key = ["line_id", "direction_id"]
    period_s = _BUNCH_PERIOD_IN_GAPS * max(within_s, 1)
    fix = F.struct("timestamp", "train_id", "trip_id", "latitude", "longitude")
    line_fixes = checkpoint_df(track.join(filter_directed_trips(trips), "trip_id"))
    period = F.floor(F.col("timestamp") / period_s)
    last_period = F.floor((F.col("timestamp") + within_s) / period_s)
    earlier_fixes = explode_to_nearby_cells(
        line_fixes, position(), within_m, _BUNCH_EDGE_IN_RADII
    ).select(
        *service_key,
        "cell",
        F.explode(F.sequence(period, last_period)).alias("period"),
        fix.alias("a"),
    )
    later_fixes = with_cell(
        line_fixes, position(), within_m, _BUNCH_EDGE_IN_RADII
    ).select(*service_key, "cell", period.alias("period"), fix.alias("b"))
    a, b = F.col("a"), F.col("b")
    close_pairs = (
        salted_join(earlier_fixes, later_fixes, ["cell", "period", *service_key])
        .filter((a["train_id"] != b["train_id"]) & (a["trip_id"] != b["trip_id"]))
        .filter((a < b) & (b["timestamp"] - a["timestamp"] <= within_s))
        .withColumn("distance_m", distance_m(position("a"), position("b")))
        .filter(F.col("distance_m") <= within_m)
    )
    return close_pairs.groupBy(
        F.least(a["trip_id"], b["trip_id"]).alias("trip_id_a"),
        F.greatest(a["trip_id"], b["trip_id"]).alias("trip_id_b"),
        utc_date(a["timestamp"]).alias("report_date"),
        *service_key,
    ).agg(
        F.count("*").alias("close_pairs"),
        F.min(a["timestamp"]).alias("first_timestamp"),
        F.min("distance_m").alias("min_distance_m"),
    )
