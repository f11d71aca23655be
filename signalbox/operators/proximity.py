"""Distance joins implemented as equi-joins on a spatial grid.

The grid divides 3D Cartesian space into cubic cells. Unlike latitude/longitude cells, these have a uniform
size and need no special handling at the poles or the antimeridian.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.geo import (
    Point,
    to_cartesian,
    distance_m,
    has_valid_coordinates,
    position,
    stop_position,
)

# Larger cells reduce row replication but let more distant pairs reach the distance filter.
_EDGE_IN_RADII = 6
# Keeps a pair at exactly the radius from being lost to floating-point error.
_MARGIN_M = 0.01


def _pack_cell_id(x: Column, y: Column, z: Column) -> Column:
    """Pack three cell indexes into one bigint. 21 bits each are enough for an edge of 7 metres or more."""
    return F.shiftleft(x, 42) + F.shiftleft(y, 21) + z


def cell_id_at(point: Point, edge_m: float) -> Column:
    """Return the ID of the cell containing ``point`` in a grid with edge length ``edge_m``."""
    return _pack_cell_id(*(F.floor(axis / edge_m) for axis in to_cartesian(point)))


def with_cell(
    df: DataFrame, point: Point, radius_m: float, edge_in_radii: int = _EDGE_IN_RADII
) -> DataFrame:
    """Add ``cell``, the ID of the grid cell containing the row's point."""
    return df.withColumn("cell", cell_id_at(point, edge_in_radii * radius_m))


def explode_to_nearby_cells(
    df: DataFrame, point: Point, radius_m: float, edge_in_radii: int = _EDGE_IN_RADII
) -> DataFrame:
    """Explode each row to every ``cell`` within ``radius_m`` of its point (at most eight)."""
    edge_m = edge_in_radii * radius_m
    buffer_m = radius_m + _MARGIN_M
    axes = dict(zip(("axis_x", "axis_y", "axis_z"), to_cartesian(point)))
    bounds = [
        (
            F.floor((F.col(axis) - buffer_m) / edge_m),
            F.floor((F.col(axis) + buffer_m) / edge_m),
        )
        for axis in axes
    ]
    cells = F.array_distinct(
        F.array(*itertools.starmap(_pack_cell_id, itertools.product(*bounds)))
    )
    return df.withColumns(axes).withColumn("cell", F.explode(cells)).drop(*axes)


def located(stops: DataFrame) -> DataFrame:
    """Return the stops with valid coordinates."""
    return stops.filter(has_valid_coordinates(stop_position()))


def join_stops_within(
    positions: DataFrame,
    stops: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each position once to every stop with valid coordinates within ``radius_m``, adding ``distance_m``.

    ``on`` lists additional join keys. Spark broadcasts the stops table only if it is small.
    """
    join_keys = [*on, "cell"]
    key_aliases = {key: f"stop_side_{key}" for key in join_keys}
    stop_cells = explode_to_nearby_cells(
        located(stops), stop_position(), radius_m
    ).withColumnsRenamed(key_aliases)
    distance = distance_m(position(), stop_position())
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    pairs = with_cell(positions, position(), radius_m).join(
        stop_cells, [*join_conditions, distance <= radius_m], how
    )
    return pairs.drop("cell", *key_aliases.values()).withColumn("distance_m", distance)
