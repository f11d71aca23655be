"""Linear referencing: locate positions along a path, such as the one through their trip's stops.

A path is a polyline in an equirectangular projection scaled for the latitude of its first point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.geo import (
    METRES_PER_DEGREE,
    Point,
    project_onto_segment,
    position,
)
from signalbox.operators.groups import task_count
from signalbox.operators.proximity import located
from signalbox.operators.sequences import (
    SLICE,
    slice_skewed_keys,
    with_running_aggregates,
)
from signalbox.operators.timetable import with_call_seconds
from signalbox.schemas import STOP_KEY
from signalbox.session import enable_skew_join_optimization

CALLS_PER_SLICE = 1000
# Spark sizes tasks by shuffle bytes, but a call takes about 30 times as many bytes in the sorts that build segments.
CALLS_PER_TASK = 100_000

# A position is compared only with the segments within the search radius of its grid cell.
_CELL_HEIGHT_M = 10_000
_CELL_WIDTH_DEGREES = 0.15


def _project_to_plane(point: Point) -> Column:
    x = METRES_PER_DEGREE * point.longitude * F.col("scale")
    y = METRES_PER_DEGREE * point.latitude
    return F.struct(x.alias("x"), y.alias("y"))


def build_segments(
    points: DataFrame, key: str, order: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per segment of the path through each key's points. The input may be sliced to handle skew.

    ``from_m`` is the cumulative length before the segment and ``path_m`` is the total path length. The ``start``
    and ``end`` structs hold the ``order``, coordinates and ``extra_columns`` of the segment's endpoints.
    """
    point = F.struct(order, "latitude", "longitude", *extra_columns)
    preceding_aggs = {
        "first": ("min", F.struct(order, "latitude")),
        "start": ("nearest", point),
    }
    with_previous = with_running_aggregates(points, [key], [order], preceding_aggs)
    segments = (
        with_previous.filter(F.col("start").isNotNull())
        .withColumns({"end": point, "scale": F.cos(F.radians("first.latitude"))})
        .withColumns(
            {
                "head": _project_to_plane(position("start")),
                "tail": _project_to_plane(position()),
            }
        )
        .withColumn(
            "length_m",
            F.hypot(
                F.col("tail.x") - F.col("head.x"), F.col("tail.y") - F.col("head.y")
            ),
        )
    )
    length_sum = ("sum", F.col("length_m"))
    with_lengths = with_running_aggregates(
        segments,
        [key],
        [order],
        before={"from_m": length_sum},
        after={"rest_m": length_sum},
    )
    return with_lengths.fillna(0.0, ["from_m", "rest_m"]).select(
        *(key, "start", "end", "scale", "head", "tail", "length_m", "from_m"),
        (F.col("from_m") + F.col("length_m") + F.col("rest_m")).alias("path_m"),
    )


def deduplicate_segments(segments: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keep each path's first traversal of a segment in either direction, enough to find the earliest nearest point."""
    traversals = segments.groupBy(
        key, F.least("head", "tail"), F.greatest("head", "tail")
    )
    return traversals.agg(
        F.min_by(F.struct(*segments.columns), "from_m").alias("first")
    ).select("first.*")


def build_trip_segments(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Build the segments between each trip's stops with valid coordinates, with scheduled times at each endpoint."""
    calls = with_call_seconds(
        slice_skewed_keys(stop_times, ["trip_id"], "stop_sequence", CALLS_PER_SLICE)
    )
    points = calls.join(located(stops), list(STOP_KEY)).withColumnsRenamed(
        {"stop_lat": "latitude", "stop_lon": "longitude"}
    )
    num_partitions = task_count(
        stop_times.sparkSession, stop_times.count(), CALLS_PER_TASK
    )
    points = points.repartition(
        num_partitions, *(key for key in ("trip_id", SLICE) if key in points.columns)
    )
    return build_segments(
        points, "trip_id", "stop_sequence", ["arrival_s", "departure_s"]
    )


def due_s() -> Column:
    """Interpolate the scheduled time at a snapped position, in seconds from the start of the service day."""
    departure_s = F.col("start.departure_s")
    arrival_s = F.col("end.arrival_s")
    return F.coalesce(
        departure_s + F.col("share") * (arrival_s - departure_s), arrival_s
    )


def advance_m(previous_position: Point) -> Column:
    """Return the signed displacement from ``previous_position`` in the direction of the candidate segment."""
    current = _project_to_plane(position())
    previous = _project_to_plane(previous_position)
    dot_product = sum(
        (current[axis] - previous[axis]) * (F.col("tail")[axis] - F.col("head")[axis])
        for axis in "xy"
    )
    return F.try_divide(dot_product, "length_m")


def _cell_row(y: Column) -> Column:
    return F.floor(y / _CELL_HEIGHT_M)


def _cell_column(longitude: Column) -> Column:
    return F.floor(
        F.least(F.greatest(longitude, F.lit(-180.0)), F.lit(180.0))
        / _CELL_WIDTH_DEGREES
    )


def _explode_to_cells(segments: DataFrame, buffer_m: float) -> DataFrame:
    """Explode each segment to the cells within ``buffer_m``, row by row, to avoid filling its whole bounding box."""
    west_x, west_y, east_x, east_y = map(
        F.col, ("west_x", "west_y", "east_x", "east_y")
    )
    cell_rows = F.sequence(
        _cell_row(F.least(west_y, east_y) - buffer_m),
        _cell_row(F.greatest(west_y, east_y) + buffer_m),
    )
    row_edges = (
        F.col("cell_row") * _CELL_HEIGHT_M - buffer_m,
        (F.col("cell_row") + 1) * _CELL_HEIGHT_M + buffer_m,
    )
    # Fraction along the segment at which it crosses each edge. Null if horizontal; the clamping below ignores nulls.
    crossings = [F.try_divide(edge - west_y, east_y - west_y) for edge in row_edges]

    def get_cell_column(fraction: Column, margin_m: float) -> Column:
        return _cell_column(
            (west_x + fraction * (east_x - west_x) + margin_m)
            / F.col("scale")
            / METRES_PER_DEGREE
        )

    entry_fraction = F.greatest(F.least(*crossings), F.lit(0.0))
    exit_fraction = F.least(F.greatest(*crossings), F.lit(1.0))
    cell_columns = F.sequence(
        get_cell_column(entry_fraction, -buffer_m),
        get_cell_column(exit_fraction, buffer_m),
    )
    return segments.withColumn("cell_row", F.explode(cell_rows)).withColumn(
        "cell_column", F.explode(cell_columns)
    )


def snap_to_paths(
    positions: DataFrame,
    segments: DataFrame,
    key: str = "trip_id",
    max_distance_m: float = 1000,
    doubt: Column | None = None,
    keep_far: bool = False,
    **extra_columns: Column,
) -> DataFrame:
    """Snap distinct positions to their key's path, replacing the coordinates with ``along_m`` and ``path_m``.

    Positions farther than ``max_distance_m`` from the path are dropped or, with ``keep_far``, get null segment
    columns. Ties in distance are broken by the lowest ``doubt`` penalty, then by the earliest point on the path.
    ``extra_columns`` are computed from the matched segment and ``share``, the fraction of it already travelled.
    Positions must be unique on their non-coordinate columns.
    """
    # The aggregation below reuses the join's partitioning, so by default Spark would not split a skewed cell.
    enable_skew_join_optimization(positions.sparkSession)
    # Measure from the western endpoint so that a segment and its reverse give exactly the same distance.
    west = F.least("head", "tail")
    east = F.greatest("head", "tail")
    buffer_m = max_distance_m + 1
    endpoints = {
        "west_x": west["x"],
        "west_y": west["y"],
        "east_x": east["x"],
        "east_y": east["y"],
    }
    indexed = _explode_to_cells(
        segments.withColumns(endpoints | {"eastbound": F.col("head") == west}), buffer_m
    )

    x = _project_to_plane(position())["x"]
    y = METRES_PER_DEGREE * F.col("latitude")
    cell = {"cell_row": _cell_row(y), "cell_column": _cell_column(F.col("longitude"))}
    fraction, offset_m = project_onto_segment(
        (x, y), (F.col("west_x"), F.col("west_y")), (F.col("east_x"), F.col("east_y"))
    )
    key_aliases = {name: f"path_side_{name}" for name in (key, *cell)}
    join_conditions = [
        value == F.col(key_aliases[name])
        for name, value in ({key: F.col(key)} | cell).items()
    ]
    is_near = x.between(F.col("west_x") - buffer_m, F.col("east_x") + buffer_m) & (
        offset_m <= max_distance_m
    )
    candidates = (
        positions.join(
            indexed.withColumnsRenamed(key_aliases),
            [*join_conditions, is_near],
            "left" if keep_far else "inner",
        )
        .withColumns(cell | {"from_west": fraction, "offset_m": offset_m})
        .withColumn(
            "share",
            F.when(F.col("eastbound"), F.col("from_west")).otherwise(
                1 - F.col("from_west")
            ),
        )
        .withColumn("along_m", F.col("from_m") + F.col("share") * F.col("length_m"))
        .withColumns(extra_columns)
    )
    group_keys = [
        column
        for column in positions.columns
        if column not in ("latitude", "longitude")
    ]
    sort_keys = ["offset_m"] if doubt is None else ["offset_m", doubt.alias("doubt")]
    best_match = F.min(F.struct(*sort_keys, "along_m", "path_m", *extra_columns))
    # Each position is in one cell, so grouping by cell changes no groups but lets Spark reuse the join's partitioning.
    nearest = candidates.groupBy(*group_keys, *cell).agg(best_match.alias("best"))
    return nearest.select(*group_keys, "best.*").drop("offset_m", "doubt")
