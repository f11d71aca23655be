"""Douglas-Peucker simplification of every run's track.

The algorithm is recursive, so each task applies it with numpy to many runs at a time. A run too large for one task is
first split by a join-based version of the same algorithm until its pieces fit. Both paths give the same result.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.geo import METRES_PER_DEGREE, project_onto_segment
from signalbox.operators.groups import split_by_size
from signalbox.operators.sequences import slice_skewed_keys, with_running_aggregates
from signalbox.schemas import RUN_KEY
from signalbox.workspace import checkpoint_df, materialize_to_parquet

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PIECE_KEY = [*RUN_KEY, "piece"]
_FIX_COLUMNS = [
    "train_id",
    "timestamp",
    "trip_id",
    "start_date",
    "latitude",
    "longitude",
]
_RESULT_COLUMNS = [
    "train_id",
    "timestamp",
    "trip_id",
    "start_date",
    "point_no",
    "run_fixes",
    "latitude",
    "longitude",
]


def simplify_tracks(
    runs: DataFrame, tolerance_m: float = 50, max_task_fixes: int = 500_000
) -> DataFrame:
    """Return the fixes needed to approximate each run's track within ``tolerance_m``, numbered by ``point_no``."""
    small_runs, large_runs = split_by_size(
        checkpoint_df(runs.select(*_FIX_COLUMNS)), RUN_KEY, max_task_fixes
    )
    run_window = Window.partitionBy(*RUN_KEY).orderBy("timestamp")
    run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    small_with_stats = small_runs.withColumns(
        {
            "run_fixes": F.count("*").over(run_window),
            "origin": F.first("latitude").over(run_window),
        }
    )
    small_simplified = _simplify_in_tasks(
        _project_to_plane(small_with_stats), RUN_KEY, tolerance_m
    ).select(*_RESULT_COLUMNS)
    if large_runs is None:
        return small_simplified

    run_stats = large_runs.groupBy(*RUN_KEY).agg(
        F.count("*").alias("run_fixes"),
        F.min_by("latitude", "timestamp").alias("origin"),
    )
    pieces = _split_oversized_pieces(
        _project_to_plane(large_runs.join(run_stats, list(RUN_KEY))),
        tolerance_m,
        max_task_fixes,
    )
    # Deduplicate, since adjacent pieces share the fix at their split point.
    vertices = materialize_to_parquet(
        _simplify_in_tasks(pieces, _PIECE_KEY, tolerance_m)
        .select(*_FIX_COLUMNS, "run_fixes")
        .distinct()
    )
    with_counts = with_running_aggregates(
        slice_skewed_keys(vertices, RUN_KEY, "timestamp"),
        RUN_KEY,
        ["timestamp"],
        {"earlier": ("sum", F.lit(1))},
    )
    large_simplified = with_counts.withColumn(
        "point_no", (F.coalesce("earlier", F.lit(0)) + 1).cast("int")
    )
    return small_simplified.unionByName(large_simplified.select(*_RESULT_COLUMNS))


def _project_to_plane(fixes: DataFrame) -> DataFrame:
    x = METRES_PER_DEGREE * F.col("longitude") * F.cos(F.radians("origin"))
    return fixes.withColumns({"x": x, "y": METRES_PER_DEGREE * F.col("latitude")}).drop(
        "origin"
    )


def _split_oversized_pieces(
    fixes: DataFrame, tolerance_m: float, max_fixes: int
) -> DataFrame:
    """Split oversized pieces at their farthest fix; each new ``piece`` is identified by its first timestamp."""

    def get_xy(struct_name: str) -> tuple[Column, Column]:
        return F.col(f"{struct_name}.x"), F.col(f"{struct_name}.y")

    timestamp = F.col("timestamp")
    point = F.struct("timestamp", "x", "y")
    oversized = materialize_to_parquet(
        fixes.withColumn("piece", F.lit(0).cast("bigint"))
    )
    result = None
    while oversized is not None:
        endpoints = oversized.groupBy(*_PIECE_KEY).agg(
            F.min(point).alias("head"), F.max(point).alias("tail")
        )
        _, distance = project_onto_segment(
            (F.col("x"), F.col("y")), get_xy("head"), get_xy("tail")
        )
        farthest = F.max(
            F.struct(distance.alias("offset"), (-timestamp).alias("earliness"))
        ).alias("farthest")
        split_points = (
            oversized.join(endpoints, _PIECE_KEY)
            .groupBy(*_PIECE_KEY, "head", "tail")
            .agg(farthest)
        )
        split_timestamp = -F.col("farthest.earliness")
        piece_id = F.col("piece")
        is_endpoint = timestamp.isin(F.col("head.timestamp"), F.col("tail.timestamp"))
        target_piece_ids = (
            F.when(
                F.col("farthest.offset") <= tolerance_m,
                F.when(is_endpoint, F.array(piece_id)),
            )
            .when(timestamp < split_timestamp, F.array(piece_id))
            .when(timestamp > split_timestamp, F.array(split_timestamp))
            .otherwise(F.array(piece_id, split_timestamp))
        )
        split_pieces = oversized.join(split_points, _PIECE_KEY).select(
            *fixes.columns, F.explode(target_piece_ids).alias("piece")
        )
        small_pieces, oversized = split_by_size(
            materialize_to_parquet(split_pieces), _PIECE_KEY, max(max_fixes, 2)
        )
        result = small_pieces if result is None else result.unionByName(small_pieces)
    return result


def _simplify_in_tasks(
    fixes: DataFrame, keys: list[str], tolerance_m: float
) -> DataFrame:
    with_start_flag = fixes.withColumn(
        "opens",
        F.row_number().over(Window.partitionBy(*keys).orderBy("timestamp")) == 1,
    )
    sorted_fixes = with_start_flag.sortWithinPartitions(*keys, "timestamp")

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tracks in _rebatch_by_track(batches):
            is_track_start, x, y = (
                tracks[column].to_numpy() for column in ("opens", "x", "y")
            )
            keep_mask = _douglas_peucker(is_track_start, x, y, tolerance_m)
            index = np.arange(keep_mask.sum(), dtype=np.int32)
            point_no = (
                index
                - np.maximum.accumulate(np.where(is_track_start[keep_mask], index, 0))
                + 1
            )
            yield from tracks.filter(keep_mask).append_column(
                "point_no", pa.array(point_no)
            ).to_batches()

    return sorted_fixes.mapInArrow(
        simplify_batches, f"{sorted_fixes.schema.toDDL()}, point_no int"
    )


def _rebatch_by_track(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no track is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_track_start = np.flatnonzero(
            batch["opens"].to_numpy(zero_copy_only=False)
        ).max(initial=0)
        if last_track_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_track_start)])
            buffer = []
        buffer.append(batch.slice(last_track_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _douglas_peucker(
    is_track_start: np.ndarray, x: np.ndarray, y: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated tracks; each pass splits all unfinished segments."""
    keep_mask = is_track_start | np.roll(is_track_start, -1)
    pending = np.flatnonzero(~keep_mask)
    endpoints = np.flatnonzero(keep_mask)
    next_endpoint = np.searchsorted(endpoints, pending)
    start = endpoints[next_endpoint - 1]
    end = endpoints[next_endpoint]
    while pending.size:
        segment_dx = x[end] - x[start]
        segment_dy = y[end] - y[start]
        point_dx = x[pending] - x[start]
        point_dy = y[pending] - y[start]
        length_sq = segment_dx * segment_dx + segment_dy * segment_dy
        fraction = np.clip(
            (point_dx * segment_dx + point_dy * segment_dy)
            / np.where(length_sq > 0, length_sq, 1),
            0,
            1,
        )
        distance = np.sqrt(
            (point_dx - fraction * segment_dx) ** 2
            + (point_dy - fraction * segment_dy) ** 2
        )

        is_new_segment = np.r_[True, start[1:] != start[:-1]]
        segment_offsets = np.flatnonzero(is_new_segment)
        segment_ids = np.cumsum(is_new_segment) - 1
        max_distance = np.maximum.reduceat(distance, segment_offsets)[segment_ids]
        split_index = np.minimum.reduceat(
            np.where(distance == max_distance, pending, len(x)), segment_offsets
        )[segment_ids]
        keep_mask[split_index[max_distance > tolerance]] = True
        start = np.where(pending > split_index, split_index, start)
        end = np.where(pending < split_index, split_index, end)
        still_pending = (max_distance > tolerance) & (pending != split_index)
        pending = pending[still_pending]
        start = start[still_pending]
        end = end[still_pending]
    return keep_mask
