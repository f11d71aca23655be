"""Estimate each line's usual track, and use it to fit line shapes and detect anomalous runs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.geo import is_null_island, to_cartesian, position, speed_kmh
from signalbox.operators.lines import get_run_lines
from signalbox.operators.progress import (
    deduplicate_segments,
    build_segments,
    snap_to_paths,
)
from signalbox.operators.proximity import cell_id_at, join_stops_within
from signalbox.operators.sequences import slice_skewed_keys
from signalbox.operators.tracks import (
    COORDINATES,
    MAX_SPEED_KMH,
    MAX_STEP_S,
    STATIONARY_RADIUS_M,
    with_steps,
)
from signalbox.schemas import LINE_KEY, RUN_KEY, STOP_KEY
from signalbox.workspace import checkpoint_df, materialize_to_parquet

_LINE, _RUN = list(LINE_KEY), list(RUN_KEY)

# A line's track cells need two distinct runs; usual track also needs this share of the busiest cell's run count.
_TRACK_CELL_SIZE_M = 1000
_MIN_USUAL_TRACK_SHARE = 0.02
# Positions are averaged within grid cells of this size before fitting.
_SAMPLE_CELL_SIZE_M = 50

# Lower bound on each metric's spread, so that small deviations are not inflated on low-variance lines.
_MIN_SPREADS = {"speed_kmh": 3.0, "halt_share": 0.05, "off_track_share": 0.05}
# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349


def with_run_line(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Label each fix with the line of its run's last known route, dropping runs with no known line."""
    runs = checkpoint_df(runs)
    return runs.drop("route_id").join(
        get_run_lines(runs, routes).dropna(subset="line_id").drop("began_at"), _RUN
    )


def _with_grid_cell(fixes: DataFrame) -> DataFrame:
    """Add the grid cell id (``cube``) and a run key hash (``run``), which is cheaper to count than three columns."""
    return fixes.withColumns(
        {
            "cube": cell_id_at(position(), _TRACK_CELL_SIZE_M),
            "run": F.xxhash64(*RUN_KEY),
        }
    )


def _get_track_cells(gridded_fixes: DataFrame, min_share: float = 0) -> DataFrame:
    """Return the grid cells that make up each line's track."""
    run_counts = checkpoint_df(
        gridded_fixes.filter(~is_null_island(position()))
        .groupBy(*LINE_KEY, "cube")
        .agg(F.count_distinct("run").alias("visitors"))
    )
    min_runs = F.greatest(F.least("most", F.lit(2)), min_share * F.col("most"))
    counts_with_max = run_counts.join(
        run_counts.groupBy(*LINE_KEY).agg(F.max("visitors").alias("most")), _LINE
    )
    return counts_with_max.filter(F.col("visitors") >= min_runs).select(
        *LINE_KEY, "cube", F.lit(True).alias("on_track")
    )


def score_run_anomalies(fixes: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each run's deviation from its line's baseline in speed, stationary time and share of off-track fixes.

    Each metric is converted to a robust z-score around the line's median; low values are anomalous only
    for speed. ``score`` is the Euclidean norm of the three deviations and ``reason`` names the largest.
    """
    is_plausible = F.col("speed_kmh") <= MAX_SPEED_KMH
    is_stationary = F.col("distance_m") <= STATIONARY_RADIUS_M

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    gridded_fixes = checkpoint_df(_with_grid_cell(fixes))
    is_moving = is_plausible & ~is_stationary
    run_metrics = checkpoint_df(
        with_steps(
            gridded_fixes.join(
                _get_track_cells(gridded_fixes, _MIN_USUAL_TRACK_SHARE),
                [*LINE_KEY, "cube"],
                "left",
            )
        )
        .groupBy(*RUN_KEY, *LINE_KEY)
        .agg(
            F.count("*").alias("fixes"),
            speed_kmh(
                sum_if("distance_m", is_moving), sum_if("elapsed_s", is_moving)
            ).alias("speed_kmh"),
            F.try_divide(
                sum_if("elapsed_s", is_stationary), sum_if("elapsed_s", is_plausible)
            ).alias("halt_share"),
            (F.count_if(F.col("on_track").isNull()) / F.count("*")).alias(
                "off_track_share"
            ),
        )
    )
    line_quartiles = run_metrics.groupBy(*LINE_KEY).agg(
        *(
            F.percentile_approx(metric, [0.25, 0.5, 0.75]).alias(f"usual_{metric}")
            for metric in _MIN_SPREADS
        )
    )

    def robust_z_score(metric: str) -> Column:
        q1, median, q3 = (F.col(f"usual_{metric}")[index] for index in range(3))
        spread = F.greatest((q3 - q1) / _IQR_IN_SIGMAS, F.lit(_MIN_SPREADS[metric]))
        return (F.col(metric) - median) / spread

    z_scores = {
        "fast": robust_z_score("speed_kmh"),
        "slow": -robust_z_score("speed_kmh"),
        "halts": robust_z_score("halt_share"),
        "off_track": robust_z_score("off_track_share"),
    }
    score = F.sqrt(sum(F.col(reason) * F.col(reason) for reason in z_scores))
    top_reason = F.greatest(
        *(
            F.struct(F.col(reason).alias("size"), F.lit(reason).alias("name"))
            for reason in z_scores
        )
    )
    return (
        run_metrics.join(line_quartiles, _LINE)
        .withColumns(
            {
                reason: F.greatest(value, F.lit(0.0))
                for reason, value in z_scores.items()
            }
        )
        .select(
            *run_metrics.columns,
            score.alias("score"),
            (score >= threshold).alias("unusual"),
            F.when(score >= threshold, top_reason["name"]).alias("reason"),
        )
    )


def _centroid() -> dict[str, Column]:
    """Convert the summed Cartesian coordinates ``x``, ``y`` and ``z`` to the centroid's latitude and longitude."""
    return {
        "latitude": F.degrees(F.atan2("z", F.hypot("x", "y"))),
        "longitude": F.degrees(F.atan2("y", "x")),
    }


def _project_onto_reference_run(
    fixes: DataFrame, samples: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each line's reference run (the one covering the most cells) and the nearby ``samples`` projected onto it."""
    coverage = fixes.groupBy("line", "run").agg(
        F.count_distinct("cube").alias("cubes"), F.min("longitude").alias("meridian")
    )
    best_run = F.max(F.struct("cubes", "run", "meridian")).alias("best")
    reference_runs = materialize_to_parquet(
        coverage.groupBy("line").agg(best_run).select("line", "best.*")
    )
    # Measure longitude from a meridian through the line to avoid wraparound at the antimeridian.
    local_longitude = F.pmod(F.col("longitude") - F.col("meridian") + 180, 360) - 180
    reference_points = materialize_to_parquet(
        fixes.join(reference_runs, ["line", "run"]).select(
            "line", "timestamp", "latitude", local_longitude.alias("longitude")
        )
    )
    segments = build_segments(
        slice_skewed_keys(reference_points, ["line"], "timestamp"), "line", "timestamp"
    )
    # A run can jump between distant vehicles that share an id. Exclude those segments, as they are not real track.
    elapsed_s = F.col("end.timestamp") - F.col("start.timestamp")
    valid_segments = segments.filter(
        speed_kmh(F.col("length_m"), F.least(elapsed_s, F.lit(MAX_STEP_S)))
        <= MAX_SPEED_KMH
    )
    centroids = samples.withColumns(_centroid()).join(
        reference_runs.select("line", "meridian"), "line"
    )
    snapped = snap_to_paths(
        centroids.withColumn("longitude", local_longitude),
        deduplicate_segments(valid_segments, "line"),
        "line",
    )
    return reference_runs, materialize_to_parquet(snapped)


def _filter_moving_runs(fixes: DataFrame) -> DataFrame:
    """Keep the fixes of runs that move between grid cells at a plausible speed, which excludes isolated outliers."""
    steps = with_steps(fixes, ["line", "run"]).filter(
        F.col("speed_kmh") <= MAX_SPEED_KMH
    )
    cell_transitions = steps.filter(
        cell_id_at(position("previous"), _TRACK_CELL_SIZE_M) != F.col("cube")
    )
    return fixes.join(
        cell_transitions.select("line", "run"), ["line", "run"], "left_semi"
    )


def fit_line_shapes(
    fixes: DataFrame, stops: DataFrame, spacing_m: float = 250
) -> DataFrame:
    """Fit each ``branch`` of a line as numbered points about ``spacing_m`` apart, matching stations to the nearest point.

    This is one step of principal-curve fitting (Hastie and Stuetzle, 1989). The run that covers most of
    the line's track is the initial curve, and orders the points regardless of curvature. Nearby positions are
    projected onto it and averaged per distance bin to form branch 1. The process repeats on the remaining
    positions until no run travels along them.
    """
    gridded_fixes = checkpoint_df(
        _with_grid_cell(fixes).select(
            *LINE_KEY, "run", "cube", "timestamp", *COORDINATES
        )
    )
    keys = {
        "line": F.struct(*LINE_KEY),
        "sample": cell_id_at(position(), _SAMPLE_CELL_SIZE_M),
    }
    remaining_fixes = gridded_fixes.join(
        materialize_to_parquet(_get_track_cells(gridded_fixes)),
        [*LINE_KEY, "cube"],
        "left_semi",
    ).withColumns(keys)
    axes = dict(zip("xyz", to_cartesian(position())))
    axis_sums = (F.sum(axis).alias(name) for name, axis in axes.items())
    samples = materialize_to_parquet(
        remaining_fixes.groupBy(*keys).agg(F.count("*").alias("fixes"), *axis_sums)
    )
    branches: list[DataFrame] = []
    while not branches or not remaining_fixes.isEmpty():
        reference_runs, snapped = _project_onto_reference_run(remaining_fixes, samples)
        branches.append(snapped.withColumn("branch", F.lit(len(branches) + 1)))
        samples = materialize_to_parquet(samples.join(snapped, list(keys), "left_anti"))
        unmatched_fixes = remaining_fixes.join(samples, list(keys), "left_semi").join(
            reference_runs, ["line", "run"], "left_anti"
        )
        remaining_fixes = materialize_to_parquet(
            _filter_moving_runs(checkpoint_df(unmatched_fixes))
        )

    point_key = [*LINE_KEY, "branch", "point_no"]
    point_number = F.row_number().over(
        Window.partitionBy("line", "branch").orderBy("stretch")
    )
    points = checkpoint_df(
        reduce(DataFrame.union, branches)
        .groupBy(
            "line", "branch", F.floor(F.col("along_m") / spacing_m).alias("stretch")
        )
        .agg(*(F.sum(name).alias(name) for name in ("fixes", *axes)))
        .withColumns(_centroid() | {"point_no": point_number})
        .select("line.*", "branch", "point_no", *COORDINATES, "fixes")
    )
    stations = (
        join_stops_within(points, stops, spacing_m, on=["feed_id"])
        .groupBy("line_id", *STOP_KEY, "stop_name")
        .agg(F.min(F.struct("distance_m", "branch", "point_no")).alias("nearest"))
        .groupBy(*LINE_KEY, "nearest.branch", "nearest.point_no")
        .agg(
            F.min(F.struct("nearest.distance_m", "stop_id", "stop_name")).alias("stop")
        )
    )
    return points.join(stations, point_key, "left").select(
        *points.columns, "stop.stop_id", "stop.stop_name"
    )
