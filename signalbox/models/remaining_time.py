"""Predict the time remaining until a train finishes its trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import MINUTE_S
from signalbox.operators.groups import exact_percentiles
from signalbox.operators.progress import (
    due_s,
    deduplicate_segments,
    build_trip_segments,
    snap_to_paths,
)
from signalbox.operators.timetable import with_call_seconds
from signalbox.schemas import RUN_KEY
from signalbox.workspace import checkpoint_df, materialize_to_parquet

# Minimum number of fixes for a reliable median.
_MIN_SAMPLES = 5


def _to_minutes(seconds_col: str) -> Column:
    return F.floor(F.col(seconds_col) / MINUTE_S)


def _build_features(
    runs: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return each fix's scheduled time to the end of the trip (``planned_s``) and its run's start and end times."""
    runs = checkpoint_df(runs)
    run_bounds = runs.groupBy(*RUN_KEY).agg(
        F.min("timestamp").alias("began_at"), F.max("timestamp").alias("ended_at")
    )
    trip_ends = (
        with_call_seconds(stop_times)
        .groupBy("trip_id")
        .agg(F.max("arrival_s").alias("end_s"))
    )
    # At a stop, two segments tie and the smaller value breaks the tie. Negate the due time to select the departure.
    snapped = snap_to_paths(
        runs,
        deduplicate_segments(build_trip_segments(stop_times, stops)),
        keep_far=True,
        less_due_s=-due_s(),
    )
    planned_s = F.round(F.col("end_s") + F.col("less_due_s"))
    return snapped.join(
        run_bounds.join(trip_ends, "trip_id", "left"), list(RUN_KEY)
    ).select(
        *RUN_KEY,
        "timestamp",
        F.when(planned_s >= 0, planned_s).alias("planned_s"),
        "began_at",
        "ended_at"
    )


def predict_holdout_remaining_time(
    runs: DataFrame, stop_times: DataFrame, stops: DataFrame, cutoff_s: Column
) -> DataFrame:
    """Return ``predicted_s`` and ``actual_s`` for each fix of the runs that begin at or after the cutoff.

    Trains on runs that ended before the cutoff. The prediction is the scheduled remaining time plus the
    median training error for that remaining time. Fixes with no scheduled time fall back to the median
    remaining time for the same elapsed time. Neither estimate uses later fixes from the run being predicted.
    """
    timestamp = F.col("timestamp")
    features = checkpoint_df(
        _build_features(runs, stop_times, stops)
        .withColumns(
            {
                "actual_s": F.col("ended_at") - timestamp,
                "elapsed_s": timestamp - F.col("began_at"),
            }
        )
        .withColumns(
            {
                "to_go": _to_minutes("planned_s"),
                "under_way": _to_minutes("elapsed_s"),
                "cutoff": cutoff_s,
            }
        )
    )
    error = F.col("actual_s") - F.col("planned_s")
    training_df = features.filter(F.col("ended_at") < F.col("cutoff")).withColumn(
        "error_s", error
    )

    def fit_medians(group_col: str, value_col: str, output_col: str) -> DataFrame:
        medians = exact_percentiles(
            training_df.dropna(subset=group_col),
            [group_col],
            value_col,
            {output_col: 50},
        )
        return materialize_to_parquet(
            medians.filter(F.col("samples") >= _MIN_SAMPLES).drop("samples")
        )

    schedule_estimate = F.col("planned_s") + F.coalesce("correction_s", F.lit(0))
    return (
        features.filter(F.col("began_at") >= F.col("cutoff"))
        .join(fit_medians("to_go", "error_s", "correction_s"), "to_go", "left")
        .join(fit_medians("under_way", "actual_s", "typical_s"), "under_way", "left")
        .withColumn(
            "predicted_s",
            F.greatest(F.coalesce(schedule_estimate, "typical_s"), F.lit(0.0)),
        )
        .select(
            "train_id", "timestamp", "trip_id", "start_date", "actual_s", "predicted_s"
        )
    )
