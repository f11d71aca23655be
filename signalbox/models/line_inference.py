"""Infer a run's line from its positions alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.geo import position
from signalbox.operators.lines import get_run_lines
from signalbox.operators.proximity import cell_id_at
from signalbox.schemas import RUN_KEY
from signalbox.workspace import checkpoint_df

# Vote weight by grid cell size in metres. Coarse cells are a fallback where finer ones have no training data.
_GRID_WEIGHTS = {250: 1.0, 2_000: 0.1, 64_000: 0.0001}
# Assumed error rate for a cell in which only one line was observed. Caps the weight of a single vote.
_SMOOTHING = 0.02


def _explode_grid_cells(runs: DataFrame) -> DataFrame:
    cells = [
        F.struct(
            F.lit(size_m).alias("edge"), cell_id_at(position(), size_m).alias("cube")
        )
        for size_m in _GRID_WEIGHTS
    ]
    return runs.select("*", F.inline(F.array(*cells)))


def _fit_cell_lines(labelled_fixes: DataFrame) -> DataFrame:
    """Return the most likely line for each grid cell, with a confidence score.

    Lines are ranked by the share of their fixes that fall in the cell, so busy lines do not dominate
    shared track. Keeping one row per cell makes scoring linear regardless of how many lines overlap.
    """
    cell_counts = (
        _explode_grid_cells(labelled_fixes).groupBy("edge", "cube", "line_id").count()
    )
    line_totals = labelled_fixes.groupBy("line_id").agg(
        F.count("*").alias("line_fixes")
    )
    fix_share = F.col("count") / F.col("line_fixes")
    return (
        cell_counts.join(line_totals, "line_id")
        .groupBy("edge", "cube")
        .agg(
            F.max_by("line_id", F.struct(fix_share, "line_id")).alias("vote"),
            F.log(
                (1 + _SMOOTHING)
                / (1 + _SMOOTHING - F.max(fix_share) / F.sum(fix_share))
            ).alias("certainty"),
        )
    )


def predict_holdout_lines(
    runs: DataFrame, routes: DataFrame, cutoff_s: Column
) -> DataFrame:
    """Train on labelled runs that began before the cutoff; return ``predicted_line`` and ``actual_line`` for the rest.

    Each fix votes for the most likely line in its grid cells. Runs with no matching cell get the most common line.
    """
    runs = checkpoint_df(runs)
    is_training = F.col("line_id").isNotNull() & (F.col("began_at") < cutoff_s)
    labels = checkpoint_df(
        get_run_lines(runs, routes).withColumn("is_example", is_training)
    )
    training_runs = labels.filter("is_example")
    holdout_runs = labels.filter(~F.col("is_example"))

    weight = F.coalesce(
        *(
            F.when(F.col("edge") == size_m, value)
            for size_m, value in _GRID_WEIGHTS.items()
        )
    )
    predictions = (
        _explode_grid_cells(runs.join(holdout_runs, list(RUN_KEY), "left_semi"))
        .join(
            _fit_cell_lines(runs.join(training_runs, list(RUN_KEY))), ["edge", "cube"]
        )
        .groupBy(*RUN_KEY, "vote")
        .agg(F.round(F.sum(weight * F.col("certainty")), 9).alias("score"))
        .groupBy(*RUN_KEY)
        .agg(F.max_by("vote", F.struct("score", "vote")).alias("winner"))
    )
    most_common_line = (
        training_runs.groupBy("line_id")
        .count()
        .agg(F.max_by("line_id", F.struct("count", "line_id")))
        .scalar()
    )
    return holdout_runs.join(predictions, list(RUN_KEY), "left").select(
        *RUN_KEY,
        F.col("line_id").alias("actual_line"),
        F.coalesce("winner", most_common_line).alias("predicted_line"),
    )
