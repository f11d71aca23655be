"""Forecast the number of trains each line runs per hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.schedule import is_weekend
from signalbox.functions.times import (
    HOUR_S,
    to_epoch_seconds,
    from_epoch_seconds,
    to_local_time,
)
from signalbox.operators.lines import with_line
from signalbox.operators.timetable import with_timezone
from signalbox.schemas import LINE_KEY
from signalbox.workspace import checkpoint_df

_LINE_KEYS = list(LINE_KEY)
_SEASONAL_KEYS = ["weekend", "local_hour"]


def _explode_hours(start_hour: int, end_hour: int) -> Column:
    """Generate one row per epoch hour from ``start_hour`` (inclusive) to ``end_hour`` (exclusive)."""
    return F.explode(
        F.when(
            F.lit(start_hour < end_hour),
            F.sequence(F.lit(start_hour).cast("bigint"), F.lit(end_hour - 1)),
        )
    )


def _with_seasonal_features(hourly_df: DataFrame) -> DataFrame:
    local_time = to_local_time(
        from_epoch_seconds(F.col("hour") * HOUR_S), F.col("zone")
    )
    return hourly_df.withColumns(
        {
            "weekend": is_weekend(local_time.cast("date")),
            "local_hour": F.hour(local_time),
        }
    )


def forecast_holdout(
    reports: DataFrame,
    routes: DataFrame,
    agencies: DataFrame,
    horizon_h: int = 24,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Return ``predicted`` and ``actual`` train counts for a holdout of the archive's last ``horizon_h`` full hours.

    A line's forecast is its mean load at the same local hour on the same type of day. Because a short archive
    has few or no such hours, the mean is shrunk towards a prior: the line's overall level times the network-wide
    seasonal index, weighted as ``prior_weight`` observations.
    """
    reports_with_hour = reports.withColumn(
        "hour", F.floor(to_epoch_seconds(F.col("proctime")) / HOUR_S)
    )
    start_hour, end_hour = (
        hour or 0
        for hour in reports_with_hour.agg(F.min("hour"), F.max("hour")).first()
    )
    cutoff = end_hour - horizon_h
    loads = checkpoint_df(
        with_line(reports_with_hour.dropna(subset="train_id"), routes)
        .groupBy(*LINE_KEY, "hour")
        .agg(F.count_distinct("train_id").alias("load"))
    )

    training_df = _with_seasonal_features(
        with_timezone(loads.filter(F.col("hour") < cutoff), agencies)
    )
    levels = training_df.groupBy(*LINE_KEY, "zone").agg(
        (F.sum("load") / max(cutoff - start_hour, 1)).alias("level")
    )
    # Hours without a report count as zero load. Count hours per time zone instead of generating them for every line.
    zone_hours = (
        levels.select("zone")
        .distinct()
        .withColumn("hour", _explode_hours(start_hour, cutoff))
    )
    exposure = (
        _with_seasonal_features(zone_hours)
        .groupBy("zone", *_SEASONAL_KEYS)
        .agg(F.count("*").alias("hours"))
    )
    totals = training_df.groupBy(*LINE_KEY, *_SEASONAL_KEYS).agg(
        F.sum("load").alias("total")
    )
    seasonal_stats = checkpoint_df(
        levels.join(exposure, "zone")
        .join(totals, _LINE_KEYS + _SEASONAL_KEYS, "left")
        .fillna(0, "total")
    )
    seasonal_index = seasonal_stats.groupBy(*_SEASONAL_KEYS).agg(
        (F.sum("total") / F.sum(F.col("level") * F.col("hours"))).alias("rhythm")
    )

    prior = F.col("level") * F.col("rhythm")
    return (
        _with_seasonal_features(
            levels.withColumn("hour", _explode_hours(cutoff, end_hour))
        )
        .join(
            seasonal_stats.select(*LINE_KEY, *_SEASONAL_KEYS, "total", "hours"),
            _LINE_KEYS + _SEASONAL_KEYS,
            "left",
        )
        .join(seasonal_index, _SEASONAL_KEYS, "left")
        .join(loads, [*LINE_KEY, "hour"], "left")
        .fillna({"total": 0, "hours": 0, "rhythm": 1.0, "load": 0})
        .select(
            *LINE_KEY,
            from_epoch_seconds(F.col("hour") * HOUR_S).alias("hour_start"),
            F.col("load").alias("actual"),
            (
                (F.col("total") + prior_weight * prior)
                / (F.col("hours") + prior_weight)
            ).alias("predicted"),
        )
    )
