"""Queries that train models on the archive. The last day is held out for prediction."""

from pyspark.sql import Column, DataFrame, SparkSession

from signalbox.functions.times import DAY_S, to_epoch_seconds
from signalbox.models import busyness, day_profiles, remaining_time, usual_track
from signalbox.models.line_inference import predict_holdout_lines
from signalbox.operators import lines, positions, tracks
from signalbox.sources.tables import read_tables


def _last_day_start_s(reports: DataFrame) -> Column:
    return to_epoch_seconds(positions.max_as_scalar(reports)) - DAY_S


def line_busyness_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly train counts per line for the 24-hour holdout period."""
    return busyness.forecast_holdout(
        *read_tables(spark, folder, "vehicle_reports", "routes", "agencies")
    )


def remaining_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual remaining trip time for each position."""
    reports, stop_times, stops = read_tables(
        spark, folder, "vehicle_reports", "stop_times", "stops"
    )
    return remaining_time.predict_holdout_remaining_time(
        tracks.run_fixes(reports), stop_times, stops, _last_day_start_s(reports)
    )


def line_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the line of each recent or unlabelled run from its positions."""
    reports, routes = read_tables(spark, folder, "vehicle_reports", "routes")
    return predict_holdout_lines(
        tracks.run_fixes(reports, "route_id"), routes, _last_day_start_s(reports)
    )


def line_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster lines into three groups by their daily traffic profile in local time."""
    reports, routes, agencies = read_tables(
        spark, folder, "vehicle_reports", "routes", "agencies"
    )
    return day_profiles.cluster_profiles(
        day_profiles.build_day_profiles(
            tracks.fixes(reports, "route_id"), routes, agencies
        )
    )


def unusual_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each run of a known line, based on its speed, halts and track."""
    reports, routes = read_tables(spark, folder, "vehicle_reports", "routes")
    return usual_track.score_run_anomalies(
        usual_track.with_run_line(tracks.run_fixes(reports, "route_id"), routes)
    )


def route_shape_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each line's shape from noisy positions, as one polyline per branch for the live map."""
    reports, routes, stops = read_tables(
        spark, folder, "vehicle_reports", "routes", "stops"
    )
    return usual_track.fit_line_shapes(
        lines.with_line(tracks.run_fixes(reports, "route_id"), routes), stops
    )
