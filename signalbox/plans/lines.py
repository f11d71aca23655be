"""Queries for line activity."""

from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs import exports
from signalbox.operators import lines, sketches, tracks
from signalbox.plans.scratch import create_drain_run
from signalbox.sources.tables import read_table, read_tables, stream_table
from signalbox.streaming import activity
from signalbox.workspace import new_scratch_path


def route_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each valid report with its feed, line, route name and colour."""
    return lines.enrich_reports(
        *read_tables(spark, folder, "vehicle_reports", "routes", "trips")
    )


def line_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count trains and reports per line in 15-minute windows, and rank the lines within each feed."""
    return lines.activity(*read_tables(spark, folder, "vehicle_reports", "routes"))


def line_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count trains and reports per line in sliding windows over the report stream."""
    output_dir, settings = create_drain_run(spark, "activity")
    reports = stream_table(spark, folder, "vehicle_reports")
    activity.track_line_activity(
        reports, read_table(spark, folder, "routes"), output_dir, settings
    )
    return activity.open_activity_table(spark, output_dir).read().drop("window_hour")


def busy_hours_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each line's local hours by activity, separately for weekdays and weekends."""
    return lines.compute_hourly_profile(
        *read_tables(spark, folder, "vehicle_reports", "routes", "agencies")
    )


def network_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily totals of trains, trips and positions per line, per feed and overall."""
    reports, routes = read_tables(spark, folder, "vehicle_reports", "routes")
    return exports.write_daily_rollup(
        reports, routes, new_scratch_path(spark, "rollup")
    )


def approx_distinct_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct train and trip counts per feed and period from stored daily sketches."""
    reports, routes = read_tables(spark, folder, "vehicle_reports", "routes")
    return sketches.estimate_distinct_counts(
        exports.write_daily_sketches(
            reports, routes, new_scratch_path(spark, "sketches")
        )
    )


def line_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute observed headways and expected passenger wait per line, direction and service day."""
    reports, trips = read_tables(spark, folder, "vehicle_reports", "trips")
    return lines.compute_headways(tracks.run_fixes(reports), trips)
