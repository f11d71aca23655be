"""Data quality queries for vehicle reports."""

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators import report_audit, sketches
from signalbox.plans.scratch import create_drain_run
from signalbox.sources.tables import read_table, read_tables, stream_table
from signalbox.streaming import alerts


def report_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete, invalid, late and duplicate reports per line and arrival date."""
    return report_audit.compute_daily_quality(
        read_table(spark, folder, "vehicle_reports")
    )


def train_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find train IDs that are unsafe as keys because they map to multiple vehicles or simultaneous positions."""
    return report_audit.find_id_conflicts(read_table(spark, folder, "vehicle_reports"))


def unknown_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find reported route and trip IDs that are missing from or inconsistent with the timetable."""
    return report_audit.find_unknown_ids(
        *read_tables(spark, folder, "vehicle_reports", "routes", "trips")
    )


def approx_report_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail quantiles of ingestion lag per feed and day."""
    return sketches.estimate_lag_quantiles(
        *read_tables(spark, folder, "vehicle_reports", "routes")
    )


def heavy_train_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find each day's heavy-hitter train IDs, such as a shared default ID, using bounded memory."""
    return sketches.find_heavy_hitters(read_table(spark, folder, "vehicle_reports"))


def stale_reports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flag out-of-order reports in the stream that would overwrite a newer position in the live table."""
    output_path, settings = create_drain_run(spark, "stale")
    alerts.flag_stale_reports(
        stream_table(spark, folder, "vehicle_reports"), output_path, settings
    )
    return alerts.read_stale_reports(spark, output_path)


def train_silence_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for trains that stopped reporting, closing each alert if reporting resumed."""
    output_path, settings = create_drain_run(spark, "silence")
    alerts.raise_silence_alerts(
        stream_table(spark, folder, "vehicle_reports"), output_path, settings
    )
    return alerts.read_silence_alerts(spark, output_path)
