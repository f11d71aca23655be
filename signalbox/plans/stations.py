"""Station queries."""

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators import stations, tracks
from signalbox.plans.scratch import create_drain_run
from signalbox.sources.tables import read_table, read_tables, stream_table
from signalbox.streaming import spells


def shared_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations that appear in two feeds under different IDs."""
    return stations.shared(read_table(spark, folder, "stops"))


def station_complexes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stops from all feeds into interchanges connected by short walks."""
    return stations.cluster_interchanges(read_table(spark, folder, "stops"))


def nearest_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Label each vehicle position with its nearest station."""
    reports_df, stops_df = read_tables(spark, folder, "vehicle_reports", "stops")
    return stations.find_nearest_stops(tracks.fixes(reports_df), stops_df)


def busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten stations per feed by observed train traffic."""
    reports_df, stops_df = read_tables(spark, folder, "vehicle_reports", "stops")
    return stations.find_busiest_stops(tracks.run_fixes(reports_df), stops_df)


def stop_visits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build each train's station visits, with arrival and departure times, from the report stream."""
    output_path, settings = create_drain_run(spark, "visits")
    spells.track_visits(
        stream_table(spark, folder, "vehicle_reports"),
        read_table(spark, folder, "stops"),
        output_path,
        settings,
    )
    return spells.open_visits_table(spark, output_path).read().drop("end_hour")
