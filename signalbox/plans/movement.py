"""Train movement queries."""

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators import maps, progress, simplify, tracks
from signalbox.sources.tables import read_table, read_tables


def _read_runs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return tracks.run_fixes(read_table(spark, folder, "vehicle_reports"), *columns)


def train_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance, speed and heading between consecutive positions of each run."""
    return tracks.compute_speeds(_read_runs(spark, folder))


def trip_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each run of a trip: start and end times, distance, route and tracking gaps."""
    return tracks.summarise_runs(_read_runs(spark, folder, "route_id"))


def train_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet utilisation: kilometres and time in service per train and day, with cumulative distance."""
    return tracks.compute_daily_distances(
        tracks.fixes(read_table(spark, folder, "vehicle_reports"), "trip_id")
    )


def position_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect single-point outliers, where a position jumps off a train's track and back."""
    return tracks.detect_spikes(_read_runs(spark, folder))


def stalled_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods when a train was stationary for at least five minutes during a trip."""
    return tracks.detect_stalls(_read_runs(spark, folder))


def track_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each run's positions to whole minutes for smooth playback and comparison."""
    return tracks.resample_tracks(_read_runs(spark, folder))


def track_simplify(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each run's track to the points needed to render it."""
    return simplify.simplify_tracks(_read_runs(spark, folder))


def trip_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the turnaround time between each train's consecutive runs."""
    return tracks.find_turnarounds(_read_runs(spark, folder))


def trip_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each position's distance along its trip's path."""
    reports, stop_times, stops = read_tables(
        spark, folder, "vehicle_reports", "stop_times", "stops"
    )
    segments = progress.deduplicate_segments(
        progress.build_trip_segments(stop_times, stops)
    )
    return progress.snap_to_paths(tracks.fixes(reports, "trip_id"), segments)


def train_bunching(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of trips that ran close together on the same line and in the same direction."""
    reports, trips = read_tables(spark, folder, "vehicle_reports", "trips")
    return maps.find_bunched_trips(tracks.fixes(reports, "trip_id"), trips)


def density_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a heat map of train traffic at three zoom levels."""
    return maps.compute_tile_density(
        tracks.fixes(read_table(spark, folder, "vehicle_reports"))
    )


def halt_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find areas where trains frequently halt, such as signals and crowded platforms."""
    return maps.find_halt_hotspots(_read_runs(spark, folder))
