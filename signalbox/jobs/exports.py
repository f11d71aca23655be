"""Exports for downstream tools: GeoJSON map tiles and date-partitioned summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators import lines, maps, sketches, tracks
from signalbox.sources.objects import put_objects
from signalbox.sources.versioned import VersionedTable

DAILY_ROLLUP_SCHEMA = "report_date date, grain string, feed_id string, line_id string, fixes bigint, trains bigint, trips bigint"
DAILY_SKETCHES_SCHEMA = "feed_id string, arrival_date date, trains binary, trips binary"


def export_live_map(
    positions_df: DataFrame, destination: str, zoom: int = 10
) -> DataFrame:
    """Write each non-empty tile to ``<zoom>/<x>/<y>.geojson`` and return the GeoJSON documents.

    Tiles without trains are not written, so use a new destination for each export to avoid stale tiles.
    """
    tiles_df = maps.build_geojson_tiles(positions_df, zoom).withColumns(
        {
            "object_key": F.format_string(f"{zoom}/%d/%d.geojson", "tile_x", "tile_y"),
            "content": F.col("geojson").cast("binary"),
        }
    )
    upload_results_df = put_objects(tiles_df, destination)
    if (
        failure := upload_results_df.dropna(subset="error")
        .select("object_key", "error")
        .first()
    ):
        raise OSError(f"cannot write {failure.object_key}: {failure.error}")
    return upload_results_df.drop("object_key", "error")


def write_daily_rollup(
    reports_df: DataFrame, routes_df: DataFrame, path: str
) -> DataFrame:
    """Overwrite the activity rollup's date partitions covered by ``reports_df`` and return the full table."""
    table = VersionedTable(
        reports_df.sparkSession, path, DAILY_ROLLUP_SCHEMA, "report_date"
    )
    table.replace(
        lines.compute_daily_rollup(
            tracks.fixes(reports_df, "route_id", "trip_id"), routes_df
        )
    )
    return table.read()


def write_daily_sketches(
    reports_df: DataFrame, routes_df: DataFrame, path: str
) -> DataFrame:
    """Overwrite the ID sketch table's date partitions covered by ``reports_df`` and return the full table."""
    table = VersionedTable(
        reports_df.sparkSession, path, DAILY_SKETCHES_SCHEMA, "arrival_date"
    )
    table.replace(sketches.build_daily_sketches(reports_df, routes_df))
    return table.read()
