"""Line activity metrics. Reports are mapped to lines by route, and activity is measured by train count.

Joins have no broadcast hints: the timetable grows with the network, so Spark picks the strategy by size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.names import extract_line_id
from signalbox.functions.schedule import is_weekend
from signalbox.functions.times import (
    HOUR_S,
    floor_to,
    from_epoch_seconds,
    to_local_time,
    utc_date,
)
from signalbox.operators.groups import rank_counts, reduce_in_partitions
from signalbox.operators.positions import filter_valid_reports
from signalbox.operators.sequences import with_neighbours
from signalbox.operators.timetable import with_timezone
from signalbox.operators.tracks import has_plausible_time
from signalbox.schemas import ARRIVAL_ORDER, LINE_KEY, RUN_KEY


def get_route_lines(routes: DataFrame) -> DataFrame:
    """Return each route with its feed, line, display name and colour."""
    return routes.select(
        "route_id",
        "feed_id",
        extract_line_id(F.col("route_id")).alias("line_id"),
        F.coalesce("route_short_name", "route_long_name").alias("route_name"),
        "route_color",
    )


def with_line(rows: DataFrame, routes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``feed_id`` and ``line_id`` by joining on ``route_id``."""
    return rows.join(
        get_route_lines(routes).select("route_id", *LINE_KEY), "route_id", how
    )


def with_line_and_local_time(
    rows: DataFrame, routes: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Add the line and ``wall_clock`` (``timestamp`` in the feed's time zone), dropping rows with unknown routes."""
    routes_with_zone = with_timezone(
        get_route_lines(routes).select("route_id", *LINE_KEY), agencies
    )
    local_time = to_local_time(from_epoch_seconds(F.col("timestamp")), F.col("zone"))
    return rows.join(routes_with_zone, "route_id").withColumn("wall_clock", local_time)


def get_run_lines(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each run's ``began_at`` time and the feed and line of its last known route (null if it has none)."""
    matched_line = F.when(
        F.col("line_id").isNotNull(), F.struct("timestamp", *LINE_KEY)
    )
    run_lines = (
        with_line(runs, routes, "left")
        .groupBy(*RUN_KEY)
        .agg(F.min("timestamp").alias("began_at"), F.max(matched_line).alias("last"))
    )
    return run_lines.select(*RUN_KEY, "began_at", "last.feed_id", "last.line_id")


def filter_directed_trips(trips: DataFrame) -> DataFrame:
    """Return the trips with a known line and direction."""
    directed_trips = trips.dropna(subset=["route_id", "direction_id"])
    return directed_trips.select(
        "trip_id", extract_line_id(F.col("route_id")).alias("line_id"), "direction_id"
    )


def enrich_reports(
    reports: DataFrame, routes: DataFrame, trips: DataFrame
) -> DataFrame:
    """Join each valid report to its route by route id, falling back to its trip's route."""
    lines = get_route_lines(routes)
    report_cols = [*ARRIVAL_ORDER, "train_id"]
    valid_reports = filter_valid_reports(reports).select(
        *report_cols, "route_id", "trip_id"
    )
    route_matches = valid_reports.drop("trip_id").distinct().join(lines, "route_id")
    # Join only the few unmatched reports to the much larger trips table.
    unmatched = (
        valid_reports.join(lines, "route_id", "left_anti").drop("route_id").distinct()
    )
    trip_fallback = unmatched.join(
        trips.select("trip_id", "route_id").join(lines, "route_id"), "trip_id", "left"
    )
    return route_matches.select(
        *report_cols, F.lit("route").alias("matched_by"), *lines.columns
    ).union(
        trip_fallback.select(
            *report_cols,
            F.when(F.col("route_id").isNull(), "none").otherwise("trip"),
            *lines.columns
        )
    )


def build_line_catalog(
    routes: DataFrame, agencies: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return one row per line, using the most common name and colour among its route variants."""
    lines = get_route_lines(routes)

    def compute_mode(column: str, alias: str) -> DataFrame:
        value_counts = lines.dropna(subset=column).groupBy(*LINE_KEY, column).count()
        return value_counts.groupBy(*LINE_KEY).agg(
            F.min_by(column, F.struct(-F.col("count"), column)).alias(alias)
        )

    return (
        lines.join(trips.groupBy("route_id").count(), "route_id", "left")
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("variants"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("trips"),
        )
        .join(compute_mode("route_name", "line_name"), list(LINE_KEY), "left")
        .join(compute_mode("route_color", "line_color"), list(LINE_KEY), "left")
        .join(agencies, "feed_id", "left")
        .select(
            *LINE_KEY, "variants", "line_name", "line_color", "agency_name", "trips"
        )
    )


def count_trains_per_line(live_trains: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the live ``trains`` on each line."""
    return (
        with_line(live_trains, routes)
        .groupBy(*LINE_KEY)
        .agg(F.count("*").alias("trains"))
    )


def rank_lines(counts: DataFrame) -> DataFrame:
    """Rank lines by ``trains``, overall and within their feed; ties share a rank."""
    return (
        counts.join(rank_counts(counts, [], "trains", "overall_rank"), "trains")
        .join(
            rank_counts(counts, ["feed_id"], "trains", "feed_rank"),
            ["feed_id", "trains"],
        )
        .select(*LINE_KEY, "trains", "overall_rank", "feed_rank")
    )


def dashboard(live_trains: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each live train with its line and that line's live train count and rank within the feed."""
    counts = count_trains_per_line(live_trains, routes)
    ranked = counts.join(
        rank_counts(counts, ["feed_id"], "trains", "line_rank"), ["feed_id", "trains"]
    )
    lines = get_route_lines(routes).join(
        ranked.withColumnRenamed("trains", "line_trains"), list(LINE_KEY)
    )
    return live_trains.join(lines, "route_id", "left")


def count_activity_by_window(
    line_reports: DataFrame, length_s: int, slide_s: int
) -> DataFrame:
    """Count distinct trains and distinct reports per line in event-time windows.

    Reports are pre-aggregated per train and slide interval; only those counts are exploded into overlapping windows.
    """
    if length_s % slide_s:
        raise ValueError("the slide must divide the window length")
    keys = [*LINE_KEY, "window_start"]
    window_start = floor_to(F.col("timestamp"), slide_s)
    bucketed = line_reports.select(
        *LINE_KEY, window_start.alias("window_start"), "train_id", "timestamp"
    )
    per_train = reduce_in_partitions(
        bucketed, keys, lambda rows: rows.distinct().groupBy(*keys, "train_id").count()
    )
    if length_s > slide_s:
        window_starts = F.sequence(
            F.col("window_start") - (length_s - slide_s), "window_start", F.lit(slide_s)
        )
        exploded = per_train.withColumn("window_start", F.explode(window_starts))
        per_train = exploded.groupBy(*LINE_KEY, "window_start", "train_id").agg(
            F.sum("count").alias("count")
        )
    return per_train.groupBy(*LINE_KEY, "window_start").agg(
        F.count("*").alias("trains"), F.sum("count").alias("reports")
    )


def _rank(order_col: str, *partition_cols: str) -> Column:
    return F.rank().over(Window.partitionBy(*partition_cols).orderBy(F.desc(order_col)))


def activity(reports: DataFrame, routes: DataFrame, window_s: int = 900) -> DataFrame:
    """Count trains and reports per line in tumbling windows, and rank each line within its feed."""
    line_reports = with_line(
        filter_valid_reports(reports).filter(has_plausible_time()), routes
    )
    return count_activity_by_window(line_reports, window_s, window_s).withColumn(
        "line_rank", _rank("trains", "feed_id", "window_start")
    )


def compute_hourly_profile(
    reports: DataFrame, routes: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Compute the mean and maximum train count per line and local hour, for weekdays and weekends."""
    line_reports = with_line_and_local_time(
        filter_valid_reports(reports).filter(has_plausible_time()), routes, agencies
    )
    day_type = F.when(is_weekend(F.col("local_date")), "weekend").otherwise("weekday")
    return (
        line_reports.groupBy(
            *LINE_KEY,
            F.col("wall_clock").cast("date").alias("local_date"),
            F.hour("wall_clock").alias("local_hour")
        )
        .agg(F.count_distinct("train_id").alias("trains"))
        .groupBy(*LINE_KEY, day_type.alias("day_type"), "local_hour")
        .agg(
            F.count("*").alias("days"),
            F.avg("trains").alias("mean_trains"),
            F.max("trains").alias("max_trains"),
        )
        .withColumn("busy_rank", _rank("mean_trains", *LINE_KEY, "day_type"))
    )


def compute_daily_rollup(track: DataFrame, routes: DataFrame) -> DataFrame:
    """Count fixes, trains and trips per date at line, feed and network grain.

    Fixes are pre-aggregated per train and trip, so the grouping sets expand those counts rather than the raw fixes.
    """
    report_date = utc_date(F.col("timestamp")).alias("report_date")
    fix_counts = with_line(
        track.groupBy(report_date, "route_id", "train_id", "trip_id").count(),
        routes,
        "left",
    )
    grain = (
        F.when(F.grouping("feed_id") == 1, "total")
        .when(F.grouping("line_id") == 1, "feed")
        .otherwise("line")
    )
    grouping_sets = [
        ["report_date", *LINE_KEY],
        ["report_date", "feed_id"],
        ["report_date"],
    ]
    return (
        fix_counts.fillna("(none)", list(LINE_KEY))
        .groupingSets(grouping_sets, "report_date", *LINE_KEY)
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("fixes"),
            F.count_distinct("train_id").alias("trains"),
            F.count_distinct("trip_id").alias("trips"),
        )
        .fillna("(all)", list(LINE_KEY))
        .select("report_date", "grain", *LINE_KEY, "fixes", "trains", "trips")
    )


def compute_headways(
    track: DataFrame, trips: DataFrame, bunching_threshold_s: int = 180
) -> DataFrame:
    """Compute headways between observed departures and the expected wait for a passenger arriving at random."""
    service_key = ["line_id", "direction_id", "start_date"]
    departures = (
        track.dropna(subset="start_date")
        .groupBy("trip_id", "start_date")
        .agg(F.min("timestamp").alias("at"))
    )
    # Trips that depart in the same second are aggregated into one row; the headways between them are zero.
    departure_counts = (
        departures.join(filter_directed_trips(trips), "trip_id")
        .groupBy(*service_key, "at")
        .count()
    )
    linked_counts = with_neighbours(
        departure_counts, service_key, ["at"], floor_to(F.col("at"), 6 * HOUR_S), ["at"]
    )
    headway = F.coalesce(F.col("at") - F.col("previous.at"), F.lit(0))
    num_headways = F.sum("count") - 1
    return (
        linked_counts.groupBy(*service_key)
        .agg(
            F.sum("count").alias("departures"),
            F.try_divide(F.sum(headway), num_headways).alias("mean_headway_s"),
            F.max(headway).alias("max_headway_s"),
            (num_headways - F.count_if(headway >= bunching_threshold_s)).alias(
                "bunched"
            ),
            F.try_divide(
                F.sum(headway.cast("double") * headway), 2 * F.sum(headway)
            ).alias("expected_wait_s"),
        )
        .filter(F.col("departures") > 1)
    )
