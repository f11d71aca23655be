"""Data quality checks for the report archive: missing values, conflicting train ids and ids not in the timetable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.geo import is_null_island, has_valid_coordinates, position
from signalbox.functions.names import extract_line_id
from signalbox.functions.times import to_epoch_seconds
from signalbox.operators.groups import reduce_in_partitions
from signalbox.operators.positions import filter_valid_reports
from signalbox.operators.sequences import slice_skewed_keys, with_running_aggregates
from signalbox.schemas import ARRIVAL_ORDER


def report_lag() -> Column:
    """Return the seconds from event time to processing time, or null if the timestamp is missing or not positive."""
    return F.when(
        F.col("timestamp") > 0, to_epoch_seconds(F.col("proctime")) - F.col("timestamp")
    )


def compute_daily_quality(reports: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Count each data quality issue per arrival date and line. Duplicate rows are counted separately."""
    has_position = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    issue_conditions = {
        "no_train": F.col("train_id").isNull(),
        "no_position": ~has_position,
        "bad_position": has_position
        & (~has_valid_coordinates(position()) | is_null_island(position())),
        "no_time": F.col("lag").isNull(),
        "late": F.col("lag") > late_after_s,
        "ahead": F.col("lag") < 0,
    }
    flagged = reports.withColumn("lag", report_lag()).select(
        *ARRIVAL_ORDER,
        F.col("proctime").cast("date").alias("arrival_date"),
        F.coalesce(extract_line_id(F.col("route_id")), F.lit("(none)")).alias(
            "line_id"
        ),
        *(condition.alias(name) for name, condition in issue_conditions.items()),
    )
    return (
        flagged.groupBy(*flagged.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("arrival_date", "line_id")
        .agg(
            F.count("*").alias("reports"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *(F.count_if(name).alias(name) for name in issue_conditions),
        )
    )


def find_id_conflicts(reports: DataFrame) -> DataFrame:
    """Find train ids reported on multiple trips in one message, or at multiple positions at one timestamp."""
    valid_reports = filter_valid_reports(reports)
    message_key = ["train_id", "msg_offset"]
    time_key = ["train_id", "timestamp"]

    def count_per_message(df: DataFrame) -> DataFrame:
        per_trip = df.distinct().groupBy(*message_key, "trip_id").count()
        return per_trip.groupBy(*message_key).agg(
            F.sum("count").alias("reports"), F.count("trip_id").alias("trips")
        )

    message_stats = (
        reduce_in_partitions(
            valid_reports.select("train_id", *ARRIVAL_ORDER, "trip_id"),
            message_key,
            count_per_message,
        )
        .groupBy("train_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.max("trips").alias("max_trips"),
            F.count_if(F.col("trips") > 1).alias("shared_messages"),
        )
    )
    positions_differ = (F.min("latitude") != F.max("latitude")) | (
        F.min("longitude") != F.max("longitude")
    )
    timestamped = valid_reports.filter(F.col("timestamp").isNotNull()).select(
        *time_key, "latitude", "longitude"
    )
    position_conflicts = (
        reduce_in_partitions(
            timestamped,
            time_key,
            lambda df: df.groupBy(*time_key).agg(positions_differ.alias("moved")),
        )
        .filter("moved")
        .groupBy("train_id")
        .agg(F.count("*").alias("clashing_times"))
    )
    train_stats = message_stats.join(position_conflicts, "train_id", "left").fillna(
        0, "clashing_times"
    )
    return train_stats.filter(
        (F.col("shared_messages") > 0) | (F.col("clashing_times") > 0)
    )


def find_unknown_ids(
    reports: DataFrame, routes: DataFrame, trips: DataFrame
) -> DataFrame:
    """Find route and trip ids that are missing from or inconsistent with the timetable, with their report counts.

    Reports are pre-aggregated by id combination before the timetable joins.
    """
    id_columns = ["route_id", "trip_id", "train_id"]
    id_combinations = (
        reports.select(*ARRIVAL_ORDER, *id_columns, "proctime")
        .distinct()
        .groupBy(*id_columns)
        .agg(
            F.count("*").alias("reports"),
            F.min("proctime").alias("first"),
            F.max("proctime").alias("last"),
        )
        .join(
            routes.select("route_id", F.lit(True).alias("route_known")),
            "route_id",
            "left",
        )
        .join(
            trips.select("trip_id", F.struct("route_id").alias("planned")),
            "trip_id",
            "left",
        )
    )
    problem_columns = {
        "unknown_route": F.when(F.col("route_known").isNull(), F.col("route_id")),
        "unknown_trip": F.when(F.col("planned").isNull(), F.col("trip_id")),
        "route_mismatch": F.when(
            F.col("planned.route_id") != F.col("route_id"), F.col("trip_id")
        ),
    }
    return (
        id_combinations.withColumns(problem_columns)
        .unpivot(
            ["train_id", "reports", "first", "last"],
            list(problem_columns),
            "problem",
            "ref_id",
        )
        .filter(F.col("ref_id").isNotNull())
        .groupBy("problem", "ref_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.count_distinct("train_id").alias("trains"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def get_high_water_marks(reports: DataFrame) -> DataFrame:
    """Return each train's maximum timestamp and latest arrival, using the report column names."""
    high_water_marks = reports.groupBy("train_id").agg(
        F.max("timestamp").alias("timestamp"),
        F.max(F.struct(*ARRIVAL_ORDER)).alias("last"),
    )
    return high_water_marks.select("train_id", "timestamp", "last.*")


def with_checked(reports: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Annotate each report using its train's high-water marks from :func:`get_high_water_marks`.

    ``known`` is the maximum recorded timestamp; ``overtaken`` flags reports at or before the latest recorded arrival.
    """
    train_marks = high_water_marks.select(
        "train_id",
        F.col("timestamp").alias("known"),
        F.struct(*ARRIVAL_ORDER).alias("checked_to"),
    )
    is_at_or_before_mark = F.coalesce(
        F.struct(*ARRIVAL_ORDER) <= F.col("checked_to"), F.lit(False)
    )
    return (
        reports.join(train_marks, "train_id", "left")
        .withColumn("overtaken", is_at_or_before_mark)
        .drop("checked_to")
    )


def stale_reports(reports: DataFrame) -> DataFrame:
    """Return deduplicated out-of-order reports: those older than ``known`` or an earlier arrival for the same train."""
    sliced = slice_skewed_keys(reports, ["train_id"], "msg_offset")
    return (
        with_running_aggregates(
            sliced,
            ["train_id"],
            ARRIVAL_ORDER,
            before={"preceding": ("max", F.col("timestamp"))},
        )
        .select(
            *ARRIVAL_ORDER,
            "train_id",
            "timestamp",
            F.greatest("preceding", "known").alias("newest_timestamp"),
        )
        .filter(F.col("timestamp") < F.col("newest_timestamp"))
        .distinct()
        .withColumn("behind_s", F.try_subtract("newest_timestamp", "timestamp"))
    )
