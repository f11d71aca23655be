"""Expose the consumer's pipeline stages as temporary views for SQL users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import truncate_to_hour
from signalbox.operators.messages import parse_reports
from signalbox.operators.positions import is_valid, processed_positions


def register_views(messages: DataFrame) -> None:
    """Register temp views for raw messages, parsed entities and positions. Accepts batch or streaming input."""
    reports = parse_reports(messages)
    views = {
        "vehicle_position": messages,
        "parsed_vehicles": reports,
        "processed_positions": processed_positions(reports),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def compute_hourly_funnel(messages: DataFrame) -> DataFrame:
    """Count rows at each stage per processing-time hour. Payloads are parsed once for both downstream stages."""
    hour = truncate_to_hour(F.col("proctime")).alias("hour_start")
    raw_counts = messages.groupBy(hour).agg(
        F.count("*").alias("messages"), F.count("payload").alias("payloads")
    )
    parsed_counts = (
        parse_reports(messages, ["train_id", "latitude", "longitude"])
        .select(hour, F.when(is_valid(), F.col("train_id")).alias("placed_train"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("entities"),
            F.count("placed_train").alias("positions"),
            F.count_distinct("placed_train").alias("trains"),
        )
    )
    return raw_counts.join(parsed_counts, "hour_start", "left").fillna(0)
