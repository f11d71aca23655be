"""Topic traffic metrics per arrival-time window, for quickly detecting stalled producers or invalid messages.

Each batch's counts are added to the stored totals, so messages are counted however late they are. The batch
name is committed with the data, so a replayed batch is not double-counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import to_epoch_seconds, floor_to, from_epoch_seconds
from signalbox.operators.messages import classify_messages
from signalbox.sources.topics import Start, Topic
from signalbox.sources.versioned import VersionedTable, get_partition_values
from signalbox.streaming.runner import StreamSettings, run_batches
from signalbox.workspace import cached

TRAFFIC_SCHEMA = (
    "window_start timestamp_ntz, messages bigint, entity_lists bigint, heartbeats bigint, unusable bigint, "
    "entities bigint, size_bytes bigint, arrival_date date"
)


def open_traffic_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of traffic counts, which has one row per window."""
    return VersionedTable(spark, path, TRAFFIC_SCHEMA, "arrival_date")


def _sum_by_window(counts: DataFrame) -> DataFrame:
    group_keys = ["window_start", "arrival_date"]
    return counts.groupBy(*group_keys).agg(
        *(
            F.sum(column).alias(column)
            for column in counts.columns
            if column not in group_keys
        )
    )


def track_traffic(
    topic: Topic,
    table: VersionedTable,
    settings: StreamSettings,
    start: Start = "latest",
    window_s: int = 300,
) -> None:
    """Maintain per-window totals of messages by kind, entities and payload bytes."""
    kind = F.col("kind")
    window_start = from_epoch_seconds(
        floor_to(to_epoch_seconds(F.col("proctime")), window_s)
    )
    message_metrics = classify_messages(
        topic.subscribe(settings.progress, start), keep=["payload", "proctime"]
    ).select(
        window_start.alias("window_start"),
        F.lit(1).alias("messages"),
        (kind == "entities").cast("int").alias("entity_lists"),
        (kind == "heartbeat").cast("int").alias("heartbeats"),
        kind.isin("missing", "invalid").cast("int").alias("unusable"),
        F.coalesce("entity_count", F.lit(0)).alias("entities"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).alias("size_bytes"),
        window_start.cast("date").alias("arrival_date"),
    )

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        if table.properties().get("batch") != batch_name:
            with cached(_sum_by_window(batch_df)) as batch_counts:
                stored_counts = table.read(
                    get_partition_values(batch_counts, "arrival_date")
                )
                table.replace(
                    _sum_by_window(stored_counts.unionByName(batch_counts)),
                    batch=batch_name,
                )

    run_batches(message_metrics, merge_batch, settings)
