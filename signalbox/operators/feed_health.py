"""Feed health metrics: polling coverage, outages and response quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.schedule import slot_number, slot_start, count_daily_slots
from signalbox.functions.times import (
    MINUTE_S,
    truncate_to_hour,
    to_epoch_seconds,
    floor_to,
    to_local_time,
)
from signalbox.operators.decoding import decode_snapshots
from signalbox.operators.sequences import (
    SLICE,
    group_consecutive_states,
    with_neighbours,
)
from signalbox.operators.timetable import with_timezone
from signalbox.schemas import ENTITY_PATHS

POLL_ORDER = ("fetched_at", "snapshot_id")


def _time_slice() -> Column:
    return floor_to(to_epoch_seconds(F.col("fetched_at")), 10 * MINUTE_S)


def compute_hourly_health(snapshots: DataFrame) -> DataFrame:
    """Count polls by outcome per feed and hour, with the total entity count and maximum snapshot age."""
    entity_count = F.col("entity_count")
    is_http_ok = F.col("http_status").eqNullSafe(200)
    return (
        decode_snapshots(snapshots, fields=())
        .groupBy("feed_id", truncate_to_hour(F.col("fetched_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(~is_http_ok).alias("http_failures"),
            F.count_if(is_http_ok & entity_count.isNull()).alias("undecodable"),
            F.count_if(entity_count == 0).alias("empty_feeds"),
            F.count_if(entity_count > 0).alias("live_feeds"),
            F.sum(F.coalesce(entity_count, F.lit(0))).alias("entities"),
            F.max(
                to_epoch_seconds(F.col("fetched_at")) - F.col("header_timestamp")
            ).alias("max_age_s"),
        )
    )


def detect_outages(snapshots: DataFrame) -> DataFrame:
    """Return each period of consecutive failed polls or consecutive empty polls, with the state that followed."""
    entity_count = F.col("entity_count")
    state = (
        F.when(entity_count.isNull(), "failed")
        .when(entity_count == 0, "empty")
        .otherwise("live")
    )
    polls = decode_snapshots(snapshots, fields=()).select(
        "feed_id", *POLL_ORDER, state.alias("state"), _time_slice().alias(SLICE)
    )
    periods = group_consecutive_states(
        polls,
        ["feed_id"],
        POLL_ORDER,
        "state",
        first=(F.min(F.struct(*POLL_ORDER)), F.min),
        last_seen_at=(F.max("fetched_at"), F.max),
        polls=(F.count("*"), F.sum),
    ).select("feed_id", "state", "first.*", "last_seen_at", "polls")
    linked_periods = with_neighbours(
        periods, ["feed_id"], POLL_ORDER, _time_slice(), ["fetched_at", "state"]
    )
    return linked_periods.filter(F.col("state") != "live").select(
        "feed_id",
        F.col("snapshot_id").alias("first_snapshot_id"),
        "state",
        F.col("fetched_at").alias("started_at"),
        "last_seen_at",
        "polls",
        F.col("next.fetched_at").alias("ended_at"),
        F.col("next.state").alias("next_state"),
    )


def detect_frozen_periods(snapshots: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find periods in which a feed returned identical payloads. Shuffles SHA-256 digests, not the payloads."""
    hashed_polls = snapshots.filter(
        (F.col("http_status") == 200) & (F.length("content") > 0)
    ).select(
        "feed_id",
        *POLL_ORDER,
        F.unhex(F.sha2("content", 256)).alias("digest"),
        F.length("content").cast("bigint").alias("size_bytes"),
        _time_slice().alias(SLICE),
    )
    periods = group_consecutive_states(
        hashed_polls,
        ["feed_id"],
        POLL_ORDER,
        "digest",
        first=(F.min(F.struct(*POLL_ORDER)), F.min),
        last_seen_at=(F.max("fetched_at"), F.max),
        polls=(F.count_distinct("fetched_at"), F.sum),
        size_bytes=(F.max("size_bytes"), F.max),
    )
    return periods.filter(F.col("polls") >= min_polls).select(
        "feed_id",
        F.col("first.snapshot_id").alias("first_snapshot_id"),
        F.col("first.fetched_at").alias("started_at"),
        "last_seen_at",
        "polls",
        "size_bytes",
    )


def get_first_snapshot_per_slot(snapshots: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return the earliest snapshot in each schedule slot, using the feed's local time."""
    polls_with_zone = with_timezone(snapshots.select("feed_id", *POLL_ORDER), agencies)
    return (
        polls_with_zone.withColumn(
            "wall_clock", to_local_time(F.col("fetched_at"), F.col("zone"))
        )
        .groupBy("feed_id", slot_start(F.col("wall_clock")).alias("slot_start"))
        .agg(
            F.min(F.struct(*POLL_ORDER)).alias("first"), F.count("*").alias("snapshots")
        )
        .filter(F.col("slot_start").isNotNull())
        .select(
            "feed_id",
            "slot_start",
            "first.snapshot_id",
            "first.fetched_at",
            "snapshots",
        )
    )


def compute_schedule_coverage(snapshots: DataFrame) -> DataFrame:
    """Count covered, failed and missed UTC slots per feed for every date in the archive's date range."""
    polls = snapshots.select(
        "feed_id",
        F.col("fetched_at").cast("date").alias("poll_date"),
        slot_number(F.col("fetched_at")).alias("slot"),
        F.col("http_status").eqNullSafe(200).alias("answered"),
    )
    slots = (
        polls.dropna(subset="slot")
        .groupBy("feed_id", "poll_date", "slot")
        .agg(F.max("answered").alias("answered"))
    )
    dates = polls.agg(F.sequence(F.min("poll_date"), F.max("poll_date"))).scalar()
    # A sentinel after the last slot ensures that every day has a row and closes its trailing gap.
    sentinels = (
        polls.select("feed_id")
        .distinct()
        .withColumn("dates", dates)
        .select("feed_id", F.explode("dates").alias("poll_date"))
        .withColumn("slot", count_daily_slots(F.col("poll_date")))
    )
    preceding = (
        Window.partitionBy("feed_id", "poll_date")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_covered = F.coalesce(
        F.max(F.when(F.col("answered"), F.col("slot"))).over(preceding), F.lit(-1)
    )
    return (
        slots.unionByName(sentinels, allowMissingColumns=True)
        .withColumn("gap", F.col("slot") - last_covered - 1)
        .groupBy("feed_id", "poll_date")
        .agg(
            F.max("slot").alias("slots"),
            F.count_if("answered").cast("int").alias("covered"),
            F.count_if(~F.col("answered")).cast("int").alias("failed"),
            (F.max("slot") - F.count("answered")).cast("int").alias("missed"),
            F.max("gap").alias("longest_gap"),
        )
    )


def detect_fleet_changes(snapshots: DataFrame) -> DataFrame:
    """Return the trains that entered or left a feed between consecutive valid snapshots.

    Each fleet is kept as a single array, bounded by the size of its snapshot; only the differences are exploded.
    """
    valid_snapshots = decode_snapshots(snapshots, ["train_id"]).filter(
        F.col("failure").isNull()
    )
    fleets = valid_snapshots.select(
        "feed_id",
        *POLL_ORDER,
        F.array_distinct(f"entities.{ENTITY_PATHS['train_id']}").alias("fleet"),
    )
    linked_fleets = with_neighbours(
        fleets, ["feed_id"], POLL_ORDER, _time_slice(), ["fleet"]
    )
    curr = F.col("fleet")
    prev = F.coalesce("previous.fleet", F.array().cast("array<string>"))
    changes = F.create_map(
        F.lit("entered"),
        F.array_except(curr, prev),
        F.lit("left"),
        F.array_except(prev, curr),
    )
    return (
        linked_fleets.select(
            "feed_id", *POLL_ORDER, F.explode(changes).alias("change_type", "trains")
        )
        .select(
            "snapshot_id",
            F.explode("trains").alias("train_id"),
            "feed_id",
            "fetched_at",
            "change_type",
        )
        .filter(F.col("train_id").isNotNull())
    )
