"""Select the snapshot that a scheduled collector would have published in each slot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.schedule import slot_start
from signalbox.functions.times import MINUTE_S, to_epoch_seconds, interval
from signalbox.operators.decoding import decode_snapshots
from signalbox.operators.feed_health import POLL_ORDER
from signalbox.operators.messages import build_snapshot_messages
from signalbox.workspace import checkpoint_df

SLOT_KEY = ["feed_id", "slot_start"]
RETRY_AFTER_S = 5 * MINUTE_S


def _epoch_minute(timestamp_column: str) -> Column:
    return F.floor(to_epoch_seconds(F.col(timestamp_column)) / MINUTE_S)


def _decode_earliest_candidate(candidates: DataFrame, attempt_number: int) -> DataFrame:
    """Decode only the earliest candidate of each slot; the others are dropped before the shuffle."""
    earliest = F.min_by(
        F.struct(*POLL_ORDER, "http_status", "content"), F.struct(*POLL_ORDER)
    )
    earliest_snapshots = (
        candidates.groupBy(*SLOT_KEY)
        .agg(earliest.alias("snapshot"))
        .select(*SLOT_KEY, "snapshot.*")
    )
    return build_snapshot_messages(decode_snapshots(earliest_snapshots)).withColumns(
        {
            "attempts": F.lit(attempt_number),
            "outcome": F.coalesce("kind", F.lit("failed")),
        }
    )


def _filter_unrecorded_slots(
    snapshots: DataFrame, recorded_attempts: DataFrame
) -> DataFrame:
    with_slot = snapshots.withColumn(
        "slot_start", slot_start(F.col("fetched_at"))
    ).dropna(subset="slot_start")
    return with_slot.join(recorded_attempts, SLOT_KEY, "left_anti")


def _find_retry_candidates(snapshots: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return snapshots in the retry window of a slot whose only attempt failed, tagged with that slot."""
    failed_attempts = attempts.filter(
        (F.col("outcome") == "failed") & (F.col("attempts") == 1)
    )
    awaiting_retry = failed_attempts.join(
        attempts.filter(F.col("attempts") == 2), SLOT_KEY, "left_anti"
    )
    retry_times = awaiting_retry.select(
        *SLOT_KEY, (F.col("proctime") + interval(RETRY_AFTER_S)).alias("due")
    )
    # The one-minute retry window overlaps two minute buckets; exploding to both turns the range join into an equi-join.
    retry_buckets = retry_times.withColumn(
        "minute", F.explode(F.array(_epoch_minute("due"), _epoch_minute("due") + 1))
    )
    candidates = snapshots.withColumn("minute", _epoch_minute("fetched_at")).join(
        retry_buckets, ["feed_id", "minute"]
    )
    fetched_at = F.col("fetched_at")
    return candidates.filter(
        (fetched_at >= F.col("due")) & (fetched_at < F.col("due") + interval(MINUTE_S))
    )


def filter_pending_snapshots(
    snapshots: DataFrame, recorded_attempts: DataFrame
) -> DataFrame:
    """Keep snapshots from the earliest unrecorded attempt onward; the cutoff is found without reading response bodies."""
    pending_times = _filter_unrecorded_slots(snapshots, recorded_attempts).select(
        "fetched_at"
    )
    pending_times = pending_times.union(
        _find_retry_candidates(snapshots, recorded_attempts).select("fetched_at")
    )
    cutoff = pending_times.agg(F.min("fetched_at").cast("string")).first()[0]
    return snapshots.filter(F.col("fetched_at") >= F.lit(cutoff).cast("timestamp_ntz"))


def resolve_slot_attempts(
    snapshots: DataFrame, recorded_attempts: DataFrame
) -> DataFrame:
    """Return each UTC slot's latest attempt, with its ``outcome`` and message, unless it is already recorded.

    The first attempt is the slot's earliest snapshot. If it fails, the single retry is the feed's earliest
    snapshot in the minute starting five minutes later. ``recorded_attempts`` may contain both attempts of a slot.
    """
    first_attempts = checkpoint_df(
        _decode_earliest_candidate(
            _filter_unrecorded_slots(snapshots, recorded_attempts), 1
        )
    )
    attempts = recorded_attempts.unionByName(
        first_attempts.select(*recorded_attempts.columns)
    )
    retries = checkpoint_df(
        _decode_earliest_candidate(_find_retry_candidates(snapshots, attempts), 2)
    )
    return first_attempts.join(retries, SLOT_KEY, "left_anti").unionByName(retries)
