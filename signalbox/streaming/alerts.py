"""Alerts for stale reports and trains that have stopped reporting.

Both jobs keep a small amount of state per train. It is stored in a table rather than in keyed streaming state,
because a stateful operator would send every report for a shared train ID to a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators import positions, spells
from signalbox.operators.report_audit import (
    get_high_water_marks,
    stale_reports,
    with_checked,
)
from signalbox.operators.sequences import get_latest_per_key
from signalbox.schemas import ARRIVAL_ORDER
from signalbox.sources.logs import BatchLog
from signalbox.sources.versioned import VersionedTable
from signalbox.streaming.clock import advance_clock, clock_to_timestamp
from signalbox.streaming.runner import StreamSettings, run_batches
from signalbox.workspace import cached, checkpoint_df

STALE_REPORT_SCHEMA = "msg_offset bigint, entity_pos int, train_id string, timestamp bigint, newest_timestamp bigint, behind_s bigint"
_TIMED_REPORT_SCHEMA = (
    "train_id string, timestamp bigint, msg_offset bigint, entity_pos int"
)
# One row per period in which a train reported without a long gap; `silent` is true if such a gap followed.
_CONTACT_SCHEMA = (
    "train_id string, first_heard_at timestamp_ntz, last_heard_at timestamp_ntz, resumed_at timestamp_ntz, "
    "silent boolean, trip_id string, latitude double, longitude double, msg_offset bigint, entity_pos int, "
    "resumed_on date"
)


def read_stale_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return every report flagged as stale so far, with its lag."""
    return get_latest_per_key(
        BatchLog(spark, f"{folder}/stale").read(STALE_REPORT_SCHEMA),
        ARRIVAL_ORDER,
        ["newest_timestamp"],
    )


def flag_stale_reports(
    reports: DataFrame, folder: str, settings: StreamSettings
) -> None:
    """Log each report whose timestamp is older than that of an earlier arrival for the same train.

    In-order batches need only each train's high-water mark. An out-of-order report that is not a duplicate
    triggers a recheck of the train's full history, and any flags that change are logged again.
    """
    spark = reports.sparkSession
    stale_log = BatchLog(spark, f"{folder}/stale")
    seen_log = BatchLog(spark, f"{folder}/seen")
    high_water_marks = VersionedTable(spark, f"{folder}/newest", _TIMED_REPORT_SCHEMA)

    def find_stale_reports(batch_df: DataFrame) -> DataFrame:
        out_of_order = batch_df.filter("overtaken")
        in_order = batch_df.filter("NOT overtaken")
        min_offset, max_offset = out_of_order.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if min_offset is None:
            return stale_reports(in_order)
        history = seen_log.read(_TIMED_REPORT_SCHEMA)
        unseen = out_of_order.join(
            history.filter(F.col("msg_offset").between(min_offset, max_offset)),
            list(ARRIVAL_ORDER),
            "left_anti",
        )
        affected_trains = checkpoint_df(unseen.select("train_id").distinct())
        if affected_trains.isEmpty():
            return stale_reports(in_order)
        affected_history = history.union(batch_df.select(*history.columns)).join(
            affected_trains, "train_id", "left_semi"
        )
        reports_to_check = in_order.join(
            affected_trains, "train_id", "left_anti"
        ).unionByName(affected_history, allowMissingColumns=True)
        return stale_reports(reports_to_check).join(
            stale_log.read(STALE_REPORT_SCHEMA),
            [*ARRIVAL_ORDER, "newest_timestamp"],
            "left_anti",
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        previous_marks = high_water_marks.read()
        with cached(with_checked(batch_df, previous_marks)) as checked:
            stale_log.append(batch_name, find_stale_reports(checked))
            seen_log.append(batch_name, checked.select(*high_water_marks.columns))
            high_water_marks.replace(
                get_high_water_marks(
                    previous_marks.union(checked.select(*high_water_marks.columns))
                )
            )

    run_batches(
        positions.filter_timestamped_reports(reports).select(
            "train_id", "timestamp", *ARRIVAL_ORDER
        ),
        process_batch,
        settings,
    )


def _open_contacts_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/contacts", _CONTACT_SCHEMA, "resumed_on")


def read_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all silence alerts so far; ``resumed_at`` is null until the train reports again."""
    alerts = _open_contacts_table(spark, folder).read().filter("silent")
    return alerts.select(
        "train_id", "last_heard_at", "resumed_at", "trip_id", "latitude", "longitude"
    )


def raise_silence_alerts(
    reports: DataFrame, folder: str, settings: StreamSettings, silence_s: int = 600
) -> None:
    """Store an alert when a train has not reported for over ``silence_s``, and close it when reporting resumes.

    A batch cannot affect a gap that ended before its first report, so it rewrites only the open contact
    periods and those resumed on or after that date. The merge is idempotent.
    """
    contacts_table = _open_contacts_table(reports.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        with cached(
            spells.compute_activity_periods(batch_df, silence_s)
        ) as batch_periods:
            min_date = batch_periods.agg(
                F.min("first_heard_at").cast("date").cast("string")
            ).first()[0]
            if min_date is None:
                return
            clock = advance_clock(contacts_table, batch_periods, "last_heard_at")
            affected_dates = {
                date
                for date in contacts_table.partitions()
                if not date or date >= min_date
            }
            periods = (
                contacts_table.read(affected_dates)
                .select(*batch_periods.columns)
                .union(batch_periods.dropna(subset="train_id"))
            )
            merged = spells.sessionize_periods(
                periods, clock_to_timestamp(clock), silence_s
            )
            contacts_table.replace(
                merged.withColumn("resumed_on", F.col("resumed_at").cast("date")),
                affected_dates,
                clock=clock,
            )

    # An invalid report does not count as train activity, but it still advances the stream clock.
    valid_train_id = F.when(positions.is_valid(), F.col("train_id")).alias("train_id")
    run_batches(
        reports.select(valid_train_id, "proctime", *spells.LAST_SEEN_COLUMNS),
        merge_batch,
        settings,
    )
