"""Transform reports into rows for the live positions table, its history and its changelog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import (
    DAY_S,
    truncate_to_millis,
    epoch_hour,
    to_epoch_seconds,
    floor_to,
    utc_date,
)
from signalbox.operators.groups import reduce_in_partitions
from signalbox.operators.sequences import (
    get_latest_per_key,
    slice_skewed_keys,
    with_running_aggregates,
)
from signalbox.schemas import ARRIVAL_ORDER, POSITION_COLUMNS

EVENT_TIME_ORDER = ("timestamp", *ARRIVAL_ORDER)
ORDERINGS = {"arrival": ARRIVAL_ORDER, "event_time": EVENT_TIME_ORDER}
MAX_LIVE_AGE_S = 600

# Decimal places kept in stored positions.
DECIMAL_PLACES = {"latitude": 6, "longitude": 6, "bearing": 2}
# Maximum length, in characters, of the history table's string columns.
HISTORY_MAX_LENGTHS = {"train_id": 50, "trip_id": 100, "start_time": 50}

_REPORTED_COLUMNS = [
    column for column in POSITION_COLUMNS if column != "processing_time"
]
_TRACKED_COLUMNS = [*_REPORTED_COLUMNS, "proctime", *ARRIVAL_ORDER]
POSITION_FIELDS = tuple(_REPORTED_COLUMNS)


def is_valid() -> Column:
    """Check that the train ID and coordinates are non-null. NaN, empty strings and out-of-range values pass."""
    return (
        F.col("train_id").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that are valid for the live table."""
    return reports.filter(is_valid())


def round_positions(reports: DataFrame) -> DataFrame:
    """Round coordinates and bearing to stored precision, half away from zero. A bearing may round up to 360."""
    return reports.withColumns(
        {column: F.round(column, scale) for column, scale in DECIMAL_PLACES.items()}
    )


def to_stored_format(reports: DataFrame) -> DataFrame:
    """Round reports to stored precision and add ``processing_time``."""
    return round_positions(reports).withColumn(
        "processing_time", truncate_to_millis(F.col("proctime"))
    )


def processed_positions(reports: DataFrame) -> DataFrame:
    """Return all valid reports in the live table's eight-column schema."""
    return to_stored_format(filter_valid_reports(reports)).select(*POSITION_COLUMNS)


def latest_positions(
    reports: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each train's latest valid report by ``order``, in stored format. Nulls are not forward-filled."""
    return to_stored_format(
        get_latest_per_key(
            filter_valid_reports(reports).select(*_TRACKED_COLUMNS), ["train_id"], order
        )
    )


def get_latest_by_each_ordering(reports: DataFrame) -> DataFrame:
    """Return each train's latest position by arrival order and by event time, in a single pass."""
    report = F.struct(
        *(column for column in _REPORTED_COLUMNS if column != "train_id"), "proctime"
    )
    latest = (
        filter_valid_reports(reports)
        .groupBy("train_id")
        .agg(
            *(
                F.max_by(report, F.struct(*order)).alias(name)
                for name, order in ORDERINGS.items()
            )
        )
    )
    unpivoted = latest.unpivot("train_id", list(ORDERINGS), "ordering", "report")
    return to_stored_format(
        unpivoted.select("ordering", "train_id", "report.*")
    ).select("ordering", *POSITION_COLUMNS)


def max_as_scalar(df: DataFrame, column: str = "proctime") -> Column:
    """Return a column's maximum as a scalar subquery. By default this is the archive's end time."""
    return df.agg(F.max(column)).scalar()


def filter_by_max_age(
    positions: DataFrame, as_of: Column, max_age_s: int = MAX_LIVE_AGE_S
) -> DataFrame:
    """Keep the trains whose report is at most ``max_age_s`` old at the timestamp ``as_of``, and add ``age_s``."""
    with_now = positions.withColumn("now", to_epoch_seconds(as_of))
    live = with_now.filter(F.col("timestamp") >= F.col("now") - max_age_s)
    return live.withColumn("age_s", F.col("now") - F.col("timestamp")).drop("now")


def get_live_trains(
    reports: DataFrame, columns: Sequence[str], max_age_s: int = MAX_LIVE_AGE_S
) -> DataFrame:
    """Return the trains that are live at the end of the archive, with ``columns`` from the last report received."""
    candidates = filter_valid_reports(reports).select(
        "train_id", "timestamp", *columns, *ARRIVAL_ORDER
    )
    return filter_by_max_age(
        get_latest_per_key(candidates, ["train_id"], ARRIVAL_ORDER),
        max_as_scalar(reports),
        max_age_s,
    ).drop(*ARRIVAL_ORDER)


def classify_merge_actions(
    target: DataFrame, source: DataFrame, skip_stale: bool
) -> DataFrame:
    """Classify each train's upsert action as inserted, updated, skipped or kept, given one source row per train."""
    old = target.select("train_id", F.struct("timestamp").alias("old"))
    new = source.select("train_id", F.struct("timestamp").alias("new"))
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.lit(skip_stale) & (F.col("new") < F.col("old")), "skipped")
        .otherwise("updated")
    )
    return old.join(new, "train_id", "full").select("train_id", action.alias("action"))


def stored_time_s() -> Column:
    """Return a stored position's event time in epoch seconds, falling back to its processing time."""
    return F.coalesce("timestamp", to_epoch_seconds(F.col("processing_time")))


def exceeds_max_length() -> Column:
    """Check whether any string in a report exceeds the history table's length limits."""
    return F.greatest(
        F.lit(False),
        *(F.length(column) > limit for column, limit in HISTORY_MAX_LENGTHS.items()),
    )


def filter_timestamped_reports(reports: DataFrame) -> DataFrame:
    """Return the valid reports that have a timestamp, which the history key requires."""
    return filter_valid_reports(reports).filter(F.col("timestamp").isNotNull())


def with_report_date_and_hour(reports: DataFrame) -> DataFrame:
    """Add the UTC ``report_date`` and ``report_hour`` (0-23) of each position's event time."""
    event_time = F.col("timestamp")
    hour = F.pmod(epoch_hour(event_time), F.lit(24)).cast("int")
    return reports.withColumns(
        {"report_date": utc_date(event_time), "report_hour": hour}
    )


def position_history(
    reports: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate to the latest report per train and timestamp, adding its date, hour and ``arrivals`` count.

    A stuck device can repeat one timestamp indefinitely, so arrivals are counted rather than collected.
    """
    timestamped = filter_timestamped_reports(reports).select(*_TRACKED_COLUMNS)
    key = ["timestamp", "train_id"]
    latest = reduce_in_partitions(
        timestamped,
        key,
        lambda df: get_latest_per_key(df.distinct(), key, order, arrivals=F.count("*")),
    )
    return with_report_date_and_hour(to_stored_format(latest))


def dropped_timestamps() -> Column:
    """Return the timestamps of the dropped positions that a downsampled row represents."""
    return F.transform("dropped_s", lambda offset_s: F.col("timestamp") - offset_s)


def thinned(history: DataFrame, bucket_s: int) -> DataFrame:
    """Downsample to each train's latest row per time bucket, recording the timestamps it replaces. Idempotent."""
    if DAY_S % bucket_s:
        raise ValueError(
            "buckets must divide a day, so that each date can be thinned alone"
        )
    bucketed = history.withColumn("bucket", floor_to(F.col("timestamp"), bucket_s))
    # A bucket has at most one position per second, which bounds the size of this list.
    timestamps = F.flatten(
        F.collect_list(F.array_append(dropped_timestamps(), F.col("timestamp")))
    )
    latest = get_latest_per_key(
        bucketed, ["bucket", "train_id"], ["timestamp"], covered=timestamps
    )
    offsets_s = F.transform(
        "covered", lambda timestamp: (F.col("timestamp") - timestamp).cast("int")
    )
    metadata = {
        "stands_for": F.size("covered").cast("bigint"),
        "dropped_s": F.sort_array(F.array_remove(offsets_s, 0)),
    }
    return latest.withColumns(metadata | {"tier": F.lit("thinned")}).select(
        *history.columns
    )


def build_changelog(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 changelog with one numbered version per report that changes its train's state.

    A duplicate row equals its predecessor, so no separate deduplication step is needed.
    """
    state_columns = [column for column in _REPORTED_COLUMNS if column != "train_id"]
    sliced = round_positions(
        slice_skewed_keys(
            filter_valid_reports(reports).select(*_TRACKED_COLUMNS),
            ["train_id"],
            "msg_offset",
        )
    )
    with_previous = with_running_aggregates(
        sliced,
        ["train_id"],
        ARRIVAL_ORDER,
        before={"previous": ("nearest", F.struct(*state_columns))},
    )
    changes = with_previous.filter(
        ~F.struct(*state_columns).eqNullSafe(F.col("previous"))
    ).drop("previous")
    versions = with_running_aggregates(
        changes,
        ["train_id"],
        ARRIVAL_ORDER,
        before={"earlier": ("sum", F.lit(1))},
        after={"valid_to": ("nearest", F.col("proctime"))},
    )
    return versions.select(
        "train_id",
        (F.coalesce("earlier", F.lit(0)) + 1).alias("version"),
        F.when(F.col("earlier").isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        *state_columns,
        F.col("proctime").alias("valid_from"),
        "valid_to",
    )
