"""Order-dependent operations that stay parallel on skewed keys.

A plain window processes all rows of a key in one task, and feeds do have hot keys: all units
without their own id report as the same train. These operations split each key into *slices*,
contiguous ranges of its sort order numbered in the ``SLICE`` column, and then combine the slices using one or
two rows from each. Slice numbers must be non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.times import epoch_day
from signalbox.workspace import checkpoint_df

SLICE = "slice"

ROWS_PER_SLICE = 100_000
MAX_SLICES = 65_536
MAX_HEAVY_KEYS = 10_000

# An aggregate name and its input column. "nearest" takes the adjacent row's value, which must not be null.
RunningAggregate = tuple[Literal["min", "max", "sum", "nearest"], Column]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls sort lowest), plus any aggregate ``measures``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("last")
    aggregated = df.groupBy(*keys).agg(
        latest_row, *(measure.alias(name) for name, measure in measures.items())
    )
    return aggregated.select(
        *(column if column in keys else f"last.{column}" for column in df.columns),
        *measures,
    )


def slice_skewed_keys(
    df: DataFrame, keys: Sequence[str], position: str, rows_per_slice: int | None = None
) -> DataFrame:
    """Split hot keys into equal-width slices of the numeric column ``position``.

    Intended for sort columns without a natural bucket size, such as offsets. Other keys get a null slice, and the
    input is returned unchanged if there are no hot keys. Only the ``MAX_HEAVY_KEYS`` largest keys are sliced: this
    bounds the broadcast size, and no remaining key can hold a significant fraction of the rows.
    """
    rows_per_slice = rows_per_slice or ROWS_PER_SLICE
    hashed = df.withColumn("key_hash", F.xxhash64(*keys))
    sort_value = F.col(position).cast("double")
    hot_keys = checkpoint_df(
        hashed.groupBy("key_hash")
        .agg(
            F.count("*").alias("key_rows"),
            F.min(sort_value).alias("key_from"),
            F.max(sort_value).alias("key_to"),
        )
        .filter(F.col("key_rows") > rows_per_slice)
        .orderBy(F.desc("key_rows"), "key_hash")
        .limit(MAX_HEAVY_KEYS)
    )
    if hot_keys.isEmpty():
        return df
    num_slices = F.least(F.ceil(F.col("key_rows") / rows_per_slice), F.lit(MAX_SLICES))
    range_fraction = (sort_value - F.col("key_from")) / (
        F.col("key_to") - F.col("key_from") + 1
    )
    with_key_stats = hashed.join(F.broadcast(hot_keys), "key_hash", "left")
    return with_key_stats.select(
        *df.columns, F.floor(range_fraction * num_slices).alias(SLICE)
    )


_AGGREGATES = {"min": F.min, "max": F.max, "sum": F.sum}
_MERGES = {
    "min": F.least,
    "max": F.greatest,
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "nearest": F.coalesce,
}


def _aggregate_over_window(
    kind: str,
    value: Column,
    partition_keys: Sequence[str],
    order: Sequence[str],
    following: bool,
) -> Column:
    """Aggregate the partition's rows before the current row, or after it if ``following`` is true."""
    window = Window.partitionBy(*partition_keys)
    if kind == "nearest":
        return (F.lead if following else F.lag)(value).over(window.orderBy(*order))
    # Spark evaluates a growing window frame in linear time, but a shrinking frame in quadratic time.
    ordered_window = window.orderBy(*map(F.desc if following else F.asc, order))
    return _AGGREGATES[kind](value).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_slice(
    kind: str, value: Column, order: Sequence[str], following: bool
) -> Column:
    if kind == "nearest":
        return (F.min_by if following else F.max_by)(value, F.struct(*order))
    return _AGGREGATES[kind](value)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, RunningAggregate],
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add per-key running aggregates over the rows ``before`` and ``after`` each row; null where there are none.

    If the input is sliced, each slice is aggregated first and then merged with the totals of the key's other slices.
    """
    is_sliced = SLICE in df.columns
    partition_keys = [*keys, SLICE] if is_sliced else list(keys)
    local_aggs = {}
    slice_aggs = []
    cross_slice_aggs = {}
    merged_aggs = {}
    for following, aggregates in ((False, before), (True, after or {})):
        for name, (kind, value) in aggregates.items():
            local_aggs[name] = _aggregate_over_window(
                kind, value, partition_keys, order, following
            )
            slice_aggs.append(
                _aggregate_slice(kind, value, order, following).alias(name)
            )
            cross_slice_aggs[f"other_{name}"] = _aggregate_over_window(
                kind, F.col(name), keys, [SLICE], following
            )
            merged_aggs[name] = _MERGES[kind](F.col(name), F.col(f"other_{name}"))
    if not is_sliced:
        return df.withColumns(local_aggs)
    slice_totals = (
        df.filter(F.col(SLICE).isNotNull())
        .groupBy(*partition_keys)
        .agg(*slice_aggs)
        .withColumns(cross_slice_aggs)
    )
    joined = df.join(
        slice_totals.select(*partition_keys, *cross_slice_aggs), partition_keys, "left"
    )
    return (
        joined.withColumns(local_aggs).withColumns(merged_aggs).drop(*cross_slice_aggs)
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding ``columns`` from the adjacent rows of the same key.

    Only the first and last row of each slice go through a window over the whole key.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    with_adjacent = df.withColumns(
        {SLICE: slice_expr, "own": F.struct(*columns)}
    ).withColumns(
        {
            "previous": F.lag("own").over(slice_window),
            "next": F.lead("own").over(slice_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    key_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_rows = with_adjacent.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag("own").over(key_window)),
            "next": F.coalesce("next", F.lead("own").over(key_window)),
        }
    )
    return with_adjacent.filter(~is_boundary).unionByName(boundary_rows).drop("own")


def with_recent_previous(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], lookback_s: int
) -> DataFrame:
    """Add ``previous``: ``timestamp`` and ``columns`` of the key's preceding row, if at most ``lookback_s`` older.

    Rows are sliced by day. The last ``lookback_s`` seconds of each day are copied into the next, so one pass is enough.
    """
    timestamp = F.col("timestamp")
    day = epoch_day(timestamp)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(timestamp)
    return (
        df.withColumn(
            SLICE, F.explode(F.sequence(day, epoch_day(timestamp + lookback_s)))
        )
        .withColumn("previous", F.lag(F.struct(timestamp, *columns)).over(slice_window))
        .filter(F.col(SLICE) == day)
        .withColumn(
            "previous",
            F.when(
                timestamp - F.col("previous.timestamp") <= lookback_s, F.col("previous")
            ),
        )
    )


def group_consecutive_states(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_column: str,
    **measures: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``state_column`` into one row (gaps and islands).

    The input must be sliced. Each measure pairs an aggregate expression with the function that merges its partial results.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    previous_state = F.lag(state_column).over(slice_window)
    next_state = F.lead(state_column).over(slice_window)
    partial_groups = (
        df.withColumns(
            {
                "opens": previous_state.isNull(),
                "closes": next_state.isNull(),
                "turns": previous_state != F.col(state_column),
            }
        )
        .withColumn(
            "piece",
            F.count_if("turns").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, SLICE, "piece", state_column)
        .agg(
            F.bool_or("opens").alias("opens"),
            F.bool_or("closes").alias("closes"),
            *(measure.alias(name) for name, (measure, _) in measures.items()),
        )
    )
    # Groups at a slice boundary share one window partition per key for merging; interior groups are already complete.
    merge_window = Window.partitionBy(*keys, "lane").orderBy(SLICE, "piece")
    return (
        partial_groups.withColumn(
            "lane", F.when(~F.col("opens") & ~F.col("closes"), F.col(SLICE))
        )
        .withColumn(
            "begins",
            ~(
                F.col("opens")
                & F.lag(state_column).over(merge_window).eqNullSafe(F.col(state_column))
            ),
        )
        .withColumn("stretch", F.count_if("begins").over(merge_window))
        .groupBy(*keys, "lane", "stretch", state_column)
        .agg(*(merge(name).alias(name) for name, (_, merge) in measures.items()))
        .drop("lane", "stretch")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: int | Column,
    **measures: Column,
) -> DataFrame:
    """Merge each key's time intervals that overlap or are less than ``gap`` apart.

    Callers pre-aggregate their events to one interval per ``gap``-sized bucket, so a key's row count is
    bounded by the time range covered, regardless of report volume.
    """
    key_window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("apart", F.col(start) - previous_max_end >= gap)
        .withColumn(
            "span",
            F.count_if("apart").over(
                key_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "span")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .drop("span")
    )
