"""Find the hours a batch affects. Tables and logs are partitioned by hour, so other partitions can be pruned."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import HOUR_S, epoch_hour


def get_hourly_ranges(df: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the minimum and maximum ``timestamp`` for each epoch hour present in ``df``."""
    bounds = df.groupBy(epoch_hour(F.col("timestamp"))).agg(
        F.min("timestamp"), F.max("timestamp")
    )
    return {hour: (min_ts, max_ts) for hour, min_ts, max_ts in bounds.collect()}


def get_overlapping_hours(
    ranges: Iterable[tuple[int, int]], before_s: int, after_s: int
) -> list[int]:
    """Return the epoch hours that overlap the epoch-second ``ranges``, padded by ``before_s`` and ``after_s``."""
    hour_ranges = (
        range((min_ts - before_s) // HOUR_S, (max_ts + after_s) // HOUR_S + 1)
        for min_ts, max_ts in ranges
    )
    return sorted(set().union(*hour_ranges))
