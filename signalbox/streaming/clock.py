"""The stream clock: the latest arrival time seen by a stream.

Measuring age against the data rather than the wall clock makes a replay produce the same result as the live run.
The clock is stored in the table properties as an ISO string, which sorts chronologically.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.sources.versioned import VersionedTable


def advance_clock(
    table: VersionedTable, batch_df: DataFrame, arrival_col: str = "proctime"
) -> str | None:
    """Return the later of the table's stored clock and the batch's maximum ``arrival_col`` value."""
    timestamps = (
        table.properties().get("clock"),
        batch_df.agg(F.max(arrival_col).cast("string")).first()[0],
    )
    return max(filter(None, timestamps), default=None)


def clock_to_timestamp(clock: str | None) -> Column:
    """Convert the clock to a ``timestamp_ntz`` literal, which is null until the first row arrives."""
    return F.lit(clock).cast("timestamp_ntz")


def clock_to_epoch_seconds(clock: str) -> int:
    """Convert the clock to epoch seconds, rounding down."""
    return (dt.datetime.fromisoformat(clock) - dt.datetime(1970, 1, 1)) // dt.timedelta(
        seconds=1
    )
