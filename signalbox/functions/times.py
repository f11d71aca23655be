"""Conversions between epoch seconds, UTC TIMESTAMP_NTZ values and a feed's local time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_SECONDS_RANGE = (-62135596800, 253402300799)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_to(seconds: Column, step: int | Column) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return seconds - F.pmod(seconds, step)


def ceil_to(seconds: Column, step: int) -> Column:
    """Round ``seconds`` up to a multiple of ``step``."""
    return floor_to(seconds + (step - 1), step)


def interval(seconds: Column | int) -> Column:
    """Convert whole seconds to an interval."""
    return F.lit(seconds) * F.expr("INTERVAL '1' SECOND")


def start_of_day(ts: Column) -> Column:
    """Return the start of the day for a date or TIMESTAMP_NTZ."""
    return ts.cast("date").cast("timestamp_ntz")


def second_of_day(ts: Column) -> Column:
    """Return the whole seconds since midnight for a TIMESTAMP_NTZ."""
    return (ts - start_of_day(ts)).cast("bigint")


def to_epoch_seconds(ts: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch seconds, dropping fractional seconds."""
    return F.unix_date(ts.cast("date")).cast("bigint") * DAY_S + second_of_day(ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC TIMESTAMP_NTZ."""
    return _epoch() + interval(seconds)


def to_utc_ntz(ts: Column) -> Column:
    """Convert a standard Spark timestamp (TIMESTAMP_LTZ) to a UTC TIMESTAMP_NTZ."""
    return _epoch() + F.unix_micros(ts) * F.expr("INTERVAL '0.000001' SECOND")


def micros_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the microseconds elapsed between two TIMESTAMP_NTZ values."""
    return ((end_ts - start_ts).cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def truncate_to_millis(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to milliseconds. Avoids ``date_trunc``, which converts via the session time zone."""
    millis = ((ts - start_of_day(ts)) * 1000).cast("bigint")
    return start_of_day(ts) + millis * F.expr("INTERVAL '0.001' SECOND")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return start_of_day(ts) + interval(F.hour(ts) * HOUR_S)


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return F.floor(seconds / DAY_S)


def epoch_hour(seconds: Column) -> Column:
    """Convert epoch seconds to whole hours since 1970-01-01 00:00."""
    return F.floor(seconds / HOUR_S)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    return F.when(
        seconds.between(*_EPOCH_SECONDS_RANGE),
        F.date_from_unix_date(epoch_day(seconds).try_cast("int")),
    )


def to_local_time(ts: Column, time_zone: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to wall-clock time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), time_zone, ts)


def service_day_start(service_date: Column, time_zone: Column) -> Column:
    """Return the start of the GTFS service day (local noon minus 12 hours) in epoch seconds.

    This is local midnight, except on daylight saving time transition days.
    """
    noon = start_of_day(service_date) + interval(12 * HOUR_S)
    return (
        to_epoch_seconds(F.convert_timezone(time_zone, F.lit("UTC"), noon))
        - 12 * HOUR_S
    )


def format_heartbeat_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, omitting the fraction when it is zero."""
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
