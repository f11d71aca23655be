"""The polling schedule, which divides each day into slots with one expected poll per feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    floor_to,
    interval,
    start_of_day,
    second_of_day,
)

# Monday to Friday: every 2 minutes from 05:00 until midnight. Saturday and Sunday: every 5 minutes all day.
WEEKDAY_START_S = 5 * HOUR_S
WEEKDAY_PERIOD_S = 2 * MINUTE_S
WEEKEND_START_S = 0
WEEKEND_PERIOD_S = 5 * MINUTE_S


def is_weekend(date: Column) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5


def _get_start_and_period(date: Column) -> tuple[Column, Column]:
    weekend = is_weekend(date)
    return (
        F.when(weekend, WEEKEND_START_S).otherwise(WEEKDAY_START_S),
        F.when(weekend, WEEKEND_PERIOD_S).otherwise(WEEKDAY_PERIOD_S),
    )


def count_daily_slots(date: Column) -> Column:
    """Return the number of polling slots on the given date."""
    start_s, period_s = _get_start_and_period(date)
    return ((DAY_S - start_s) / period_s).cast("int")


def slot_number(ts: Column) -> Column:
    """Return a wall-clock time's zero-based slot index within its day, or null outside polling hours."""
    start_s, period_s = _get_start_and_period(ts.cast("date"))
    time_of_day_s = second_of_day(ts)
    return F.when(
        time_of_day_s >= start_s,
        F.floor((time_of_day_s - start_s) / period_s).cast("int"),
    )


def slot_start(ts: Column) -> Column:
    """Return the start of the slot containing a wall-clock time, or null outside polling hours."""
    start_s, period_s = _get_start_and_period(ts.cast("date"))
    time_of_day_s = second_of_day(ts)
    return F.when(
        time_of_day_s >= start_s,
        start_of_day(ts) + interval(floor_to(time_of_day_s, period_s)),
    )
