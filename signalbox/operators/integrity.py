"""Referential integrity and data quality checks for the timetable tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.geo import has_valid_coordinates, stop_position
from signalbox.operators.timetable import with_adjacent_calls, with_call_seconds


def _lookup_foreign_keys(rows: DataFrame, **targets: DataFrame) -> DataFrame:
    """Add a ``found_<column>`` flag per id column: true if the target table has that id in the same feed, else null."""
    for column, target in targets.items():
        target_ids = (
            target.select("feed_id", column)
            .distinct()
            .withColumn(f"found_{column}", F.lit(True))
        )
        rows = rows.join(target_ids, ["feed_id", column], "left")
    return rows


def _not_found(column: str) -> Column:
    return F.col(f"found_{column}").isNull()


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _collect_violations(rows: DataFrame, id_column: str, **rules: Column) -> DataFrame:
    violated_rule = F.explode(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return rows.select(
        violated_rule.alias("rule_name"), "feed_id", F.col(id_column).alias("row_id")
    )


def count_integrity_violations(
    agencies: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    calendars: DataFrame,
    calendar_dates: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
) -> DataFrame:
    """Count violating rows per rule, feed and id. A null id is treated as unknown."""
    services = calendars.select("feed_id", "service_id").union(
        calendar_dates.select("feed_id", "service_id")
    )
    call_times = with_call_seconds(stop_times).select(
        "trip_id", "feed_id", "stop_sequence", "arrival_s", "departure_s"
    )
    checks = [
        _collect_violations(
            _lookup_foreign_keys(routes, agency_id=agencies),
            "route_id",
            unknown_agency=_not_found("agency_id"),
            bad_color=~F.col("route_color").rlike(r"^[0-9A-Fa-f]{6}\z"),
        ),
        _collect_violations(
            _lookup_foreign_keys(stops, stop_id=stop_times),
            "stop_id",
            bad_location=_fails(has_valid_coordinates(stop_position())),
            unused_stop=_not_found("stop_id"),
        ),
        _collect_violations(
            calendars,
            "service_id",
            bad_range=_fails(F.col("start_date") <= F.col("end_date")),
        ),
        _collect_violations(
            _lookup_foreign_keys(
                trips, route_id=routes, service_id=services, trip_id=stop_times
            ),
            "trip_id",
            unknown_route=_not_found("route_id"),
            unknown_service=_not_found("service_id"),
            no_calls=_not_found("trip_id"),
        ),
        _collect_violations(
            _lookup_foreign_keys(stop_times, trip_id=trips, stop_id=stops),
            "trip_id",
            unknown_trip=_not_found("trip_id"),
            unknown_stop=_not_found("stop_id"),
        ),
        _collect_violations(
            with_adjacent_calls(call_times, ["departure_s"]),
            "trip_id",
            time_reversed=F.col("arrival_s") < F.col("previous.departure_s"),
        ),
    ]
    violations = reduce(DataFrame.union, checks).filter(F.col("rule_name").isNotNull())
    return violations.groupBy("rule_name", "feed_id", "row_id").agg(
        F.count("*").alias("offences")
    )
