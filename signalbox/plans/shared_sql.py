"""CTEs and SQL expression builders shared by the DuckDB queries.

The queries favour simplicity over performance, using windows over entire keys and no spatial grids, so that they
provide an independent check of the Spark queries.
"""

VALID_REPORTS_CTE = """valid AS (
    SELECT DISTINCT * FROM vehicle_reports
    WHERE train_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)"""

LATEST_ARRIVAL_ORDER = "msg_offset DESC, entity_pos DESC"
PLAUSIBLE_TIME_FILTER = "timestamp > 0 AND timestamp < 4294967296"

PLAUSIBLE_REPORTS_CTE = f"""plausible AS (
    SELECT * FROM vehicle_reports
    WHERE train_id IS NOT NULL AND {PLAUSIBLE_TIME_FILTER} AND abs(latitude) <= 90 AND abs(longitude) <= 180)"""

FIXES_CTE = f"""{PLAUSIBLE_REPORTS_CTE}, fixes AS (
    SELECT * FROM plausible
    QUALIFY row_number() OVER (PARTITION BY train_id, timestamp ORDER BY {LATEST_ARRIVAL_ORDER}) = 1)"""

RUNS_CTE = f"{FIXES_CTE}, runs AS (SELECT * FROM fixes WHERE trip_id IS NOT NULL AND start_date IS NOT NULL)"

LOCATED_STOPS_CTE = "located AS (SELECT * FROM stops WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180)"

TIMEZONES_CTE = """zones AS (
    SELECT feed_id, agency_timezone AS zone FROM agencies
    WHERE agency_timezone IN (SELECT name FROM pg_timezone_names()))"""

SERVICE_DATES_CTE = """weekly AS (
    SELECT feed_id, service_id, day::DATE AS service_date
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM calendars)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1),
service_dates AS (
    (FROM weekly UNION SELECT feed_id, service_id, date FROM calendar_dates WHERE exception_type = 1)
    EXCEPT SELECT feed_id, service_id, date FROM calendar_dates WHERE exception_type = 2)"""


def line(route_id: str = "route_id") -> str:
    """Return SQL that extracts the line ID: the route ID up to its second hyphen, if any."""
    return f"regexp_extract({route_id}, '^[^-]*(-[^-]*)?')"


LINES_CTE = f"""lines AS (
    SELECT route_id, feed_id, {line()} AS line_id,
           coalesce(route_short_name, route_long_name) AS route_name, route_color
    FROM routes)"""


def round_half_up_sql(column: str, scale: int) -> str:
    """Return SQL that rounds half up, casting via a string so ties depend on decimal digits, not the binary value."""
    return f"coalesce(round(TRY_CAST({column}::VARCHAR AS DECIMAL(38, 20)), {scale})::VARCHAR::DOUBLE, {column})"


ROUNDED_POSITION_SQL = (
    f"{round_half_up_sql('latitude', 6)} AS latitude, {round_half_up_sql('longitude', 6)} AS longitude, "
    f"{round_half_up_sql('bearing', 2)} AS bearing"
)
STORED_COLUMNS_SQL = (
    f"train_id, {ROUNDED_POSITION_SQL}, timestamp, trip_id, start_time, "
    "date_trunc('millisecond', proctime) AS processing_time"
)


def seconds(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to whole epoch seconds."""
    return f"(epoch_us(date_trunc('second', {timestamp})) // 1000000)"


def utc_date_sql(epoch_s: str = "timestamp") -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"make_timestamp({epoch_s} * 1000000)::DATE"


def wall_clock(timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to local time in the row's ``zone``."""
    return f"timezone(coalesce(zone, 'UTC'), timezone('UTC', {timestamp}))"


def day_start(date: str = "service_date") -> str:
    """Return SQL for the service day's start in epoch seconds: 12 hours before noon in the row's ``zone``."""
    return f"(epoch(timezone(coalesce(zone, 'UTC'), {date} + INTERVAL 12 HOUR))::BIGINT - 43200)"


def time_to_seconds_sql(expr: str) -> str:
    """Return SQL that parses an ``H:mm:ss`` timetable time into seconds, or null if invalid."""
    hours, minutes, secs = (
        f"TRY_CAST(split_part({expr}, ':', {part}) AS INT)" for part in (1, 2, 3)
    )
    is_valid = f"regexp_full_match({expr}, '[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9]')"
    return f"CASE WHEN {is_valid} THEN {hours} * 3600 + {minutes} * 60 + {secs} END"


STOP_TIMES_CTE = f"""calls AS (
    SELECT *, {time_to_seconds_sql("arrival_time")} AS arrival_s, {time_to_seconds_sql("departure_time")} AS departure_s
    FROM stop_times)"""


def try_cast_double(expr: str) -> str:
    """Return SQL that casts a string to a double, or null if invalid."""
    number_pattern = (
        "(?i) *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|-?infinity) *"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def try_cast_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that casts a string to an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({expr}) AS {data_type}) END"


def try_cast_date(expr: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` string into a date, or null if invalid."""
    is_valid = f"regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_strptime({expr}, '%Y%m%d')::DATE END"


def metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance between two points, in metres."""
    return (
        f"(2 * 6371000 * asin(sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"
    )


STOP_DISTANCE_M = metres("latitude", "longitude", "stop_lat", "stop_lon")


def near_stop_condition(radius_m: int) -> str:
    """Return a stop proximity join condition; the latitude prefilter only avoids computing every pair's distance."""
    lat_margin = radius_m / 100_000
    return f"latitude BETWEEN stop_lat - {lat_margin} AND stop_lat + {lat_margin} AND {STOP_DISTANCE_M} <= {radius_m}"


def scalar(path: str) -> str:
    """Return SQL that extracts the JSON scalar at ``path`` in the row's ``entity`` as a string."""
    return f"CASE WHEN json_type(entity, '$.{path}') NOT IN ('OBJECT', 'ARRAY') THEN entity ->> '$.{path}' END"


ENTITY_LISTS_CTE = """documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM feed_messages),
candidates AS (
    SELECT *, if(json_type(document) = 'OBJECT', document -> '$.content', document) AS body FROM documents),
lists AS (
    SELECT *, CASE WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
                   THEN json_extract(body, '$[*]') END AS members
    FROM candidates)"""

ENTITIES_CTE = f"""{ENTITY_LISTS_CTE}, entities AS (
    SELECT msg_offset, (generate_subscripts(members, 1) - 1)::INT AS entity_pos, unnest(members) AS entity, proctime
    FROM lists)"""

PARSED_REPORTS_CTE = f"""{ENTITIES_CTE}, parsed AS (
    SELECT msg_offset, entity_pos,
           {scalar("id")} AS record_id,
           {scalar("vehicle.vehicle.id")} AS train_id,
           {scalar("vehicle.trip.tripId")} AS trip_id,
           {scalar("vehicle.trip.routeId")} AS route_id,
           {try_cast_double(scalar("vehicle.position.latitude"))} AS latitude,
           {try_cast_double(scalar("vehicle.position.longitude"))} AS longitude,
           {try_cast_double(scalar("vehicle.position.bearing"))} AS bearing,
           {try_cast_integer(scalar("vehicle.timestamp"))} AS timestamp,
           {scalar("vehicle.trip.startTime")} AS start_time,
           {scalar("vehicle.trip.startDate")} AS start_date,
           proctime
    FROM entities),
placed AS (SELECT * FROM parsed WHERE train_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)"""
