"""DuckDB SQL for the timetable queries."""

from signalbox.plans.shared_sql import (
    STOP_TIMES_CTE,
    LINES_CTE,
    SERVICE_DATES_CTE,
    TIMEZONES_CTE,
    day_start,
    line,
)

STATIC_INTEGRITY_CHECK = f"""
WITH {STOP_TIMES_CTE},
offending (rule_name, feed_id, row_id) AS (
    SELECT 'unknown_agency', feed_id, route_id FROM routes ANTI JOIN agencies USING (feed_id, agency_id)
    UNION ALL SELECT 'bad_color', feed_id, route_id FROM routes
    WHERE NOT regexp_full_match(route_color, '[0-9a-fA-F]{{6}}')
    UNION ALL SELECT 'bad_location', feed_id, stop_id FROM stops
    WHERE (abs(stop_lat) <= 90 AND abs(stop_lon) <= 180) IS NOT TRUE
    UNION ALL SELECT 'unused_stop', feed_id, stop_id FROM stops ANTI JOIN calls USING (feed_id, stop_id)
    UNION ALL SELECT 'bad_range', feed_id, service_id FROM calendars WHERE (start_date <= end_date) IS NOT TRUE
    UNION ALL SELECT 'unknown_route', feed_id, trip_id FROM trips ANTI JOIN routes USING (feed_id, route_id)
    UNION ALL SELECT 'unknown_service', feed_id, trip_id
    FROM trips ANTI JOIN calendars USING (feed_id, service_id) ANTI JOIN calendar_dates USING (feed_id, service_id)
    UNION ALL SELECT 'no_calls', feed_id, trip_id FROM trips ANTI JOIN calls USING (feed_id, trip_id)
    UNION ALL SELECT 'unknown_trip', feed_id, trip_id FROM calls ANTI JOIN trips USING (feed_id, trip_id)
    UNION ALL SELECT 'unknown_stop', feed_id, trip_id FROM calls ANTI JOIN stops USING (feed_id, stop_id)
    UNION ALL SELECT 'time_reversed', feed_id, trip_id FROM calls
    QUALIFY arrival_s < lag(departure_s) OVER (PARTITION BY trip_id ORDER BY stop_sequence))
SELECT *, count(*) AS offences FROM offending GROUP BY ALL
"""

SERVICE_DAYS = f"""
WITH {SERVICE_DATES_CTE}
SELECT feed_id, service_id, service_date, coalesce(origin, 'added') AS origin
FROM service_dates LEFT JOIN (SELECT *, 'calendar' AS origin FROM weekly) USING (feed_id, service_id, service_date)
"""

LINE_CATALOG = f"""
WITH {LINES_CTE},
voted AS (
    SELECT *, count(route_name) OVER (PARTITION BY feed_id, line_id, route_name) AS name_votes,
           count(route_color) OVER (PARTITION BY feed_id, line_id, route_color) AS color_votes,
           (SELECT count(*) FROM trips WHERE trips.route_id = lines.route_id) AS route_trips
    FROM lines)
SELECT feed_id, line_id, count(*) AS variants, first(route_name ORDER BY name_votes DESC, route_name) AS line_name,
       first(route_color ORDER BY color_votes DESC, route_color) AS line_color, agency_name,
       sum(route_trips)::BIGINT AS trips
FROM voted LEFT JOIN agencies USING (feed_id) GROUP BY ALL
"""

SCHEDULED_LINE_FREQUENCY = f"""
WITH {STOP_TIMES_CTE}, {SERVICE_DATES_CTE},
starts AS (
    SELECT trip_id, departure_s FROM calls QUALIFY stop_sequence = min(stop_sequence) OVER (PARTITION BY trip_id))
SELECT feed_id, {line()} AS line_id, service_date, departure_s // 3600 AS start_hour, count(*) AS trips
FROM trips JOIN starts USING (trip_id) JOIN service_dates USING (feed_id, service_id)
WHERE route_id IS NOT NULL AND departure_s IS NOT NULL GROUP BY ALL
"""

PLANNED_PEAK_FLEET = f"""
WITH {STOP_TIMES_CTE}, {SERVICE_DATES_CTE},
spans AS (SELECT trip_id, min(departure_s) AS start_s, max(arrival_s) AS end_s FROM calls GROUP BY trip_id),
planned AS (
    SELECT feed_id, {line()} AS line_id, service_date, trip_id, start_s, end_s
    FROM trips JOIN spans USING (trip_id) JOIN service_dates USING (feed_id, service_id) WHERE start_s < end_s),
at_starts AS (
    SELECT feed_id, line_id, service_date, a.trip_id, a.start_s, count(*) AS running
    FROM planned a JOIN planned b USING (feed_id, line_id, service_date)
    WHERE b.start_s <= a.start_s AND a.start_s < b.end_s GROUP BY ALL)
SELECT feed_id, line_id, service_date, max(running) AS peak_trains,
       first(start_s ORDER BY running DESC, start_s) AS peak_from_s
FROM at_starts GROUP BY ALL
"""

NEXT_DEPARTURES = f"""
WITH {STOP_TIMES_CTE}, {SERVICE_DATES_CTE}, {TIMEZONES_CTE},
onward AS (
    SELECT * EXCLUDE (feed_id) FROM calls QUALIFY stop_sequence < max(stop_sequence) OVER (PARTITION BY trip_id)),
departures AS (
    SELECT *, {day_start()} + departure_s AS departs_at
    FROM onward JOIN trips USING (trip_id) JOIN service_dates USING (feed_id, service_id)
         LEFT JOIN zones USING (feed_id))
SELECT feed_id, stop_id, (row_number() OVER board)::INT AS place, trip_id, service_date, departs_at, trip_headsign
FROM departures
WHERE stop_id IS NOT NULL AND departs_at - epoch(TIMESTAMP '2025-04-04 14:00:00') BETWEEN 0 AND 86400
WINDOW board AS (PARTITION BY feed_id, stop_id ORDER BY departs_at, trip_id, service_date, stop_sequence)
QUALIFY place <= 3
"""
