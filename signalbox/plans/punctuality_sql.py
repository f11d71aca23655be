"""DuckDB SQL for the punctuality queries, which compare observed train runs with the timetable."""

from signalbox.plans.shared_sql import (
    STOP_TIMES_CTE,
    LOCATED_STOPS_CTE,
    RUNS_CTE,
    SERVICE_DATES_CTE,
    STOP_DISTANCE_M,
    TIMEZONES_CTE,
    try_cast_date,
    day_start,
    time_to_seconds_sql,
    line,
)

_AT_CALLS = f"""{RUNS_CTE}, {STOP_TIMES_CTE}, {LOCATED_STOPS_CTE}, {TIMEZONES_CTE}, at_calls AS (
    SELECT *, {try_cast_date("start_date")} AS service_date
    FROM runs JOIN calls USING (trip_id) JOIN located USING (feed_id, stop_id) WHERE {STOP_DISTANCE_M} <= 200)"""

ARRIVAL_DELAYS = f"""
WITH {_AT_CALLS},
seen AS (
    SELECT trip_id, service_date, stop_sequence, feed_id, stop_id, {day_start()} + arrival_s AS planned_at,
           min(timestamp) AS observed_at
    FROM at_calls LEFT JOIN zones USING (feed_id) GROUP BY ALL)
SELECT *, observed_at - planned_at AS delay_s FROM seen WHERE planned_at IS NOT NULL
"""

LINE_PUNCTUALITY = f"""
WITH {_AT_CALLS},
last_calls AS (SELECT trip_id, max(stop_sequence) AS stop_sequence FROM stop_times GROUP BY trip_id),
arrived AS (
    SELECT trip_id, service_date, arrival_s, min(timestamp) AS observed_at
    FROM at_calls JOIN last_calls USING (trip_id, stop_sequence) GROUP BY ALL),
delayed AS (
    SELECT {line()} AS line_id, service_date, observed_at - {day_start()} - arrival_s AS delay_s
    FROM arrived JOIN trips USING (trip_id) LEFT JOIN zones USING (feed_id))
SELECT line_id, service_date, count(*) AS arrivals, count(*) FILTER (delay_s < 300) AS on_time,
       on_time / arrivals AS on_time_share, avg(delay_s) AS mean_delay_s
FROM delayed WHERE line_id IS NOT NULL AND delay_s IS NOT NULL GROUP BY line_id, service_date
"""

_FLAGGED_TRIPS = f"""{SERVICE_DATES_CTE}, checked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM vehicle_reports r
        WHERE r.trip_id = trips.trip_id AND r.start_date = strftime(service_date, '%Y%m%d')) AS heard
    FROM trips JOIN service_dates USING (feed_id, service_id)
    WHERE service_date > (SELECT min(proctime)::DATE FROM vehicle_reports)
      AND service_date < (SELECT max(proctime)::DATE FROM vehicle_reports))"""

MISSED_TRIPS = f"""
WITH {_FLAGGED_TRIPS} SELECT trip_id, service_date, feed_id, route_id, service_id FROM checked WHERE NOT heard
"""

SERVICE_DELIVERY = f"""
WITH {_FLAGGED_TRIPS}
SELECT feed_id, {line()} AS line_id, service_date, count(*) AS planned, count(*) FILTER (heard) AS reported,
       avg(heard::INT) AS delivered_share
FROM checked WHERE route_id IS NOT NULL GROUP BY ALL
"""

RECOVERED_TRIP_IDS = f"""
WITH {STOP_TIMES_CTE}, {SERVICE_DATES_CTE},
lost AS (
    SELECT DISTINCT *, {try_cast_date("start_date")} AS service_date, {time_to_seconds_sql("start_time")} AS departure_s
    FROM vehicle_reports ANTI JOIN trips USING (trip_id)),
starts AS (
    SELECT trip_id, departure_s FROM calls QUALIFY stop_sequence = min(stop_sequence) OVER (PARTITION BY trip_id)),
planned AS (FROM trips JOIN starts USING (trip_id) JOIN service_dates USING (feed_id, service_id))
SELECT msg_offset, entity_pos, train_id, lost.trip_id, service_date, min(planned.trip_id) AS planned_trip_id
FROM lost JOIN planned USING (route_id, departure_s, service_date) GROUP BY ALL HAVING count(*) = 1
"""

SEGMENT_TRAVEL_TIMES = f"""
WITH {_AT_CALLS},
stays AS (
    SELECT train_id, trip_id, start_date, stop_sequence, feed_id, stop_id,
           min(timestamp) AS came, max(timestamp) AS went
    FROM at_calls GROUP BY ALL),
numbered AS (
    SELECT trip_id, stop_sequence, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS call_no
    FROM stop_times),
ordered AS (SELECT * FROM stays JOIN numbered USING (trip_id, stop_sequence)),
gathered AS (
    SELECT a.feed_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, count(*) AS samples,
           list_sort(list(b.came - a.went)) AS times
    FROM ordered a JOIN ordered b USING (train_id, trip_id, start_date)
    WHERE b.call_no = a.call_no + 1 AND b.came > a.went GROUP BY ALL)
SELECT * EXCLUDE (times), times[(samples + 1) // 2] AS median_s, times[(9 * samples + 9) // 10] AS p90_s,
       times[samples] AS max_s
FROM gathered
"""

CONNECTION_RELIABILITY = f"""
WITH {_AT_CALLS},
ends AS (SELECT trip_id, min(stop_sequence) AS first_call, max(stop_sequence) AS last_call FROM calls GROUP BY ALL),
visits AS (
    SELECT trip_id, stop_sequence, start_date, seen.feed_id, stop_id, arrival_s, departure_s, first_call, last_call,
           {line("trips.route_id")} AS line_id, min(timestamp) AS came_at, max(timestamp) AS left_at
    FROM at_calls seen JOIN trips USING (trip_id) JOIN ends USING (trip_id) GROUP BY ALL)
SELECT feed_id, stop_id, a.line_id AS from_line_id, b.line_id AS to_line_id, count(*) AS connections,
       count(*) FILTER (b.left_at - a.came_at >= 120) AS held, held / connections AS held_share
FROM visits a JOIN visits b USING (feed_id, stop_id, start_date)
WHERE a.line_id <> b.line_id AND a.stop_sequence > a.first_call AND b.stop_sequence < b.last_call
  AND b.departure_s - a.arrival_s BETWEEN 120 AND 900
GROUP BY feed_id, stop_id, a.line_id, b.line_id
"""
