"""DuckDB reference SQL for the line activity queries."""

from signalbox.plans.shared_sql import (
    FIXES_CTE,
    LINES_CTE,
    PLAUSIBLE_TIME_FILTER,
    VALID_REPORTS_CTE,
    TIMEZONES_CTE,
    line,
    seconds,
    utc_date_sql,
    wall_clock,
)

ROUTE_ENRICH = f"""
WITH {VALID_REPORTS_CTE}, {LINES_CTE},
chosen AS (
    SELECT msg_offset, entity_pos, train_id, own.route_id IS NOT NULL AS direct,
           coalesce(own.route_id, trips.route_id) AS wanted
    FROM valid LEFT JOIN routes own USING (route_id) LEFT JOIN trips USING (trip_id))
SELECT msg_offset, entity_pos, train_id,
       CASE WHEN direct THEN 'route' WHEN route_id IS NOT NULL THEN 'trip' ELSE 'none' END AS matched_by, lines.*
FROM chosen LEFT JOIN lines ON wanted = route_id
"""

LINE_ACTIVITY = f"""
WITH {VALID_REPORTS_CTE}, {LINES_CTE},
counted AS (
    SELECT feed_id, line_id, timestamp // 900 * 900 AS window_start, count(DISTINCT train_id) AS trains,
           count(DISTINCT (train_id, timestamp)) AS reports
    FROM valid JOIN lines USING (route_id) WHERE {PLAUSIBLE_TIME_FILTER} GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY feed_id, window_start ORDER BY trains DESC))::INT AS line_rank FROM counted
"""

LINE_ACTIVITY_STREAM = f"""
WITH {VALID_REPORTS_CTE}, {LINES_CTE},
windowed AS (
    SELECT *, timestamp // 300 * 300 - unnest([0, 300, 600]) AS window_start
    FROM valid JOIN lines USING (route_id)
    WHERE timestamp BETWEEN {seconds("proctime")} - 600 AND {seconds("proctime")} + 600)
SELECT feed_id, line_id, window_start, count(DISTINCT train_id) AS trains,
       count(DISTINCT (train_id, timestamp)) AS reports
FROM windowed GROUP BY ALL
"""

BUSY_HOURS_PROFILE = f"""
WITH {VALID_REPORTS_CTE}, {LINES_CTE}, {TIMEZONES_CTE},
clocked AS (
    SELECT *, {wall_clock("make_timestamp(timestamp * 1000000)")} AS moment
    FROM valid JOIN lines USING (route_id) LEFT JOIN zones USING (feed_id) WHERE {PLAUSIBLE_TIME_FILTER}),
hourly AS (
    SELECT feed_id, line_id, date_trunc('hour', moment) AS hour_start, count(DISTINCT train_id) AS trains
    FROM clocked GROUP BY ALL),
typical AS (
    SELECT feed_id, line_id, if(isodow(hour_start) >= 6, 'weekend', 'weekday') AS day_type,
           hour(hour_start)::INT AS local_hour, count(*) AS days, avg(trains) AS mean_trains,
           max(trains) AS max_trains
    FROM hourly GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY feed_id, line_id, day_type ORDER BY mean_trains DESC))::INT AS busy_rank
FROM typical
"""

NETWORK_ACTIVITY_ROLLUP = f"""
WITH {FIXES_CTE}, {LINES_CTE},
per_line AS (
    SELECT {utc_date_sql()} AS report_date, 'line' AS grain, coalesce(feed_id, '(none)') AS feed_id,
           coalesce(line_id, '(none)') AS line_id, train_id, trip_id
    FROM fixes LEFT JOIN lines USING (route_id)),
grains AS (
    FROM per_line
    UNION ALL SELECT * REPLACE ('feed' AS grain, '(all)' AS line_id) FROM per_line
    UNION ALL SELECT * REPLACE ('total' AS grain, '(all)' AS feed_id, '(all)' AS line_id) FROM per_line)
SELECT report_date, grain, feed_id, line_id, count(*) AS fixes, count(DISTINCT train_id) AS trains,
       count(DISTINCT trip_id) AS trips
FROM grains GROUP BY ALL
"""

LINE_HEADWAYS = f"""
WITH {FIXES_CTE},
departed AS (
    SELECT {line("trips.route_id")} AS line_id, direction_id, start_date, trip_id, min(timestamp) AS left_at
    FROM fixes JOIN trips USING (trip_id)
    WHERE start_date IS NOT NULL AND trips.route_id IS NOT NULL AND direction_id IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT *, left_at - lag(left_at) OVER (PARTITION BY line_id, direction_id, start_date ORDER BY left_at) AS gap
    FROM departed)
SELECT line_id, direction_id, start_date, count(*) AS departures, avg(gap) AS mean_headway_s,
       max(gap) AS max_headway_s, count(*) FILTER (gap < 180) AS bunched,
       sum(gap::DOUBLE * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s
FROM gaps GROUP BY ALL HAVING count(*) >= 2
"""
