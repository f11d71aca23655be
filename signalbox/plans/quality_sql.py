"""DuckDB SQL for the vehicle report data quality queries."""

from signalbox.plans.shared_sql import (
    LATEST_ARRIVAL_ORDER,
    VALID_REPORTS_CTE,
    line,
    seconds,
)

REPORT_QUALITY_DAILY = f"""
WITH once AS (SELECT *, count(*) AS copies FROM vehicle_reports GROUP BY ALL),
lagged AS (SELECT *, CASE WHEN timestamp > 0 THEN {seconds("proctime")} - timestamp END AS lag_s FROM once)
SELECT proctime::DATE AS arrival_date, coalesce({line()}, '(none)') AS line_id, count(*) AS reports,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) - count(train_id) AS no_train,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_position,
       count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL AND (
           isnan(latitude) OR isnan(longitude) OR abs(latitude) > 90 OR abs(longitude) > 180
           OR (latitude = 0 AND longitude = 0))) AS bad_position,
       count(*) - count(lag_s) AS no_time, count(*) FILTER (lag_s > 600) AS late, count(*) FILTER (lag_s < 0) AS ahead
FROM lagged GROUP BY ALL
"""

TRAIN_ID_CONFLICTS = f"""
WITH {VALID_REPORTS_CTE},
counted AS (
    SELECT *, count(DISTINCT trip_id) OVER (PARTITION BY train_id, msg_offset) AS trips,
           count(DISTINCT (latitude, longitude)) OVER (PARTITION BY train_id, timestamp) AS places
    FROM valid)
SELECT train_id, count(*) AS reports, max(trips) AS max_trips,
       count(DISTINCT msg_offset) FILTER (trips >= 2) AS shared_messages,
       count(DISTINCT timestamp) FILTER (places >= 2) AS clashing_times
FROM counted GROUP BY train_id HAVING shared_messages > 0 OR clashing_times > 0
"""

UNKNOWN_REFERENCES = """
WITH once AS (SELECT DISTINCT * FROM vehicle_reports),
problems AS (
    SELECT 'unknown_route' AS problem, route_id AS ref_id, train_id, proctime
    FROM once ANTI JOIN routes USING (route_id)
    UNION ALL SELECT 'unknown_trip', trip_id, train_id, proctime FROM once ANTI JOIN trips USING (trip_id)
    UNION ALL SELECT 'route_mismatch', trip_id, train_id, proctime FROM once JOIN trips USING (trip_id)
    WHERE once.route_id <> trips.route_id)
SELECT problem, ref_id, count(*) AS reports, count(DISTINCT train_id) AS trains, min(proctime) AS first_seen,
       max(proctime) AS last_seen
FROM problems WHERE ref_id IS NOT NULL GROUP BY ALL
"""

STALE_REPORTS_STREAM = f"""
WITH {VALID_REPORTS_CTE}
SELECT msg_offset, entity_pos, train_id, timestamp,
       max(timestamp) OVER (PARTITION BY train_id ORDER BY msg_offset, entity_pos) AS newest_timestamp,
       newest_timestamp - timestamp AS behind_s
FROM valid QUALIFY behind_s > 0
"""

TRAIN_SILENCE_ALERTS_STREAM = f"""
WITH {VALID_REPORTS_CTE},
heard AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY train_id, proctime ORDER BY {LATEST_ARRIVAL_ORDER}) = 1)
SELECT train_id, proctime AS last_heard_at, lead(proctime) OVER (PARTITION BY train_id ORDER BY proctime) AS resumed_at,
       trip_id, latitude, longitude
FROM heard
QUALIFY coalesce(resumed_at, (SELECT max(proctime) FROM vehicle_reports)) > proctime + INTERVAL 600 SECOND
"""
