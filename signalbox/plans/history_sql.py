"""DuckDB reference SQL for the position history queries."""

from signalbox.plans.shared_sql import (
    FIXES_CTE,
    LATEST_ARRIVAL_ORDER,
    PARSED_REPORTS_CTE,
    PLAUSIBLE_TIME_FILTER,
    STORED_COLUMNS_SQL,
    ROUNDED_POSITION_SQL,
    VALID_REPORTS_CTE,
    utc_date_sql,
)

POSITION_HISTORY_STREAM = f"""
WITH {PARSED_REPORTS_CTE}
SELECT {STORED_COLUMNS_SQL} FROM placed
WHERE timestamp IS NOT NULL AND length(train_id) <= 50
  AND coalesce(length(start_time), 0) <= 50 AND coalesce(length(trip_id), 0) <= 100
QUALIFY row_number() OVER (PARTITION BY train_id, timestamp ORDER BY {LATEST_ARRIVAL_ORDER}) = 1
"""

POSITION_HISTORY_BACKFILL = f"""
WITH {VALID_REPORTS_CTE}
SELECT {STORED_COLUMNS_SQL}, CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN {utc_date_sql()} END AS report_date,
       count(*) OVER (PARTITION BY train_id, timestamp) AS arrivals
FROM valid WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY train_id, timestamp ORDER BY {LATEST_ARRIVAL_ORDER}) = 1
"""

HISTORY_THINNING = f"""
WITH {FIXES_CTE},
tiered AS (
    SELECT *, if({utc_date_sql()} >= (SELECT max(proctime)::DATE - 2 FROM vehicle_reports), 'full', 'thinned') AS tier
    FROM fixes)
SELECT train_id, timestamp, latitude, longitude, trip_id, tier,
       if(tier = 'full', 1, count(*) OVER bucket) AS stands_for
FROM tiered WINDOW bucket AS (PARTITION BY train_id, timestamp // 600)
QUALIFY tier = 'full' OR timestamp = max(timestamp) OVER bucket
"""

LIVE_TABLE_CHANGELOG = f"""
WITH {VALID_REPORTS_CTE},
states AS (
    SELECT train_id, {ROUNDED_POSITION_SQL}, timestamp, trip_id, start_time, proctime, msg_offset, entity_pos FROM valid),
changes AS (
    SELECT *, struct_pack(latitude, longitude, bearing, timestamp, trip_id, start_time) AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY train_id ORDER BY msg_offset, entity_pos))
SELECT train_id, row_number() OVER arrival AS version, if(version = 1, 'insert', 'update') AS change_type,
       state.*, proctime AS valid_from, lead(proctime) OVER arrival AS valid_to
FROM changes WINDOW arrival AS (PARTITION BY train_id ORDER BY msg_offset, entity_pos)
"""

FLEET_PLAYBACK = f"""
WITH {FIXES_CTE},
framed AS (SELECT *, unnest(generate_series(timestamp // 300 * 300, timestamp + 600, 300)) AS frame_time FROM fixes)
SELECT frame_time, train_id, timestamp, latitude, longitude, bearing, trip_id
FROM framed WHERE frame_time >= timestamp
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY frame_time, train_id)
"""

TRAIN_SESSIONS_STREAM = f"""
WITH {VALID_REPORTS_CTE},
paused AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY train_id ORDER BY timestamp) AS pause
    FROM valid WHERE {PLAUSIBLE_TIME_FILTER}),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800) OVER (PARTITION BY train_id ORDER BY timestamp) AS spell FROM paused)
SELECT train_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(DISTINCT timestamp) AS reports, count(DISTINCT trip_id) AS trips
FROM numbered GROUP BY train_id, spell
"""
