"""DuckDB SQL for the live train position queries."""

from signalbox.plans.shared_sql import (
    LATEST_ARRIVAL_ORDER,
    LINES_CTE,
    PARSED_REPORTS_CTE,
    STORED_COLUMNS_SQL,
    ROUNDED_POSITION_SQL,
    VALID_REPORTS_CTE,
    seconds,
)

_EVENT_TIME_DESC = f"timestamp DESC NULLS LAST, {LATEST_ARRIVAL_ORDER}"


def _latest_per_train(source: str, order_by: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY train_id ORDER BY {order_by}) = 1)"


_RUNNING_TRAINS = f"""{VALID_REPORTS_CTE}, running AS (
    SELECT *, (SELECT {seconds("max(proctime)")} FROM vehicle_reports) - timestamp AS age_s
    FROM {_latest_per_train("valid", LATEST_ARRIVAL_ORDER)} WHERE age_s <= 600)"""

LIVE_POSITIONS_STREAM = f"WITH {PARSED_REPORTS_CTE} SELECT {STORED_COLUMNS_SQL} FROM {_latest_per_train('placed', LATEST_ARRIVAL_ORDER)}"

LIVE_TABLE_TAKEOVER_STREAM = f"""
WITH consumed AS ({LIVE_POSITIONS_STREAM})
FROM consumed UNION ALL FROM stored_positions ANTI JOIN consumed USING (train_id)
"""

LIVE_DASHBOARD_STREAM = f"""
WITH {PARSED_REPORTS_CTE}, {LINES_CTE},
running AS (
    SELECT * FROM {_latest_per_train("placed", LATEST_ARRIVAL_ORDER)} LEFT JOIN lines USING (route_id)
    WHERE timestamp >= (SELECT {seconds("max(proctime)")} FROM feed_messages) - 600),
busy AS (
    SELECT feed_id, line_id, count(*) AS line_trains,
           (rank() OVER (PARTITION BY feed_id ORDER BY count(*) DESC))::INT AS line_rank
    FROM running GROUP BY feed_id, line_id)
SELECT train_id, latitude, longitude, timestamp, feed_id, line_id, route_name, route_color, line_trains, line_rank
FROM running LEFT JOIN busy USING (feed_id, line_id)
"""

PROCESSED_POSITIONS = f"""
SELECT {STORED_COLUMNS_SQL} FROM vehicle_reports WHERE train_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

LATEST_POSITIONS = f"""
WITH {VALID_REPORTS_CTE}
SELECT 'arrival' AS ordering, {STORED_COLUMNS_SQL} FROM {_latest_per_train("valid", LATEST_ARRIVAL_ORDER)}
UNION ALL SELECT 'event_time', {STORED_COLUMNS_SQL} FROM {_latest_per_train("valid", _EVENT_TIME_DESC)}
"""

LIVE_VEHICLES = f"WITH {_RUNNING_TRAINS} SELECT train_id, {ROUNDED_POSITION_SQL}, timestamp, trip_id, route_id, age_s FROM running"

BUSIEST_LINES = f"""
WITH {_RUNNING_TRAINS}, {LINES_CTE}
SELECT feed_id, line_id, count(*) AS trains, (rank() OVER (ORDER BY count(*) DESC))::INT AS overall_rank,
       (rank() OVER (PARTITION BY feed_id ORDER BY count(*) DESC))::INT AS feed_rank
FROM running JOIN lines USING (route_id) GROUP BY feed_id, line_id
"""

LIVE_TABLE_UPSERT = f"""
WITH {VALID_REPORTS_CTE}, incoming AS (SELECT {STORED_COLUMNS_SQL} FROM {_latest_per_train("valid", LATEST_ARRIVAL_ORDER)})
SELECT *, if(train_id IN (SELECT train_id FROM stored_positions), 'updated', 'inserted') AS action FROM incoming
UNION ALL SELECT *, 'kept' FROM stored_positions ANTI JOIN incoming USING (train_id)
"""

LIVE_TABLE_GUARDED_MERGE = f"""
WITH {VALID_REPORTS_CTE}, incoming AS (SELECT {STORED_COLUMNS_SQL} FROM {_latest_per_train("valid", _EVENT_TIME_DESC)}),
accepted AS (
    SELECT * FROM incoming i WHERE NOT EXISTS (
        SELECT 1 FROM stored_positions s
        WHERE s.train_id = i.train_id AND coalesce(i.timestamp < s.timestamp, s.timestamp IS NOT NULL)))
SELECT *, if(train_id IN (SELECT train_id FROM stored_positions), 'updated', 'inserted') AS action FROM accepted
UNION ALL
SELECT *, if(train_id IN (SELECT train_id FROM incoming), 'skipped', 'kept')
FROM stored_positions ANTI JOIN accepted USING (train_id)
"""

LIVE_TABLE_EXPIRY = f"""
SELECT *, {seconds("max(processing_time) OVER ()")} - coalesce(timestamp, {seconds("processing_time")}) AS age_s,
       if(age_s > 86400, 'archive', 'live') AS held_in
FROM stored_positions
"""
