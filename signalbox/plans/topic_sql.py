"""DuckDB SQL for the vehicle topic queries."""

from signalbox.plans.shared_sql import (
    ENTITIES_CTE,
    ENTITY_LISTS_CTE,
    PARSED_REPORTS_CTE,
    try_cast_double,
    try_cast_integer,
    scalar,
)
from signalbox.schemas import ENTITY_PATHS

TOPIC_TAIL_STREAM = """
SELECT msg_offset, payload, proctime, proctime::DATE AS arrival_date
FROM feed_messages
WHERE payload IS NOT NULL AND coalesce(
    msg_offset > (SELECT max(msg_offset) FROM feed_messages WHERE proctime < TIMESTAMP '2025-04-08 06:00:00'), true)
"""

MESSAGE_CLASSIFY = f"""
WITH {ENTITY_LISTS_CTE}
SELECT msg_offset,
       CASE WHEN payload IS NULL THEN 'missing' WHEN members IS NOT NULL THEN 'entities'
            WHEN json_type(document, '$.Updates') = 'VARCHAR' THEN 'heartbeat' ELSE 'invalid' END AS kind,
       CASE WHEN kind = 'entities' THEN json_type(document) = 'OBJECT' END AS wrapped,
       len(members)::INT AS entity_count,
       CASE WHEN kind = 'heartbeat'
            THEN try_strptime(document ->> '$.Time', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
       END AS heartbeat_time
FROM lists
"""

PARSE_VEHICLES = f"WITH {PARSED_REPORTS_CTE} SELECT * FROM parsed"

REPORT_ARCHIVE_STREAM = (
    f"WITH {PARSED_REPORTS_CTE} SELECT *, proctime::DATE AS arrival_date FROM parsed"
)

TOPIC_TRAFFIC_STREAM = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, proctime) AS window_start, count(*) AS messages,
       count(*) FILTER (kind = 'entities') AS entity_lists, count(*) FILTER (kind = 'heartbeat') AS heartbeats,
       count(*) FILTER (kind IN ('missing', 'invalid')) AS unusable,
       coalesce(sum(entity_count), 0)::BIGINT AS entities, coalesce(sum(strlen(payload)), 0)::BIGINT AS size_bytes
FROM ({MESSAGE_CLASSIFY}) JOIN feed_messages USING (msg_offset) GROUP BY ALL
"""

STRICT_CAST_AUDIT = f"""
WITH {ENTITIES_CTE},
texts AS (
    SELECT msg_offset, entity_pos,
           {scalar("vehicle.position.latitude")} AS latitude, {scalar("vehicle.position.longitude")} AS longitude,
           {scalar("vehicle.position.bearing")} AS bearing, {scalar("vehicle.timestamp")} AS timestamp
    FROM entities)
SELECT * FROM texts UNPIVOT (raw_value FOR field_name IN (latitude, longitude, bearing, "timestamp"))
WHERE if(field_name = 'timestamp', {try_cast_integer("raw_value")} IS NULL, {try_cast_double("raw_value")} IS NULL)
"""

SQL_VIEWS_FUNNEL = f"""
WITH {PARSED_REPORTS_CTE},
stages AS (
    SELECT proctime, 1 AS message, payload FROM feed_messages
    UNION ALL BY NAME SELECT proctime, 1 AS entity FROM parsed
    UNION ALL BY NAME SELECT proctime, train_id FROM placed)
SELECT date_trunc('hour', proctime) AS hour_start, count(message) AS messages, count(payload) AS payloads,
       count(entity) AS entities, count(train_id) AS positions, count(DISTINCT train_id) AS trains
FROM stages GROUP BY ALL
"""

DUPLICATE_MESSAGES = """
SELECT msg_offset, min(msg_offset) OVER copies AS first_offset, row_number() OVER copies AS copy_no,
       epoch_us(proctime) - epoch_us(lag(proctime) OVER copies) AS delay_us, strlen(payload) AS size_bytes
FROM feed_messages WHERE payload IS NOT NULL
WINDOW copies AS (PARTITION BY payload ORDER BY msg_offset)
QUALIFY copy_no > 1
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE {ENTITIES_CTE},
walk AS (
    SELECT msg_offset, NULL::VARCHAR AS field_path, entity AS node FROM entities
    UNION ALL
    SELECT msg_offset, concat_ws('.', field_path, member), json_extract(node, '/' || member)
    FROM (SELECT *, unnest(json_keys(node)) AS member FROM walk WHERE json_type(node) = 'OBJECT'))
SELECT field_path,
       CASE coalesce(json_type(node), 'NULL')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS occurrences, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       field_path IN {tuple(ENTITY_PATHS.values())} AS consumed
FROM walk WHERE json_type(node) IS DISTINCT FROM 'OBJECT' GROUP BY ALL
"""
