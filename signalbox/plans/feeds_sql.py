"""DuckDB reference SQL for the snapshot queries that do not require decoding."""

from signalbox.plans.shared_sql import TIMEZONES_CTE, wall_clock

_SLOT_START = """CASE WHEN isodow(moment) >= 6 THEN time_bucket(INTERVAL 5 MINUTE, moment)
                      WHEN hour(moment) >= 5 THEN time_bucket(INTERVAL 2 MINUTE, moment) END"""

COLLECTION_WINDOW = f"""
WITH {TIMEZONES_CTE},
polls AS (SELECT *, {wall_clock("fetched_at")} AS moment FROM feed_snapshots LEFT JOIN zones USING (feed_id)),
slotted AS (SELECT *, {_SLOT_START} AS slot_start FROM polls)
SELECT feed_id, slot_start, first(snapshot_id ORDER BY fetched_at, snapshot_id) AS snapshot_id,
       min(fetched_at) AS fetched_at, count(*) AS snapshots
FROM slotted WHERE slot_start IS NOT NULL GROUP BY ALL
"""

COLLECTION_COVERAGE = f"""
WITH polls AS (SELECT *, fetched_at AS moment FROM feed_snapshots),
minutes AS (
    SELECT feed_id, unnest(range((SELECT min(moment)::DATE FROM polls), (SELECT max(moment)::DATE + 1 FROM polls),
                                 INTERVAL 1 MINUTE)) AS moment
    FROM (SELECT DISTINCT feed_id FROM polls)),
due AS (SELECT feed_id, moment AS slot FROM minutes WHERE moment = {_SLOT_START}),
met AS (
    SELECT feed_id, {_SLOT_START} AS slot, bool_or(http_status IS NOT DISTINCT FROM 200) AS answered
    FROM polls GROUP BY ALL),
numbered AS (
    SELECT *, slot::DATE AS poll_date,
           count(*) FILTER (answered) OVER (PARTITION BY feed_id, slot::DATE ORDER BY slot) AS gap_no
    FROM due LEFT JOIN met USING (feed_id, slot)),
gaps AS (
    SELECT *, count(*) FILTER (answered IS NOT TRUE) OVER (PARTITION BY feed_id, poll_date, gap_no) AS gap
    FROM numbered)
SELECT feed_id, poll_date, count(*)::INT AS slots, (count(*) FILTER (answered))::INT AS covered,
       (count(*) FILTER (NOT answered))::INT AS failed, (count(*) - count(answered))::INT AS missed,
       max(gap)::INT AS longest_gap
FROM gaps GROUP BY ALL
"""

FROZEN_FEED_PERIODS = """
WITH served AS (
    SELECT *, content <> lag(content) OVER (PARTITION BY feed_id ORDER BY fetched_at, snapshot_id) AS differs
    FROM feed_snapshots WHERE http_status = 200 AND octet_length(content) > 0),
numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY feed_id ORDER BY fetched_at, snapshot_id) AS period
    FROM served)
SELECT feed_id, first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id,
       min(fetched_at) AS started_at, max(fetched_at) AS last_seen_at, count(DISTINCT fetched_at) AS polls,
       max(octet_length(content)) AS size_bytes
FROM numbered GROUP BY feed_id, period HAVING polls >= 3
"""
