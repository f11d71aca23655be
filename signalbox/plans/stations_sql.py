"""DuckDB SQL for the station queries."""

from signalbox.plans.shared_sql import (
    FIXES_CTE,
    LOCATED_STOPS_CTE,
    PLAUSIBLE_REPORTS_CTE,
    RUNS_CTE,
    STOP_DISTANCE_M,
    metres,
    near_stop_condition,
)

_STOP_PAIR_DISTANCE_M = metres("a.stop_lat", "a.stop_lon", "b.stop_lat", "b.stop_lon")

SHARED_STATIONS = f"""
WITH {LOCATED_STOPS_CTE},
named AS (SELECT *, trim(regexp_replace(lower(stop_name), ' +', ' ', 'g'), ' ') AS name_key FROM located)
SELECT a.feed_id AS feed_id_a, a.stop_id AS stop_id_a, b.feed_id AS feed_id_b, b.stop_id AS stop_id_b, name_key,
       {_STOP_PAIR_DISTANCE_M} AS distance_m
FROM named a JOIN named b USING (name_key) WHERE name_key <> '' AND a.feed_id < b.feed_id AND distance_m <= 500
"""

STATION_COMPLEXES = f"""
WITH RECURSIVE {LOCATED_STOPS_CTE},
walks AS (
    SELECT [a.feed_id, a.stop_id] AS origin, [b.feed_id, b.stop_id] AS target
    FROM located a JOIN located b ON {_STOP_PAIR_DISTANCE_M} <= 300),
reach (stop, member) AS (
    SELECT [feed_id, stop_id], [feed_id, stop_id] FROM stops
    UNION SELECT stop, target FROM reach JOIN walks ON member = origin)
SELECT stop[1] AS feed_id, stop[2] AS stop_id, min(member)[1] AS complex_feed_id, min(member)[2] AS complex_stop_id,
       count(*) AS stops, count(DISTINCT member[1]) AS feeds
FROM reach GROUP BY stop
"""

NEAREST_STOP = f"""
WITH {FIXES_CTE}, {LOCATED_STOPS_CTE},
nearest AS (
    SELECT train_id, timestamp, feed_id, stop_id, stop_name, {STOP_DISTANCE_M} AS distance_m
    FROM fixes JOIN located ON {near_stop_condition(1000)}
    QUALIFY row_number() OVER (PARTITION BY train_id, timestamp ORDER BY distance_m, feed_id, stop_id) = 1)
SELECT train_id, timestamp, feed_id, stop_id, stop_name, distance_m
FROM fixes LEFT JOIN nearest USING (train_id, timestamp)
"""

BUSIEST_STATIONS = f"""
WITH {RUNS_CTE}, {LOCATED_STOPS_CTE},
touched AS (
    SELECT feed_id, stop_id, stop_name, count(DISTINCT (train_id, trip_id, start_date)) AS runs,
           count(DISTINCT train_id) AS trains
    FROM runs JOIN located ON {near_stop_condition(200)} GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY feed_id ORDER BY runs DESC))::INT AS feed_rank FROM touched QUALIFY feed_rank <= 10
"""

STOP_VISITS_STREAM = f"""
WITH {PLAUSIBLE_REPORTS_CTE}, {LOCATED_STOPS_CTE},
present AS (SELECT DISTINCT train_id, feed_id, stop_id, timestamp FROM plausible JOIN located ON {near_stop_condition(200)}),
paused AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY train_id, feed_id, stop_id ORDER BY timestamp) AS pause
    FROM present),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 600) OVER (PARTITION BY train_id, feed_id, stop_id ORDER BY timestamp) AS visit
    FROM paused)
SELECT train_id, feed_id, stop_id, min(timestamp) AS arrived_at, max(timestamp) AS departed_at, count(*) AS reports
FROM numbered GROUP BY train_id, feed_id, stop_id, visit
"""
