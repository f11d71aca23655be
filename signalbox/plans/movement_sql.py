"""DuckDB SQL for the train movement queries."""

from signalbox.plans.shared_sql import (
    FIXES_CTE,
    LOCATED_STOPS_CTE,
    RUNS_CTE,
    line,
    metres,
    utc_date_sql,
)


def _metres_between(start: str, end: str) -> str:
    return metres(
        f"{start}.latitude", f"{start}.longitude", f"{end}.latitude", f"{end}.longitude"
    )


def _speed_between(start: str, end: str) -> str:
    return (
        f"3.6 * {_metres_between(start, end)} / ({end}.timestamp - {start}.timestamp)"
    )


def _steps_cte(source: str, partition_keys: str) -> str:
    return f"""linked AS (
    SELECT *, struct_pack(timestamp, latitude, longitude) AS here, lag(here) OVER track AS behind,
           lead(here) OVER track AS ahead
    FROM {source} WINDOW track AS (PARTITION BY {partition_keys} ORDER BY timestamp)),
steps AS (
    SELECT *, timestamp - behind.timestamp AS elapsed_s, {_metres_between("behind", "here")} AS step_m,
           {_speed_between("behind", "here")} AS speed_kmh
    FROM linked)"""


_RUN_STEPS = f"{RUNS_CTE}, {_steps_cte('runs', 'train_id, trip_id, start_date')}"

TRAIN_SPEEDS = f"""
WITH {_RUN_STEPS},
angled AS (
    SELECT *, radians(longitude - behind.longitude) AS east, radians(behind.latitude) AS a, radians(latitude) AS b,
           degrees(atan2(sin(east) * cos(b), cos(a) * sin(b) - sin(a) * cos(b) * cos(east))) AS angle
    FROM steps WHERE elapsed_s <= 600)
SELECT train_id, timestamp, trip_id, start_date, elapsed_s, step_m AS distance_m, speed_kmh,
       speed_kmh <= 200 AS plausible,
       CASE WHEN step_m >= 20
            THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][floor((angle + 382.5) / 45)::INT % 8 + 1] END AS heading
FROM angled
"""

TRIP_RUN_SUMMARY = f"""
WITH {_RUN_STEPS}
SELECT train_id, trip_id, start_date, arg_max(route_id, timestamp) FILTER (route_id IS NOT NULL) AS route_id,
       count(*) AS fixes, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       max(elapsed_s) AS max_gap_s, count(*) FILTER (speed_kmh > 200) AS jumps,
       coalesce(sum(step_m) FILTER (speed_kmh <= 200), 0) AS distance_m
FROM steps GROUP BY ALL
"""

TRAIN_DAILY_DISTANCE = f"""
WITH {FIXES_CTE}, {_steps_cte("fixes", "train_id")},
daily AS (
    SELECT train_id, {utc_date_sql()} AS report_date, count(DISTINCT trip_id) AS trips,
           sum(if(elapsed_s <= 600 AND speed_kmh <= 200, elapsed_s, 0))::BIGINT AS active_s,
           sum(if(elapsed_s <= 600 AND speed_kmh <= 200, step_m / 1000, 0)) AS distance_km
    FROM steps GROUP BY ALL)
SELECT *, sum(distance_km) OVER (PARTITION BY train_id ORDER BY report_date) AS total_km FROM daily
"""

POSITION_SPIKES = f"""
WITH {_RUN_STEPS}
SELECT train_id, timestamp, trip_id, latitude, longitude, speed_kmh AS speed_in_kmh,
       {_speed_between("here", "ahead")} AS speed_out_kmh
FROM steps WHERE speed_in_kmh > 200 AND speed_out_kmh > 200 AND {_speed_between("behind", "ahead")} <= 200
"""

STALLED_TRAINS = f"""
WITH {_RUN_STEPS},
chained AS (
    SELECT *, count(*) FILTER (step_m > 30 OR elapsed_s > 600)
              OVER (PARTITION BY train_id, trip_id, start_date ORDER BY timestamp) AS chain_no
    FROM steps)
SELECT train_id, min(timestamp) AS from_timestamp, max(timestamp) AS to_timestamp, trip_id, start_date,
       count(*) AS fixes, arg_min(latitude, timestamp) AS latitude, arg_min(longitude, timestamp) AS longitude
FROM chained GROUP BY train_id, trip_id, start_date, chain_no HAVING to_timestamp - from_timestamp >= 300
"""

TRACK_RESAMPLE = f"""
WITH {_RUN_STEPS},
spread AS (
    SELECT *, unnest(range(behind.timestamp // 60 * 60 + 60, timestamp, 60)) AS sample_time
    FROM steps WHERE elapsed_s <= 600)
SELECT train_id, trip_id, start_date, timestamp AS sample_time, latitude, longitude, false AS interpolated
FROM runs WHERE timestamp % 60 = 0
UNION ALL
SELECT train_id, trip_id, start_date, sample_time,
       behind.latitude + (latitude - behind.latitude) * (sample_time - behind.timestamp) / elapsed_s,
       behind.longitude + (longitude - behind.longitude) * (sample_time - behind.timestamp) / elapsed_s, true
FROM spread
"""

TRIP_TURNAROUNDS = f"""
WITH {RUNS_CTE},
ends AS (
    SELECT train_id, trip_id, start_date, min(struct_pack(timestamp, latitude, longitude, trip_id, start_date)) AS head,
           max(struct_pack(timestamp, latitude, longitude)) AS tail
    FROM runs GROUP BY ALL),
linked AS (SELECT *, lead(head) OVER (PARTITION BY train_id ORDER BY head.timestamp) AS onward FROM ends)
SELECT train_id, trip_id, start_date, tail.timestamp AS ended_at, onward.trip_id AS next_trip_id,
       onward.start_date AS next_start_date, onward.timestamp - tail.timestamp AS turnaround_s,
       {_metres_between("tail", "onward")} <= 500 AS same_place
FROM linked WHERE turnaround_s <= 3600
"""

TRIP_PROGRESS = f"""
WITH {FIXES_CTE}, {LOCATED_STOPS_CTE},
corners AS (
    SELECT trip_id, stop_sequence,
           cos(radians(first(stop_lat) OVER (PARTITION BY trip_id ORDER BY stop_sequence))) AS scale,
           111195 * stop_lon * scale AS x, 111195 * stop_lat AS y
    FROM stop_times JOIN located USING (feed_id, stop_id)),
legs AS (
    SELECT *, lead(x) OVER trip - x AS dx, lead(y) OVER trip - y AS dy, sqrt(dx * dx + dy * dy) AS leg_m
    FROM corners WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence) QUALIFY dx IS NOT NULL),
measured AS (
    SELECT *, sum(leg_m) OVER (PARTITION BY trip_id ORDER BY stop_sequence) - leg_m AS from_m,
           sum(leg_m) OVER (PARTITION BY trip_id) AS path_m
    FROM legs),
projected AS (
    SELECT *, 111195 * longitude * scale - x AS px, 111195 * latitude - y AS py,
           if(leg_m = 0, 0, least(1, greatest(0, (px * dx + py * dy) / (leg_m * leg_m)))) AS part,
           sqrt(pow(px - part * dx, 2) + pow(py - part * dy, 2)) AS off_m
    FROM fixes JOIN measured USING (trip_id))
SELECT train_id, timestamp, trip_id, from_m + part * leg_m AS along_m, path_m
FROM projected WHERE off_m <= 1000
QUALIFY row_number() OVER (PARTITION BY train_id, timestamp ORDER BY off_m, stop_sequence) = 1
"""

TRAIN_BUNCHING = f"""
WITH {FIXES_CTE},
served AS (
    SELECT train_id, timestamp, latitude, longitude, trip_id, {line("trips.route_id")} AS line_id, direction_id
    FROM fixes JOIN trips USING (trip_id))
SELECT a.trip_id AS trip_id_a, b.trip_id AS trip_id_b, {utc_date_sql("least(a.timestamp, b.timestamp)")} AS report_date,
       line_id, direction_id, count(*) AS close_pairs, min(least(a.timestamp, b.timestamp)) AS first_timestamp,
       min({_metres_between("a", "b")}) AS min_distance_m
FROM served a JOIN served b USING (line_id, direction_id)
WHERE b.timestamp BETWEEN a.timestamp - 60 AND a.timestamp + 60 AND a.trip_id < b.trip_id
  AND a.train_id <> b.train_id AND {_metres_between("a", "b")} <= 500
GROUP BY ALL
"""

DENSITY_TILES = f"""
WITH {FIXES_CTE},
zoomed AS (SELECT *, unnest([6, 10, 14]) AS zoom FROM fixes WHERE abs(latitude) <= 85 AND longitude < 180),
tiled AS (
    SELECT zoom, floor(pow(2, zoom) * (longitude + 180) / 360)::INT AS tile_x,
           floor(pow(2, zoom) * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
           train_id, (timestamp // 3600 % 24)::INT AS hour_no
    FROM zoomed),
weighed AS (SELECT *, count(*) OVER (PARTITION BY zoom, tile_x, tile_y, hour_no) AS in_hour FROM tiled)
SELECT zoom, tile_x, tile_y, count(*) AS fixes, count(DISTINCT train_id) AS trains,
       first(hour_no ORDER BY in_hour DESC, hour_no) AS peak_hour
FROM weighed GROUP BY ALL
"""

HALT_HOTSPOTS = f"""
WITH RECURSIVE {_RUN_STEPS},
halted AS (
    SELECT *, [floor(500 * latitude)::INT, floor(500 * longitude)::INT] AS cell
    FROM steps WHERE step_m <= 30 AND elapsed_s <= 600),
dense AS (SELECT cell FROM halted GROUP BY cell HAVING count(*) >= 3),
reach (cell, member) AS (
    SELECT cell, cell FROM dense
    UNION SELECT reach.cell, dense.cell
    FROM reach JOIN dense ON abs(member[1] - dense.cell[1]) <= 1 AND abs(member[2] - dense.cell[2]) <= 1),
areas AS (SELECT cell, min(member) AS lowest FROM reach GROUP BY cell)
SELECT lowest[1] AS cell_y, lowest[2] AS cell_x, count(DISTINCT cell) AS cells, count(*) AS halts,
       count(DISTINCT train_id) AS trains, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM halted JOIN areas USING (cell) GROUP BY lowest
"""
