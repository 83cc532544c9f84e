"""DuckDB SQL equivalents of the flight operations queries, using self-joins on flights."""

from gatehold.plans.sql_parts import (
    SCHEDULED_DEP_TIMESTAMP,
    DISTINCT_RECORDS,
    clock,
    known,
)

_LEGS = f"""
SELECT record_id, tail_number, flight_date, origin_id, dest_id, dep_delay_minutes, arr_delay_minutes,
       row_number() OVER (PARTITION BY tail_number, flight_date ORDER BY crs_dep_time, record_id) AS leg_no
FROM {DISTINCT_RECORDS}
WHERE {known("tail_number, flight_date, origin_id, dest_id, dep_delay_minutes")} AND {clock()}
  AND cancelled IS DISTINCT FROM 1
"""

_NEXT_LEG_CONDITION = """b.tail_number = a.tail_number AND b.flight_date = a.flight_date AND b.leg_no = a.leg_no + 1
    AND b.origin_id = a.dest_id"""

AIRCRAFT_TURNAROUNDS = f"""
WITH legs AS ({_LEGS})
SELECT b.record_id, a.record_id AS prev_record_id, b.origin_id AS airport_id,
       a.arr_delay_minutes AS inbound_delay, b.dep_delay_minutes AS outbound_delay,
       if(inbound_delay IS NULL, NULL, greatest(0, least(inbound_delay, outbound_delay))) AS inherited_minutes
FROM legs a JOIN legs b ON {_NEXT_LEG_CONDITION}
"""

AIRCRAFT_DELAY_CHAINS = f"""
WITH RECURSIVE legs AS ({_LEGS}),
links AS (
    SELECT a.record_id AS earlier, b.record_id AS later FROM legs a JOIN legs b ON {_NEXT_LEG_CONDITION}
    WHERE a.dep_delay_minutes > 0 AND a.arr_delay_minutes > 0 AND b.dep_delay_minutes > 0
), downstream AS (
    SELECT earlier AS root, later FROM links WHERE earlier NOT IN (SELECT later FROM links)
    UNION ALL SELECT root, links.later FROM downstream JOIN links ON links.earlier = downstream.later
)
SELECT root AS root_record_id, r.tail_number, r.flight_date, r.origin_id AS root_airport_id,
       r.dep_delay_minutes AS root_delay, count(*) + 1 AS n_legs,
       sum(l.dep_delay_minutes)::BIGINT AS downstream_minutes, arg_max(l.dest_id, l.leg_no) AS last_airport_id
FROM downstream JOIN legs r ON r.record_id = root JOIN legs l ON l.record_id = later
GROUP BY ALL
"""

MISSED_CONNECTIONS = f"""
WITH timed AS (
    SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves,
           crs_arr_time // 100 * 60 + crs_arr_time % 100 AS lands
    FROM {DISTINCT_RECORDS}
    WHERE {known("flight_date, carrier, origin_id, dest_id, dep_delay, arr_delay")}
      AND {clock("crs_dep_time")} AND {clock("crs_arr_time")}
)
SELECT a.dest_id AS airport_id, a.carrier, count(*) AS n_connections,
       count(*) FILTER ((b.leaves - a.lands)::BIGINT + b.dep_delay - a.arr_delay < 30) AS n_missed,
       100 * n_missed / n_connections AS pct_missed
FROM timed a JOIN timed b ON b.flight_date = a.flight_date AND b.carrier = a.carrier AND b.origin_id = a.dest_id
WHERE a.record_id != b.record_id AND b.dest_id != a.origin_id AND a.lands >= a.leaves
  AND b.leaves - a.lands BETWEEN 30 AND 180
GROUP BY 1, 2
"""

_SCHEDULED = f"""
SELECT record_id, origin_id, flight_date, crs_dep_time, dep_delay_minutes, taxi_out, {SCHEDULED_DEP_TIMESTAMP} AS moment
FROM {DISTINCT_RECORDS} WHERE {known("origin_id, flight_date")} AND {clock()}
"""

DEPARTURE_CONGESTION = f"""
SELECT origin_id, n_nearby, count(*) AS n_flights, avg(dep_delay_minutes) AS avg_delay, avg(taxi_out) AS avg_taxi_out
FROM (SELECT *, count(*) OVER (PARTITION BY origin_id ORDER BY moment
                               RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING) - 1
                AS n_nearby
      FROM ({_SCHEDULED}))
GROUP BY ALL
"""

PEAK_DEPARTURE_BACKLOG = f"""
WITH waits AS (SELECT * FROM ({_SCHEDULED}) WHERE dep_delay_minutes > 0)
SELECT origin_id, flight_date, count(*) AS n_delayed, max(backlog) AS peak_backlog,
       first(crs_dep_time ORDER BY backlog DESC, crs_dep_time) AS peak_time
FROM (SELECT a.record_id, a.origin_id, a.flight_date, a.crs_dep_time, count(*) AS backlog
      FROM waits a JOIN waits b
        ON b.origin_id = a.origin_id AND b.moment <= a.moment AND a.moment < b.moment + to_minutes(b.dep_delay_minutes)
      GROUP BY ALL)
GROUP BY ALL
"""

DIVERSION_AIRPORTS = f"""
WITH diverted AS (
    SELECT dest_id, div_reached_dest = 1 AS reached, div_arr_delay,
           [div1_airport_id, div2_airport_id, div3_airport_id, div4_airport_id, div5_airport_id] AS stops,
           [div1_total_gtime, div2_total_gtime, div3_total_gtime, div4_total_gtime, div5_total_gtime] AS stays
    FROM {DISTINCT_RECORDS} WHERE diverted = 1 AND dest_id IS NOT NULL
), visits AS (
    SELECT *, [coalesce(stays[i], 0) FOR i IN range(1, 6) IF stops[i] = div_airport_id] AS here
    FROM (SELECT *, unnest(list_distinct(stops)) AS div_airport_id FROM diverted)
)
SELECT dest_id, div_airport_id, sum(len(here))::BIGINT AS n_landings, sum(list_sum(here))::BIGINT AS ground_minutes,
       count(*) AS n_flights, count(*) FILTER (reached) AS n_reached,
       avg(div_arr_delay) FILTER (reached) AS avg_final_delay
FROM visits
GROUP BY ALL
"""

CANCELLED_FLIGHT_WAITS = f"""
WITH scheduled AS (
    SELECT record_id, carrier, origin_id, dest_id, cancelled, diverted, dep_delay,
           (epoch({SCHEDULED_DEP_TIMESTAMP}) / 60)::BIGINT AS due
    FROM {DISTINCT_RECORDS} WHERE {known("flight_date, carrier, origin_id, dest_id")} AND {clock()}
), later AS (
    SELECT c.record_id, o.record_id AS other, o.due + o.dep_delay - c.due AS wait, o.carrier = c.carrier AS same
    FROM (FROM scheduled WHERE cancelled = 1) c LEFT JOIN (FROM scheduled WHERE cancelled = 0 AND diverted = 0) o
      ON o.origin_id = c.origin_id AND o.dest_id = c.dest_id AND o.due + o.dep_delay >= c.due
)
SELECT record_id, first(other ORDER BY wait, other) AS next_record_id, min(wait) AS wait_minutes,
       first(other ORDER BY wait, other) FILTER (same) AS same_carrier_record_id,
       min(wait) FILTER (same) AS same_carrier_wait_minutes
FROM later
GROUP BY record_id
"""
