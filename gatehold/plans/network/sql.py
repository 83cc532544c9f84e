"""Route-network queries in DuckDB SQL. Converged PageRank and communities are tested against NumPy instead."""

from gatehold.plans.sql_parts import known

ROUTE_DELAY_CARRYOVER = f"""
SELECT origin_id, dest_id, count(*) AS n_flights, sum(carried)::BIGINT AS carried_minutes,
       sum(dep_delay_minutes - carried)::BIGINT AS recovered_minutes,
       sum(arr_delay_minutes - carried)::BIGINT AS added_minutes,
       CASE WHEN sum(dep_delay_minutes) > 0 THEN sum(carried) / sum(dep_delay_minutes) END AS carried_share
FROM (SELECT *, least(dep_delay_minutes, arr_delay_minutes)::BIGINT AS carried FROM flights)
WHERE {known("origin_id, dest_id, dep_delay_minutes, arr_delay_minutes")}
GROUP BY ALL
"""

_RANK_ITERATIONS = ", ".join(f"""
    scores_{i + 1} AS MATERIALIZED (
        SELECT airport_id, 0.15::DOUBLE / n + 0.85 * (
            (SELECT coalesce(sum(score * part), 0) FROM scores_{i} s JOIN routes ON dest_id = s.airport_id
             WHERE origin_id = a.airport_id)
            + (SELECT coalesce(sum(score), 0) FROM scores_{i} WHERE airport_id NOT IN (SELECT dest_id FROM routes)) / n
        ) AS score
        FROM airports a
    )""" for i in range(10))

PROPAGATION_RANK = f"""
WITH airports AS MATERIALIZED (
    SELECT airport_id, count(*) OVER () AS n
    FROM (SELECT origin_id AS airport_id FROM flights UNION SELECT dest_id FROM flights)
    WHERE airport_id IS NOT NULL
), routes AS MATERIALIZED (
    SELECT origin_id, dest_id, carried_minutes / sum(carried_minutes) OVER (PARTITION BY dest_id) AS part
    FROM ({ROUTE_DELAY_CARRYOVER}) WHERE carried_minutes > 0
), scores_0 AS (SELECT airport_id, 1 / n AS score FROM airports), {_RANK_ITERATIONS}
SELECT * FROM scores_10
"""

DAILY_DELAY_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT flight_date, unnest([origin_id, dest_id]) AS a, unnest([dest_id, origin_id]) AS b
    FROM flights
    WHERE {known("flight_date, origin_id, dest_id")} AND dep_delay_minutes >= 15 AND arr_delay_minutes >= 15
), joined AS (
    SELECT * FROM links
    UNION SELECT j.flight_date, j.a, l.b FROM joined j JOIN links l ON l.flight_date = j.flight_date AND l.a = j.b
)
SELECT flight_date, a AS airport_id, min(b) AS cluster_id, count(*) AS cluster_size FROM joined GROUP BY ALL
"""

DELAY_REACH = """
WITH RECURSIVE routes AS (
    SELECT DISTINCT origin_id, dest_id FROM flights
    WHERE origin_id != dest_id AND dep_delay_minutes > 0 AND arr_delay_minutes > 0
), paths(from_id, to_id, n_legs, first_stop_id) USING KEY (from_id, to_id) AS (
    SELECT origin_id, dest_id, 1, dest_id FROM routes
    UNION ALL
    SELECT p.from_id, dest_id, min(p.n_legs) + 1, min(p.first_stop_id)
    FROM paths p JOIN routes ON origin_id = p.to_id
    ANTI JOIN recurring.paths seen ON seen.from_id = p.from_id AND seen.to_id = dest_id
    GROUP BY ALL
)
SELECT * FROM paths WHERE from_id != to_id
"""

LEAST_DELAY_PATHS = f"""
WITH RECURSIVE routes AS (
    SELECT origin_id, dest_id, avg(greatest(arr_delay_minutes, 0)) AS price FROM flights
    WHERE {known("origin_id, dest_id, arr_delay_minutes")} GROUP BY ALL
), paths(from_id, to_id, least_delay) USING KEY (from_id, to_id) AS (
    SELECT * FROM routes
    UNION ALL
    SELECT p.from_id, dest_id, min(p.least_delay + price)
    FROM paths p JOIN routes ON origin_id = p.to_id
    LEFT JOIN recurring.paths seen ON seen.from_id = p.from_id AND seen.to_id = dest_id
    WHERE seen.least_delay IS NULL OR p.least_delay + price < seen.least_delay
    GROUP BY ALL
)
SELECT paths.*, price AS nonstop_delay
FROM paths LEFT JOIN routes ON origin_id = from_id AND dest_id = to_id
WHERE from_id != to_id
"""
