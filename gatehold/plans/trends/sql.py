"""DuckDB SQL equivalents of the trend queries."""

from gatehold.plans.sql_parts import (
    DEP_HOUR,
    KNOWN_DEPARTURE,
    TOTAL_DELAY_MINUTES,
    DISTINCT_RECORDS,
    clock,
    known,
)

_TOTALS = f"""count(*) AS n_flights, count(*) FILTER (dep_delay_minutes > 0) AS n_delayed,
       {TOTAL_DELAY_MINUTES} AS delay_minutes, {TOTAL_DELAY_MINUTES} / count(*) AS avg_delay"""

_DAILY = f"(SELECT origin_id, flight_date, {_TOTALS} FROM flights WHERE {KNOWN_DEPARTURE} GROUP BY ALL)"

CARRIER_MONTHLY_SCORECARD = f"""
SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY pct_on_time DESC))::INT AS carrier_rank
FROM (
    SELECT carrier, date_trunc('month', flight_date)::DATE AS month_start, count(*) AS n_flights,
           count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (diverted = 1) AS n_diverted,
           count(DISTINCT tail_number) AS n_aircraft,
           100 * count(*) FILTER (arr_delay_minutes < 15) / count(*) AS pct_on_time,
           avg(arr_delay_minutes) AS avg_arr_delay
    FROM flights WHERE {known("carrier, flight_date")}
    GROUP BY ALL
)
"""

DELAY_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, ({year})::INT AS flight_year, ({state})::VARCHAR AS origin_state,
           ({airport})::BIGINT AS origin_id, {_TOTALS}
    FROM flights WHERE {KNOWN_DEPARTURE} GROUP BY 1, 2, 3, 4
    """
    for grain, year, state, airport in (
        ("total", "NULL", "NULL", "NULL"),
        ("year", "year(flight_date)", "NULL", "NULL"),
        ("state", "year(flight_date)", "origin_state", "NULL"),
        ("airport", "year(flight_date)", "origin_state", "origin_id"),
    )
)

WEEKDAY_HOUR_DELAYS = f"""
SELECT origin_id, isodow(flight_date)::INT AS day_of_week, {DEP_HOUR} AS dep_hour, count(*) AS n_flights,
       100 * count(*) FILTER (dep_delay_minutes > 0) / count(*) AS pct_delayed,
       avg(dep_delay_minutes) AS avg_delay,
       list_sort(list(dep_delay_minutes))[9 * count(*) // 10 + 1] AS p90_delay
FROM flights WHERE {KNOWN_DEPARTURE} AND {clock()}
GROUP BY 1, 2, 3
"""

AIRPORT_YEAR_OVER_YEAR = f"""
WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY flight_year ORDER BY pct_delayed))::INT AS year_rank
    FROM (SELECT origin_id, year(flight_date)::INT AS flight_year, count(*) AS n_flights,
                 100 * count(*) FILTER (dep_delay_minutes > 0) / count(*) AS pct_delayed
          FROM flights WHERE {KNOWN_DEPARTURE} GROUP BY 1, 2)
)
SELECT y.*, p.pct_delayed AS prev_pct_delayed, p.year_rank - y.year_rank AS places_gained
FROM ranked y LEFT JOIN ranked p ON p.origin_id = y.origin_id AND p.flight_year = y.flight_year - 1
"""

ROLLING_AIRPORT_DELAY = f"""
SELECT d.origin_id, d.flight_date,
       (sum(e.n_flights) FILTER (d.flight_date - e.flight_date < 7))::BIGINT AS n_flights_7d,
       sum(e.delay_minutes) FILTER (d.flight_date - e.flight_date < 7) / n_flights_7d AS avg_delay_7d,
       sum(e.n_flights)::BIGINT AS n_flights_28d,
       sum(e.delay_minutes) / n_flights_28d AS avg_delay_28d
FROM {_DAILY} d JOIN {_DAILY} e
  ON e.origin_id = d.origin_id AND e.flight_date BETWEEN d.flight_date - 27 AND d.flight_date
GROUP BY 1, 2
"""

DISRUPTION_SPELLS = f"""
WITH bad AS (
    SELECT *, lag(flight_date) OVER (PARTITION BY origin_id ORDER BY flight_date)
              IS DISTINCT FROM flight_date - 1 AS opens
    FROM {_DAILY} WHERE n_delayed > n_flights / 2
)
SELECT origin_id, min(flight_date) AS first_date, max(flight_date) AS last_date, count(*) AS n_days,
       sum(n_flights)::BIGINT AS n_flights, sum(delay_minutes)::BIGINT AS delay_minutes
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY origin_id ORDER BY flight_date) AS spell FROM bad)
GROUP BY origin_id, spell
HAVING count(*) >= 2
"""

ABNORMAL_AIRPORT_DAYS = f"""
WITH pools AS (
    SELECT origin_id, month(flight_date) AS pool_month, list_sort(list(avg_delay)) AS means, count(*) AS n
    FROM {_DAILY} GROUP BY ALL
)
SELECT d.origin_id, flight_date, n_flights, avg_delay, means[n // 2 + 1] AS median_delay,
       means[3 * n // 4 + 1] + 1.5 * (means[3 * n // 4 + 1] - means[n // 4 + 1]) AS upper_fence
FROM {_DAILY} d JOIN pools p ON p.origin_id = d.origin_id AND pool_month = month(flight_date)
WHERE avg_delay - upper_fence > 1e-9
"""

AIRPORT_DELAY_CORRELATION = f"""
SELECT a.origin_id AS airport_a, b.origin_id AS airport_b, count(*) AS n_days,
       CASE WHEN min(a.avg_delay) < max(a.avg_delay) AND min(b.avg_delay) < max(b.avg_delay)
            THEN corr(a.avg_delay, b.avg_delay) END AS correlation
FROM {_DAILY} a JOIN {_DAILY} b ON a.flight_date = b.flight_date AND a.origin_id < b.origin_id
GROUP BY 1, 2
HAVING count(*) >= 30
"""

SCHEDULE_PADDING = f"""
WITH timed AS (
    SELECT carrier, year(flight_date)::INT AS flight_year, origin_id, dest_id, arr_delay::BIGINT AS arr_delay,
           crs_elapsed_time, actual_elapsed_time
    FROM {DISTINCT_RECORDS}
    WHERE {known("flight_date, carrier, origin_id, dest_id, arr_delay")}
      AND crs_elapsed_time > 0 AND actual_elapsed_time > 0
), routes AS (
    SELECT flight_year, origin_id, dest_id, list_sort(list(actual_elapsed_time))[count(*) // 2 + 1] AS usual
    FROM timed GROUP BY ALL
)
SELECT carrier, flight_year, count(*) AS n_flights, avg(crs_elapsed_time - usual) AS avg_padding,
       100 * avg((arr_delay < 15)::INT) AS pct_on_time,
       100 * avg((arr_delay + crs_elapsed_time - usual < 15)::INT) AS pct_on_time_unpadded
FROM timed JOIN routes USING (flight_year, origin_id, dest_id)
GROUP BY ALL
"""
