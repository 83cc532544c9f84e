"""DuckDB SQL equivalents of the profile queries."""

from gatehold.plans.ingest.sql import CSV_FLIGHTS


def daily_totals_sql(flights: str) -> str:
    return f"""
    SELECT origin_id, flight_date,
           sum(greatest(dep_delay_minutes, 0))::DOUBLE AS delay_minutes,
           count(*) AS n_flights,
           count(*) FILTER (dep_delay_minutes > 0) AS n_delayed
    FROM {flights}
    WHERE origin_id IS NOT NULL AND flight_date IS NOT NULL AND dep_delay_minutes IS NOT NULL
      AND arr_delay_minutes IS NOT NULL AND dest_id IS NOT NULL AND dep_del15 IS NOT NULL
    GROUP BY ALL
    """


def _profile_sql(flights: str) -> str:
    return f"""
    SELECT origin_id, strftime(flight_date, '%m-%d') AS month_day,
           sum(d.delay_minutes) AS delay_minutes,
           sum(d.n_flights)::BIGINT AS n_flights,
           sum(d.n_delayed)::BIGINT AS n_delayed,
           avg(d.delay_minutes / d.n_flights) AS avg_delay,
           avg(if(d.n_delayed > 0, d.delay_minutes / d.n_delayed, 0)) AS avg_delay_when_delayed,
           count(*) AS n_days,
           100 * sum(d.n_delayed) / sum(d.n_flights) AS pct_delayed
    FROM ({daily_totals_sql(flights)}) d
    GROUP BY ALL
    """


CALENDAR_DAY_PROFILE = _profile_sql("flights")

DAILY_AIRPORT_DELAYS = f"""
SELECT *, delay_minutes / n_flights AS avg_delay,
       if(n_delayed > 0, delay_minutes / n_delayed, 0) AS avg_delay_when_delayed
FROM ({daily_totals_sql("flights")})
"""

PROFILE_WALK_FORWARD = f"""
WITH daily AS ({DAILY_AIRPORT_DELAYS}),
tested AS (
    SELECT d.origin_id, d.flight_date, d.avg_delay AS actual, avg(e.avg_delay) AS predicted
    FROM daily d JOIN daily e
      ON e.origin_id = d.origin_id AND e.flight_date < d.flight_date
     AND strftime(e.flight_date, '%m-%d') = strftime(d.flight_date, '%m-%d')
    GROUP BY ALL
)
SELECT origin_id, year(flight_date)::INT AS flight_year, count(*) AS n_days,
       avg(predicted) AS avg_predicted, avg(actual) AS avg_actual, avg(abs(predicted - actual)) AS mae
FROM tested
GROUP BY ALL
"""

CALENDAR_PROFILE_JOB = f"""
SELECT origin_id, month_day,
       row_number() OVER (ORDER BY origin_id::VARCHAR, month_day) AS line_no,
       printf('((%d,%s),List(%.2f, %.2f, %.2f, %.2f, %.2f, %.2f, %.2f))', origin_id, month_day,
              delay_minutes + 1e-9, n_flights + 1e-9, n_delayed + 1e-9, avg_delay + 1e-9,
              avg_delay_when_delayed + 1e-9, n_days + 1e-9, pct_delayed + 1e-9) AS report_line
FROM ({_profile_sql(f"({CSV_FLIGHTS})")})
"""

INCREMENTAL_CALENDAR_PROFILE = f"""
WITH first_load AS (SELECT * FROM flights WHERE loaded_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'),
two_loads AS (SELECT * FROM flights WHERE loaded_at < TIMESTAMPTZ '2019-01-01 00:00:00+00')
SELECT 1 AS load_no, * FROM ({_profile_sql("first_load")})
UNION ALL SELECT 2, * FROM ({_profile_sql("two_loads")})
UNION ALL SELECT 3, * FROM ({_profile_sql("flights")})
"""
