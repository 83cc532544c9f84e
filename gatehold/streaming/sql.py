"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from gatehold.plans.forecast.sql import FORECAST_ALL_AIRPORTS
from gatehold.plans.ingest.sql import CSV_FLIGHTS
from gatehold.plans.profile.sql import daily_totals_sql
from gatehold.plans.sql_parts import (
    FLIGHT_KEY,
    KNOWN_DEPARTURE,
    SCHEDULED_DEP_TIMESTAMP,
    DISTINCT_RECORDS,
    clock,
)
from gatehold.plans.upkeep.sql import LATEST_CORRECTIONS

_SCHEDULED_DEPARTURES = f"""(
SELECT origin_id, dep_delay_minutes, {SCHEDULED_DEP_TIMESTAMP} AS moment FROM {DISTINCT_RECORDS} WHERE {KNOWN_DEPARTURE} AND {clock()}
)"""

STREAM_CSV_DAILY_TOTALS = f"""
SELECT origin_id, flight_date, n_flights, n_delayed, delay_minutes FROM ({daily_totals_sql(f"({CSV_FLIGHTS})")})
"""

STREAM_FORECAST_REFRESH = f"""
SELECT origin_id, month_day, n_points, predicted_delay FROM ({FORECAST_ALL_AIRPORTS}) WHERE variant = 'all'
"""

STREAM_LATEST_CORRECTIONS = f"""
SELECT {FLIGHT_KEY}, correction_id, issued_at, withdrawn, dep_delay_minutes, arr_delay_minutes
FROM ({LATEST_CORRECTIONS})
"""

STREAM_CORRECTION_MATCH = f"""
SELECT DISTINCT record_id, correction_id, withdrawn, f.dep_delay_minutes AS reported_delay,
       c.dep_delay_minutes AS corrected_delay
FROM flights f JOIN flight_corrections c USING ({FLIGHT_KEY})
WHERE issued_at BETWEEN loaded_at AND loaded_at + INTERVAL 720 HOUR
"""

STREAM_DEPARTURE_WINDOWS = f"""
SELECT origin_id, opens::DATE AS window_date, hour(opens)::INT AS window_hour, count(*) AS n_flights,
       count(*) FILTER (dep_delay_minutes > 0) AS n_delayed, avg(dep_delay_minutes) AS avg_delay
FROM (SELECT *, date_trunc('hour', moment) - to_hours(unnest([0, 1, 2])) AS opens FROM {_SCHEDULED_DEPARTURES})
GROUP BY ALL
"""

STREAM_DELAY_BURSTS = f"""
WITH late AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY origin_id ORDER BY moment) + INTERVAL 60 MINUTE AS opens
    FROM {_SCHEDULED_DEPARTURES} WHERE dep_delay_minutes >= 15
)
SELECT origin_id, strftime(min(moment), '%Y-%m-%d %H:%M') AS first_moment,
       strftime(max(moment), '%Y-%m-%d %H:%M') AS last_moment, count(*) AS n_flights,
       sum(dep_delay_minutes)::BIGINT AS delay_minutes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY origin_id ORDER BY moment) AS burst FROM late)
GROUP BY origin_id, burst
HAVING count(*) > 1
"""

STREAM_OUTLIER_ALERTS = """
WITH history AS (
    SELECT origin_id, list_sort(list(dep_delay_minutes::DOUBLE)) AS delays, count(*) AS n
    FROM flights WHERE year(flight_date) < 2019 AND dep_delay_minutes > 0 GROUP BY ALL
), fences AS (
    SELECT origin_id, delays[3 * n // 4 + 1] + 1.5 * (delays[3 * n // 4 + 1] - delays[n // 4 + 1]) AS upper_fence
    FROM history
)
SELECT DISTINCT record_id, origin_id, flight_date, dep_delay_minutes, upper_fence
FROM flights JOIN fences USING (origin_id)
WHERE year(flight_date) >= 2019 AND dep_delay_minutes > upper_fence
"""
