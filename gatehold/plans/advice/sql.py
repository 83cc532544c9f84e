"""DuckDB reference SQL for the travel-advice queries."""

from gatehold.plans.forecast.sql import LEAP_YEAR_DAYS
from gatehold.plans.sql_parts import DEP_HOUR, KNOWN_DEPARTURE, clock, known

_SCHEDULED_FLIGHTS_SQL = f"""(
SELECT origin_id, carrier, month(flight_date)::INT AS flight_month, strftime(flight_date, '%m-%d') AS month_day,
       {DEP_HOUR} AS dep_hour, dep_delay_minutes,
       [carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay] AS caused
FROM flights WHERE {known("flight_date, dep_delay_minutes")} AND {clock()}
)"""


def _best_slots_sql(
    keys: str, k: int, condition: str = "true", rows: str = _SCHEDULED_FLIGHTS_SQL
) -> str:
    return f"""
    SELECT {keys}, (row_number() OVER (PARTITION BY {keys} ORDER BY avg_delay, month_day, dep_hour))::INT AS slot_rank,
           month_day, dep_hour, avg_delay, n_flights
    FROM (SELECT {keys}, month_day, dep_hour, sum(dep_delay_minutes)::DOUBLE / count(*) AS avg_delay,
                 count(*) AS n_flights
          FROM {rows} WHERE {known(keys)} AND ({condition}) GROUP BY ALL)
    QUALIFY slot_rank <= {k}
    """


BEST_TIME_TO_FLY = (
    f"SELECT * EXCLUDE (slot_rank) FROM ({_best_slots_sql('origin_id, carrier', 1)})"
)

BEST_TIME_BY_AIRPORT = f"""
SELECT * EXCLUDE (slot_rank) FROM ({_best_slots_sql("origin_id", 1, "month_day >= '12-15' OR month_day <= '01-15'")})
"""

BEST_TIME_BY_CARRIER = _best_slots_sql("carrier, flight_month", 3)

IN_WINDOW = f"""
if(start_day <= end_day, month_day BETWEEN start_day AND end_day, month_day >= start_day OR month_day <= end_day)
AND start_day IN ({LEAP_YEAR_DAYS}) AND end_day IN ({LEAP_YEAR_DAYS})
"""

_REQUEST_MATCHES_SQL = f"""(
SELECT request_id, month_day, dep_hour, dep_delay_minutes
FROM trip_requests r JOIN {_SCHEDULED_FLIGHTS_SQL} f
  ON (r.origin_id IS NULL OR r.origin_id = f.origin_id) AND (r.carrier IS NULL OR r.carrier = f.carrier) AND {IN_WINDOW}
)"""

BEST_TIME_FOR_REQUESTS = f"""
SELECT request_id, month_day, dep_hour, avg_delay, coalesce(n_flights, 0) AS n_flights
FROM trip_requests LEFT JOIN ({_best_slots_sql("request_id", 1, rows=_REQUEST_MATCHES_SQL)}) best USING (request_id)
"""

LEAST_DELAY_AIRPORTS = f"""
SELECT origin_id, (row_number() OVER (ORDER BY delay_probability, origin_id))::INT AS airport_rank,
       n_flights, delay_probability
FROM (SELECT origin_id, count(*) AS n_flights, count(*) FILTER (dep_delay_minutes > 0) / count(*) AS delay_probability
      FROM flights WHERE {KNOWN_DEPARTURE} AND {known("arr_delay_minutes, dest_id, dep_del15")}
      GROUP BY ALL)
"""

NEARBY_BETTER_AIRPORTS = f"""
WITH places AS (
    SELECT DISTINCT ON (airport_id) airport_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM airport_versions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY airport_id, valid_from DESC, airport_seq_id DESC
), placed AS (
    SELECT airport_id, lat, lon, count(*) FILTER (dep_delay_minutes > 0) / count(*) AS delayed_share
    FROM flights JOIN places ON airport_id = origin_id WHERE {known("dep_delay_minutes")}
    GROUP BY ALL
)
SELECT a.airport_id AS origin_id, b.airport_id AS alternative_id,
       2 * 3958.8 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
                                       + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS miles,
       a.delayed_share AS origin_share, b.delayed_share AS alternative_share
FROM placed a JOIN placed b ON b.delayed_share < a.delayed_share
WHERE miles <= 100
"""


def airport_search_sql(flights: str) -> str:
    """Build SQL for each request's airport match count and busiest match, ranked by departures in ``flights``."""
    return f"""
    WITH names AS (
        SELECT airport_id AS id, lower(airport_name) AS name,
               (SELECT count(*) FROM {flights} WHERE origin_id = airport_id) AS n_departures
        FROM airport_lookup WHERE {known("airport_id, airport_name")}
    ), searches AS (SELECT request_id, nullif(lower(trim(place_text, ' ')), '') AS wanted FROM trip_requests)
    SELECT request_id, count(DISTINCT id) AS n_matches, first(id ORDER BY n_departures DESC, id) AS airport_id
    FROM searches LEFT JOIN names ON contains(name, wanted)
    GROUP BY ALL
    """


AIRPORT_NAME_SEARCH = airport_search_sql("flights")

TRIP_ADVICE = f"""
WITH located AS (
    SELECT * EXCLUDE (origin_id) FROM trip_requests JOIN ({AIRPORT_NAME_SEARCH}) found USING (request_id)
), taken AS (
    SELECT request_id, month_day, dep_hour, dep_delay_minutes, caused
    FROM located r JOIN {_SCHEDULED_FLIGHTS_SQL} f
      ON (place_text IS NULL OR airport_id = origin_id) AND (r.carrier IS NULL OR r.carrier = f.carrier) AND {IN_WINDOW}
), totals AS (
    SELECT request_id, count(*) AS n, avg((dep_delay_minutes > 0)::INT) AS delay_probability,
           [sum(caused[1]), sum(caused[2]), sum(caused[3]), sum(caused[4]), sum(caused[5])] AS sums
    FROM taken GROUP BY ALL
)
SELECT request_id, airport_id, coalesce(n, 0) AS n_flights, delay_probability,
       CASE WHEN list_max(sums) > 0
            THEN ['carrier', 'weather', 'nas', 'security', 'late_aircraft'][list_position(sums, list_max(sums))]
       END AS main_cause,
       month_day AS best_day, dep_hour AS best_hour
FROM located LEFT JOIN totals USING (request_id)
LEFT JOIN ({_best_slots_sql("request_id", 1, rows="taken")}) best USING (request_id)
"""

CHRONICALLY_LATE_FLIGHTS = f"""
SELECT carrier, flight_number, origin_id, dest_id, year(flight_date)::INT AS flight_year, count(*) AS n_flights,
       count(*) FILTER (arr_delay_minutes >= 15) AS n_late, avg(arr_delay_minutes) AS avg_arr_delay
FROM flights WHERE {known("carrier, flight_number, origin_id, dest_id, flight_date, arr_delay_minutes")}
GROUP BY 1, 2, 3, 4, 5
HAVING n_flights >= 5 AND n_late > n_flights / 2
"""

BEST_CARRIER_PER_ROUTE = f"""
SELECT origin_id, dest_id, count(*) OVER route AS n_carriers,
       sum(total) OVER route / sum(n) OVER route AS route_avg_delay,
       carrier AS best_carrier, total / n AS best_avg_delay, n AS best_n_flights
FROM (SELECT origin_id, dest_id, carrier, sum(arr_delay_minutes)::DOUBLE AS total, count(*) AS n
      FROM flights WHERE {known("origin_id, dest_id, carrier, arr_delay_minutes")} GROUP BY ALL)
WINDOW route AS (PARTITION BY origin_id, dest_id)
QUALIFY row_number() OVER (route ORDER BY total / n, n DESC, carrier) = 1
"""

CITY_MARKET_ROUTES = f"""
SELECT origin_market_id, dest_market_id, (sum(n) OVER markets)::BIGINT AS n_flights,
       sum(total) OVER markets / sum(n) OVER markets AS avg_delay, count(*) OVER markets AS n_routes,
       origin_id AS best_origin_id, dest_id AS best_dest_id, total / n AS best_avg_delay
FROM (SELECT origin_market_id, dest_market_id, origin_id, dest_id,
             sum(dep_delay_minutes)::DOUBLE AS total, count(*) AS n
      FROM flights WHERE {known("origin_market_id, dest_market_id, origin_id, dest_id, dep_delay_minutes")}
      GROUP BY ALL)
WINDOW markets AS (PARTITION BY origin_market_id, dest_market_id)
QUALIFY row_number() OVER (markets ORDER BY total / n, n DESC, origin_id, dest_id) = 1
"""

DELAY_CAUSES = """
SELECT *, delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY origin_id), 0) AS share
FROM (
    SELECT origin_id, cause, sum(coalesce(caused, 0))::BIGINT AS delay_minutes,
           count(*) FILTER (caused > 0) AS n_flights
    FROM (SELECT origin_id, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
                 unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS caused
          FROM flights WHERE origin_id IS NOT NULL)
    GROUP BY ALL
)
"""

DELAY_LENGTH_BANDS = f"""
SELECT origin_id, band::INT AS band, count(*) FILTER (own = band) AS n_flights,
       avg((own = band)::INT) AS share, avg((own >= band)::INT) AS share_at_least
FROM (SELECT origin_id, greatest(-2, least(12, floor(dep_delay / 15))) AS own, unnest(range(-2, 13)) AS band
      FROM flights WHERE {known("origin_id, dep_delay")})
GROUP BY origin_id, band
"""

CANCELLATION_REASONS = f"""
SELECT origin_id, flight_month, count(*) AS n_flights, count(code) AS n_cancelled,
       count(*) FILTER (code = 'A') AS n_carrier, count(*) FILTER (code = 'B') AS n_weather,
       count(*) FILTER (code = 'C') AS n_nas, count(*) FILTER (code = 'D') AS n_security,
       count(*) FILTER (code NOT IN ('A', 'B', 'C', 'D')) AS n_unknown,
       100 * count(code) / count(*) AS pct_cancelled
FROM (SELECT origin_id, month(flight_date)::INT AS flight_month,
             CASE WHEN cancelled = 1 THEN coalesce(cancellation_code, '') END AS code
      FROM flights WHERE {known("origin_id, flight_date")})
GROUP BY ALL
"""
