"""DuckDB SQL equivalents of the data quality queries."""

from gatehold.plans.ingest.sql import CSV_FLIGHTS
from gatehold.plans.sql_parts import FLIGHT_KEY, KNOWN_DEPARTURE, clock, known

AIRPORT_COUNT = """
SELECT (SELECT count(DISTINCT id) FROM (SELECT unnest([origin_id, dest_id]) AS id FROM flights)) AS n_airports,
       count(DISTINCT origin_id) AS n_origins, count(DISTINCT dest_id) AS n_destinations
FROM flights
"""

ANALYSIS_ROW_COVERAGE = f"""
SELECT flight_year, count(*) AS n_rows, count(*) FILTER (boxplot) AS n_boxplot,
       count(*) FILTER (forecast) AS n_forecast, count(*) FILTER (profile) AS n_profile,
       count(*) FILTER (diverted = 1 AND boxplot AND NOT profile) AS n_diverted_lost
FROM (SELECT year(flight_date)::INT AS flight_year, diverted,
             {KNOWN_DEPARTURE} AND {known("dest_id")} AS boxplot,
             {KNOWN_DEPARTURE} AND {known("dep_time")} AS forecast,
             {KNOWN_DEPARTURE} AND {known("dest_id, arr_delay_minutes, dep_del15")} AS profile
      FROM flights)
GROUP BY ALL
"""

COLUMN_FILL_BY_YEAR = """
SELECT date_year AS flight_year, column_name, count(*) AS n_rows, count(*) FILTER (cell = '') AS n_missing,
       avg((cell != '')::INT) AS fill_share
FROM (
    UNPIVOT (SELECT year(flights.flight_date)::INT AS date_year,
                    coalesce(COLUMNS(* EXCLUDE (record_id, loaded_at))::VARCHAR, '')
             FROM flights)
    ON COLUMNS(* EXCLUDE (date_year)) INTO NAME column_name VALUE cell
)
GROUP BY ALL
"""

MONTHLY_FILE_COVERAGE = f"""
WITH filed AS (
    SELECT *, string_split(file_path[:-5], '_')[-2]::INT AS file_year,
           string_split(file_path[:-5], '_')[-1]::INT AS file_month,
           line_no != 1 AND line_text != '' AS counted,
           coalesce(date_trunc('month', flight_date) = make_date(file_year, file_month, 1), false) AS own
    FROM ({CSV_FLIGHTS})
    WHERE regexp_matches(file_path, '_[0-9]{{4}}_([1-9]|10|11|12)[.]csv$')
), months AS (
    SELECT (2009 + i // 12)::INT AS file_year, (i % 12 + 1)::INT AS file_month FROM range(132) t(i)
    UNION SELECT file_year, file_month FROM filed
)
SELECT file_year, file_month, count(DISTINCT file_path) AS n_files, count(*) FILTER (counted) AS n_lines,
       count(*) FILTER (counted AND NOT own) AS n_stray,
       day(last_day(make_date(file_year, file_month, 1)))
           - count(DISTINCT flight_date) FILTER (counted AND own) AS n_missing_dates
FROM months LEFT JOIN filed USING (file_year, file_month)
GROUP BY file_year, file_month
"""

AIRPORT_LOOKUP_GAPS = """
SELECT id AS airport_id,
       (SELECT count(*) FROM flights WHERE origin_id = id) AS n_departures,
       (SELECT count(*) FROM flights WHERE dest_id = id) AS n_arrivals,
       (SELECT count(airport_name) FROM airport_lookup l WHERE l.airport_id = id) AS n_named_rows,
       (SELECT count(DISTINCT airport_name) FROM airport_lookup l WHERE l.airport_id = id) AS n_names,
       CASE WHEN NOT EXISTS (SELECT 1 FROM flights WHERE origin_id = id)
             AND NOT EXISTS (SELECT 1 FROM flights WHERE dest_id = id) THEN 'unused'
            ELSE (SELECT CASE count(airport_name) WHEN 0 THEN 'unnamed' WHEN 1 THEN 'ok' ELSE 'repeated' END
                  FROM airport_lookup l WHERE l.airport_id = id) END AS status
FROM (SELECT unnest([origin_id, dest_id]) AS id FROM flights UNION SELECT airport_id FROM airport_lookup)
WHERE id IS NOT NULL
"""

_VIOLATION_CONDITIONS = {
    "missing_key": f"NOT ({known(FLIGHT_KEY)} AND {known('dest_id')})",
    "calendar": """flight_year != year(flight_date) OR flight_quarter != quarter(flight_date)
        OR flight_month != month(flight_date) OR day_of_month != day(flight_date)
        OR day_of_week != isodow(flight_date)""",
    "clock": " OR ".join(
        f"NOT {clock(name)}"
        for name in ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")
    ),
    "delay_minutes": """(dep_delay IS NOT NULL AND dep_delay_minutes != greatest(dep_delay, 0))
        OR (arr_delay IS NOT NULL AND arr_delay_minutes != greatest(arr_delay, 0))""",
    "delay_flag": """(dep_delay >= 15 AND dep_del15 != 1) OR (dep_delay < 15 AND dep_del15 != 0)
        OR (arr_delay >= 15 AND arr_del15 != 1) OR (arr_delay < 15 AND arr_del15 != 0)""",
    "elapsed": "actual_elapsed_time != taxi_out::BIGINT + air_time + taxi_in",
    "causes": "arr_delay != carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay",
    "diverted": "diverted = 1 AND arr_delay IS NOT NULL",
}

FLIGHT_RECORD_AUDIT = " UNION ".join(
    f"SELECT record_id, '{rule}' AS rule_name FROM flights WHERE {condition}"
    for rule, condition in _VIOLATION_CONDITIONS.items()
)
