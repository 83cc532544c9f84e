"""DuckDB SQL equivalents of the box plot queries, computed from sorted lists of all delays."""

from gatehold.plans.ingest.sql import CSV_FLIGHTS

_MEASURES = "min_delay, max_delay, median, q1, q3, avg_delay, n_flights, upper_fence"
_OUTLIERS_AS_STRING = "coalesce(array_to_string([printf('%.1f', v) FOR v IN outliers], ' '), '') AS outliers"
_CSV_2018 = f"(SELECT * FROM ({CSV_FLIGHTS}) WHERE contains(split_part(file_path, '/', -1), '_2018_'))"
_ROUTE_FILTER = "origin_id = 11292 AND dest_id = 13930"
_ORIGIN_DATE_FILTER = "origin_id = 11292 AND flight_date = DATE '2018-11-20'"


def _rows(source: str = "flights", condition: str = "true") -> str:
    return f"""(
    SELECT *, year(flight_date)::INT AS date_year FROM {source}
    WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND flight_date IS NOT NULL
      AND dep_delay_minutes IS NOT NULL AND {condition}
    )"""


def _boxplots_sql(source: str, keys: str) -> str:
    return f"""(
    WITH grouped AS (SELECT {keys}, list_sort(list(dep_delay_minutes::DOUBLE)) AS delays FROM {source} GROUP BY ALL),
    variants AS (
        SELECT {keys}, 'all' AS variant, delays FROM grouped
        UNION ALL SELECT {keys}, 'delayed', [v FOR v IN delays IF v > 0] FROM grouped
    ),
    fenced AS (
        SELECT *, len(delays) AS n_flights,
               coalesce(delays[1], 0) AS min_delay,
               coalesce(delays[-1], 0) AS max_delay,
               coalesce(delays[n_flights // 2 + 1], 0) AS median,
               coalesce(delays[n_flights // 4 + 1], 0) AS q1,
               coalesce(delays[3 * n_flights // 4 + 1], 0) AS q3,
               coalesce(list_avg(delays), 0) AS avg_delay,
               q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM variants
    )
    SELECT *, [v FOR v IN delays IF v > upper_fence] AS outliers, len(outliers) AS n_outliers FROM fenced
    )"""


def _boxplots_with_airport_names_sql(source: str) -> str:
    top_destination_flights = f"""(
    SELECT * FROM {source} r SEMI JOIN (
        SELECT origin_id, date_year, dest_id FROM {source} GROUP BY origin_id, date_year, dest_id
        QUALIFY row_number() OVER (PARTITION BY origin_id, date_year ORDER BY count(*) DESC, dest_id) <= 50
    ) t USING (origin_id, date_year, dest_id)
    )"""
    boxplots = _boxplots_sql(top_destination_flights, "origin_id, date_year, dest_id")
    return f"{boxplots} JOIN airport_lookup ON airport_id = dest_id AND airport_name IS NOT NULL"


ALL_ROUTE_BOXPLOTS = f"""
SELECT origin_id, dest_id, flight_date, variant, {_MEASURES}, outliers
FROM {_boxplots_sql(_rows(), "origin_id, dest_id, flight_date")}
"""

AIRPORT_BOXPLOTS = f"""
WITH known AS (SELECT * FROM flights WHERE origin_id IS NOT NULL AND dep_delay_minutes IS NOT NULL)
SELECT origin_id, variant, {_MEASURES}, n_outliers FROM {_boxplots_sql("known", "origin_id")}
"""

OUTLIER_FLIGHTS = f"""
SELECT DISTINCT record_id, flight_date, carrier, origin_id, dest_id, dep_delay_minutes, upper_fence
FROM {_rows()} r JOIN {_boxplots_sql(_rows(), "origin_id, dest_id, date_year")} b USING (origin_id, dest_id, date_year)
WHERE variant = 'all' AND dep_delay_minutes > upper_fence
"""

TOP_DESTINATIONS = f"""
SELECT origin_id, flight_date, dest_id, count(*) AS n_flights,
       (row_number() OVER (PARTITION BY origin_id, flight_date ORDER BY count(*) DESC, dest_id) - 1)::INT
           AS dest_rank
FROM {_rows()}
GROUP BY origin_id, flight_date, dest_id
QUALIFY dest_rank < 50
"""

ALL_DESTINATION_BOXPLOTS = f"""
SELECT origin_id, date_year AS flight_year, dest_id, airport_name, variant, {_MEASURES}, n_outliers
FROM {_boxplots_with_airport_names_sql(_rows())}
"""

_ROUTE_VARIANTS = f"""
SELECT flight_date, {_MEASURES}, outliers
FROM {_boxplots_sql(_rows(condition=f"{_ROUTE_FILTER} AND year(flight_date) = 2018"), "flight_date")}
"""
ROUTE_BOXPLOT = f"{_ROUTE_VARIANTS} WHERE variant = 'all'"
ROUTE_BOXPLOT_DELAYED = f"{_ROUTE_VARIANTS} WHERE variant = 'delayed'"

_DESTINATION_VARIANTS = f"""
SELECT dest_id, airport_name, {_MEASURES}, outliers FROM {_boxplots_with_airport_names_sql(_rows(condition=_ORIGIN_DATE_FILTER))}
"""
DESTINATION_BOXPLOT = f"{_DESTINATION_VARIANTS} WHERE variant = 'all'"
DESTINATION_BOXPLOT_DELAYED = f"{_DESTINATION_VARIANTS} WHERE variant = 'delayed'"

ROUTE_BOXPLOT_JOB = f"""
SELECT flight_date, variant, {_MEASURES}, {_OUTLIERS_AS_STRING}
FROM {_boxplots_sql(_rows(_CSV_2018, _ROUTE_FILTER), "flight_date")}
"""

DESTINATION_BOXPLOT_JOB = f"""
SELECT dest_id, airport_name, variant, {_MEASURES}, {_OUTLIERS_AS_STRING}
FROM {_boxplots_with_airport_names_sql(_rows(_CSV_2018, _ORIGIN_DATE_FILTER))}
"""
