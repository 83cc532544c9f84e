"""DuckDB SQL equivalents of the maintenance queries."""

from gatehold.plans.sql_parts import (
    FLIGHT_KEY,
    SCHEDULED_DEP_TIMESTAMP,
    TOTAL_DELAY_MINUTES,
    DISTINCT_RECORDS,
    clock,
    known,
)

LATEST_CORRECTIONS = f"""
SELECT * FROM flight_corrections WHERE {known(FLIGHT_KEY)}
QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY issued_at DESC, correction_id DESC) = 1
"""

_LATEST_RECORDS = f"""
SELECT * FROM flights WHERE {known(FLIGHT_KEY)}
QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY loaded_at DESC, record_id DESC) = 1
"""

_MERGED_COLUMNS = (
    f"{FLIGHT_KEY}, dest_id, dep_delay_minutes, dep_del15, arr_delay_minutes"
)

MERGE_FLIGHT_CORRECTIONS = f"""
WITH base AS ({_LATEST_RECORDS}), deciding AS ({LATEST_CORRECTIONS})
SELECT {_MERGED_COLUMNS}, 'kept' AS outcome FROM base ANTI JOIN deciding USING ({FLIGHT_KEY})
UNION ALL SELECT {_MERGED_COLUMNS}, 'updated' FROM deciding SEMI JOIN base USING ({FLIGHT_KEY}) WHERE NOT withdrawn
UNION ALL SELECT {_MERGED_COLUMNS}, 'inserted' FROM deciding ANTI JOIN base USING ({FLIGHT_KEY}) WHERE NOT withdrawn
"""

DEDUPE_FLIGHT_RECORDS = f"""
SELECT {FLIGHT_KEY}, n_rows, n_records, record_id AS kept_record_id, dep_delay_minutes, delays_differ
FROM ({_LATEST_RECORDS}) kept JOIN (
    SELECT {FLIGHT_KEY}, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
           count(DISTINCT coalesce(dep_delay_minutes::VARCHAR, 'unknown')) > 1 AS delays_differ
    FROM flights GROUP BY ALL
) counted USING ({FLIGHT_KEY})
WHERE n_rows > 1
"""

REPUBLISH_MONTHS = f"""
SELECT year(flight_date)::INT AS flight_year, month(flight_date)::INT AS flight_month,
       count(*) AS n_rows, count(*) FILTER (late) AS n_late, {TOTAL_DELAY_MINUTES} AS delay_minutes
FROM (SELECT flight_date, dep_delay_minutes,
             make_timestamp(epoch_us(loaded_at))::DATE - last_day(flight_date) > 60 AS late
      FROM flights)
WHERE NOT late OR year(flight_date) = 2018
GROUP BY ALL
"""

CORRECTION_HISTORY = f"""
SELECT correction_id, {FLIGHT_KEY}, (row_number() OVER versions)::INT AS version_no,
       issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to, withdrawn, dep_delay_minutes,
       standing - lag(standing) OVER versions AS delay_change
FROM (SELECT DISTINCT *, if(withdrawn, NULL, dep_delay_minutes::BIGINT) AS standing
      FROM flight_corrections WHERE {known(FLIGHT_KEY)})
WINDOW versions AS (PARTITION BY {FLIGHT_KEY} ORDER BY issued_at, correction_id)
"""

FLIGHT_TIMES_UTC = f"""
SELECT record_id, utc_offset_minutes,
       CASE WHEN {clock()} THEN timezone('UTC', {SCHEDULED_DEP_TIMESTAMP} - to_minutes(utc_offset_minutes)) END AS sched_dep_utc,
       sched_dep_utc + to_minutes(dep_delay) AS actual_dep_utc,
       sched_dep_utc + to_minutes(crs_elapsed_time) AS sched_arr_utc,
       sched_arr_utc + to_minutes(arr_delay) AS actual_arr_utc
FROM flights LEFT JOIN airport_versions ON airport_id = origin_id AND valid_from <= flight_date
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, airport_seq_id DESC) = 1
"""

AIRPORT_CODE_HISTORY = f"""
WITH daily AS (
    SELECT airport_id, flight_date, min(code) AS airport_code
    FROM (SELECT flight_date, unnest([origin_id, dest_id]) AS airport_id, unnest([origin_code, dest_code]) AS code
          FROM {DISTINCT_RECORDS})
    WHERE {known("flight_date, airport_id, code")}
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY flight_date)
            - row_number() OVER (PARTITION BY airport_id, airport_code ORDER BY flight_date) AS run,
           count(DISTINCT airport_id) OVER (PARTITION BY airport_code) > 1 AS is_shared
    FROM daily
)
SELECT airport_id, min(flight_date) AS first_date, max(flight_date) AS last_date, airport_code,
       count(*) AS n_dates, is_shared
FROM runs
GROUP BY airport_id, airport_code, run, is_shared
"""
