"""CSV parsing in DuckDB SQL. SQL cannot read archives, so archive loads are tested against plain Python."""


def _parse_number_sql(position: int, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{position}], '{pattern}') THEN try_cast(f[{position}] AS {sql_type}) END"


_DIGITS_PATTERN = "[0-9]+"
_DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"

_SPLIT_LINES = """
SELECT *, [nullif(if(regexp_full_match(t, '".*"'), replace(t[2:-2], '""', '"'), t), '')
           FOR t IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
FROM flight_lines
"""

CSV_FLIGHTS = f"""
SELECT *,
       CASE WHEN f[6] LIKE '0000%' THEN NULL
            WHEN regexp_full_match(f[6], '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') THEN try_strptime(f[6], '%Y-%m-%d')
            WHEN regexp_full_match(f[6], '[0-9]{{8}}') THEN try_strptime(f[6], '%Y%m%d')
       END::DATE AS flight_date,
       f[7] AS carrier,
       {_parse_number_sql(12, _DIGITS_PATTERN, "BIGINT")} AS origin_id,
       f[16] AS origin_city,
       {_parse_number_sql(21, _DIGITS_PATTERN, "BIGINT")} AS dest_id,
       {_parse_number_sql(31, _DIGITS_PATTERN, "INT")} AS dep_time,
       {_parse_number_sql(33, _DECIMAL_PATTERN, "DOUBLE")} AS dep_delay_minutes,
       {_parse_number_sql(34, _DECIMAL_PATTERN, "DOUBLE")} AS dep_del15,
       {_parse_number_sql(44, _DECIMAL_PATTERN, "DOUBLE")} AS arr_delay_minutes
FROM ({_SPLIT_LINES})
"""

LOAD_FLIGHT_CSV = f"""
SELECT file_path, line_no,
       CASE WHEN NOT (len(f) = 109 OR (len(f) = 110 AND f[110] IS NULL)) THEN 'bad_shape'
            WHEN (f[6] IS NOT NULL AND flight_date IS NULL) OR (f[12] IS NOT NULL AND origin_id IS NULL)
              OR (f[21] IS NOT NULL AND dest_id IS NULL) OR (f[31] IS NOT NULL AND dep_time IS NULL)
              OR (f[33] IS NOT NULL AND dep_delay_minutes IS NULL) OR (f[34] IS NOT NULL AND dep_del15 IS NULL)
              OR (f[44] IS NOT NULL AND arr_delay_minutes IS NULL) THEN 'bad_value'
            ELSE 'ok' END AS status,
       flight_date, carrier, origin_id, origin_city, dest_id, dep_time, dep_delay_minutes, dep_del15,
       arr_delay_minutes
FROM ({CSV_FLIGHTS})
WHERE line_no != 1 AND line_text != ''
"""
