"""DuckDB SQL equivalents of the forecast queries, with gradient descent as a recursive CTE."""

from gatehold.plans.ingest.sql import CSV_FLIGHTS

LEAP_YEAR_DAYS = (
    "SELECT strftime(DATE '2000-01-01' + i::INT, '%m-%d') FROM range(366) t(i)"
)

_TOKENS = r"""(
SELECT run_id, origin_id, unnest(pieces) AS month_day, generate_subscripts(pieces, 1) AS place
FROM (SELECT *, regexp_extract_all(days_text, '[^ \t\n\v\f\r]+') AS pieces FROM forecast_runs)
)"""


def _points(
    flights: str = "flights", condition: str = "year(flight_date) != 2019"
) -> str:
    return f"""(
    SELECT *, strftime(flight_date, '%m-%d') AS month_day,
           year(flight_date) % 100 + dep_time::DOUBLE * 3.5 / 10000 AS x, dep_delay_minutes::DOUBLE AS y
    FROM {flights}
    WHERE origin_id IS NOT NULL AND dep_time IS NOT NULL AND dep_delay_minutes IS NOT NULL AND {condition}
    )"""


def _variants_sql(points: str) -> str:
    variant = "unnest(if(y > 0, ['all', 'delayed'], ['all']))"
    return f"(SELECT origin_id, month_day, x, y, {variant} AS variant FROM {points})"


def _models_sql(points: str, step_size: str = "0.001") -> str:
    return f"""(
    WITH RECURSIVE descent AS (
        SELECT origin_id, month_day, variant, count(*) AS n_points, avg(y) AS mean_y,
               avg(x * x) AS xx, avg(x * y) AS xy, 0 AS n_steps, 0::DOUBLE AS weight, false AS stopped
        FROM {_variants_sql(points)}
        GROUP BY origin_id, month_day, variant
        UNION ALL
        SELECT origin_id, month_day, variant, n_points, mean_y, xx, xy, t, weight - move,
               t = 100 OR (t >= 2 AND abs(move) < 0.001 * greatest(abs(weight - move), 1))
        FROM (SELECT *, n_steps + 1 AS t, {step_size}::DOUBLE / sqrt(t) * (weight * xx - xy) AS move
              FROM descent WHERE NOT stopped)
    )
    SELECT *, weight * 19.42 AS predicted_delay FROM descent WHERE stopped
    )"""


_DEFAULT_DAY_FILTER = "year(flight_date) != 2019 AND origin_id = 11292 AND strftime(flight_date, '%m-%d') = '03-10'"
_FORECAST_COLUMNS = "origin_id, month_day, variant, n_points, weight, predicted_delay"

DAY_LIST_TOKENS = f"""
SELECT run_id, month_day AS token, min(place)::INT AS first_position, count(*) AS n_times,
       month_day IN ({LEAP_YEAR_DAYS}) AS is_valid
FROM {_TOKENS}
GROUP BY run_id, month_day
"""

FORECAST_TRAINING_POINTS = f"SELECT record_id, origin_id, month_day, x, y, y > 0 AS is_delayed FROM {_points()}"

_DEFAULT_DAY_VARIANTS = f"SELECT {_FORECAST_COLUMNS} FROM {_models_sql(_points(condition=_DEFAULT_DAY_FILTER))}"
FORECAST_DELAY = f"{_DEFAULT_DAY_VARIANTS} WHERE variant = 'all'"
FORECAST_DELAY_DELAYED = f"{_DEFAULT_DAY_VARIANTS} WHERE variant = 'delayed'"

FORECAST_DAY_JOB = f"SELECT {_FORECAST_COLUMNS} FROM {_models_sql(_points(f'({CSV_FLIGHTS})', _DEFAULT_DAY_FILTER))}"


def forecasts_sql(flights: str) -> str:
    """Build SQL that fits a model and forecasts delay per airport, calendar day and variant in ``flights``."""
    columns = (
        "origin_id, month_day, variant, n_points, n_steps, weight, predicted_delay"
    )
    return f"SELECT {columns} FROM {_models_sql(_points(flights))}"


FORECAST_ALL_AIRPORTS = forecasts_sql("flights")

FORECAST_DAYS = f"""
SELECT origin_id, month_day, variant, n_points, predicted_delay FROM ({FORECAST_ALL_AIRPORTS})
WHERE month_day IN (SELECT month_day FROM {_TOKENS} WHERE origin_id IS NOT NULL)
"""

FORECAST_DAY_LISTS = f"""
SELECT DISTINCT run_id, month_day, variant, origin_id, n_points, predicted_delay
FROM {_TOKENS} t JOIN ({FORECAST_ALL_AIRPORTS}) m USING (origin_id, month_day)
"""

_PIVOTED_VARIANT_COLUMNS = """origin_id, month_day,
max(predicted_delay) FILTER (variant = 'all') AS predicted_all,
max(predicted_delay) FILTER (variant = 'delayed') AS predicted_delayed"""

FORECAST_REPORT = (
    f"SELECT {_PIVOTED_VARIANT_COLUMNS} FROM ({FORECAST_DAY_LISTS}) GROUP BY ALL"
)

FORECAST_DAY_REPORT = (
    f"SELECT {_PIVOTED_VARIANT_COLUMNS} FROM ({FORECAST_DAY_JOB}) GROUP BY ALL"
)

FORECAST_LEAST_SQUARES = f"""
SELECT origin_id, month_day, variant, count(*) AS n_points,
       if(max(x) - min(x) < 1e-6, 0, regr_slope(y, x)) AS slope,
       if(max(x) - min(x) < 1e-6, avg(y), regr_intercept(y, x)) AS intercept,
       intercept + slope * 19.42 AS predicted_delay
FROM {_variants_sql(_points())}
GROUP BY origin_id, month_day, variant
"""

FORECAST_BACKTEST = f"""
WITH errors AS (
    SELECT origin_id, unnest(['regression', 'average']) AS method, y - unnest([weight * x, mean_y]) AS miss
    FROM {_points(condition="year(flight_date) = 2019")} p
    JOIN {_models_sql(_points())} m USING (origin_id, month_day)
    WHERE variant = 'all'
)
SELECT origin_id, method, count(*) AS n_tested, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
GROUP BY ALL
"""

FORECAST_STEP_SEARCH = " UNION ALL ".join(f"""
    SELECT '{step_size}' AS step_size, count(DISTINCT (origin_id, month_day)) AS n_models,
           count(y) AS n_tested, sqrt(avg(pow(y - weight * x, 2))) AS rmse
    FROM {_models_sql(_points(condition="year(flight_date) < 2018"), step_size)} m
    LEFT JOIN {_points(condition="year(flight_date) = 2018")} p USING (origin_id, month_day)
    WHERE variant = 'all'
    """ for step_size in ("0.0001", "0.0003", "0.001", "0.003"))
