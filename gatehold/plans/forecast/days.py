"""Day list parsing and forecasts for the requested airports and days."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.dates import is_month_day
from gatehold.functions.measures import named
from gatehold.functions.text import tokens
from gatehold.operators.filters import (
    filter_complete_rows,
    filter_by_origin,
    prune_month_partitions,
    is_partitioned_by_month,
    filter_by_calendar_day,
)
from gatehold.operators.joins import broadcast_if_small
from gatehold.plans.defaults import FORECAST_TIME, FORECAST_YEAR
from gatehold.plans.forecast.trend import MODEL_KEY, fit_trend, predict, training_points
from gatehold.schema import VARIANTS


def tokenize_day_lists(runs: DataFrame) -> DataFrame:
    """Return each run's distinct tokens with their first position, count and a valid-calendar-day flag."""
    return (
        runs.select("run_id", F.posexplode(tokens("days_text")).alias("index", "token"))
        .groupBy("run_id", "token")
        .agg(*named(first_position="min(index) + 1", n_times="count(*)"))
        .withColumn("is_valid", is_month_day("token"))
    )


def explode_requested_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one ``(run_id, origin_id, month_day)`` row per distinct token."""
    day = F.explode(F.array_distinct(tokens("days_text"))).alias("month_day")
    return filter_complete_rows(runs, ["origin_id"]).select("run_id", "origin_id", day)


def forecast_delay(
    flights: DataFrame,
    origin: int,
    day: str,
    year: int = FORECAST_YEAR,
    hhmm: int = FORECAST_TIME,
    variants: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Forecast the delay for one airport and ``MM-DD`` day. Variants with no training points are omitted."""
    points = training_points(
        filter_by_calendar_day(filter_by_origin(flights, origin), day), year
    )
    return predict(fit_trend(points, variants), year, hhmm).drop("n_steps", "intercept")


def forecast_days(
    flights: DataFrame,
    days: DataFrame,
    year: int = FORECAST_YEAR,
    hhmm: int = FORECAST_TIME,
) -> DataFrame:
    """Forecast both variants for each ``month_day`` in ``days`` with a single scan of the flights.

    If ``days`` has an ``origin_id`` column, each day is forecast for that airport only; otherwise for all airports.
    Flights on other days are filtered out before aggregation, and partitions for other months are pruned.
    """
    join_keys = [name for name in MODEL_KEY if name in days.columns]
    requested_days = broadcast_if_small(
        days.filter(is_month_day("month_day")).select(*join_keys).distinct()
    )
    if is_partitioned_by_month(flights):
        flights = prune_month_partitions(
            flights,
            requested_days.selectExpr("collect_set(int(left(month_day, 2)))").first()[
                0
            ],
        )
    points = training_points(flights, year).join(requested_days, join_keys, "left_semi")
    return predict(fit_trend(points), year, hhmm).selectExpr(
        *MODEL_KEY, "variant", "n_points", "predicted_delay"
    )


def union_variants(**forecasts: DataFrame) -> DataFrame:
    """Union forecast DataFrames, using each keyword name as its ``variant`` value."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("variant", F.lit(v)) for v, df in forecasts.items()),
    )


def forecast_report(forecasts: DataFrame) -> DataFrame:
    """Pivot forecasts to one row per airport and day, with ``predicted_all`` and ``predicted_delayed`` columns."""
    pivot_aggs = {
        f"predicted_{v}": f"max(CASE WHEN variant = '{v}' THEN predicted_delay END)"
        for v in VARIANTS
    }
    return forecasts.groupBy(*MODEL_KEY).agg(*named(**pivot_aggs))
