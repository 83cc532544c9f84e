"""Per-minute departure congestion and backlog at each airport.

Flights are pre-aggregated by minute, and windows are partitioned by airport and week so that weeks are
processed independently. Rows whose time range crosses a week boundary are replicated into each week it overlaps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.clock import MINUTES_PER_DAY, moment
from gatehold.functions.measures import named, sum_columns
from gatehold.operators.filters import (
    filter_complete_rows,
    filter_delayed,
    deduplicate_records,
    filter_valid_schedule,
)

_SCHEDULE_COLUMNS = ("origin_id", "flight_date", "crs_dep_time")


def _week_index_sql(minute_expr: str) -> str:
    return f"floor(({minute_expr}) / {7 * MINUTES_PER_DAY})"


def _explode_weeks(first_minute: str, last_minute: str) -> Column:
    return F.expr(
        f"explode(sequence({_week_index_sql(first_minute)}, {_week_index_sql(last_minute)}))"
    )


def _get_scheduled_departures(flights: DataFrame, *value_columns: str) -> DataFrame:
    valid_flights = filter_valid_schedule(
        filter_complete_rows(flights, _SCHEDULE_COLUMNS)
    )
    return deduplicate_records(
        valid_flights, [*_SCHEDULE_COLUMNS, *value_columns]
    ).withColumn("moment", moment())


def departure_congestion(flights: DataFrame, radius: int = 30) -> DataFrame:
    """Compute mean delay and taxi time by the number of other departures scheduled within ``radius`` minutes."""
    nearby_window = (
        Window.partitionBy("origin_id", "week")
        .orderBy("moment")
        .rangeBetween(-radius, radius)
    )
    return (
        _get_scheduled_departures(flights, "dep_delay_minutes", "taxi_out")
        .groupBy("origin_id", "moment")
        .agg(
            *named(
                n_flights="count(*)",
                n_delays="count(dep_delay_minutes)",
                n_taxis="count(taxi_out)",
            ),
            *sum_columns("dep_delay_minutes", "taxi_out"),
        )
        .withColumn(
            "week", _explode_weeks(f"moment - {radius:d}", f"moment + {radius:d}")
        )
        .withColumn("n_nearby", F.sum("n_flights").over(nearby_window) - 1)
        .filter(f"week = {_week_index_sql('moment')}")
        .groupBy("origin_id", "n_nearby")
        .agg(
            *sum_columns("n_flights"),
            *named(
                avg_delay="try_divide(sum(dep_delay_minutes), sum(n_delays))",
                avg_taxi_out="try_divide(sum(taxi_out), sum(n_taxis))",
            ),
        )
    )


def peak_departure_backlog(flights: DataFrame) -> DataFrame:
    """Compute the peak count of overdue departures per airport and date, sampled at delayed flights' scheduled times."""
    # Each delay emits +1 at its start and -1 at its end. Only the start event in its original week has `due` set.
    events_expr = f"""stack(2,
        moment, 1, if(week = {_week_index_sql("moment")}, struct(flight_date, crs_dep_time), NULL),
        moment + dep_delay_minutes, -1, NULL) AS (minute, change, due)"""
    cumulative_window = Window.partitionBy("origin_id", "week").orderBy("minute")
    peak = "max(struct(backlog, -due.crs_dep_time AS earliness))"
    return (
        _get_scheduled_departures(filter_delayed(flights), "dep_delay_minutes")
        .withColumn("week", _explode_weeks("moment", "moment + dep_delay_minutes"))
        .selectExpr("origin_id", "week", events_expr)
        .groupBy("origin_id", "week", "minute", "due")
        .agg(*sum_columns("change"))
        .withColumn("backlog", F.sum("change").over(cumulative_window))
        .filter("due IS NOT NULL")
        .groupBy("origin_id", "due.flight_date")
        .agg(
            *named(
                n_delayed="sum(change)",
                peak_backlog=f"{peak}.backlog",
                peak_time=f"-{peak}.earliness",
            )
        )
    )
