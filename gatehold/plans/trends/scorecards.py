"""Periodic reports by airline, airport, state and hour of the week."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.clock import hhmm_to_hour
from gatehold.functions.dates import day_of_week, flight_year
from gatehold.functions.measures import delay_totals, named, percent, sum_columns
from gatehold.operators.filters import (
    filter_complete_rows,
    deduplicate_records,
    filter_known_departures,
    filter_valid_schedule,
)
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint
from gatehold.operators.quantiles import (
    order_statistic,
    quartiles,
    with_cumulative_counts,
    value_counts,
)
from gatehold.schema import LATE_MINUTES, ROUTE


def carrier_scorecard(flights: DataFrame) -> DataFrame:
    """Rank airlines by monthly on-time arrival rate. Flights with a null arrival delay count as not on time."""
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("pct_on_time"))
    return (
        filter_complete_rows(flights, ["carrier", "flight_date"])
        .groupBy("carrier", *named(month_start="trunc(flight_date, 'month')"))
        .agg(
            *named(
                n_flights="count(*)",
                n_cancelled="count_if(cancelled = 1)",
                n_diverted="count_if(diverted = 1)",
                n_aircraft="count(DISTINCT tail_number)",
            ),
            percent(f"count_if(arr_delay_minutes < {LATE_MINUTES})", "count(*)").alias(
                "pct_on_time"
            ),
            *named(avg_arr_delay="avg(arr_delay_minutes)"),
        )
        .withColumn("carrier_rank", F.rank().over(rank_window))
    )


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Compute mean schedule padding and on-time rates with and without it, per airline and year.

    Padding is the scheduled duration minus the route's median elapsed time. Records are pre-aggregated by
    elapsed time and by ``taken``, the minutes from scheduled departure to actual arrival. Without padding,
    a flight is on time if ``taken`` is less than the median plus 15 minutes.
    """
    time_columns = ["arr_delay", "crs_elapsed_time", "actual_elapsed_time"]
    columns = ["flight_date", "carrier", *ROUTE, *time_columns]
    route_keys = [*ROUTE, "flight_year"]
    valid_flights = filter_complete_rows(flights, columns).filter(
        "crs_elapsed_time > 0 AND actual_elapsed_time > 0"
    )
    duration_keys = named(
        value="actual_elapsed_time", taken="bigint(arr_delay) + crs_elapsed_time"
    )
    counts = checkpoint(
        deduplicate_records(valid_flights, columns)
        .groupBy("carrier", *ROUTE, flight_year(), *duration_keys)
        .agg(
            *named(
                n="count(*)",
                scheduled="sum(crs_elapsed_time)",
                n_on_time=f"count_if(arr_delay < {LATE_MINUTES})",
            )
        )
    )
    medians = quartiles(
        counts.groupBy(*route_keys, "value").agg(*sum_columns("n")), route_keys
    ).select(*route_keys, "median")
    return (
        counts.join(broadcast_if_small(medians), route_keys)
        .groupBy("carrier", "flight_year")
        .agg(
            *named(
                n_flights="sum(n)", avg_padding="sum(scheduled - n * median) / sum(n)"
            ),
            percent("sum(n_on_time)", "sum(n)").alias("pct_on_time"),
            percent(f"sum(if(taken - median < {LATE_MINUTES}, n, 0))", "sum(n)").alias(
                "pct_on_time_unpadded"
            ),
        )
    )


def delay_rollup(flights: DataFrame) -> DataFrame:
    """Roll up delay totals at four grains: grand total, year, state and airport."""
    levels = ["flight_year", "origin_state", "origin_id"]
    grain = "CASE grouping_id() WHEN 0 THEN 'airport' WHEN 1 THEN 'state' WHEN 3 THEN 'year' ELSE 'total' END"
    totals = ["n_flights", "n_delayed", "delay_minutes"]
    # A rollup copies each input row once per grain, so pre-aggregate to the finest grain first.
    return (
        filter_known_departures(flights)
        .groupBy(flight_year(), "origin_state", "origin_id")
        .agg(*delay_totals())
        .rollup(*levels)
        .agg(*named(grain=grain), *sum_columns(*totals))
        .selectExpr("grain", *levels, *totals, "delay_minutes / n_flights AS avg_delay")
    )


def weekday_hour_delays(flights: DataFrame) -> DataFrame:
    """Compute delay metrics, including the exact 90th percentile, per airport, weekday and scheduled hour."""
    keys = ["origin_id", "day_of_week", "dep_hour"]
    valid_flights = filter_valid_schedule(filter_known_departures(flights))
    counts = value_counts(
        valid_flights, ["origin_id", day_of_week(), hhmm_to_hour().alias("dep_hour")]
    )
    return (
        with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(
            *named(n_flights="sum(n)"),
            percent("sum(if(value > 0, n, 0))", "sum(n)").alias("pct_delayed"),
            *named(avg_delay="sum(value * n) / sum(n)"),
            order_statistic(Fraction(9, 10)).alias("p90_delay"),
        )
    )


def year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each airport's yearly departure delay rate and rank with the previous year."""
    rank_window = Window.partitionBy("flight_year").orderBy("pct_delayed")
    prev_year_window = (
        Window.partitionBy("origin_id").orderBy("flight_year").rangeBetween(-1, -1)
    )
    return (
        filter_known_departures(flights)
        .groupBy("origin_id", flight_year())
        .agg(*delay_totals())
        .select(
            "origin_id",
            "flight_year",
            "n_flights",
            percent("n_delayed", "n_flights").alias("pct_delayed"),
        )
        .withColumn("year_rank", F.rank().over(rank_window))
        .withColumns(
            {
                "prev_pct_delayed": F.first("pct_delayed").over(prev_year_window),
                "places_gained": F.first("year_rank").over(prev_year_window)
                - F.col("year_rank"),
            }
        )
    )
