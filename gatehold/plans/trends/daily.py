"""Daily time series analyses per airport. Windows process one row per date, regardless of flight volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.dates import flight_month
from gatehold.functions.measures import delay_totals, named, sum_columns
from gatehold.operators.filters import filter_known_departures
from gatehold.operators.quantiles import with_quartiles

# Tolerance above the upper fence, so floating-point error alone cannot make a daily mean an outlier.
_FENCE_MARGIN = 1e-9


def daily_departures(flights: DataFrame) -> DataFrame:
    """Compute totals and mean delay per airport and date, including departures with no recorded arrival."""
    daily = (
        filter_known_departures(flights)
        .groupBy("origin_id", "flight_date")
        .agg(*delay_totals())
    )
    return daily.withColumn("avg_delay", F.expr("delay_minutes / n_flights"))


def rolling_delay(
    flights: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute trailing flight counts and mean delays per airport and date. Window sizes are in calendar days."""
    by_date = Window.partitionBy("origin_id").orderBy("day_no")
    columns = []
    for days in window_sizes:
        window = by_date.rangeBetween(1 - days, Window.currentRow)
        n_flights = F.sum("n_flights").over(window)
        columns.append(n_flights.alias(f"n_flights_{days}d"))
        columns.append(
            (F.sum("delay_minutes").over(window) / n_flights).alias(
                f"avg_delay_{days}d"
            )
        )
    daily = daily_departures(flights).withColumn("day_no", F.unix_date("flight_date"))
    return daily.select("origin_id", "flight_date", *columns)


def disruption_spells(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive dates on each of which more than half of an airport's departures were delayed."""
    row_number = F.row_number().over(
        Window.partitionBy("origin_id").orderBy("flight_date")
    )
    return (
        daily_departures(flights)
        .filter("2 * n_delayed > n_flights")
        .withColumn("spell", F.unix_date("flight_date") - row_number)
        .groupBy("origin_id", "spell")
        .agg(
            *named(
                first_date="min(flight_date)",
                last_date="max(flight_date)",
                n_days="count(*)",
            ),
            *sum_columns("n_flights", "delay_minutes"),
        )
        .filter(f"n_days >= {min_days:d}")
        .drop("spell")
    )


def abnormal_days(flights: DataFrame) -> DataFrame:
    """Find dates whose mean delay exceeds the upper outlier fence for that airport and month of the year."""
    daily = daily_departures(flights).select(
        "*", flight_month(), *named(value="avg_delay", n="1")
    )
    return (
        with_quartiles(daily, ["origin_id", "flight_month"])
        .filter(f"avg_delay - upper_fence > {_FENCE_MARGIN}")
        .selectExpr(
            "origin_id",
            "flight_date",
            "n_flights",
            "avg_delay",
            "median AS median_delay",
            "upper_fence",
        )
    )
