"""The calendar-day profile: daily totals per airport, aggregated across years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.dates import flight_year, month_day
from gatehold.functions.measures import delay_totals, named, percent, sum_columns
from gatehold.operators.filters import DEPARTURE_COLUMNS, filter_complete_rows

# Only flights that arrived are included, which excludes cancelled and diverted ones. The last three
# columns must be non-null even though their values are not used.
PROFILE_COLUMNS = (*DEPARTURE_COLUMNS, "arr_delay_minutes", "dest_id", "dep_del15")

DAY_KEY = ("origin_id", "flight_date")
DAY_TOTALS = ("delay_minutes", "n_flights", "n_delayed")
DAILY_SCHEMA = "origin_id bigint, flight_date date, delay_minutes double, n_flights bigint, n_delayed bigint"
PROFILE_SCHEMA = (
    "origin_id bigint, month_day string, delay_minutes double, n_flights bigint, n_delayed bigint,"
    " avg_delay double, avg_delay_when_delayed double, n_days bigint, pct_delayed double"
)


def daily_totals(flights: DataFrame) -> DataFrame:
    """Aggregate delay minutes, flights and delayed flights per airport and date. Supports streaming input."""
    return (
        filter_complete_rows(flights, PROFILE_COLUMNS)
        .groupBy(*DAY_KEY)
        .agg(*delay_totals())
        .selectExpr(
            *DAY_KEY, "double(delay_minutes) AS delay_minutes", "n_flights", "n_delayed"
        )
    )


def with_daily_averages(daily: DataFrame) -> DataFrame:
    """Add the mean delay per flight and per delayed flight (0 if no flights were delayed)."""
    return daily.selectExpr(
        "*",
        "delay_minutes / n_flights AS avg_delay",
        "coalesce(try_divide(delay_minutes, n_delayed), 0D) AS avg_delay_when_delayed",
    )


def aggregate_across_years(daily: DataFrame) -> DataFrame:
    """Aggregate daily totals into the profile: seven measures per airport and ``MM-DD``.

    The two averages are means of daily means, so every year has equal weight regardless of flight volume.
    """
    aggregated = (
        with_daily_averages(daily)
        .groupBy("origin_id", month_day())
        .agg(
            *sum_columns(*DAY_TOTALS),
            *named(
                avg_delay="avg(avg_delay)",
                avg_delay_when_delayed="avg(avg_delay_when_delayed)",
                n_days="count(*)",
            ),
        )
    )
    return with_percent_delayed(aggregated)


def with_percent_delayed(totals: DataFrame) -> DataFrame:
    """Add ``pct_delayed``, the pooled percentage of delayed flights."""
    return totals.withColumn("pct_delayed", percent("n_delayed", "n_flights"))


def calendar_day_profile(flights: DataFrame) -> DataFrame:
    """Compute seven delay measures per airport and calendar day, treating 02-29 as a separate day."""
    return aggregate_across_years(daily_totals(flights))


def evaluate_walk_forward(flights: DataFrame) -> DataFrame:
    """Backtest per airport and year, predicting each daily mean from the same calendar day's mean in earlier years."""
    prior_years_window = (
        Window.partitionBy("origin_id", "month_day")
        .orderBy("flight_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_daily_averages(daily_totals(flights))
        .select("origin_id", month_day(), flight_year(), "avg_delay")
        .withColumn("predicted", F.avg("avg_delay").over(prior_years_window))
        .filter("predicted IS NOT NULL")
        .groupBy("origin_id", "flight_year")
        .agg(
            *named(
                n_days="count(*)",
                avg_predicted="avg(predicted)",
                avg_actual="avg(avg_delay)",
                mae="avg(abs(predicted - avg_delay))",
            )
        )
    )
