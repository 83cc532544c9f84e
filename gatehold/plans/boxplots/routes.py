"""Route and airport box plots, and outlier flight detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatehold.functions.dates import flight_year
from gatehold.operators.filters import (
    DEPARTURE_COLUMNS,
    filter_complete_rows,
    in_year,
    filter_by_route,
)
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.quantiles import box_summary, quartiles, value_counts
from gatehold.schema import ROUTE, VARIANTS

BOXPLOT_COLUMNS = (*DEPARTURE_COLUMNS, "dest_id")


def daily_route_boxplots(
    flights: DataFrame, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Compute a box plot with outliers for each directed route, date and variant."""
    keys = [*ROUTE, "flight_date"]
    counts = value_counts(filter_complete_rows(flights, BOXPLOT_COLUMNS), keys)
    return box_summary(counts, keys, variants).drop("n_outliers")


def route_boxplot(
    flights: DataFrame,
    origin: int,
    dest: int,
    year: int | None = None,
    variants: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Compute daily box plots for one directed route, optionally filtered to one year."""
    route_flights = filter_by_route(
        flights if year is None else in_year(flights, year), origin, dest
    )
    return daily_route_boxplots(route_flights, variants).drop(*ROUTE)


def airport_boxplots(flights: DataFrame) -> DataFrame:
    """Compute exact box plots over each airport's full history, with outliers counted rather than listed."""
    counts = value_counts(
        filter_complete_rows(flights, ["origin_id", "dep_delay_minutes"]), ["origin_id"]
    )
    return box_summary(counts, ["origin_id"]).drop("outliers")


def outlier_flights(flights: DataFrame) -> DataFrame:
    """Return distinct flight records whose delay exceeds the upper fence for their route and year."""
    keys = [*ROUTE, "flight_year"]
    detail_columns = [
        "record_id",
        "flight_date",
        "carrier",
        *ROUTE,
        "dep_delay_minutes",
    ]
    valid_flights = filter_complete_rows(flights, BOXPLOT_COLUMNS).select(
        *detail_columns, flight_year()
    )
    fences = quartiles(value_counts(valid_flights, keys), keys).select(
        *keys, "upper_fence"
    )
    return (
        valid_flights.join(broadcast_if_small(fences), keys)
        .filter("dep_delay_minutes > upper_fence")
        .select(*detail_columns, "upper_fence")
        .distinct()
    )
