"""Delay comparisons of airlines and services on a route, and of airport pairs between two cities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatehold.functions.dates import flight_year
from gatehold.functions.measures import named
from gatehold.operators.filters import filter_complete_rows
from gatehold.schema import LATE_MINUTES, ROUTE


def _least_delayed(
    flights: DataFrame, keys: Sequence[str], option_keys: Sequence[str], delay_col: str
) -> DataFrame:
    """Return each group's totals and its ``best`` option by lowest mean delay, breaking ties by most flights."""
    return (
        filter_complete_rows(flights, [*keys, *option_keys, delay_col])
        .groupBy(*keys, *option_keys)
        .agg(*named(minutes=f"sum({delay_col})", n="count(*)"))
        .groupBy(*keys)
        .agg(
            *named(
                n_flights="sum(n)",
                avg_delay="sum(minutes) / sum(n)",
                n_options="count(*)",
                best=f"min(struct(minutes / n AS avg_delay, -n, {', '.join(option_keys)}, n))",
            )
        )
    )


def best_carrier_per_route(flights: DataFrame) -> DataFrame:
    """Return the airline with the lowest mean arrival delay on each directed route, and the route's overall mean."""
    return _least_delayed(flights, ROUTE, ["carrier"], "arr_delay_minutes").selectExpr(
        *ROUTE,
        "n_options AS n_carriers",
        "avg_delay AS route_avg_delay",
        "best.carrier AS best_carrier",
        "best.avg_delay AS best_avg_delay",
        "best.n AS best_n_flights",
    )


def chronically_late_flights(flights: DataFrame, min_flights: int = 5) -> DataFrame:
    """Find services (carrier, flight number and route) that arrived late on over half their flights in a year."""
    service_keys = ["carrier", "flight_number", *ROUTE]
    n_late = f"count_if(arr_delay_minutes >= {LATE_MINUTES})"
    return (
        filter_complete_rows(
            flights, [*service_keys, "flight_date", "arr_delay_minutes"]
        )
        .groupBy(*service_keys, flight_year())
        .agg(
            *named(
                n_flights="count(*)",
                n_late=n_late,
                avg_arr_delay="avg(arr_delay_minutes)",
            )
        )
        .filter(f"n_flights >= {min_flights:d} AND 2 * n_late > n_flights")
    )


def city_market_routes(flights: DataFrame) -> DataFrame:
    """Aggregate traffic between city markets and find the airport pair with the lowest mean departure delay."""
    market_keys = ["origin_market_id", "dest_market_id"]
    return _least_delayed(flights, market_keys, ROUTE, "dep_delay_minutes").selectExpr(
        *market_keys,
        "n_flights",
        "avg_delay",
        "n_options AS n_routes",
        "best.origin_id AS best_origin_id",
        "best.dest_id AS best_dest_id",
        "best.avg_delay AS best_avg_delay",
    )
