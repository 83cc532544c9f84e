"""Approximate quantiles and distinct counts from fixed-size sketches, mergeable across tasks and months."""

from pyspark.sql import DataFrame, GroupedData

from gatehold.functions.dates import flight_month, flight_year
from gatehold.functions.measures import named
from gatehold.operators.filters import (
    filter_complete_rows,
    filter_delayed,
    filter_known_departures,
)
from gatehold.schema import ROUTE

# Sketch sizes: 0.1% rank error for percentile_approx, about 0.7% for KLL, and about 0.7% count error for HLL.
_PERCENTILE_ACCURACY = 1000
_KLL_K = 400
_HLL_LG_K = 14


def route_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of arrival delay per route."""
    percentiles_expr = f"percentile_approx(double(arr_delay_minutes), array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})"
    return (
        filter_complete_rows(flights, [*ROUTE, "arr_delay_minutes"])
        .groupBy(*ROUTE)
        .agg(*named(n_flights="count(*)", p=percentiles_expr))
        .selectExpr(*ROUTE, "n_flights", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def _group_by_month(flights: DataFrame) -> GroupedData:
    return filter_known_departures(flights).groupBy(
        "origin_id", flight_year(), flight_month()
    )


def _group_by_year_and_overall(monthly_sketches: DataFrame) -> GroupedData:
    exploded = monthly_sketches.selectExpr(
        "*", "explode(array(string(flight_year), 'all')) AS time_span"
    )
    return exploded.groupBy("origin_id", "time_span")


def build_monthly_delay_sketches(flights: DataFrame) -> DataFrame:
    """Build a KLL sketch of departure delay per airport and month, with the exact count, minimum and maximum."""
    delay_expr = "double(dep_delay_minutes)"
    return _group_by_month(flights).agg(
        *named(
            n_flights="count(*)",
            min_delay=f"min({delay_expr})",
            max_delay=f"max({delay_expr})",
            sketch=f"kll_sketch_agg_double({delay_expr}, {_KLL_K})",
        )
    )


def estimate_quartiles_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Merge ``build_monthly_delay_sketches`` output into yearly and overall ('all') five-number summaries per airport."""
    merged_sketch = f"kll_merge_agg_double(sketch, {_KLL_K})"
    return (
        _group_by_year_and_overall(monthly_sketches)
        .agg(
            *named(
                n_flights="sum(n_flights)",
                min_delay="min(min_delay)",
                max_delay="max(max_delay)",
                q=f"kll_sketch_get_quantile_double({merged_sketch}, array(0.25D, 0.5D, 0.75D))",
            )
        )
        .selectExpr(
            "* EXCEPT (q, max_delay)",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
            "max_delay",
        )
    )


def build_monthly_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count delayed departures and build an HLL sketch of their tail numbers per airport and month."""
    # Hash the tail numbers because the sketch ignores empty strings.
    return _group_by_month(
        filter_delayed(filter_complete_rows(flights, ["tail_number"]))
    ).agg(
        *named(
            n_delayed="count(*)",
            sketch=f"hll_sketch_agg(xxhash64(tail_number), {_HLL_LG_K})",
        )
    )


def estimate_distinct_aircraft(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate yearly and overall ('all') distinct delayed aircraft per airport."""
    return _group_by_year_and_overall(monthly_sketches).agg(
        *named(
            n_delayed="sum(n_delayed)",
            n_aircraft="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
