"""Trip advice for an airport name, carrier and date window: delay probability, main cause and best time to fly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehold.functions.dates import DAYS_IN_LEAP_YEAR, day_of_leap_year
from gatehold.functions.measures import named
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint
from gatehold.plans.advice.airports import with_airports
from gatehold.plans.advice.best_time import (
    SCOPE,
    cube_by_scope,
    request_scopes,
    slot_totals,
    with_best_slot,
)
from gatehold.schema import CAUSES
from gatehold.sources.tables import SCHEMAS

_SCOPE_WINDOW_KEYS = ["scope", "first", "last"]
_TOTAL_COLUMNS = ("n_flights", "n_delayed", *(f"{cause}_delay" for cause in CAUSES))


def create_single_request(
    spark: SparkSession,
    start: str,
    end: str,
    place: str | None,
    carrier: str | None = None,
) -> DataFrame:
    """Create a single-row trip request DataFrame. A null place or carrier matches any."""
    return spark.createDataFrame(
        [(1, None, carrier, start, end, place)], SCHEMAS["trip_requests"]
    )


def _window_totals(windows: DataFrame, slots: DataFrame) -> DataFrame:
    """Sum ``_TOTAL_COLUMNS`` per date window, using cumulative sums at its bounds and, if it wraps, at year end."""
    window_spec = Window.partitionBy(*SCOPE).orderBy("day")
    next_day = F.lead("day", default=DAYS_IN_LEAP_YEAR + 1).over(window_spec)
    running_totals = (
        cube_by_scope(slots, ["month_day"], _TOTAL_COLUMNS)
        .withColumn("day", day_of_leap_year("month_day"))
        .withColumns(
            {
                "next_day": next_day,
                **{name: F.sum(name).over(window_spec) for name in _TOTAL_COLUMNS},
            }
        )
        .select(
            F.struct(*SCOPE).alias("scope"),
            *named(day="explode(sequence(day, next_day - 1))"),
            *_TOTAL_COLUMNS,
        )
    )
    boundaries_expr = f"stack(3, last, 1, first - 1, -1, {DAYS_IN_LEAP_YEAR}, int(first > last)) AS (day, sign)"
    return (
        windows.selectExpr("*", boundaries_expr)
        .join(running_totals, ["scope", "day"])
        .groupBy(*_SCOPE_WINDOW_KEYS)
        .agg(*named(**{name: f"sum(sign * {name})" for name in _TOTAL_COLUMNS}))
    )


def advise_trips(
    requests: DataFrame, airports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Resolve each request's ``place_text`` to an airport and add the delay probability, main cause and best slot.

    A null place or carrier matches any. An unmatched place or a malformed day selects no flights.
    Flights are aggregated into slots once, and requests with the same scope and window share one result.
    """
    cause_aggs = {f"{cause}_delay": f"sum({cause}_delay)" for cause in CAUSES}
    slots = checkpoint(
        slot_totals(
            flights, SCOPE, n_delayed="count_if(dep_delay_minutes > 0)", **cause_aggs
        )
    )
    resolved = with_airports(requests, airports, flights).withColumn(
        "origin_id", F.col("airport_id")
    )
    resolved = resolved.withColumn(
        "start_day", F.expr("if(place_text IS NULL OR n_matches > 0, start_day, NULL)")
    )
    scoped = request_scopes(resolved, "airport_id")
    windows = scoped.select(*_SCOPE_WINDOW_KEYS).dropna().distinct()

    max_cause_delay = f"greatest({', '.join(cause_aggs)})"
    when_clauses = " ".join(f"WHEN {cause}_delay THEN '{cause}'" for cause in CAUSES)
    advice = with_best_slot(_window_totals(windows, slots), slots).selectExpr(
        *_SCOPE_WINDOW_KEYS,
        "n_flights",
        "try_divide(n_delayed, n_flights) AS delay_probability",
        f"if({max_cause_delay} > 0, CASE {max_cause_delay} {when_clauses} END, NULL) AS main_cause",
        "best.month_day AS best_day",
        "best.dep_hour AS best_hour",
    )
    return (
        scoped.join(broadcast_if_small(advice), _SCOPE_WINDOW_KEYS, "left")
        .drop(*_SCOPE_WINDOW_KEYS)
        .fillna(0, ["n_flights"])
    )
