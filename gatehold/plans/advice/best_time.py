"""Find the calendar day and scheduled hour with the lowest mean departure delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.clock import hhmm_to_hour
from gatehold.functions.dates import (
    DAYS_IN_LEAP_YEAR,
    day_of_leap_year,
    flight_month,
    month_day,
)
from gatehold.functions.measures import named, sum_columns
from gatehold.operators.filters import (
    filter_complete_rows,
    filter_by_calendar_window,
    filter_valid_schedule,
)
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.ranking import first_per_group, top_per_group

SCOPE = ("origin_id", "carrier")

_SLOT_RANK_ORDER = ("avg_delay", "month_day", "dep_hour")
_SLOT_COLUMNS = ("month_day", "dep_hour", "avg_delay", "n_flights")


def slot_totals(
    flights: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate delay ``minutes``, ``n_flights`` and ``extra_aggs`` per group, calendar day and scheduled hour."""
    return (
        filter_valid_schedule(
            filter_complete_rows(flights, ["flight_date", "dep_delay_minutes"])
        )
        .groupBy(*keys, month_day(), hhmm_to_hour().alias("dep_hour"))
        .agg(
            *named(minutes="sum(dep_delay_minutes)", n_flights="count(*)", **extra_aggs)
        )
    )


def cube_by_scope(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per ``keys`` over a cube of airport and airline; a null in either is a wildcard."""
    scopes = [SCOPE, SCOPE[:1], SCOPE[1:], ()]
    is_valid_scope = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in SCOPE
    )
    return (
        totals.groupingSets([[*scope, *keys] for scope in scopes], *SCOPE, *keys)
        .agg(*sum_columns(*measures), *named(can_be_asked=is_valid_scope))
        .filter("can_be_asked")
        .drop("can_be_asked")
    )


def request_scopes(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each request's ``scope`` and its ``first`` and ``last`` day as day-of-year in a leap year."""
    day_bounds = day_of_leap_year("start_day").alias("first"), day_of_leap_year(
        "end_day"
    ).alias("last")
    return requests.select(
        "request_id", *extra_cols, F.struct(*SCOPE).alias("scope"), *day_bounds
    )


def best_time_to_fly(
    flights: DataFrame,
    keys: Sequence[str],
    start: str = "01-01",
    end: str = "12-31",
    k: int = 1,
) -> DataFrame:
    """Return each group's ``k`` (day, hour) slots with the lowest mean delay in a calendar window.

    The window is inclusive and may wrap around the year end. Ties are broken by earliest day, then hour.
    """
    flights_in_window = filter_by_calendar_window(
        filter_complete_rows(flights, keys), start, end
    )
    slots = slot_totals(flights_in_window, keys).withColumn(
        "avg_delay", F.expr("minutes / n_flights")
    )
    return top_per_group(slots, keys, _SLOT_RANK_ORDER, k, "slot_rank").selectExpr(
        *keys, "slot_rank", *_SLOT_COLUMNS
    )


def best_time_by_carrier(flights: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` best (day, hour) slots per airline and calendar month."""
    return best_time_to_fly(
        flights.withColumn("flight_month", flight_month()),
        ["carrier", "flight_month"],
        k=k,
    )


def _best_hour_calendars(slots: DataFrame) -> DataFrame:
    """Build a lookup of each calendar day's best hour per airport, airline, airport-airline pair and overall.

    A null in ``scope`` is a wildcard, as in a request. ``days`` holds at most 366 entries, best first.
    ``places`` maps day-of-year to an index in ``days``, repeated for two years so window slices never wrap.
    """
    slots = cube_by_scope(slots, ["month_day", "dep_hour"], ["minutes", "n_flights"])
    slots = slots.withColumn("avg_delay", F.expr("minutes / n_flights"))
    day_struct = F.struct(
        *_SLOT_RANK_ORDER, "n_flights", day_of_leap_year("month_day").alias("number")
    )
    missing_days = f"array_except(sequence(1, {DAYS_IN_LEAP_YEAR}), days.number)"
    day_ranks = f"""sort_array(concat(
        transform(days, (day, place) -> struct(day.number AS number, place AS place)),
        transform({missing_days}, number -> struct(number AS number, int(NULL) AS place))
    )).place"""
    return (
        first_per_group(slots, [*SCOPE, "month_day"], _SLOT_RANK_ORDER)
        .groupBy(*named(scope="struct(origin_id, carrier)"))
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .withColumn("places", F.expr(f"flatten(array_repeat({day_ranks}, 2))"))
    )


def with_best_slot(scoped_requests: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``best`` to each ``request_scopes`` row: the best ``slot_totals`` slot in its window, or null.

    Each request joins to at most one row, its scope's calendar, so popular airports cause no join fan-out.
    """
    best_rank = (
        f"array_min(slice(places, first, pmod(last - first, {DAYS_IN_LEAP_YEAR}) + 1))"
    )
    return (
        scoped_requests.join(
            broadcast_if_small(_best_hour_calendars(slots)), "scope", "left"
        )
        .withColumn("best", F.expr(f"get(days, {best_rank})"))
        .drop("days", "places")
    )


def answer_requests(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the best day and hour for each request, given its airport, airline and travel window."""
    best_slots = with_best_slot(request_scopes(requests), slot_totals(flights, SCOPE))
    return best_slots.selectExpr(
        "request_id", *(f"best.{name}" for name in _SLOT_COLUMNS)
    ).fillna(0, ["n_flights"])
