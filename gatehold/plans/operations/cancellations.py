"""Wait time from a cancelled flight to the next actual departure on the same route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.clock import moment
from gatehold.functions.measures import named
from gatehold.operators.filters import filter_complete_rows, filter_valid_schedule
from gatehold.operators.sequences import latest, scan, split_hot_groups
from gatehold.schema import ROUTE

# Each route is searched twice: across all carriers (``airline.code`` is null) and within each carrier.
_REBOOKING_KEY = [*ROUTE, "airline"]
_EXPLODE_AIRLINES_SQL = (
    "explode(array(struct(string(NULL) AS code), struct(carrier AS code))) AS airline"
)


def cancelled_flight_waits(flights: DataFrame) -> DataFrame:
    """Find the first departure at or after each cancelled flight's scheduled time, on any carrier and the same one.

    Departures and cancellations form one event sequence per route. A single reverse-chronological pass matches
    each cancellation to its next departure, however many days later, which avoids a range join.
    """
    valid_flights = filter_valid_schedule(
        filter_complete_rows(flights, ["flight_date", "carrier", *ROUTE])
    )
    eligible = valid_flights.filter(
        "cancelled = 1 OR (cancelled = 0 AND diverted = 0 AND dep_delay IS NOT NULL)"
    )
    events = eligible.withColumn("due", moment()).selectExpr(
        *ROUTE,
        _EXPLODE_AIRLINES_SQL,
        "-(due + if(cancelled = 1, 0, dep_delay)) AS backwards",
        "cancelled = 1 AS waits",
        "~record_id AS falling_id",
    )
    # Within a minute, departures sort before cancellations and by descending id, so the lowest id wins ties.
    order = ["backwards", "waits", "falling_id"]
    departure = F.expr("if(waits, NULL, struct(~falling_id AS first_id, backwards))")
    events = scan(
        split_hot_groups(events, _REBOOKING_KEY, order),
        _REBOOKING_KEY,
        order,
        next=latest(departure),
    )
    return (
        events.filter("waits")
        .selectExpr(
            "~falling_id AS record_id",
            "airline",
            "next.first_id",
            "backwards - next.backwards AS wait",
        )
        .groupBy("record_id")
        .agg(
            *named(
                next_record_id="max(first_id) FILTER (WHERE airline.code IS NULL)",
                wait_minutes="max(wait) FILTER (WHERE airline.code IS NULL)",
                same_carrier_record_id="max(first_id) FILTER (WHERE airline.code IS NOT NULL)",
                same_carrier_wait_minutes="max(wait) FILTER (WHERE airline.code IS NOT NULL)",
            )
        )
    )
