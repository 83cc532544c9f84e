"""Delay propagation between an aircraft's consecutive legs within a day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.operators.filters import (
    filter_complete_rows,
    project,
    filter_valid_schedule,
)
from gatehold.operators.sequences import (
    latest,
    position,
    previous,
    scan,
    split_hot_groups,
)
from gatehold.schema import ROUTE

_AIRCRAFT_DAY_KEY = ("tail_number", "flight_date")
_LEG_ORDER = ("crs_dep_time", "record_id")


def _legs_with_inbound(flights: DataFrame) -> DataFrame:
    """Return one row per operated flight, with the aircraft's previous leg that day as ``inbound``.

    A placeholder tail number can have any number of legs, so the aircraft-day key may be skewed.
    """
    required = [*_AIRCRAFT_DAY_KEY, *ROUTE, "dep_delay_minutes"]
    operated = filter_valid_schedule(filter_complete_rows(flights, required)).filter(
        "NOT cancelled <=> 1"
    )
    legs = split_hot_groups(
        project(operated, [*required, *_LEG_ORDER, "arr_delay_minutes"]),
        _AIRCRAFT_DAY_KEY,
        _LEG_ORDER,
    )
    inbound = previous("record_id", "dest_id", "dep_delay_minutes", "arr_delay_minutes")
    return scan(legs, _AIRCRAFT_DAY_KEY, _LEG_ORDER, inbound=inbound, leg_no=position())


def turnarounds(flights: DataFrame) -> DataFrame:
    """Return each leg that departs from the aircraft's previous destination, with its inherited delay."""
    inherited_sql = "greatest(least(inbound.arr_delay_minutes, dep_delay_minutes), 0)"
    return (
        _legs_with_inbound(flights)
        .filter("inbound.dest_id = origin_id")
        .selectExpr(
            "record_id",
            "inbound.record_id AS prev_record_id",
            "origin_id AS airport_id",
            "inbound.arr_delay_minutes AS inbound_delay",
            "dep_delay_minutes AS outbound_delay",
            f"CASE WHEN inbound.arr_delay_minutes IS NOT NULL THEN {inherited_sql} END AS inherited_minutes",
        )
    )


def delay_chains(flights: DataFrame) -> DataFrame:
    """Summarise each chain of two or more consecutive legs linked by propagated delay, keyed by its first leg."""
    continues_chain = (
        "dep_delay_minutes > 0 AND inbound.dep_delay_minutes > 0 AND inbound.arr_delay_minutes > 0"
        " AND inbound.dest_id = origin_id"
    )
    chain_start = F.expr(
        f"if({continues_chain}, NULL, struct(record_id, origin_id, dep_delay_minutes))"
    )
    root_columns = {
        "root_airport_id": "root.origin_id",
        "root_delay": "root.dep_delay_minutes",
    }
    return (
        scan(
            _legs_with_inbound(flights),
            _AIRCRAFT_DAY_KEY,
            _LEG_ORDER,
            root=latest(chain_start),
        )
        .filter("root.record_id != record_id")
        .groupBy(
            *named(root_record_id="root.record_id"),
            *_AIRCRAFT_DAY_KEY,
            *named(**root_columns),
        )
        .agg(
            *named(
                n_legs="count(*) + 1",
                downstream_minutes="sum(dep_delay_minutes)",
                last_airport_id="max_by(dest_id, leg_no)",
            )
        )
    )
