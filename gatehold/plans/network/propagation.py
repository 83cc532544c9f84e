"""Delay propagation analyses: route carryover, airport PageRank and community detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.dates import flight_year
from gatehold.functions.measures import named, sum_columns
from gatehold.operators.communities import find_communities, with_communities
from gatehold.operators.filters import all_known, filter_complete_rows
from gatehold.operators.lineage import checkpoint
from gatehold.operators.pagerank import DAMPING, pagerank, pagerank_until_convergence
from gatehold.schema import ROUTE

DELAY_COLUMNS = ("dep_delay_minutes", "arr_delay_minutes")

# least() skips nulls, so without the null check a flight missing one delay would count the other as carryover.
_CARRYOVER_SQL = f"CASE WHEN {all_known(DELAY_COLUMNS)} THEN least(dep_delay_minutes, arr_delay_minutes) END"


def route_carryover(flights: DataFrame) -> DataFrame:
    """Compute each route's departure delay carried over to arrival, and the delay recovered or added en route."""
    return (
        filter_complete_rows(flights, [*ROUTE, *DELAY_COLUMNS])
        .groupBy(*ROUTE)
        .agg(
            *named(n_flights="count(*)", carried_minutes=f"sum({_CARRYOVER_SQL})"),
            *sum_columns(*DELAY_COLUMNS),
        )
        .selectExpr(
            *ROUTE,
            "n_flights",
            "carried_minutes",
            "dep_delay_minutes - carried_minutes AS recovered_minutes",
            "arr_delay_minutes - carried_minutes AS added_minutes",
            "CASE WHEN dep_delay_minutes > 0 THEN carried_minutes / dep_delay_minutes END AS carried_share",
        )
    )


def _build_reversed_edges(
    flights: DataFrame, group_keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Build weighted edges from destination to origin, so PageRank credits the airport the delay came from."""
    reversed_route = named(source="dest_id", target="origin_id")
    return flights.groupBy(*group_keys, *reversed_route).agg(
        *named(weight=f"sum({_CARRYOVER_SQL})")
    )


def propagation_rank(
    flights: DataFrame, damping: float = DAMPING, iterations: int = 10
) -> DataFrame:
    """Score airports with PageRank by the delay they propagate, directly and indirectly. Scores sum to 1."""
    return pagerank(
        _build_reversed_edges(flights), iterations, damping=damping
    ).withColumnRenamed("node", "airport_id")


def propagation_rank_by_carrier_year(
    flights: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute propagation scores per carrier and year, running PageRank to convergence."""
    complete_flights = filter_complete_rows(
        flights, ["carrier", "flight_date", *ROUTE, *DELAY_COLUMNS]
    )
    edges = _build_reversed_edges(complete_flights, ["carrier", flight_year()])
    return pagerank_until_convergence(
        edges, ["carrier", "flight_year"], damping
    ).withColumnRenamed("node", "airport_id")


def bidirectional_edges_sql(*keep: str) -> list[str]:
    """Return SQL expressions that expand each route into a (``node``, ``next_node``) edge in each direction."""
    return [
        *keep,
        "stack(2, origin_id, dest_id, dest_id, origin_id) AS (node, next_node)",
    ]


def delay_communities(flights: DataFrame) -> DataFrame:
    """Detect communities of airports that exchange more delay than their weighted degrees alone would predict.

    A community's id is its lowest airport id. ``internal_share`` is the fraction of an airport's inbound and
    outbound carryover that stays within its community. An airport with no carryover is a singleton community.
    """
    edges = checkpoint(
        flights.groupBy(*ROUTE)
        .agg(
            *named(
                weight=f"greatest(sum(CASE WHEN {all_known(ROUTE)} THEN {_CARRYOVER_SQL} END), 0)"
            )
        )
        .selectExpr(*bidirectional_edges_sql("weight"))
        .filter("node IS NOT NULL")
        .withColumn("next_node", F.coalesce("next_node", "node"))
    )
    members = find_communities(edges)
    communities = members.groupBy("community").agg(
        *named(community_id="min(node)", community_size="count(*)")
    )
    return (
        with_communities(edges, members)
        .groupBy("node", "community")
        .agg(
            *named(
                carried_minutes="sum(weight)",
                internal="sum(if(community = next_community, weight, 0))",
            )
        )
        .join(communities, "community")
        .selectExpr(
            "node AS airport_id",
            "community_id",
            "community_size",
            "carried_minutes",
            "try_divide(internal, carried_minutes) AS internal_share",
        )
    )
