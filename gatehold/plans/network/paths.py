"""Connected components, reachability and shortest paths in the airport delay graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.operators.filters import filter_complete_rows
from gatehold.operators.graphs import propagate_min_labels
from gatehold.operators.joins import broadcast_if_small
from gatehold.plans.network.propagation import bidirectional_edges_sql
from gatehold.schema import LATE_MINUTES, ROUTE

_EDGE_COLUMNS = {"node": "origin_id", "next_node": "dest_id"}


def daily_delay_clusters(flights: DataFrame) -> DataFrame:
    """Find each date's connected components of airports linked by flights that both departed and arrived late."""
    late_flights = filter_complete_rows(flights, ["flight_date", *ROUTE]).filter(
        f"dep_delay_minutes >= {LATE_MINUTES} AND arr_delay_minutes >= {LATE_MINUTES}"
    )
    edges = broadcast_if_small(
        late_flights.selectExpr(*bidirectional_edges_sql("flight_date")).distinct()
    )
    initial_labels = edges.selectExpr(
        "flight_date", "node", "least(node, next_node) AS label"
    )
    initial_labels = initial_labels.groupBy("flight_date", "node").agg(
        *named(label="min(label)")
    )
    return (
        propagate_min_labels(initial_labels, edges, ["flight_date"])
        .selectExpr("flight_date", "node AS airport_id", "label AS cluster_id")
        .withColumn(
            "cluster_size",
            F.count("*").over(Window.partitionBy("flight_date", "cluster_id")),
        )
    )


def _find_shortest_paths(routes: DataFrame, nonstop: str, onward: str) -> DataFrame:
    first_legs = routes.selectExpr(
        "node AS from_id", "next_node AS node", f"{nonstop} AS label"
    )
    return propagate_min_labels(first_legs, routes, ["from_id"], onward).filter(
        "from_id != node"
    )


def delay_reachability(flights: DataFrame) -> DataFrame:
    """Find the minimum number of delay-carrying legs per airport pair, breaking ties by the lowest first stop id."""
    delayed = flights.filter(
        "origin_id != dest_id AND dep_delay_minutes > 0 AND arr_delay_minutes > 0"
    )
    stop_no = F.row_number().over(Window.partitionBy("node").orderBy("next_node"))
    routes = broadcast_if_small(
        delayed.select(*named(**_EDGE_COLUMNS))
        .distinct()
        .withColumn("stop_no", stop_no)
    )
    first_stops = routes.selectExpr(
        "node AS from_id", "stop_no", "next_node AS first_stop_id"
    )
    # The leg cost exceeds any stop_no, so a single packed integer orders paths by length, then by first stop.
    leg_cost = 1 << 32
    return (
        _find_shortest_paths(
            routes, nonstop=f"{leg_cost} + stop_no", onward=f"label + {leg_cost}"
        )
        .withColumn("stop_no", F.expr(f"label % {leg_cost}"))
        .join(first_stops, ["from_id", "stop_no"])
        .selectExpr(
            "from_id",
            "node AS to_id",
            f"int(label DIV {leg_cost}) AS n_legs",
            "first_stop_id",
        )
    )


def least_delay_paths(flights: DataFrame) -> DataFrame:
    """Find the minimum sum of mean arrival delays per airport pair, along with the nonstop delay, if any."""
    routes = broadcast_if_small(
        flights.filter("origin_id != dest_id AND arr_delay_minutes IS NOT NULL")
        .groupBy(*named(**_EDGE_COLUMNS))
        .agg(*named(cost="avg(greatest(arr_delay_minutes, 0))"))
    )
    nonstops = routes.selectExpr(
        "node AS from_id", "next_node AS to_id", "cost AS nonstop_delay"
    )
    return (
        _find_shortest_paths(routes, nonstop="cost", onward="label + cost")
        .selectExpr("from_id", "node AS to_id", "label AS least_delay")
        .join(nonstops, ["from_id", "to_id"], "left")
    )
