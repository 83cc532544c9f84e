"""Check converged PageRank against a direct linear solve, and communities against known clusters and modularity."""

from itertools import combinations

import numpy as np
import pytest

from gatehold.operators.pagerank import pagerank_until_convergence
from gatehold.plans.network import queries, sql
from gatehold.plans.network.propagation import delay_communities
from tests import made_up
from tests.compare import connect
from tests.made_up import flight


def solve_pagerank(edges: list[tuple], damping: float = 0.85) -> dict[int, float]:
    """Return exact PageRank scores for (source, target, weight) edges by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] = max(weight, 0)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def test_pagerank_by_carrier_and_year_matches_exact_solution(spark, data_dir):
    graphs = connect(data_dir).sql("""
        SELECT carrier, date_year, list((dest_id, origin_id, weight))
        FROM (SELECT carrier, year(flight_date) AS date_year, origin_id, dest_id,
                     sum(least(dep_delay_minutes, arr_delay_minutes)) AS weight
              FROM flights WHERE dep_delay_minutes IS NOT NULL AND arr_delay_minutes IS NOT NULL GROUP BY ALL)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL""")
    expected = {
        (carrier, year, airport): score
        for carrier, year, edges in graphs.fetchall()
        for airport, score in solve_pagerank(edges).items()
    }
    actual = {
        row[:3]: row.score
        for row in queries.propagation_rank_by_carrier_year(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-11)


def test_pagerank_handles_graphs_with_different_convergence_rates(spark):
    graphs = {
        "mixed": [(1, 2, 3), (2, 1, 1), (2, 3, 5), (3, 3, 1), (3, 4, 2), (5, 1, -1)],
        "swinging": [(1, 2, 1), (2, 1, 1), (3, 1, 1)],
        "even": [(1, 1, 1)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(
        rows, "name string, source bigint, target bigint, weight bigint"
    )
    expected = {
        (name, node): score
        for name in graphs
        for node, score in solve_pagerank(graphs[name]).items()
    }
    scores = pagerank_until_convergence(edges_df, ["name"]).collect()
    assert {row[:2]: row.score for row in scores} == pytest.approx(expected, abs=1e-12)


def test_detects_planted_communities(spark):
    cliques = [range(1, 6), range(11, 15), range(21, 27)]
    routes = [(a, b, 60) for clique in cliques for a, b in combinations(clique, 2)]
    routes += [(5, 11, 10), (14, 21, 10), (26, 1, 10), (1, 99, 0), (98, None, 30)]
    flights_df = made_up.flights(
        spark, (flight(delay=delay, origin_id=a, dest_id=b) for a, b, delay in routes)
    )
    actual = {
        row.airport_id: row[1:] for row in delay_communities(flights_df).collect()
    }
    expected = {
        airport: (clique[0], len(clique))
        for clique in [*cliques, [98], [99]]
        for airport in clique
    }
    assert {airport: row[:2] for airport, row in actual.items()} == expected
    assert (actual[1], actual[99]) == ((1, 5, 250, 240 / 250), (99, 1, 0, None))


def test_sample_communities_contain_most_delay_and_no_merge_improves_modularity(
    spark, sample_dir
):
    membership = dict(
        queries.delay_communities(spark, sample_dir)
        .select("airport_id", "community_id")
        .collect()
    )
    community_ids = sorted(set(membership.values()))
    weights = np.zeros((len(community_ids), len(community_ids)))
    for origin, dest, _, carryover, *_ in (
        connect(sample_dir).sql(sql.ROUTE_DELAY_CARRYOVER).fetchall()
    ):
        weights[
            community_ids.index(membership[origin]),
            community_ids.index(membership[dest]),
        ] += max(carryover, 0)
    mixing_matrix = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = mixing_matrix - np.outer(
        mixing_matrix.sum(axis=0), mixing_matrix.sum(axis=0)
    )

    assert np.trace(mixing_matrix) > 0.5
    assert np.trace(modularity_matrix) > 0.3
    assert np.triu(modularity_matrix, 1).max() <= 1e-12
