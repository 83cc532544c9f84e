"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999) over one or more graphs.

Edges have ``source``, ``target`` and ``weight``. Every non-null endpoint is a node, but only edges with both
endpoints and a positive weight propagate score. A dangling node's score is distributed evenly over all nodes.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint, spread

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.85

_ITERATIONS_PER_CHECKPOINT = 6


def _build_transitions(
    edges: DataFrame, keys: Sequence[str], damping: float
) -> DataFrame:
    """Build the transition table, including edges from a virtual teleport node represented by null.

    The teleport node holds the score to be distributed uniformly. ``spill`` is the fraction of the target's
    score sent to that node, so each iteration is one join and one sum, with no global total to collect.
    """
    valid_edges = edges.where(
        "source IS NOT NULL AND target IS NOT NULL AND weight > 0"
    )
    teleport_edges = (
        edges.selectExpr(
            *keys, "explode(array(source, target)) AS target", "1 AS weight"
        )
        .where("target IS NOT NULL")
        .distinct()
    )
    non_dangling_nodes = valid_edges.selectExpr(
        *keys, "source AS target", "true AS sends"
    ).distinct()
    return (
        valid_edges.unionByName(teleport_edges, allowMissingColumns=True)
        .withColumn(
            "share",
            F.col("weight") / F.sum("weight").over(Window.partitionBy(*keys, "source")),
        )
        .join(non_dangling_nodes, [*keys, "target"], "left")
        .selectExpr(
            *keys,
            "struct(source AS node) AS source",
            "target",
            f"if(source IS NULL, share, {damping}D * share) AS share",
            f"if(sends, 1 - {damping}D, 1D) AS spill",
        )
    )


def pagerank(
    edges: DataFrame,
    iterations: int,
    keys: Sequence[str] = (),
    damping: float = DAMPING,
) -> DataFrame:
    """Compute each ``node``'s ``score`` per graph, running a fixed number of iterations from uniform scores."""
    transitions = broadcast_if_small(
        _build_transitions(checkpoint(edges), keys, damping)
    )
    scores = (
        transitions.where("source.node IS NULL")
        .selectExpr(*keys, "source.node", "1D AS score")
        .distinct()
    )
    # All score starts on the teleport node, so iteration 0 produces the uniform initial distribution.
    for iteration in range(iterations + 1):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        scores = (
            scores.selectExpr(*keys, "struct(node) AS source", "score")
            .join(transitions, [*keys, "source"])
            .selectExpr(
                *keys,
                "stack(2, target, score * share, NULL, score * share * spill) AS (node, amount)",
            )
            .groupBy(*keys, "node")
            .agg(*named(score="sum(amount)"))
        )
    return scores.where("node IS NOT NULL")


def pagerank_until_convergence(
    edges: DataFrame,
    keys: Sequence[str],
    damping: float = DAMPING,
    tolerance: float = 1e-13,
) -> DataFrame:
    """Compute PageRank for many graphs, iterating each until it is within ``tolerance`` of its fixed point.

    Edges must be distinct, so a graph's size is bounded by its node count rather than its traffic volume.
    Graphs are distributed across tasks and converge independently.
    """
    schema = edges.selectExpr(*keys, "source AS node", "double(weight) AS score").schema
    return (
        spread(edges, keys)
        .groupBy(*keys)
        .applyInPandas(
            lambda pdf: _iterate_to_convergence(pdf, keys, damping, tolerance), schema
        )
    )


def _iterate_to_convergence(
    edges: pd.DataFrame, keys: Sequence[str], damping: float, tolerance: float
) -> pd.DataFrame:
    endpoints, nodes = pd.factorize(pd.concat([edges["source"], edges["target"]]))
    endpoints = endpoints.reshape(2, -1)
    weights = edges["weight"].to_numpy(float)
    is_valid = (endpoints >= 0).all(axis=0) & (weights > 0)
    (sources, targets), weights = endpoints[:, is_valid], weights[is_valid]
    damped_probs = damping * weights / np.bincount(sources, weights)[sources]
    scores = np.ones(len(nodes)) / len(nodes)
    error_bound = 2.0
    while error_bound > tolerance:
        contributions = np.bincount(targets, scores[sources] * damped_probs, len(nodes))
        prev_scores = scores
        scores = contributions + (1 - contributions.sum()) / len(nodes)
        # Each iteration scales the L1 error by at most the damping factor, so the last delta also bounds the error.
        error_bound = damping * min(
            error_bound, np.abs(scores - prev_scores).sum() / (1 - damping)
        )
    return pd.DataFrame(
        {**{key: edges[key].iloc[0] for key in keys}, "node": nodes, "score": scores}
    )
