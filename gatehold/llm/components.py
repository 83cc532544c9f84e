"""Connected components using minimum-neighbour hooking and edge rewiring (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.llm.tables import stage, stage_with_metrics


def _canonicalise_edges(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each non-root ``node`` with its ``component``, the component's minimum node id.

    Iterates until the edges form stars; the iteration count is roughly logarithmic in the longest path. Neighbours
    are only aggregated to their minimum and joined, so a high-degree node is split like any skewed join key.
    """
    edges_df = _canonicalise_edges(pairs_df)
    agg_exprs = named(
        parent="min(lower)",
        unsettled="min(lower) < max(lower) OR count(lower) BETWEEN 1 AND count(*) - 1",
    )
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, lower)"
        )
        nodes_df, metrics = stage_with_metrics(
            endpoints_df.groupBy("node").agg(*agg_exprs),
            "parents",
            n="count_if(unsettled)",
        )
        parents_df = nodes_df.filter("parent IS NOT NULL").select("node", "parent")
        if not metrics["n"]:
            return parents_df.toDF("node", "component")
        joined_df = edges_df.join(parents_df.toDF("high", "of_high"), "high").join(
            parents_df.toDF("low", "of_low"), "low", "left"
        )
        # Redirect each node's parent edge to its grandparent, and all other edges to their endpoints' parents.
        rewired_df = joined_df.selectExpr(
            "if(low = of_high, high, of_high) AS a", "coalesce(of_low, low) AS b"
        )
        edges_df = stage(_canonicalise_edges(rewired_df).distinct(), "edges")


def relabel_components(df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Update each row's ``component`` from ``merges_df``, the result of ``connected_components`` on component ids."""
    joined_df = df.join(merges_df.toDF("component", "merged"), "component", "left")
    return joined_df.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
