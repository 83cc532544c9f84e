"""Community detection in weighted graphs by greedy modularity maximisation (Clauset, Newman and Moore, 2004).

Each iteration applies a batch of merges, selected so that their combined modularity gain is positive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.measures import sum_columns
from gatehold.operators.lineage import checkpoint_with_metrics, stage
from gatehold.operators.ranking import first_per_group


def with_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the ``community`` of each edge's ``node`` and the ``next_community`` of its ``next_node``."""
    next_assignments = assignments.selectExpr(
        "node AS next_node", "community AS next_community"
    )
    return edges.join(assignments.select("node", "community"), "node").join(
        next_assignments, "next_node"
    )


def _select_merges(
    edges: DataFrame, assignments: DataFrame, total_weight: float
) -> DataFrame:
    """Return this iteration's merges as pairs of source ``community`` and target ``next_community``."""
    community_edges = (
        with_communities(edges, assignments)
        .groupBy("community", "next_community")
        .agg(*sum_columns("weight"))
        .withColumn(
            "next_volume", F.sum("weight").over(Window.partitionBy("next_community"))
        )
        .withColumn("volume", F.sum("weight").over(Window.partitionBy("community")))
        .withColumn("gain", F.expr(f"weight - volume * next_volume / {total_weight}D"))
        .filter("community != next_community AND gain > 0")
    )
    # A community merges into its highest-gain neighbour only if that neighbour is larger, and defers if it is
    # itself a merge target. This merges spokes into their hubs before merges between hubs are considered.
    candidates = first_per_group(
        community_edges, ["community"], [F.desc("gain"), "next_community"]
    ).filter(
        "volume < next_volume OR (volume = next_volume AND community > next_community)"
    )
    merge_targets = candidates.selectExpr("next_community AS community")
    priority_window = Window.partitionBy("next_community").orderBy(
        F.expr("volume / weight"), "community"
    )
    return (
        candidates.join(merge_targets, "community", "left_anti")
        .withColumn("ahead", F.sum("volume").over(priority_window) - F.col("volume"))
        .filter(f"weight > volume * (next_volume + ahead) / {total_weight}D")
        .select("community", "next_community")
    )


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, merging until no pairwise merge increases modularity.

    ``edges`` must have ``node``, ``next_node`` and a non-negative ``weight``, with every edge in both directions.
    """
    edges, metrics = checkpoint_with_metrics(
        edges.withColumn("weight", F.expr("double(weight)")), total="sum(weight)"
    )
    assignments = edges.selectExpr("node", "node AS community").distinct()
    while metrics["total"]:
        # Stage to Parquet because a checkpoint would propagate size estimates that compound with every iteration.
        assignments = stage(
            assignments.join(
                _select_merges(edges, assignments, metrics["total"]),
                "community",
                "left",
            ).selectExpr(
                "node",
                "coalesce(next_community, community) AS community",
                "next_community IS NOT NULL AS moved",
            )
        )
        if assignments.filter("moved").isEmpty():
            break
    return assignments.select("node", "community")
