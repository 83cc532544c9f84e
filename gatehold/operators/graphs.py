"""Minimum-label propagation on graphs, used for shortest paths and connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatehold.functions.measures import named
from gatehold.operators.lineage import checkpoint_with_metrics, spread

_HOPS_PER_CHECKPOINT = 4


def propagate_min_labels(
    labels: DataFrame,
    edges: DataFrame,
    group_cols: Sequence[str],
    message_expr: str = "label",
) -> DataFrame:
    """Propagate labels along edges until convergence, leaving each node with the minimum label that can reach it.

    ``labels`` has ``group_cols``, ``node`` and ``label``; each group is solved independently. ``edges`` has
    ``node``, ``next_node`` and any group columns that scope it, and should come from ``broadcast_if_small``.
    ``message_expr`` is the SQL expression for the label sent along an edge, and must not be less than ``label``.

    Only labels that improved in the previous hop are propagated. With broadcast edges, the hops between
    checkpoints need no shuffle because each group stays in its partition.
    """
    join_keys = [
        *(name for name in group_cols if name in edges.columns),
        "node",
        "moves",
    ]
    edges = edges.selectExpr("*", "true AS moves")
    state = labels.selectExpr(*group_cols, "node", "label", "true AS improved")
    while True:
        state = spread(state, group_cols)
        for _ in range(_HOPS_PER_CHECKPOINT):
            state = (
                state.selectExpr(
                    "*",
                    "explode(if(improved, array(false, true), array(false))) AS moves",
                )
                .join(edges, join_keys, "left")
                .filter("NOT moves OR next_node IS NOT NULL")
                .groupBy(*group_cols, *named(node="if(moves, next_node, node)"))
                .agg(
                    *named(
                        label=f"min(if(moves, {message_expr}, label))",
                        before="min(if(moves, NULL, label))",
                    )
                )
                .selectExpr(
                    *group_cols,
                    "node",
                    "label",
                    "before IS NULL OR label < before AS improved",
                )
            )
        state, metrics = checkpoint_with_metrics(state, n_improved="count_if(improved)")
        if not metrics["n_improved"]:
            return state.drop("improved")
