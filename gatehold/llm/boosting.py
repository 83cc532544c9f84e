"""Histogram-based gradient-boosted trees for binary classification, trained with Newton steps and scored in SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. ``penalty`` is the L2 regularization on leaf values."""

    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    penalty: float = 1.0
    n_bins: int = 64


class Split(NamedTuple):
    """An internal tree node. Rows with feature value <= threshold go left. Each child is a split or a leaf value."""

    feature: int
    threshold: float
    left: "Split | float"
    right: "Split | float"


def _split_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the midpoints between a feature's distinct values, evenly subsampled to at most ``n_bins - 1``."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), n_bins - 1)).astype(int)
    ]


def fit_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> list[Split | float]:
    """Fit trees whose outputs sum to the log odds of label 1. The first is a single leaf with the prior log odds."""
    trees: list[Split | float] = [
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    ]
    thresholds = [_split_thresholds(values, params.n_bins) for values in features.T]
    bins = np.array(
        [
            bin_edges.searchsorted(values)
            for bin_edges, values in zip(thresholds, features.T)
        ]
    )
    margins = np.full(len(labels), trees[0])

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.penalty)

    def grow_tree(rows: np.ndarray, grad_hess: np.ndarray, depth: int) -> Split | float:
        """Fit a subtree to the rows' negative gradients and Hessians, adding its leaf values to ``margins``."""
        node_sums = grad_hess.sum(axis=1)
        if depth:
            binned = bins[:, rows]
            left_sums = np.cumsum(
                [
                    [np.bincount(b, weights, params.n_bins) for b in binned]
                    for weights in grad_hess
                ],
                axis=2,
            )
            gains = (
                score_node(left_sums)
                + score_node(node_sums[:, None, None] - left_sums)
                - score_node(node_sums)
            )
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_bin] > 1e-6:
                left_mask = binned[feature] <= split_bin
                children = [
                    grow_tree(rows[mask], grad_hess[:, mask], depth - 1)
                    for mask in (left_mask, ~left_mask)
                ]
                return Split(
                    int(feature), float(thresholds[feature][split_bin]), *children
                )
        leaf_value = float(
            params.learning_rate * node_sums[0] / (node_sums[1] + params.penalty)
        )
        margins[rows] += leaf_value
        return leaf_value

    for _ in range(params.n_trees):
        probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
        grad_hess = np.array(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        trees.append(grow_tree(np.arange(len(labels)), grad_hess, params.depth))
    return trees


def margin_sql(trees: Sequence[Split | float], features: Sequence[str]) -> str:
    """Build SQL that sums the trees over the given feature expressions, so that scoring runs in the JVM."""

    def node_to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        return f"if({features[node.feature]} <= {node.threshold!r}D, {node_to_sql(node.left)}, {node_to_sql(node.right)})"

    return " + ".join(map(node_to_sql, trees))
