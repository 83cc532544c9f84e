"""Ball tree for maximum inner product search over one shard of integer vectors (Ram and Gray, 2012).

A query's score against any vector in a ball is at most ``dot(query, centre) + radius * norm(query)``.
"""

import io
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Relative padding for each radius, so that rounding error never prunes a vector with a tied score.
_BOUND_TOLERANCE = 1e-9
# Dtypes ordered fastest first, each with the score magnitude up to which its integer sums are exact.
_EXACT_DTYPE_LIMITS = ((np.float32, 2.0**23), (np.float64, 2.0**52), (np.int64, np.inf))
# Scores are computed in chunks of this size so that they fit in the CPU cache.
_SCORES_PER_CHUNK = 1 << 18
LOWEST_SCORE = -(2**63)


class BallTree(NamedTuple):
    """A complete binary tree. Node ``i`` covers the row range ``spans[i]`` and has children ``2i + 1`` and ``2i + 2``.

    Rows within a leaf are sorted by id.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int = 1024) -> BallTree:
    """Build a ball tree by splitting each node at the median along the axis between two distant pivot points."""
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    centres = []
    radii = []
    n_internal = 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length() - 1
    for node in range(2 * n_internal + 1):
        start, stop = spans[node]
        node_points = points[order[start:stop]].astype(float)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        centres.append(centre)
        radii.append(
            distances.max() * (1 + _BOUND_TOLERANCE)
            + np.linalg.norm(centre) * _BOUND_TOLERANCE
        )
        if node < n_internal:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            order[start:stop] = order[start:stop][
                np.argsort(node_points @ (pivot_a - pivot_b))
            ]
            spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        else:
            order[start:stop] = order[start:stop][np.argsort(ids[order[start:stop]])]
    return BallTree(
        ids[order], points[order], np.array(spans), np.array(centres), np.array(radii)
    )


def tree_to_bytes(tree: BallTree) -> bytes:
    """Serialize a tree to bytes."""
    buffer = io.BytesIO()
    np.savez(buffer, **tree._asdict())
    return buffer.getvalue()


def tree_from_bytes(serialized: bytes) -> BallTree:
    """Deserialize a tree from bytes."""
    return BallTree(**np.load(io.BytesIO(serialized)))


def _chunk_slices(n_queries: int, n_rows: int) -> list[slice]:
    step = max(_SCORES_PER_CHUNK // n_rows, 1)
    return [slice(start, start + step) for start in range(0, n_queries, step)]


def _select_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix if len(indices) == len(matrix) else matrix[indices]


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_ids: np.ndarray,
    leaf_scores: np.ndarray,
    leaf_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a leaf's results into each query's top-k ``scores`` and ``ids``. Mutates ``leaf_scores``.

    Each query scans the leaf best-first and stops at the first row that misses its top k, so ties add no cost.
    """
    k = scores.shape[1]
    pool_scores, pool_ids = (
        top_k[:, np.minimum(np.arange(2 * k + 1), k - 1)] for top_k in (scores, ids)
    )
    active = np.arange(len(leaf_scores))
    for slot in range(k, k + min(k + 1, len(leaf_ids))):
        max_indices = np.arange(len(active)), leaf_scores.argmax(axis=1)
        top_scores = leaf_scores[max_indices].astype(np.int64)
        top_ids = leaf_ids[max_indices[1]]
        leaf_scores[max_indices] = LOWEST_SCORE
        is_better = (top_scores > scores[active, -1]) | (
            top_scores == scores[active, -1]
        ) & (top_ids < ids[active, -1])
        if not is_better.any():
            break
        accepted = is_better & (top_ids != query_ids[active])
        pool_scores[active[accepted], slot], pool_ids[active[accepted], slot] = (
            top_scores[accepted],
            top_ids[accepted],
        )
        active = active[is_better]
        leaf_scores = _select_rows(leaf_scores, np.flatnonzero(is_better))
    top_k_indices = np.lexsort((pool_ids, ~pool_scores))[:, :k]
    return np.take_along_axis(pool_scores, top_k_indices, 1), np.take_along_axis(
        pool_ids, top_k_indices, 1
    )


def search_tree(
    tree: BallTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    cutoff_scores: np.ndarray,
    cutoff_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, row ids and scores for each query's top ``k`` rows above its cutoff, excluding self-matches.

    Rows rank by descending score, then ascending id. A batch of queries traverses the tree together, best-first
    by mean upper bound, and each query prunes nodes whose bound is below its k-th score.
    A leaf's rows are ranked only for queries whose maximum score in that leaf is at least their k-th score.
    """
    scores = np.repeat(cutoff_scores[:, None], k, axis=1)
    ids = np.repeat(cutoff_ids[:, None], k, axis=1)
    float_queries = queries.astype(float)
    norms = np.linalg.norm(float_queries, axis=1)
    max_abs_score = norms.max() * (np.linalg.norm(tree.centres[0]) + tree.radii[0])
    typed_queries = queries.astype(
        next(dtype for dtype, limit in _EXACT_DTYPE_LIMITS if max_abs_score < limit)
    )
    heap = [(0.0, 0, np.arange(len(queries)), np.inf)]
    while heap:
        _, node, active, bounds = heappop(heap)
        active = active[bounds >= scores[active, -1]]
        if not len(active):
            continue
        if 2 * node + 1 < len(tree.spans):
            children = [2 * node + 1, 2 * node + 2]
            child_bounds = tree.centres[children] @ _select_rows(
                float_queries, active
            ).T + np.outer(tree.radii[children], norms[active])
            for child, bounds in zip(children, child_bounds):
                heappush(heap, (-bounds.mean(), child, active, bounds))
            continue
        rows = slice(*tree.spans[node])
        leaf, active_queries = tree.points[rows].T.astype(
            typed_queries.dtype, order="C"
        ), _select_rows(typed_queries, active)
        max_scores = np.concatenate(
            [
                (active_queries[chunk] @ leaf).max(axis=1)
                for chunk in _chunk_slices(len(active), leaf.shape[1])
            ]
        )
        active = active[max_scores.astype(np.int64) >= scores[active, -1]]
        for chunk in _chunk_slices(len(active), leaf.shape[1]):
            batch = active[chunk]
            leaf_scores = typed_queries[batch] @ leaf
            scores[batch], ids[batch] = _update_top_k(
                scores[batch], ids[batch], query_ids[batch], leaf_scores, tree.ids[rows]
            )
    hits = (scores != cutoff_scores[:, None]) | (ids != cutoff_ids[:, None])
    return query_ids[hits.nonzero()[0]], ids[hits], scores[hits]
