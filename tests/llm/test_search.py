import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehold.llm import queries, search
from gatehold.llm.ball_tree import build_tree, search_tree
from gatehold.llm.search import quantise, top_inner_products
from tests.execution import get_final_plan
from tests.llm.corpus import to_multiset, read_columns, with_colliding_columns

_VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(candidates, query_rows, k):
    """Yield each query's top-k matches by brute-force inner product, using arbitrary-precision integers."""
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def _make_min_thresholds(n_queries):
    return np.full(n_queries, -(2**63)), np.zeros(n_queries, np.int64)


@pytest.mark.parametrize(("n", "spread"), [(1, 3), (3, 3), (257, 2), (300, 10**9)])
def test_tree_search_matches_brute_force(n, spread):
    ids = np.arange(n)
    points = np.random.default_rng(n).integers(-spread, spread, (n, 4))
    hits = search_tree(
        build_tree(ids, points, leaf_size=2),
        ids[:40],
        points[:40],
        5,
        *_make_min_thresholds(min(n, 40)),
    )
    rows = list(enumerate(points.tolist()))
    assert to_multiset(zip(*hits)) == to_multiset(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(rows, rows[:40], 5)
    )


def test_bounds_prune_distant_leaves_and_high_threshold_prunes_all():
    leaf_accesses = []

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, index):
            leaf_accesses.append(index)
            return np.asarray(self)[index]

    tree = build_tree(
        np.arange(4096),
        np.random.default_rng(0).integers(-1000, 1000, (4096, 2)),
        leaf_size=16,
    )
    tree = tree._replace(points=tree.points.view(AccessTrackingArray))
    query_args = (np.array([-1]), np.array([[3, 4]]), 5)
    assert (
        len(search_tree(tree, *query_args, np.array([10_000]), np.array([0]))[0])
        == len(leaf_accesses)
        == 0
    )
    assert len(search_tree(tree, *query_args, *_make_min_thresholds(1))[0]) == 5
    assert len(leaf_accesses) < 16


def test_matches_reference_with_duplicate_vectors_across_shards_and_blocks(spark):
    points = np.random.default_rng(1).integers(-3, 4, (300, 4)).tolist()
    rows = [
        (i, [3, 3, 0, -1] if i % 3 == 0 else point) for i, point in enumerate(points)
    ]
    vectors_df = spark.createDataFrame(rows, _VECTOR_SCHEMA)
    result_df = top_inner_products(
        vectors_df, vectors_df, 3, shard_values=60, block_values=200
    )
    assert to_multiset(result_df) == to_multiset(reference_top_k(rows, rows, 3))


@pytest.mark.parametrize("size", [126, 127, 2000, 5000, 2**15 - 1, 2**25, 2**30])
def test_distinguishes_scores_differing_by_one_at_any_magnitude(spark, size):
    rows = [
        (0, [size + 1, 1]),
        (1, [-size - 2, -1]),
        *((i, [size, i]) for i in range(2, 40)),
    ]
    vectors_df = spark.createDataFrame(rows, _VECTOR_SCHEMA)
    assert to_multiset(
        top_inner_products(vectors_df, vectors_df.filter("vec_id < 2"), 2)
    ) == to_multiset(reference_top_k(rows, rows[:2], 2))


def test_memory_is_bounded_for_large_query_block_with_tied_scores():
    ids = np.arange(2000)[::-1]
    points = np.ones((2000, 2), np.int64)
    tree = build_tree(ids, points, leaf_size=2000)
    tracemalloc.start()
    query_ids, match_ids, _ = search_tree(
        tree, ids, points, 2, *_make_min_thresholds(2000)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert to_multiset(zip(query_ids, match_ids)) == to_multiset(
        (i, j) for i in ids for j in [j for j in range(3) if j != i][:2]
    )
    assert peak_bytes < 16_000_000


def test_query_blocks_are_not_replicated_per_shard_before_shuffle(spark, monkeypatch):
    plans = []
    original_search_tiles = search._search_tiles

    def search_tiles_spy(tiles_df, *args):
        plans.append(get_final_plan(tiles_df))
        return original_search_tiles(tiles_df, *args)

    monkeypatch.setattr(search, "_search_tiles", search_tiles_spy)
    vectors_df = spark.createDataFrame([(i, [i]) for i in range(100)], _VECTOR_SCHEMA)
    assert top_inner_products(vectors_df, vectors_df, 1, block_values=40).count() == 100
    assert plans and not any(
        "Generate" in plan or "BroadcastNestedLoopJoin" in plan for plan in plans
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [(0, [1, -1]), (1, [256, 0, 9]), (2, []), (3, [-2, 128])]
    rows = [
        (0, [1.9 / 256, -0.001]),
        (1, [1.0, 0.0, 9 / 256]),
        (1, [1.0, 0.0, 9 / 256]),
        (1, [0.5, 7.0]),
        (2, []),
        (3, [-1.5 / 256, 0.5]),
        (None, [1.0, 1.0]),
        (4, None),
        *(
            (i, [1.0, invalid_value])
            for i, invalid_value in enumerate(
                [None, math.nan, math.inf, -math.inf, 1e300, 1e12], 5
            )
        ),
    ]
    embeddings_df = with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, score array<double>")
    )
    vectors_df = embeddings_df.withColumn("vector", quantise(F.col("score"), 256))
    assert to_multiset(top_inner_products(vectors_df, vectors_df, 5)) == to_multiset(
        reference_top_k(valid_rows, valid_rows, 5)
    )


def test_empty_candidates_or_queries_return_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1])], _VECTOR_SCHEMA)
    empty_df = spark.createDataFrame([], _VECTOR_SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df, 5).collect()
        == top_inner_products(empty_df, vectors_df, 5).collect()
        == []
    )


def test_query_matches_reference_on_sample(spark, sample_dir):
    embeddings = read_columns(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = reference_top_k(rows, [row for row in rows if row[0] % 50 == 0], 5)
    assert to_multiset(queries.nearest_vectors(spark, sample_dir)) == to_multiset(
        expected
    )
