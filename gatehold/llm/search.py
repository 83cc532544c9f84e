"""Exact top-k search by inner product: a ball tree per shard, with each query's k-th score shared between shards."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.llm.arrays import expand_counts
from gatehold.llm.ball_tree import (
    LOWEST_SCORE,
    build_tree,
    search_tree,
    tree_from_bytes,
    tree_to_bytes,
)
from gatehold.llm.tables import shard_count, stage, stage_with_metrics
from gatehold.operators.ranking import top_per_group

_HITS_SCHEMA = "query_id long, vec_id long, score long"
# Vectors with squared norms up to this limit have inner products that fit in 64 bits.
_MAX_SQUARED_NORM = 9e18
# The number of shards searched grows by this factor with each wave.
_WAVE_GROWTH = 16
# Maximum number of trees a task searches for one query block.
_TREES_PER_TASK = 16


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``, or null if it is null, not finite or overflows 64 bits."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def _stage_valid_vectors(
    rows: DataFrame, label: str
) -> tuple[DataFrame, dict[str, int | None]]:
    """Stage the valid vectors, deduplicated by id, and return them with their count ``n`` and maximum ``width``."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    rows = rows.filter(
        F.col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM)
    )
    rows = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    deduplicated = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return stage_with_metrics(
        deduplicated, label, n="count(*)", width="greatest(max(size(vector)), 1)"
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as zero-padded matrix rows, using the smallest integer dtype that holds all components."""
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = values
    return matrix


def _pack_blocks(queries: DataFrame, width: int) -> DataFrame:
    """Serialise each query ``block`` to one binary value, with each query's pruning threshold (``score``, ``vec_id``)."""

    def serialise_block(rows: pa.Table) -> pa.Table:
        thresholds = (
            rows["score"].fill_null(LOWEST_SCORE).to_numpy(),
            rows["vec_id"].fill_null(0).to_numpy(),
        )
        buffer = io.BytesIO()
        np.savez(
            buffer,
            rows["query_id"].to_numpy(),
            _to_matrix(rows["vector"], width),
            *thresholds,
        )
        return pa.table({"block": rows["block"][:1], "queries": [buffer.getvalue()]})

    return queries.groupBy("block").applyInArrow(
        serialise_block, "block long, queries binary"
    )


def _cross_join_blocks_and_trees(
    blocks: DataFrame, n_blocks: int, trees: DataFrame, n_trees: int
) -> DataFrame:
    """Cross join query blocks with trees. Each side is shuffled once, and tasks reuse the shuffle output."""
    min_partitions = -(
        -2 * trees.sparkSession.sparkContext.defaultParallelism // n_blocks
    )
    n_partitions = min(max(-(-n_trees // _TREES_PER_TASK), min_partitions), n_trees)
    partitioned_trees = trees.repartitionById(
        n_partitions, F.col("shard").cast("int")
    ).hint("shuffle_replicate_nl")
    return partitioned_trees.crossJoin(
        blocks.repartitionById(n_blocks, F.col("block").cast("int"))
    )


def _search_tiles(tiles: DataFrame, k: int) -> DataFrame:
    """Return the search hits for each tile, a row pairing a block of ``queries`` with one shard's ``tree``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, tree in zip(batch["queries"], batch["tree"]):
                query_ids, vectors, *thresholds = np.load(
                    io.BytesIO(block.as_py())
                ).values()
                hits = search_tree(
                    tree_from_bytes(tree.as_py()), query_ids, vectors, k, *thresholds
                )
                yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])

    return tiles.select("queries", "tree").mapInArrow(search_batches, _HITS_SCHEMA)


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    shard_values: int = 1 << 20,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding its own id. Ties go to the smaller id.

    Both tables have ``vec_id`` and an integer array ``vector``. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``. Shards and query blocks hold about ``shard_values`` and ``block_values`` components. Shards are
    searched in waves of increasing size, using each query's current k-th score as a threshold, so that later trees
    are pruned from the root and return only better hits. Nothing is broadcast or collected.

    A row is excluded if its id, its vector or a component is null, or if its scores could overflow 64 bits.
    Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically largest vector. Other columns are ignored, and empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (candidates, candidate_metrics), (queries, query_metrics) = _stage_valid_vectors(
        candidates, "vectors"
    ), _stage_valid_vectors(queries, "queries")
    width = max(candidate_metrics["width"], query_metrics["width"])
    n_shards = shard_count(
        candidates.sparkSession, candidate_metrics["n"] * width, shard_values
    )
    n_blocks = query_metrics["n"] * width // block_values + 1

    def build_shard_tree(rows: pa.Table) -> pa.Table:
        tree = build_tree(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], width))
        return pa.table({"shard": rows["shard"][:1], "tree": [tree_to_bytes(tree)]})

    shards = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    ).groupBy("shard")
    trees = stage(
        shards.applyInArrow(build_shard_tree, "shard long, tree binary"), "ball-trees"
    )
    queries = queries.selectExpr(
        "vec_id AS query_id", "vector", f"pmod(xxhash64(vec_id), {n_blocks}) AS block"
    )
    top_k = queries.limit(0).selectExpr(
        "query_id", "0L AS vec_id", "0L AS score", "0 AS rank"
    )
    wave_start = 0
    while wave_start < n_shards:
        wave_end = min(wave_start * _WAVE_GROWTH + 1, n_shards)
        blocks = _pack_blocks(
            queries.join(top_k.filter(f"rank = {k:d}"), "query_id", "left"), width
        )
        tiles = _cross_join_blocks_and_trees(
            blocks,
            n_blocks,
            trees.filter(f"shard >= {wave_start} AND shard < {wave_end}"),
            wave_end - wave_start,
        )
        hits = top_k.drop("rank").union(_search_tiles(tiles, k))
        top_k = stage(
            top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"),
            "best",
        )
        wave_start = wave_end
    return top_k.select("query_id", "rank", "vec_id", "score")
