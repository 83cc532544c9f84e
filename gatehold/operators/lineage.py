"""Materialise DataFrames in shared storage so that they are computed once and survive executor loss."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation

from gatehold.functions.measures import named
from gatehold.session import scratch_path, ensure_checkpoint_dir
from gatehold.sources.sinks import store

# Cap the partition count: on airport or route tables, more tasks would only produce more small files.
_MAX_SPREAD = 512


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage, preserving partitioning and row order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute global ``name="SQL"`` aggregates in the same pass."""
    observation = Observation()
    return checkpoint(rows.observe(observation, *named(**aggregates))), observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by staging to Parquet, giving downstream steps column pruning and accurate size statistics."""
    return store(rows, scratch_path(rows.sparkSession, "stage"))


def spread(rows: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Repartition a small aggregated table by key to parallelise compute-heavy work across the available cores."""
    return rows.repartition(
        min(rows.sparkSession.sparkContext.defaultParallelism, _MAX_SPREAD),
        *partition_keys
    )
