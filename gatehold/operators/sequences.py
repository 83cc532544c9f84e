"""Ordered window functions over groups of any size.

Spark evaluates each window partition in one task. ``split_hot_groups`` therefore splits oversized groups into
ordered blocks, and ``scan`` evaluates the window within each block, then merges in per-block summaries.
When no group is oversized, this reduces to one shuffle and a regular window.
The task count scales with the row count, which keeps memory per task bounded.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import stage
from gatehold.operators.sizing import find_hot_groups, task_count

GROUP_LIMIT_SETTING = "spark.gatehold.windowGroupLimitRows"
DEFAULT_GROUP_LIMIT = 250_000

_BLOCK = "_block"


class Scan(NamedTuple):
    """A window function decomposed for block-wise evaluation."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function within a single block."""
    summary: Callable[[Column], Column]
    """Aggregates a block into the summary used by other blocks, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry-in value from the other blocks' summaries."""
    merge: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def previous(*columns: str) -> Scan:
    """Build a scan for the previous row's ``columns`` as a struct; null for a group's first row."""
    value = F.struct(*columns)
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda last_value, window: F.lag(last_value).over(window),
    )


def lead_struct(*columns: str) -> Scan:
    """Build a scan for the next row's ``columns`` as a struct; null for a group's last row."""
    value = F.struct(*columns)
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda first_value, window: F.lead(first_value).over(window),
    )


def latest(value: Column) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda last_value, window: F.last(last_value, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def running_count(condition: Column) -> Scan:
    """Build a scan that counts rows matching ``condition``, up to and including the current row."""
    return Scan(
        within=lambda window: F.count_if(condition).over(_cumulative_frame(window, 0)),
        summary=lambda _: F.count_if(condition),
        across=lambda match_count, window: F.sum(match_count).over(
            _cumulative_frame(window, -1)
        ),
        merge=lambda local_count, offset: local_count + F.coalesce(offset, F.lit(0)),
    )


def position() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return running_count(F.lit(True))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate and repartition rows for ``scan``. Keys must be non-null, and ``order_by`` must have no ties."""
    limit = int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))
    n_tasks = task_count(df)
    hot_keys = find_hot_groups(df, keys, limit)
    if hot_keys.isEmpty():
        return df.repartition(n_tasks, *keys).distinct()
    unsplit_df = df.join(hot_keys, list(keys), "left_anti")
    hot_df = df.join(hot_keys, list(keys), "left_semi")
    range_partitioned_df = hot_df.distinct().repartitionByRange(
        task_count(hot_df), *keys, *order_by
    )
    # Range boundaries are nondeterministic across evaluations, so block IDs must be materialised to storage.
    blocks = stage(range_partitioned_df.withColumn(_BLOCK, F.spark_partition_id()))
    return (
        unsplit_df.unionByName(blocks, allowMissingColumns=True)
        .repartition(n_tasks, *keys, _BLOCK)
        .distinct()
    )


def scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per named scan to a DataFrame partitioned by ``split_hot_groups``."""
    is_split = _BLOCK in df.columns
    block_keys = [*keys, _BLOCK] if is_split else list(keys)
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    partial_df = df.withColumns(
        {name: spec.within(block_window) for name, spec in scans.items()}
    )
    if not is_split:
        return partial_df

    carry_specs = {f"_carried_{name}": spec for name, spec in scans.items()}
    summary_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry_df = (
        df.filter(f"{_BLOCK} IS NOT NULL")
        .groupBy(*block_keys)
        .agg(
            *(
                spec.summary(F.struct(*order_by)).alias(name)
                for name, spec in carry_specs.items()
            )
        )
        .withColumns(
            {
                name: spec.across(F.col(name), summary_window)
                for name, spec in carry_specs.items()
            }
        )
    )
    merged_cols = {
        name: spec.merge(F.col(name), F.col(f"_carried_{name}"))
        for name, spec in scans.items()
    }
    return (
        partial_df.join(broadcast_if_small(carry_df), block_keys, "left")
        .withColumns(merged_cols)
        .drop(*carry_specs)
    )
