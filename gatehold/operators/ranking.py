"""Top-k per group and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehold.operators.lineage import checkpoint

# monotonically_increasing_id() is the partition's index times this, plus the row's index in the partition.
_IDS_PER_PARTITION = 1 << 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Each task limits its rows to ``k`` per group before the shuffle, so hot groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k:d}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given order, without moving them to a single partition.

    The sort range-partitions the rows. Only partition sizes are collected, to compute each partition's offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = f"int(_id DIV {_IDS_PER_PARTITION})"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{offset_expr} + _id % {_IDS_PER_PARTITION}")
    ).drop("_id")
