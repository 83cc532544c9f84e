"""Shuffle sizing that scales the task count with the input to keep task size bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatehold.operators.joins import broadcast_if_small

TASK_ROWS_SETTING = "spark.gatehold.rowsPerTask"
# Sorting this many full flight records takes about 150 MB per task.
DEFAULT_TASK_ROWS = 125_000


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows held in memory per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def task_count(df: DataFrame, weight_col: str | None = None) -> int:
    """Count the rows eagerly and return the number of tasks needed, at least the default parallelism.

    For pre-aggregated input, ``weight_col`` holds the number of source rows each row represents.
    """
    spark = df.sparkSession
    n_rows = (
        df.count()
        if weight_col is None
        else (df.groupBy().sum(weight_col).first()[0] or 0)
    )
    return max(-(-n_rows // task_rows(spark)), spark.sparkContext.defaultParallelism)


def find_hot_groups(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the keys and ``count`` of groups with more than ``limit`` rows, marked for broadcast if small."""
    return broadcast_if_small(df.groupBy(*keys).count().filter(f"count > {limit:d}"))
