"""Helpers for inspecting Spark physical plans and shuffle metrics."""

from pyspark.sql import DataFrame

# AQE would otherwise coalesce small inputs into one partition, hiding cross-partition behavior.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _find_plan_nodes(df: DataFrame, name_prefix: str) -> list:
    """Return the nodes of the initial physical plan whose names start with ``name_prefix``."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [node for node in nodes if node.nodeName().startswith(name_prefix)]


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the column names of every shuffle in the initial plan."""
    return [
        name
        for exchange in _find_plan_nodes(df, "Exchange")
        for name in exchange.schema().fieldNames()
    ]


def _get_executed_shuffles(df: DataFrame) -> list:
    """Execute the query and return its shuffle exchange nodes."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes = [plan]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [node for node in nodes if node.nodeName() == "Exchange"]


def _get_shuffle_records_written(shuffle) -> int:
    return shuffle.metrics().apply("shuffleRecordsWritten").value()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the rows written by all shuffles that include ``column``."""
    return sum(
        _get_shuffle_records_written(shuffle)
        for shuffle in _get_executed_shuffles(df)
        if column in shuffle.schema().fieldNames()
    )


def max_mean_partition_rows(df: DataFrame) -> float:
    """Execute the query and return the highest mean row count per partition of any shuffle."""
    return max(
        _get_shuffle_records_written(shuffle) / shuffle.numPartitions()
        for shuffle in _get_executed_shuffles(df)
    )


def max_partitions_scanned(df: DataFrame) -> int:
    """Return the maximum number of partition directories read by any Parquet scan in the plan."""
    return max(
        scan.selectedPartitions().partitionCount()
        for scan in _find_plan_nodes(df, "Scan parquet")
    )
