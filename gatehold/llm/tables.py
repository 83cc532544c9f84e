"""Read corpus tables from a data directory and stage intermediate tables in shared storage."""

from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from gatehold.functions.measures import named
from gatehold.session import scratch_path, session_settings
from gatehold.sources.files import glob_escape

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{glob_escape(data_dir)}/{table_name}.parquet"
    )


def stage(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by materialising the DataFrame as Parquet in shared storage, which survives executor loss.

    Spark cleans up the upstream shuffle files as soon as the table is written, so a chain of corpus-sized
    steps only needs enough local disk for the largest step.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(glob_escape(path))


def stage_with_metrics(
    df: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the DataFrame and compute global ``name="SQL"`` aggregates in the same pass."""
    observation = Observation()
    return stage(df.observe(observation, *named(**aggregates)), label), observation.get


def shard_count(spark: SparkSession, total_size: int | None, shard_size: int) -> int:
    """Return ``ceil(total_size / shard_size)`` or the session's shuffle partition count, whichever is larger."""
    return max(
        -(-(total_size or 0) // shard_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
