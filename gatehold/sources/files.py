"""Directory listing helpers that use the Hadoop FileSystem API, so they work wherever Spark's readers do."""

import re

from pyspark.sql import DataFrame, SparkSession

_SEPARATOR = "\0"


def glob_escape(path: str) -> str:
    """Escape the characters in a path that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _to_scala_seq(spark: SparkSession, array):
    return spark._jvm.scala.Predef.genericWrapArray(array).toSeq()


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths of a ``FileStatus`` array, fetched as one string to avoid a JVM round trip per path."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return _to_scala_seq(spark, paths).mkString(_SEPARATOR).split(_SEPARATOR)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{glob_escape(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(match.split("/")[-depth:])
        for match in _extract_paths(spark, file_system.globStatus(path))
    )


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. Return an empty list if the path does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.rpartition("/")[2]
        for entry in _extract_paths(spark, file_system.listStatus(hadoop_path))
    )


def get_input_files(df: DataFrame) -> DataFrame:
    """Return each input file's ``uri`` as a DataFrame, built in the JVM to avoid transferring the list to Python."""
    spark = df.sparkSession
    uris = _to_scala_seq(spark, df._jdf.inputFiles())
    java_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")
