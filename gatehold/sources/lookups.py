"""Readers for the two small lookup inputs: airport names and day lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.functions.parsing import parse_value_sql
from gatehold.functions.text import tokens
from gatehold.schema import FieldKind


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``airport_id`` and ``airport_name`` from the first two CSV columns, ignoring the header names."""
    raw = spark.read.csv(
        path,
        schema="id_text string, airport_name string",
        header=True,
        escape='"',
        multiLine=True,
    )
    return raw.selectExpr(
        f"{parse_value_sql('id_text', FieldKind.ID)} AS airport_id", "airport_name"
    )


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct ``month_day`` values from a whitespace-delimited file."""
    return (
        spark.read.text(path)
        .select(F.explode(tokens("value")).alias("month_day"))
        .distinct()
    )
