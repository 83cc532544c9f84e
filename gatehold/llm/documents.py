"""Shared helpers for the document operators: word counts, document keys, and joining results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, which matches the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key(*content_cols: str) -> Column:
    """Build a 16-byte key from ``doc_id`` and the given columns, identifying documents even with null or reused ids.

    Duplicate rows have the same key, so they receive the same results from any join on it.
    """
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":", F.col("doc_id").cast("string"), *map(F.xxhash64, content_cols)
            )
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``df``, matching the ``key`` expression to the ``key`` column of ``results``.

    ``results`` must be unique by key. Its other columns replace any of the same name and are null for unmatched rows.
    """
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_result")
    value_cols = [name for name in results.columns if name != "key"]
    packed = results.select(
        F.col("key").alias(key_col), F.struct(*value_cols).alias(result_col)
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    return joined.withColumns(
        {name: F.col(result_col)[name] for name in value_cols}
    ).drop(key_col, result_col)


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that special characters in their names are safe."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
