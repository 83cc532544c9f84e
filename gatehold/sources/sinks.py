"""Writers for text reports and Parquet tables.

The caller's output directory is never replaced. Tables are written to new paths or overwritten per partition.
Reports go to a subdirectory named by the job, which is overwritten only if it contains nothing but previous
output of the same format.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.sources.files import list_entries, glob_escape


def month_partition_exprs(date_column: str) -> dict[str, str]:
    """Map the year and month partition columns to SQL expressions that derive them from ``date_column``."""
    return {"year": f"year({date_column})", "month": f"month({date_column})"}


MONTH_PARTITION_EXPRS = month_partition_exprs("flight_date")


def _resolve_save_mode(
    rows: DataFrame, path: str, replace: bool, output_pattern: str
) -> str:
    entries = list_entries(rows.sparkSession, path)
    allowed_pattern = re.compile(rf"{output_pattern}|_SUCCESS|_temporary|\..*\.crc")
    unexpected = [name for name in entries if not allowed_pattern.fullmatch(name)]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not earlier output, so it is not replaced"
        )
    if entries and not replace:
        raise FileExistsError(
            f"{path} holds earlier output; ask for it to be replaced, or write elsewhere"
        )
    return "overwrite" if replace else "errorifexists"


def write_text(
    rows: DataFrame,
    line: Column | str,
    output_dir: str,
    name: str,
    replace: bool = False,
) -> None:
    """Write one line per row to ``output_dir/name``, preserving sort order across part files."""
    path = f"{output_dir}/{name}"
    rows.select(line).write.mode(
        _resolve_save_mode(rows, path, replace, r"part-.*\.txt")
    ).text(path)


def write_single_file(
    rows: DataFrame,
    line: Column | str,
    output_dir: str,
    name: str,
    sort_by: Sequence[str],
    replace: bool = False,
) -> None:
    """Write a single sorted part file to ``output_dir/name``. Use only for reports known to be small."""
    write_text(
        rows.repartition(1).sortWithinPartitions(*sort_by),
        line,
        output_dir,
        name,
        replace,
    )


def write_partitioned_parquet(
    rows: DataFrame,
    output_dir: str,
    name: str,
    partition_by: Sequence[str],
    replace: bool = False,
) -> None:
    """Write partitioned Parquet to ``output_dir/name``. Expects rows already distributed by ``partition_by``."""
    path = f"{output_dir}/{name}"
    mode = _resolve_save_mode(rows, path, replace, f"{partition_by[0]}=.*")
    _write_parquet(rows, path, partition_by, mode, partitionOverwriteMode="static")


def with_partition_columns(
    rows: DataFrame, partition_exprs: Mapping[str, str]
) -> DataFrame:
    """Add partition columns from a mapping of column names to SQL expressions."""
    return rows.withColumns(
        {name: F.expr(sql) for name, sql in partition_exprs.items()}
    )


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options: str
) -> None:
    writer = rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, mode, list(partition_by))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), arranged: bool = False
) -> None:
    """Write a new Parquet table. Set ``arranged`` if ``rebalance_by_partition`` has already been applied."""
    _write_parquet(
        rows if arranged else rebalance_by_partition(rows, partition_by),
        path,
        partition_by,
        "errorifexists",
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(glob_escape(path))


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Dynamically overwrite the partitions present in ``rows``, leaving all other files unchanged."""
    _write_parquet(
        rebalance_by_partition(rows, partition_by),
        path,
        partition_by,
        "overwrite",
        partitionOverwriteMode="dynamic",
    )
