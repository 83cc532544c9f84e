"""Compare query results with reference results, ignoring row order and allowing for floating-point error."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gatehold.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    if pa.types.is_list(column.type):
        return column.cast(pa.list_(column.type.value_type))
    return column


def _sorted_rows(columns: list[pa.ChunkedArray]) -> list[tuple]:
    # Sort by non-float columns first so floating-point error cannot misalign rows.
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[i] is None, _round_if_float(row[i])) for i in sort_indices
        ],
    )


def _round_if_float(value):
    return round(value, 6) if isinstance(value, float) else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert actual.column_names == expected.column_names
    actual_cols, expected_cols = (
        [_normalize_column(column) for column in table.columns]
        for table in (actual, expected)
    )
    assert [column.type for column in actual_cols] == [
        column.type for column in expected_cols
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_cols), _sorted_rows(expected_cols)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the output of ``sql`` run in DuckDB on the tables in ``data_dir``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert_tables_equal(actual, connect(data_dir).sql(sql).to_arrow_table())


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring row order."""
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def solve_ridge_effects(
    df: pd.DataFrame, factors: list[str], target: str, penalty: float
) -> dict[str, float]:
    """Compute ridge regression coefficients in closed form from the full design matrix."""
    design = pd.get_dummies(df[factors].astype(str), prefix_sep="=", dtype=float)
    x = design.to_numpy()
    y = (df[target] - df[target].mean()).to_numpy()
    return dict(
        zip(
            design.columns,
            np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y),
        )
    )
