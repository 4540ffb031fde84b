"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from commerce_lake import schemas

INPUT_TABLES = (
    schemas.RAW_CLIENTS,
    schemas.RAW_PURCHASES,
    schemas.CLIENT_FEED,
    schemas.PURCHASE_FEED,
    schemas.SOURCE_LINES,
    schemas.API_REQUESTS,
    schemas.ERASURE_REQUESTS,
)
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table.name)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, with a small relative tolerance for doubles."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                (SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())
