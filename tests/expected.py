"""Helpers for comparing job output with DuckDB reference results on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet
from pyspark.sql import DataFrame

from griya.schemas import INPUT_TABLE_SCHEMAS
from griya.sources.tables import table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with every input table in `data_dir` loaded."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            # Load a table instead of creating a view, because DuckDB relies on Parquet statistics, which omit NaN.
            connection.from_arrow(pyarrow.parquet.read_table(path)).create(name)
    return connection


def assert_same_rows(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that columns, types and rows match the query result, ignoring row order, with a 1e-9 float tolerance."""
    expected = connection.sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{actual_df.dtypes} is not {expected.columns}, {expected_types}"
    assert_rows_close(actual_df.collect(), expected.fetchall())


def assert_rows_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order, with a 1e-9 float tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"found {tuple(actual_row)}, wanted {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
