"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.schemas import LANDING_SCHEMAS


def connect(landing_dir: Path | str, *extra_tables: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with views of the landing tables and `extra_tables`."""
    connection = duckdb.connect()
    for name in (*LANDING_SCHEMAS, *extra_tables):
        path = Path(landing_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return connection


def run_sql(landing_dir: Path | str, sql: str, *extra_tables: str) -> pa.Table:
    with connect(landing_dir, *extra_tables) as connection:
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _schema_string(actual_table) == _schema_string(expected_table)
    assert_rows_equal(actual_table.to_pylist(), expected_table.to_pylist())


def assert_rows_equal(actual: Iterable[Any], expected: Iterable[Any]) -> None:
    actual, expected = (sorted(rows, key=_row_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{str(actual_row)[:1500]}\n!=\n{str(expected_row)[:1500]}"
    assert len(actual) == len(expected)


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _row_sort_key(row: Any) -> tuple[str, str]:
    """Build a sort key with non-float values first, so rounding errors do not affect the order."""
    values = list(row.values() if isinstance(row, dict) else row)
    rounded_floats = [f"{value:.6g}" for value in values if isinstance(value, float)]
    return repr([value for value in values if not isinstance(value, float)]), repr(
        rounded_floats
    )


def _is_close(a: Any, b: Any) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[key], b[key]) for key in a)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return False
