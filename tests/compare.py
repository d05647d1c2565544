"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpanel.plans.sql_fragments import OBSERVED


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def observed(data_dir: str, complete: Sequence[str] = ()) -> pd.DataFrame:
    """Load observations with parsed dates, dropping rows with a null in any ``complete`` column."""
    return (
        run_sql(data_dir, f"FROM {OBSERVED}").to_pandas().dropna(subset=list(complete))
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame and the SQL result have the same column names, types and rows."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Accepts DataFrames, Arrow tables or row iterables."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from the expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
