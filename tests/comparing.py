"""Helpers for comparing Spark results with DuckDB reference queries on the same dataset."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberlake import queries


def connect_duckdb(dataset_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table of the dataset registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(dataset_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def run_sql(dataset_dir, query: str) -> list[tuple]:
    """Run a DuckDB query on the dataset and return its rows."""
    with connect_duckdb(dataset_dir) as connection:
        return connection.sql(query).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order may differ.
    """
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual_df: DataFrame, query_name: str, dataset_dir) -> None:
    """Assert that ``actual_df`` matches the result of the named DuckDB query on the dataset."""
    with connect_duckdb(dataset_dir) as connection:
        assert_same_table(
            actual_df.toArrow(),
            connection.sql(queries.duckdb_sql(query_name)).to_arrow_table(),
        )
