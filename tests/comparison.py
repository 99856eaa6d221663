"""Helpers for comparing Spark and DuckDB results over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from duebook.sources.book import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT[]": "array<bigint>"}


def connect(book_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each loan book table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(book_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_records(zip(*(column.to_pylist() for column in table.columns)))


def sort_records(records) -> list[tuple]:
    def sort_key(record):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in record
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, book_dir) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    with connect(book_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        expected = sort_records(relation.fetchall())
    actual = rows(df)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{book_dir}: found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{book_dir}: found {len(actual)} rows, expected {len(expected)}"
    return len(actual)
