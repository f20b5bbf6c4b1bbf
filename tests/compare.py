"""Helpers for comparing Spark results with Python values and DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from grantmill.definitions import expand_references
from grantmill.schemas import FEED_SCHEMAS, SUPPLEMENTAL_FEED_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def _row_sort_key(row: tuple) -> list:
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(feed_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Expand ``${definitions}`` in the SQL and run it in DuckDB over a feed directory."""
    connection = duckdb.connect()
    for name in (*FEED_SCHEMAS, *SUPPLEMENTAL_FEED_SCHEMAS):
        path = Path(feed_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.execute(expand_references(sql))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(df: DataFrame, feed_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    result = query_duckdb(feed_dir, sql)
    dtypes = [
        (name, SPARK_TYPES.get(str(dtype), dtype))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == dtypes, f"{df.dtypes} is not {dtypes}"
    assert_same_rows([tuple(row) for row in df.collect()], result.fetchall())
