"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from mainsight.sources.schemas import SCHEMAS


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, tolerating float differences caused by summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> int:
    """Assert that `df` has the same columns and rows as the query result, and return the row count."""
    relation = connection.sql(query)
    assert df.columns == relation.columns
    expected = relation.fetchall()
    assert_same_rows(collect_rows(df), expected)
    return len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
