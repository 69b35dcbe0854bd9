"""Order-insensitive row assertions. Doubles use a small tolerance; other values must be equal."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from fundsift.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def doubles_last_key(row: tuple) -> tuple:
        doubles = [value for value in row if isinstance(value, float)]
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [(value is not None, value) for value in exact_values], doubles

    return sorted(map(tuple, rows), key=doubles_last_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_rows(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = _sort_rows(result_df.collect())
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{result_df.columns}\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = conn.sql(query)
        types = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in map(str.lower, map(str, relation.types))
        ]
        expected_dtypes = list(zip(relation.columns, types))
        expected_rows = relation.fetchall()
    assert (
        result_df.dtypes == expected_dtypes
    ), f"found {result_df.dtypes}\nexpected {expected_dtypes}"
    assert_rows(result_df, expected_rows)
    return len(expected_rows)
