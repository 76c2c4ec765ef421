"""Order-insensitive result comparison. Floats are compared within a tolerance and all other values exactly."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfcast.sources.schemas import SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE[]": "array<double>",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a query in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        if (path := Path(data_dir, f"{table_name}.parquet")).exists():
            connection.read_parquet(str(path)).create_view(table_name)
    return connection.sql(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    expected = run_sql(sql, data_dir)
    expected_types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    tolerances = [2e-7 if dtype == "float" else 1e-9 for dtype in expected_types]
    assert_same_rows(collect_rows(df), expected.fetchall(), tolerances)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerances: Sequence[float] = (),
) -> None:
    """Assert that the rows match in any order, including duplicates. Per-column ``tolerances`` default to 1e-9."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        comparisons = zip(
            actual_row,
            expected_row,
            tolerances or [1e-9] * len(actual_row),
            strict=True,
        )
        assert actual_row == expected_row or all(
            _values_match(*args) for args in comparisons
        ), f"{actual_row}, expected {expected_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by exactly compared values first, so floating-point error can't misalign the rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return repr(exact_values), repr(
        [
            f"{value + 0.0:.6g}" if isinstance(value, float) else value is None
            for value in row
        ]
    )
