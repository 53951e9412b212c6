"""Compare a DataFrame with the result of a DuckDB query over the same snapshot."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(snapshot: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(snapshot).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(query)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values with nulls first."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values."""

    def count_ignoring_floats(rows: list[tuple]) -> Counter:
        return Counter(
            tuple(value for value in row if not isinstance(value, float))
            for row in rows
        )

    def extract_floats(rows: list[tuple]) -> list[float]:
        return [
            value
            for row in sort_rows(rows)
            for value in row
            if isinstance(value, float)
        ]

    unexpected = count_ignoring_floats(actual) - count_ignoring_floats(expected)
    missing = count_ignoring_floats(expected) - count_ignoring_floats(actual)
    assert not (
        unexpected or missing
    ), f"unexpected: {list(unexpected)[:3]}, missing: {list(missing)[:3]}"
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-9)


def assert_matches_sql(df: DataFrame, snapshot: str, query: str) -> None:
    expected_dtypes, expected_rows = run_sql(snapshot, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows([tuple(row) for row in df.collect()], expected_rows)
