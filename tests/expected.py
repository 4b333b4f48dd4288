"""Helpers for comparing a DataFrame with reference results from DuckDB."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerlake.plans.transactions import MESSAGE_COLUMNS

JSON_COLUMNS = (*MESSAGE_COLUMNS, "inputs", "outputs", "verifying_keys")


def run_sql(query: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, folder: str) -> None:
    """Assert equal columns and rows, ignoring row order. Compare JSON by value and doubles to nine digits."""
    columns, rows = run_sql(query, folder)
    assert actual_df.columns == columns
    actual_rows = _normalize_rows(columns, actual_df.collect())
    expected_rows = _normalize_rows(columns, rows)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, left, right)), f"got {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _normalize_rows(columns: list[str], rows: list[tuple]) -> list[tuple]:
    def normalize_value(column: str, value: object) -> object:
        return (
            json.dumps(json.loads(value), sort_keys=True)
            if column in JSON_COLUMNS and value is not None
            else value
        )

    normalized = [tuple(map(normalize_value, columns, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )
