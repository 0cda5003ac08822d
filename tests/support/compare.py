"""Helpers for comparing tables regardless of row order."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in records(rows)), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Sequence[dict],
    expected: DataFrame | Sequence[dict],
    tolerance: float | Callable[[dict], float] = 1e-7,
) -> None:
    """Assert that columns match in order and rows in any order. Tolerance applies only to floats."""
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_row_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        abs_tol = tolerance(expected_row) if callable(tolerance) else tolerance
        assert _values_match(
            actual_row, expected_row, abs_tol
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_key(row: dict) -> tuple:
    """Return a sort key that orders by non-float values first, with floats as tie-breakers."""
    exact_values = [
        None if isinstance(value, float) else value for value in row.values()
    ]
    return _sort_key(exact_values), _sort_key(row)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, *map(_sort_key, value))
    return (1, value.timestamp() if isinstance(value, datetime) else value)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _values_match(list(actual.values()), list(expected.values()), tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float, Decimal)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
