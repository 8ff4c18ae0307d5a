"""Helpers for comparing results, ignoring row order and floating-point rounding differences."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tests.support.stored import Rows


def collect_rows(df: DataFrame) -> Rows:
    return [_normalize_value(row.asDict(recursive=True)) for row in df.collect()]


def assert_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the rows match, including duplicates. Extra columns in ``expected`` are ignored."""
    expected_rows = sorted(
        (
            {name: _normalize_value(row[name]) for name in actual.columns}
            for row in expected
        ),
        key=_row_sort_key,
    )
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(found, expected) differ in {mismatches} for {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return {
            name: _normalize_value(field_value) for name, field_value in value.items()
        }
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _row_sort_key(row: dict) -> list[str]:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | dict)
    ]
    return exact_values + [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]
