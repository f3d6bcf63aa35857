"""Helpers for comparing results, ignoring row order and floating-point error."""

import math
from datetime import datetime, timezone

import duckdb

from chatsieve.sources.tables import SCHEMAS


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row):
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float | tuple)
    ]
    return [key if not key[0] else (True,) for key in exact_keys]


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as tuples with UTC timestamps, in a deterministic order."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def _values_match(left, right):
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)


def assert_same_rows(actual, expected):
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]!r:.600}\n{mismatches[0][1]!r:.600}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(df), collect_sorted_rows(expected))
