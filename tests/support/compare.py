"""Helpers for order-independent comparison of query results with a floating-point tolerance."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starstreak.queries.registry import load_duckdb_sql


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def run_sql(folder: str, statement: str) -> list[dict]:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_named_query(folder: str, name: str) -> list[dict]:
    """Run one of the library's DuckDB queries by name and return its rows."""
    return run_sql(folder, load_duckdb_sql(name))


def _sort_key(values: Iterable) -> list:
    """Build a sort key that compares non-float values first, so rounding can't reorder rows."""
    exact_keys = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in values
    ]
    return exact_keys + [
        (1, round(value, 5)) if isinstance(value, float) else (0, 0) for value in values
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Mapping], tolerance: float = 1e-8
) -> None:
    """Assert that the rows match in any order, ignoring extra columns in `expected`."""
    columns = actual.columns
    expected_dicts = (
        collect_dicts(expected) if isinstance(expected, DataFrame) else expected
    )
    expected_rows = sorted(
        (tuple(row[name] for name in columns) for row in expected_dicts), key=_sort_key
    )
    actual_rows = collect_tuples(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"columns {columns}\nactual   {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
