"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from plumbline.sources.layouts import CORE_EXPORTS

Table = tuple[list[str], list[tuple]]


def collect_table(df: DataFrame) -> Table:
    return df.columns, [tuple(row) for row in df.collect()]


def run_sql(sql: str, exports_dir: str | Path) -> Table:
    """Run a DuckDB query over the core exports, each a single Parquet file, and return its columns and rows."""
    with duckdb.connect() as connection:
        for export in CORE_EXPORTS:
            connection.read_parquet(f"{exports_dir}/{export}.parquet").create_view(
                export
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a DataFrame into a dict indexed by a unique key column.

    Values are scalars if one column is given, tuples if several are given, and whole rows otherwise.
    """
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(row[column] for column in columns) if columns else row
        for row in rows
    }


def assert_tables_equal(actual: Table | DataFrame, expected: Table | DataFrame) -> None:
    """Assert that columns match in order and rows match in any order. Only doubles are compared with a tolerance."""
    (columns, rows), (expected_columns, expected_rows) = (
        collect_table(table) if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        columns == expected_columns
    ), f"columns {columns}, expected {expected_columns}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(
        _normalize_and_sort(columns, rows),
        _normalize_and_sort(columns, expected_rows),
        strict=True,
    ):
        differences = {
            column: (value, expected_value)
            for column, value, expected_value in zip(
                columns, row, expected_row, strict=True
            )
            if not _values_equal(value, expected_value)
        }
        assert (
            not differences
        ), f"(actual, expected) {differences} in the row that begins {row[:3]}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-7)
    return actual == expected


def _normalize_and_sort(columns: Sequence[str], rows: Iterable[tuple]) -> list[tuple]:
    def normalize_value(column: str, value: object) -> object:
        return json.dumps(json.loads(value)) if column.endswith("_json") else value

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is None, round(value, 4) if isinstance(value, float) else value)
            for value in row
        )

    return sorted(
        (tuple(map(normalize_value, columns, row)) for row in rows), key=sort_key
    )
