"""Helpers for comparing a result with DuckDB's output on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.tables import TABLES, load


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            if (Path(data_dir) / f"{name}.parquet").exists():
                connection.from_arrow(load(data_dir, name)).create(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result: pa.Table | DataFrame, query: str, data_dir: str | Path
) -> None:
    actual = _as_arrow(result)
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats to nine significant digits."""
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _order(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
