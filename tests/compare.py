"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetspark.sources.store import EXTRACT_FILES


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, with the extract's files registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name, _ in EXTRACT_FILES.values():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return _sort_rows(tuple(row.values()) for row in to_records(rows))


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = (
        to_sorted_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
        assert (
            rows_match
        ), f"found {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type)) for field in table.schema]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_same_rows(actual, expected)
