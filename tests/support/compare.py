"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldmart.expected import expected_sql


def run_duckdb_query(location: str, sql: str) -> pa.Table:
    """Run ``sql`` over the exported tables in ``location``."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def expected_table(location: str, name: str) -> pa.Table:
    """Return the result of running the named reference query in DuckDB."""
    return run_duckdb_query(location, expected_sql(name))


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return _sort_rows(
        tuple(row[name] for name in columns or row) for row in records(data)
    )


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow()
    assert _columns(table) == _columns(
        expected
    ), f"{_columns(table)} != {_columns(expected)}"
    assert_same_rows(collect_sorted_tuples(table), collect_sorted_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(column.name, format_type(column.type)) for column in table.schema]


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(v) for v in row if not isinstance(v, float)]
        return non_floats, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
