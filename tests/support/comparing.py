"""Helpers for comparing Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.definitions import expand_definitions

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(source_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `source_dir`."""
    connection = duckdb.connect()
    for table_path in Path(source_dir).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(pattern)).create_view(table_path.stem)
    return connection


def run_sql(sql: str, source_dir: Path | str) -> list[tuple]:
    """Expand library definitions in `sql`, run it on the source tables and return the rows."""
    with connect(source_dir) as connection:
        return connection.sql(expand_definitions(sql)).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, source_dir: Path | str) -> None:
    """Assert that `df` matches the query's columns, types and rows, ignoring row order."""
    with connect(source_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        spark_types = [_SPARK_TYPE_NAMES.get(name, name) for name in duckdb_types]
        assert df.dtypes == list(
            zip(expected.columns, spark_types, strict=True)
        ), df.dtypes
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for doubles."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
