"""Helpers for comparing Spark and DuckDB results by column name, type and value."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from moodmarket.sources.inputs import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""
    columns = [column.to_pylist() for column in frame.toArrow().columns]
    return sort_rows(
        tuple(map(_to_naive_utc, row)) for row in zip(*columns, strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_stable_sort_key),
        sorted(expected, key=_stable_sort_key),
        strict=True,
    ):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        assert (
            frame.dtypes == expected_dtypes
        ), f"{frame.dtypes} instead of {expected_dtypes}"
        assert_same_rows(rows_of(frame), result.fetchall())


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _stable_sort_key(row: tuple) -> list[tuple]:
    """Sort by rounded values first, so that floating-point error cannot pair up the wrong rows."""
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(value is None, value) for value in (*rounded, *row)]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
