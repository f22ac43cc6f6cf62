"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SQL_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has no exact SQL equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each export in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = [
            (name, str(dtype).lower().replace(" ", ""))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        actual_schema = [
            (name, _SQL_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
        ]
        assert (
            actual_schema == expected_schema
        ), f"found columns {actual_schema}, expected {expected_schema}"
        assert_same_rows(df.collect(), expected.fetchall())


def _order(row: tuple) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _same(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
