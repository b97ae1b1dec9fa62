"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a canonical sort order."""
    return _sort_rows(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def assert_rows_equal(actual: pa.Table | DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: pa.Table | DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, to_sorted_tuples(expected))


def get_physical_plan(query: DataFrame | StreamingQuery) -> str:
    """Return the physical plan as printed by ``explain()``."""
    if isinstance(query, DataFrame):
        # Capturing stdout would interleave the plans of steps that run concurrently.
        return query.sparkSession._jvm.PythonSQLUtils.explainString(
            query._jdf.queryExecution(), "simple"
        )
    with redirect_stdout(io.StringIO()) as buffer:
        query.explain()
    return buffer.getvalue()


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [str(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(tuple, rows), key=floats_last_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right
