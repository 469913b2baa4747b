"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetempo.statements import render_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in `data_dir`. The query may reference library statements as `$name`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(render_sql(sql)))


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps converted to naive UTC."""
    return _to_naive_utc(
        (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(
        (tuple(row.values()) for row in to_records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _normalize_type(actual.schema) == _normalize_type(expected.schema)
    actual_rows, expected_rows = (
        sorted(to_records(table), key=_row_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(data_type):
    if isinstance(data_type, pa.Schema) or pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _to_naive_utc(value):
    if isinstance(value, dict):
        return {key: _to_naive_utc(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_to_naive_utc(item) for item in value]
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value):
    if isinstance(value, dict | list | tuple):
        return 1, [
            _sort_key(item)
            for item in (value.values() if isinstance(value, dict) else value)
        ]
    if value is None or value != value:
        return (0 if value is None else 2), 0
    return 1, float(f"{value:.9g}") if isinstance(value, float) else value


def _row_sort_key(row: dict):
    return _sort_key(
        [None if isinstance(value, float) else value for value in row.values()]
    ), _sort_key(row)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(list(actual.values()), list(expected.values()))
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
