"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.statements import with_shared_definitions

# JSON string columns, which are compared by parsed value.
_JSON_COLUMNS = ("payload", "before_json", "after_json")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query with the shared SQL definitions in scope and return its rows."""
    return connect(data_dir).execute(with_shared_definitions(query)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that columns and rows match the query, ignoring row order. Return the row count."""
    cursor = connect(data_dir).execute(query)
    assert df.columns == [column[0] for column in cursor.description]
    actual, expected = (
        _sort_rows(tuple(map(_canonicalize_json, df.columns, row)) for row in rows)
        for rows in (collect_sorted_rows(df), cursor.fetchall())
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _canonicalize_json(column: str, value):
    if column not in _JSON_COLUMNS or value is None:
        return value
    try:
        parsed = json.loads(value, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return value
    return json.dumps(
        parsed, sort_keys=True, default=lambda n: ["number", f"{n.normalize():f}"]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
