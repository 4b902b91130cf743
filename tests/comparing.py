"""Helpers for comparing Spark results with each other and with DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.queries.expected import load_expected_sql

TABLES = (
    "clearing_trades",
    "exchange_trades",
    "bank_fills",
    "fill_files",
    "exchange_feed",
    "break_reviews",
)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query from the library's SQL directory against a dataset."""
    return run_sql(load_expected_sql(name), data_dir)


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return _as_arrow(data).to_pylist()


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by their non-float values."""
    table = _as_arrow(data)
    table = table.select(columns or table.column_names)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows are equal, with a small relative tolerance for doubles."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    for actual_row, expected_row in zip(values(actual), values(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data
