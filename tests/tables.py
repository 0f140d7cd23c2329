"""Helpers for loading sample tables and comparing results against DuckDB."""

from __future__ import annotations

import contextlib
import io
import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        value_types = [
            getattr(field.type, "value_type", field.type)
            for field in (actual_item, expected_item)
        ]
        assert value_types[0] == value_types[1], (actual_item, expected_item)
    assert len(actual) == len(expected)
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_item, expected_item in zip(actual_rows, expected_rows):
        assert _values_equal(actual_item, expected_item), (actual_item, expected_item)


def collect_sorted_rows(df, *sort_cols: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted by ``sort_cols`` (all columns by default)."""
    rows = df.collect()
    return [
        tuple(r)
        for r in sorted(rows, key=lambda r: _sort_key([r[c] for c in sort_cols] or r))
    ]


def get_physical_plan(df) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
