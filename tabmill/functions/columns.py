"""Schema helpers and SQL expression builders for per-column operations.

Per-column expressions are built as SQL strings because Spark parses thousands of them far faster
than Python can build the equivalent ``Column`` objects. Only column names are interpolated into
the SQL; data values are always passed as literals.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, from_json, inline, lit, struct
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a top-level column by exact name, or return a ``Column`` unchanged."""
    return col(quote(name)) if isinstance(name, str) else name


def _columns_of_type(df: DataFrame, types: Any, exclude: Iterable[str]) -> list[str]:
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the integer, floating-point and decimal column names in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of float and double columns, which can contain NaN."""
    return _columns_of_type(df, (FloatType, DoubleType), ())


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return _columns_of_type(df, StringType, exclude)


def columns_except(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return all column names not in ``exclude``, in schema order."""
    return _columns_of_type(df, DataType, exclude)


def get_type_category(data_type: DataType) -> str:
    """Classify a Spark data type as ``integer``, ``float``, ``text`` or ``other``."""
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, NumericType):
        return "float"
    return "text" if isinstance(data_type, StringType) else "other"


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing any missing required columns."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )
    return df


def number_sql(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN with null."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def as_double(name: str) -> Column:
    """Cast the column to double and replace NaN with null."""
    return expr(number_sql(name))


def nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL expression that replaces NaN with null and preserves its type."""
    float_cols = set(float_columns(df))
    return {
        c: f"nanvl({quote(c)}, NULL)" if c in float_cols else quote(c)
        for c in df.columns
    }


def doubles_array(names: Sequence[str]) -> Column:
    """Combine the named columns into an ``array<double>``, preserving null and NaN elements."""
    elements_sql = ", ".join(f"CAST({quote(name)} AS DOUBLE)" for name in names)
    return expr(f"array({elements_sql})" if names else "CAST(array() AS ARRAY<DOUBLE>)")


def collection_literal(value: Any, data_type: str) -> Column:
    """Encode a list or dict as a single literal so planning cost does not grow with its size."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def name_at(names: Sequence[str], index: str | Column) -> Column:
    """Return the element of ``names`` at a zero-based index."""
    return collection_literal(list(names), "array<string>")[column(index)]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their exact names."""
    return df.selectExpr(*[quote(name) for name in names])


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    if not expressions:
        return df
    return df.selectExpr(
        *[
            f"{expressions[c]} AS {quote(c)}" if c in expressions else quote(c)
            for c in df.columns
        ]
    )


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator to prevent Spark from inlining and re-evaluating them."""
    struct_col = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(struct_col)))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark counts NaN and sorts it above all other values."""
    return replace_columns(
        df, {c: f"nanvl({quote(c)}, NULL)" for c in float_columns(df)}
    )
