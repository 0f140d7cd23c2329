"""Lightweight per-column statistics used for column selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import AtomicType

from tabmill.functions.columns import numeric_columns, columns_except, nan_to_null_exprs
from tabmill.operators.reshaping import nonzero_cells

# Spark disables whole-stage codegen above this many fields, making long format faster.
WIDE_TABLE_COLUMNS = 100
MAX_EXACT_DOUBLE_INT = 2**53
# Above this many columns, the min/max aggregates would disable whole-stage codegen, so check the
# first rows up front: a column that varies there cannot be constant.
MAX_COLUMNS_WITHOUT_PRECHECK = WIDE_TABLE_COLUMNS // 3
PRECHECK_ROWS = 1_000


@dataclass(frozen=True)
class TableStats:
    """A table's row count, non-missing count per column, and the value of each constant column."""

    rows: int
    present: dict[str, int]
    constants: dict[str, Any]


def _find_constant_candidates(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with at most one distinct value in the first ``PRECHECK_ROWS`` rows."""
    exprs = nan_to_null_exprs(df)
    aliased_df = df.selectExpr(
        *[f"{exprs[name]} AS c{i}" for i, name in enumerate(columns)]
    )
    checks = [f"min(c{i}) != max(c{i})" for i in range(len(columns))]
    results = aliased_df.coalesce(1).limit(PRECHECK_ROWS).selectExpr(*checks).first()
    return [name for name, varies in zip(columns, results) if not varies]


def _compute_stats_by_column(
    df: DataFrame, columns: Sequence[str], find_constants: bool
) -> TableStats:
    exprs = nan_to_null_exprs(df)
    atomic_cols = {
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    }
    candidate_cols = [
        name for name in columns if find_constants and name in atomic_cols
    ]
    if len(candidate_cols) > MAX_COLUMNS_WITHOUT_PRECHECK:
        candidate_cols = _find_constant_candidates(df, candidate_cols)
    row_count, *aggregates = df.selectExpr(
        "count(*)",
        *[f"count({exprs[name]})" for name in columns],
        *[
            "IF(min({0}) = max({0}), min({0}), NULL)".format(exprs[name])
            for name in candidate_cols
        ],
    ).first()
    candidate_values = zip(candidate_cols, aggregates[len(columns) :])
    constants = {name: value for name, value in candidate_values if value is not None}
    return TableStats(row_count, dict(zip(columns, aggregates)), constants)


def compute_table_stats(df: DataFrame, find_constants: bool = False) -> TableStats:
    """Count rows and non-missing values; optionally find columns with exactly one distinct value."""
    numeric_cols = numeric_columns(df)
    if len(numeric_cols) <= WIDE_TABLE_COLUMNS:
        return _compute_stats_by_column(df, df.columns, find_constants)

    by_slot = nonzero_cells(df, numeric_cols).groupBy("slot")
    stats_df = by_slot.agg(count("*"), count("value"), F.min("value"), F.max("value"))
    stats_by_col = {numeric_cols[slot]: stats for slot, *stats in stats_df.collect()}
    # Distinct large integers can round to the same double, so compare them in their original type.
    ambiguous_cols = {
        name
        for name, (_, nonzero_count, min_value, max_value) in stats_by_col.items()
        if nonzero_count
        and min_value == max_value
        and abs(min_value) >= MAX_EXACT_DOUBLE_INT
    }
    resolved_cols = [name for name in numeric_cols if name not in ambiguous_cols]
    remaining_stats = _compute_stats_by_column(
        df, columns_except(df, resolved_cols), find_constants
    )

    non_null_counts = dict(remaining_stats.present)
    constants = dict(remaining_stats.constants)
    for name in resolved_cols:
        entry_count, nonzero_count, min_value, max_value = stats_by_col.get(
            name, (0, 0, None, None)
        )
        zero_count = remaining_stats.rows - entry_count
        non_null_counts[name] = zero_count + nonzero_count
        extremes = ({min_value, max_value} if nonzero_count else set()) | (
            {0.0} if zero_count else set()
        )
        if find_constants and len(extremes) == 1:
            constants[name] = extremes.pop()
    return TableStats(
        remaining_stats.rows,
        {name: non_null_counts[name] for name in df.columns},
        constants,
    )
