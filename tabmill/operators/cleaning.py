"""Drop sparse or constant columns and incomplete rows. NaN is treated as missing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.columns import (
    column,
    numeric_columns,
    columns_except,
    quote,
    select_columns,
    nan_to_null_exprs,
)
from tabmill.operators.census import TableStats, compute_table_stats
from tabmill.operators.stages import DropColumns, Stage, declare_param
from tabmill.runtime import materialize

MIN_NON_NULL_FRACTION = 0.8
PATTERN_ROWS = "_pattern_rows"


def min_required_count(fraction: float, total: int) -> int:
    """Return ``floor(fraction * total)`` without floating-point rounding error."""
    return math.floor(Fraction(str(fraction)) * total)


def find_sparse_columns(
    stats: TableStats,
    min_share: float = MIN_NON_NULL_FRACTION,
    protected: Iterable[str] = (),
) -> list[str]:
    """Return unprotected columns with fewer than ``floor(min_share * rows)`` non-missing values."""
    min_count, protected = min_required_count(min_share, stats.rows), set(protected)
    return [
        c
        for c, count in stats.present.items()
        if count < min_count and c not in protected
    ]


class SparseColumnDropper(Stage, Estimator):
    """Estimator that identifies columns to drop for having too many missing values."""

    min_share = declare_param(
        "min_share", "share of the rows in which a column must have a value"
    )
    protected = declare_param("protected", "columns that always stay")
    defaults = {"min_share": MIN_NON_NULL_FRACTION, "protected": []}

    def _fit(self, dataset: DataFrame) -> DropColumns:
        stats = compute_table_stats(dataset)
        return DropColumns(
            columns=find_sparse_columns(stats, self["min_share"], self["protected"])
        )


class ConstantColumnDropper(Stage, Estimator):
    """Estimator that identifies constant columns to drop; entirely missing columns are kept."""

    protected = declare_param("protected", "columns that always stay")
    defaults = {"protected": []}

    def _fit(self, dataset: DataFrame) -> DropColumns:
        candidates_df = select_columns(
            dataset, columns_except(dataset, self["protected"])
        )
        return DropColumns(
            columns=list(
                compute_table_stats(candidates_df, find_constants=True).constants
            )
        )


def _build_balanced_expr(terms: list[str], operator: str) -> str:
    """Combine terms as a balanced tree; chaining thousands would overflow the planner's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_build_balanced_expr(terms[:middle], operator)} {operator} {_build_balanced_expr(terms[middle:], operator)})"


def non_missing_count(df: DataFrame) -> Column:
    """Return an expression that counts the non-missing values in each row."""
    terms = [
        f"CAST({expr} IS NOT NULL AS INT)" for expr in nan_to_null_exprs(df).values()
    ]
    return F.expr(_build_balanced_expr(terms or ["0"], "+"))


def drop_sparse_rows(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Drop rows with fewer than ``floor(min_share * columns)`` non-missing values."""
    return df.filter(
        non_missing_count(df) >= min_required_count(min_share, len(df.columns))
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column."""
    predicates = [f"{expr} IS NOT NULL" for expr in nan_to_null_exprs(df).values()]
    return df.filter(_build_balanced_expr(predicates or ["true"], "AND"))


class StepShape(NamedTuple):
    """A table's row and column counts after a named step."""

    stage: str
    row_count: int
    column_count: int


class PruneResult(NamedTuple):
    """The pruned table and its shape after each pruning step."""

    table: DataFrame
    shapes: list[StepShape]

    @property
    def rows(self) -> int:
        return self.shapes[-1].row_count


def prune_table(
    df: DataFrame,
    protected: Iterable[str] = (),
    min_share: float = MIN_NON_NULL_FRACTION,
    drop_constants: bool = True,
    keep_incomplete: bool = False,
) -> PruneResult:
    """Drop sparse columns, then incomplete rows, then constant columns, in two scans.

    With ``keep_incomplete``, complete rows are still counted but no rows are dropped.
    """
    protected = set(protected)
    input_stats = compute_table_stats(
        df, find_constants=drop_constants and keep_incomplete
    )
    dense_df = DropColumns(
        columns=find_sparse_columns(input_stats, min_share, protected)
    ).transform(df)
    complete_df = drop_incomplete_rows(dense_df)
    complete_stats = compute_table_stats(complete_df, find_constants=drop_constants)
    result_df, result_stats = (
        (dense_df, input_stats) if keep_incomplete else (complete_df, complete_stats)
    )
    shapes = [
        StepShape("loaded", input_stats.rows, len(df.columns)),
        StepShape("dense_columns", input_stats.rows, len(dense_df.columns)),
        StepShape("complete_rows", complete_stats.rows, len(dense_df.columns)),
    ]
    if drop_constants:
        all_null_cols = {
            c
            for c, count in result_stats.present.items()
            if result_stats.rows and not count
        }
        cols_to_drop = (result_stats.constants.keys() | all_null_cols) - protected
        result_df = DropColumns(columns=list(cols_to_drop)).transform(result_df)
        shapes.append(
            StepShape("varying_columns", result_stats.rows, len(result_df.columns))
        )
    return PruneResult(result_df, shapes)


def count_missing_patterns(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Count rows as ``PATTERN_ROWS`` by ``categorical_cols`` and numeric missing-value pattern.

    Non-missing numeric values become 0. The result is much smaller than the input and can replace
    it when only categories and missingness matter.
    """
    exprs = nan_to_null_exprs(df)
    numeric_cols = numeric_columns(df, categorical_cols)
    indicators = [
        f"IF({exprs[c]} IS NULL, NULL, 0) AS {quote(c)}" for c in numeric_cols
    ]
    indicator_df = df.selectExpr(*indicators, *map(quote, categorical_cols))
    by_pattern = indicator_df.groupBy(*map(column, indicator_df.columns))
    return materialize(by_pattern.agg(F.count("*").alias(PATTERN_ROWS)))


def prune_by_missing_patterns(
    df: DataFrame,
    patterns_df: DataFrame,
    protected: Iterable[str],
    min_share: float = MIN_NON_NULL_FRACTION,
) -> PruneResult:
    """Drop sparse columns and incomplete rows from a numeric table without scanning it.

    Only columns in ``patterns_df``, from :func:`count_missing_patterns`, may have missing values.
    """

    def count_rows_where(*conditions: str) -> list[int]:
        sum_exprs = [
            f"zeroifnull(sum({PATTERN_ROWS}) FILTER (WHERE {c}))" for c in conditions
        ]
        return list(patterns_df.selectExpr(*sum_exprs).first())

    not_null_exprs = {
        c: f"{quote(c)} IS NOT NULL" for c in df.columns if c in patterns_df.columns
    }
    row_count, *non_null_counts = count_rows_where("true", *not_null_exprs.values())
    sparse_cols = find_sparse_columns(
        TableStats(row_count, dict(zip(not_null_exprs, non_null_counts)), {}),
        min_share,
        protected,
    )
    dense_df = DropColumns(columns=sparse_cols).transform(df)
    predicates = [
        condition for c, condition in not_null_exprs.items() if c not in sparse_cols
    ]
    (complete_count,) = count_rows_where(
        _build_balanced_expr(predicates or ["true"], "AND")
    )
    shapes = [
        StepShape("loaded", row_count, len(df.columns)),
        StepShape("dense_columns", row_count, len(dense_df.columns)),
        StepShape("complete_rows", complete_count, len(dense_df.columns)),
    ]
    return PruneResult(drop_incomplete_rows(dense_df), shapes)
