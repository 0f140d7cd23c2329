"""Missing value imputation using the mean, the mode or a constant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from tabmill.functions.columns import (
    column,
    as_double,
    number_sql,
    numeric_columns,
    quote,
    replace_columns,
    string_columns,
    nan_to_null_exprs,
)
from tabmill.operators.frequencies import frequencies
from tabmill.operators.joins import lookup_join
from tabmill.operators.stages import Stage, declare_param
from tabmill.runtime import run_concurrently


def _compute_fill_values(
    df: DataFrame, exclude: Sequence[str], by: Sequence[str] = ()
) -> list[DataFrame]:
    """Compute per-group numeric column means and string column modes as separate DataFrames."""
    numeric_cols = numeric_columns(df, [*exclude, *by])
    string_cols = string_columns(df, [*exclude, *by])
    group_cols = [column(name) for name in by]
    fill_dfs = []
    if numeric_cols:
        means = [expr(f"avg({number_sql(c)}) AS {quote(c)}") for c in numeric_cols]
        fill_dfs.append(df.groupBy(*group_cols).agg(*means))
    if string_cols:
        # The built-in mode() would collect all distinct values of a column in one task.
        modes = [
            expr(
                f"min(IF(slot = {i}, struct(-frequency, value), NULL)).value AS {quote(c)}"
            )
            for i, c in enumerate(string_cols)
        ]
        fill_dfs.append(
            frequencies(df, string_cols, "STRING", by).groupBy(*group_cols).agg(*modes)
        )
    return fill_dfs


def _apply_fill_values(df: DataFrame, fill_values: dict[str, Column]) -> DataFrame:
    """Fill missing values, casting numeric columns to double so that means are not truncated."""
    string_cols = set(string_columns(df))
    return df.withColumns(
        {
            c: coalesce(column(c) if c in string_cols else as_double(c), fill)
            for c, fill in fill_values.items()
        }
    )


class FillMissing(Stage, Model):
    """Replaces missing values with the fill value learned for each column."""

    fills = declare_param(
        "fills", "the fill value of each column, null where none is known"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _apply_fill_values(
            dataset, {name: lit(value) for name, value in self["fills"].items()}
        )


class MeanModeImputer(Stage, Estimator):
    """Learns numeric column means and string column modes, breaking ties by smallest value."""

    protected = declare_param("protected", "columns that are left as they are")
    defaults = {"protected": []}

    def _fit(self, dataset: DataFrame) -> FillMissing:
        fill_dfs = _compute_fill_values(dataset, self["protected"])
        rows = run_concurrently(
            dataset.sparkSession, [fill_df.first for fill_df in fill_dfs]
        )
        return FillMissing(
            fills={c: value for row in rows for c, value in row.asDict().items()}
        )


def impute_by_class(
    df: DataFrame, label: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with per-class means and modes.

    The fill values leak the label, so use this on training data only.
    """
    for fill_df in _compute_fill_values(df, exclude, [label]):
        names = fill_df.columns[1:]
        lookup = fill_df.select(
            column(label), struct(*map(quote, names)).alias("_typical")
        )
        joined = lookup_join(df, lookup, [label])
        df = _apply_fill_values(
            joined, {c: expr(f"_typical.{quote(c)}") for c in names}
        ).drop("_typical")
    return df


def impute_constant(df: DataFrame, fill_value: int = -1) -> DataFrame:
    """Replace missing numeric and string values with ``fill_value``, preserving column types."""
    value_exprs = nan_to_null_exprs(df)
    dtypes = dict(df.dtypes)
    fill_cols = numeric_columns(df) + string_columns(df)
    return replace_columns(
        df,
        {
            c: f"coalesce({value_exprs[c]}, CAST({fill_value:d} AS {dtypes[c]}))"
            for c in fill_cols
        },
    )
