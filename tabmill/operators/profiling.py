"""Summary statistics for all columns of a table at once. NaN is treated as missing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tabmill.functions.columns import (
    column,
    get_type_category,
    numeric_columns,
    quote,
    replace_columns,
    nan_to_null_exprs,
)
from tabmill.operators.census import compute_table_stats
from tabmill.operators.frequencies import frequencies
from tabmill.operators.ordering import running_totals
from tabmill.operators.reshaping import cells, add_missing_slots, attach_slot_names
from tabmill.runtime import materialize
from tabmill.sources.reports import create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")


def apply_per_column(df: DataFrame, agg_func: Callable[[Column], Column]) -> DataFrame:
    """Apply ``agg_func`` to every column in a single scan and return one row."""
    return df.agg(
        *[
            agg_func(expr(sql)).alias(name)
            for name, sql in nan_to_null_exprs(df).items()
        ]
    )


def aggregate_numeric_columns(
    df: DataFrame, columns: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return one row per column with its ``value_count`` and SQL aggregates over ``value``."""
    aggregates = [expr(sql).alias(name) for name, sql in agg_exprs.items()]
    grouped = cells(df, columns).groupBy("slot")
    summary_df = grouped.agg(F.count("value").alias("value_count"), *aggregates)
    return attach_slot_names(
        add_missing_slots(summary_df, columns).fillna(0, "value_count"), columns
    )


def _quantile_sql(quantile: float) -> str:
    """Build SQL that linearly interpolates the value at sorted position ``quantile * (n - 1)``."""
    position = f"{quantile}D * (rows_total - 1)"
    lower = f"min(value) FILTER (WHERE rows_so_far > floor({position}))"
    upper = f"min(value) FILTER (WHERE rows_so_far > ceil({position}))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def describe_frequencies(counted: DataFrame) -> DataFrame:
    """Compute exact statistics per ``slot`` from a materialized frequency table."""
    sums = {"rows": "frequency", "amount": expr("value * frequency")}
    cumulative_df = running_totals(counted, ["value"], sums, ["slot"])
    sum_of_squares = "sum(frequency * pow(value - amount_total / rows_total, 2))"
    agg_exprs = {
        "value_count": "sum(frequency)",
        "mean": "IF(count(*) = 1, min(value), max(amount_total / rows_total))",
        "std": f"sqrt(try_divide(IF(count(*) = 1, 0D, {sum_of_squares}), sum(frequency) - 1))",
        "min_value": "min(value)",
        **{name: _quantile_sql(quantile) for name, quantile in QUARTILES.items()},
        "max_value": "max(value)",
    }
    return cumulative_df.groupBy("slot").agg(
        *[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()]
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of numeric columns.

    The built-in ``percentile`` collects a column's distinct values in one task. This keeps them
    range-partitioned and locates the quartiles with cumulative counts.
    """
    columns = numeric_columns(df) if columns is None else columns
    stats_df = add_missing_slots(
        describe_frequencies(materialize(frequencies(df, columns))), columns
    )
    return attach_slot_names(stats_df.fillna(0, "value_count"), columns)


def describe_approximately(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max, and sketch-based quartiles within ``rank_error``."""
    # Reserve half the error budget for the error that merging sketches can add.
    percentile_sql = (
        f"percentile_approx(value, array(0.25D, 0.5D, 0.75D), {round(2 / rank_error)})"
    )
    summary_df = aggregate_numeric_columns(
        df, columns, low="min(value)", quartiles=percentile_sql, high="max(value)"
    )
    quartile_exprs = [f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)]
    return summary_df.selectExpr(
        "column_name",
        "value_count",
        "low AS min_value",
        *quartile_exprs,
        "high AS max_value",
    )


def compute_skewness_kurtosis(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute population skewness and excess kurtosis per column; null for constant columns."""
    return aggregate_numeric_columns(
        df,
        columns,
        skewness="IF(min(value) < max(value), skewness(value), NULL)",
        kurtosis="IF(min(value) < max(value), kurtosis(value), NULL)",
    )


def count_value_frequencies(df: DataFrame) -> DataFrame:
    """Materialize the ``frequency`` of each ``value`` per ``slot`` in one scan, including nulls.

    All non-null values in non-numeric columns are mapped to 0.
    """
    numeric_cols = set(numeric_columns(df))
    placeholder_exprs = {
        c: f"IF({quote(c)} IS NULL, NULL, 0)"
        for c in df.columns
        if c not in numeric_cols
    }
    grouped = cells(replace_columns(df, placeholder_exprs), df.columns).groupBy(
        "slot", "value"
    )
    return materialize(grouped.agg(F.count("*").alias("frequency")))


def profile(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Return one row per column with its position, type category, completeness and numeric stats.

    Scans the table once, unless ``counted`` supplies its :func:`count_value_frequencies` result.
    """
    counted = count_value_frequencies(df) if counted is None else counted
    row_count = counted.filter("slot = 0").agg(F.sum("frequency")).first()[0] or 0
    metadata_df = create_local_df(
        df.sparkSession,
        [
            (field.name, i, get_type_category(field.dataType), row_count)
            for i, field in enumerate(df.schema)
        ],
        "column_name string, slot int, kind string, row_count bigint",
    )
    stats_df = describe_frequencies(counted.filter("value IS NOT NULL"))
    return metadata_df.join(stats_df, "slot", "left").selectExpr(
        "column_name",
        "slot AS position",
        "kind",
        "row_count",
        "zeroifnull(value_count) AS value_count",
        "zeroifnull(value_count) < row_count AS has_nulls",
        *[
            f"IF(kind IN ('integer', 'float'), {name}, NULL) AS {name}"
            for name in STATISTICS
        ],
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Report the columns with missing values, ranked by ascending missing count, then name."""
    stats = compute_table_stats(df)
    missing_counts = sorted(
        (stats.rows - n, name) for name, n in stats.present.items() if n < stats.rows
    )
    return create_local_df(
        df.sparkSession,
        [
            (name, count, position)
            for position, (count, name) in enumerate(missing_counts)
        ],
        "column_name string, missing_count bigint, position int",
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return one row with the labelled count and the positive (label 1) count and percentage."""
    counts_df = df.agg(
        F.count(column(label)).alias("labelled_rows"),
        count_if(column(label) == 1).alias("positive_rows"),
    )
    positive_percent = expr("try_divide(100D * positive_rows, labelled_rows)")
    return counts_df.withColumn("positive_percent", positive_percent)
