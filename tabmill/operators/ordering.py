"""Operations that need a global row order, without moving the table to a single partition.

Rows are split into ranges of roughly equal size by sort key. A window function runs within each
range, and a summary with one row per range supplies the state from preceding ranges. Large groups
span multiple ranges. The ordering must be unique within a group, so end it with a unique key.

The input is scanned several times: once to count it, once to sample it, and twice by the result.
Materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tabmill.functions.columns import (
    column,
    with_columns_no_inline,
    nan_to_null,
    columns_except,
    quote,
    replace_columns,
    string_columns,
)
from tabmill.runtime import get_shuffle_partitions

RANGES_PER_PARTITION = 4
MAX_ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 32_768
SAMPLED_ROWS_PER_RANGE = 16
MAX_BOUNDARY_LENGTH = 128


def _sort_key(columns: Sequence[str | Column]) -> Column:
    return struct(*[column(c).alias(f"k{i}") for i, c in enumerate(columns)])


def _build_range_search(
    df: DataFrame, order_by: Sequence[str | Column]
) -> tuple[list[Column], Callable[[Column, Column], Column]]:
    """Return the step sizes and update function of a binary search for a row's range ID.

    Boundaries are sampled once and embedded as a literal, so a recomputed row is always assigned
    to the same range. The sample only affects how balanced the ranges are, never the result,
    so long strings can safely be truncated in the boundaries.
    """
    sort_columns_df = df.select(
        *[column(c).alias(f"k{i}") for i, c in enumerate(order_by)]
    )
    prefix_exprs = {
        c: f"left({c}, {MAX_BOUNDARY_LENGTH})" for c in string_columns(sort_columns_df)
    }
    keys_df = replace_columns(sort_columns_df, prefix_exprs).select(
        struct("*").alias("key")
    )
    row_count = df.count()
    min_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_ranges = min(max(min_ranges, row_count // MAX_ROWS_PER_RANGE), MAX_RANGES)
    stride = max(1, min(SAMPLED_ROWS_PER_RANGE, row_count // (4 * num_ranges)))
    sample_df = keys_df.sample(
        min(0.25, num_ranges * stride / max(row_count, 1)), seed=0
    )
    bounds_sql = (
        f"filter(sort_array(collect_list(key)), (key, i) -> (i + 1) % {stride} = 0)"
    )
    bounds_json, num_bounds = sample_df.selectExpr(
        f"to_json({bounds_sql})", f"size({bounds_sql})"
    ).first()

    bounds = from_json(lit(bounds_json), ArrayType(keys_df.schema["key"].dataType))
    step_sizes = [
        lit(1 << bit) for bit in reversed(range(max(num_bounds.bit_length(), 1)))
    ]
    sort_key = _sort_key(order_by)

    def advance(range_id: Column, step: Column) -> Column:
        return range_id + when(
            get(bounds, range_id + step - 1) <= sort_key, step
        ).otherwise(0)

    return step_sizes, advance


def range_id_expr(df: DataFrame, order_by: Sequence[str | Column]) -> Column:
    """Return an expression that computes the range ID for each row of ``df``."""
    step_sizes, advance = _build_range_search(df, order_by)
    return aggregate(array(*step_sizes), lit(0), advance)


def _with_range_partition_key(
    df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the partition key ``_piece``: the group key (``owner``) and range ID (``number``).

    The struct is never null, so a window and a join can share one partitioning. Each search
    step is a projection that supports codegen, whereas :func:`range_id_expr` is interpreted.
    """
    group_key = _sort_key(group_by or [lit(0)]).alias("owner")
    step_sizes, advance = _build_range_search(df, [*group_by, *order_by])
    search_df = df.withColumn("_passed", lit(0))
    range_id = col("_passed")
    for step in step_sizes:
        search_df = search_df.withColumn("_passed", advance(range_id, step))
    return with_columns_no_inline(
        search_df, _piece=struct(group_key, range_id.alias("number"))
    ).drop("_passed")


def running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sums: Mapping[str, str | Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum and a group total for each entry in ``sums``.

    The output columns are named ``<name>_so_far`` and ``<name>_total``.
    """
    keyed_df = _with_range_partition_key(df, order_by, group_by)

    group_window = Window.partitionBy("_piece.owner").orderBy("_piece.number")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_summary_df = (
        keyed_df.groupBy("_piece")
        .agg(*[F.sum(column(expr)).alias(name) for name, expr in sums.items()])
        .select(
            "_piece",
            *[
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_carried")
                for name in sums
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
        )
    )

    local_window = (
        Window.partitionBy("_piece")
        .orderBy(*map(column, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = {
        f"{name}_so_far": F.sum(column(expr)).over(local_window)
        for name, expr in sums.items()
    }
    cumulative_sums = {
        f"{name}_so_far": F.expr(f"{name}_so_far + _{name}_carried") for name in sums
    }
    return (
        keyed_df.withColumns(local_sums)
        .join(range_summary_df, "_piece", "left")
        .withColumns(cumulative_sums)
        .drop("_piece", *[f"_{name}_carried" for name in sums])
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    size_as: str | None = None,
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the group size as ``size_as`` if set."""
    counts_df = running_totals(df, order_by, {"_rows": lit(1)}, group_by)
    size_column = {size_as: col("_rows_total")} if size_as else {}
    indexed_df = counts_df.withColumns(
        {"position": F.expr("_rows_so_far - 1")} | size_column
    )
    return indexed_df.drop("_rows_so_far", "_rows_total")


def forward_fill(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill missing values within each group, leaving leading nulls unfilled."""
    columns = columns_except(df, [*group_by, *order_by]) if columns is None else columns
    if not columns:
        return df
    keyed_df = _with_range_partition_key(nan_to_null(df), order_by, group_by)
    order_sql = ", ".join(map(quote, order_by))
    sort_key_sql = order_sql if len(order_by) == 1 else f"struct({order_sql})"
    fill_aliases = {name: f"_carried{i}" for i, name in enumerate(columns)}

    last_values_df = keyed_df.groupBy("_piece").agg(
        *[
            F.expr(
                f"max_by({quote(c)}, IF({quote(c)} IS NULL, NULL, {sort_key_sql})) AS {alias}"
            )
            for c, alias in fill_aliases.items()
        ]
    )
    preceding_window = (
        "OVER (PARTITION BY _piece.owner ORDER BY _piece.number "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    preceding_values_df = last_values_df.selectExpr(
        "_piece",
        *[
            f"last({alias}, true) {preceding_window} AS {alias}"
            for alias in fill_aliases.values()
        ],
    )

    local_window = (
        f"OVER (PARTITION BY _piece ORDER BY {order_sql} ROWS UNBOUNDED PRECEDING)"
    )
    filled_df = replace_columns(
        keyed_df, {c: f"last({quote(c)}, true) {local_window}" for c in columns}
    )
    return replace_columns(
        filled_df.join(preceding_values_df, "_piece", "left"),
        {c: f"coalesce({quote(c)}, {alias})" for c, alias in fill_aliases.items()},
    ).drop("_piece", *fill_aliases.values())


def number_report_rows(report_df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a 0-based ``position`` to a report whose size is bounded by the schema or a limit."""
    row_number = F.row_number().over(Window.orderBy(*map(column, order_by)))
    return report_df.withColumn("position", row_number - 1)
