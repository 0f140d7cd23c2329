"""Aggregate child tables by parent key. All sums are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    zeroifnull,
)

from tabmill.functions.columns import (
    column,
    numeric_columns,
    quote,
    select_columns,
    nan_to_null_exprs,
)
from tabmill.operators.joins import lookup_join
from tabmill.operators.ordering import with_position
from tabmill.operators.reshaping import attach_slot_names, union_tables
from tabmill.runtime import materialize

MAX_INLINE_VALUES = 256


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null."""
    return df.filter(" AND ".join(f"{quote(key)} IS NOT NULL" for key in keys))


def sum_by_key(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Sum all non-key numeric columns per key, optionally adding a row count.

    Rows with a null key are dropped, and a sum over only missing values is 0.
    """
    value_exprs = nan_to_null_exprs(df)
    agg_exprs = [f"count(*) AS {quote(count_col)}"] if count_col else []
    agg_exprs += [
        f"coalesce(sum({value_exprs[c]}), 0) AS {quote(c)}"
        for c in numeric_columns(df, keys)
    ]
    valid_df = drop_null_keys(df, keys)
    if not agg_exprs:
        return select_columns(valid_df, keys).distinct()
    return valid_df.groupBy(*map(column, keys)).agg(*map(expr, agg_exprs))


def category_counts(
    df: DataFrame, key: str, category_col: str, vocabulary_df: DataFrame, count_col: str
) -> DataFrame:
    """Count rows per key for each category in ``vocabulary_df``, including zero counts.

    Null keys and categories are excluded. Small vocabularies use conditional counts in a single
    aggregation; larger ones stay distributed and are joined, with the same result.
    """
    key_value_df = (
        drop_null_keys(df, [key])
        .select(column(key), column(category_col))
        .toDF("key", "value")
    )
    categories_df = (
        vocabulary_df.select(column(category_col).alias("value")).dropna().distinct()
    )
    inline_values = sorted(
        row.value for row in categories_df.limit(MAX_INLINE_VALUES + 1).collect()
    )
    if len(inline_values) > MAX_INLINE_VALUES:
        return _count_categories_by_join(key_value_df, materialize(categories_df)).toDF(
            key, category_col, count_col
        )
    counts = array(*[count_if(col("value") == value) for value in inline_values]).cast(
        "array<bigint>"
    )
    counts_df = key_value_df.groupBy("key").agg(counts.alias("counts"))
    long_df = counts_df.select("key", posexplode("counts").alias("slot", "count"))
    return attach_slot_names(long_df, inline_values).toDF(key, category_col, count_col)


def _count_categories_by_join(
    key_value_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    counts_df = materialize(key_value_df.groupBy("key", "value").count())
    category_index = explode(sequence(lit(0), lit(categories_df.count() - 1))).alias(
        "position"
    )
    key_index_df = counts_df.select("key").distinct().select("key", category_index)
    all_pairs_df = lookup_join(
        key_index_df, with_position(categories_df, ["value"]), ["position"]
    )
    joined_df = all_pairs_df.join(counts_df, ["key", "value"], "left")
    return joined_df.select("key", "value", zeroifnull("count"))


def roll_up(
    child_df: DataFrame, grandchild_df: DataFrame, entity_key: str, child_key: str
) -> DataFrame:
    """Sum child and grandchild numeric columns, returning one row per entity that has children.

    Duplicate child rows are all summed, but their grandchildren count once per entity. A child
    without grandchildren contributes zeros for their columns. Only the child's two keys take part
    in the join; its numeric columns go directly into the final aggregation.
    """
    if conflicting_cols := (set(child_df.columns) & set(grandchild_df.columns)) - {
        child_key
    }:
        raise ValueError(
            f"both levels have the column(s) {', '.join(sorted(conflicting_cols))}"
        )
    valid_child_df = drop_null_keys(child_df, [entity_key, child_key])
    key_mapping_df = select_columns(valid_child_df, [entity_key, child_key]).distinct()
    grandchild_sums_df = lookup_join(
        key_mapping_df, sum_by_key(grandchild_df, [child_key]), [child_key], "inner"
    )
    return sum_by_key(
        union_tables([valid_child_df, grandchild_sums_df]).drop(child_key), [entity_key]
    )
