"""Value frequency tables, from which ranks, quantiles and modes can be derived.

Counting first lets Spark aggregate duplicate values before the shuffle, so a heavily skewed
value costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tabmill.functions.columns import column, get_type_category
from tabmill.operators.joins import lookup_join
from tabmill.operators.ordering import running_totals, with_position
from tabmill.operators.reshaping import (
    cells,
    add_missing_slots,
    attach_slot_names,
    union_tables,
)
from tabmill.runtime import materialize

# 2^14 registers give a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14

_LOSSLESS_TYPE = {
    "integer": "BIGINT",
    "float": "DOUBLE",
    "text": "STRING",
    "other": "STRING",
}


def frequencies(
    df: DataFrame,
    columns: Sequence[str],
    as_type: str = "DOUBLE",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each non-missing value, returning ``by``, ``slot``, ``value`` and ``frequency``."""
    values = cells(df, columns, by, as_type).filter("value IS NOT NULL")
    return values.groupBy(*map(column, by), "slot", "value").agg(
        count("*").alias("frequency")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string's ``frequency`` and ``position``, by descending frequency, then value."""
    freq_df = materialize(frequencies(df, columns, "STRING"))
    return attach_slot_names(
        with_position(freq_df, [-col("frequency"), "value"], ["slot"]), columns
    )


def rank_frequencies(freq_df: DataFrame) -> DataFrame:
    """Add ranks to a materialized frequency table.

    Tied values share their ``average_rank``; ``centred_rank`` is that minus the column's mean rank.
    """
    cumulative = running_totals(freq_df, ["value"], {"rows": "frequency"}, ["slot"])
    rank = expr("rows_so_far - (frequency - 1) / 2")
    ranks = {"average_rank": rank, "centred_rank": rank - expr("(rows_total + 1) / 2")}
    return cumulative.withColumns(ranks).drop("rows_so_far", "rows_total")


def average_ranks(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``value`` and ``average_rank`` for each key and column, skipping missing values."""
    ranks = rank_frequencies(materialize(frequencies(df, columns))).drop(
        "frequency", "centred_rank"
    )
    values = cells(df, columns, [key]).filter("value IS NOT NULL")
    return attach_slot_names(lookup_join(values, ranks, ["slot", "value"]), columns)


def _columns_by_type(df: DataFrame) -> dict[str, list[str]]:
    type_groups: dict[str, list[str]] = {}
    for field in df.schema:
        is_decimal = field.dataType.typeName() == "decimal"
        sql_type = (
            "STRING"
            if is_decimal
            else _LOSSLESS_TYPE[get_type_category(field.dataType)]
        )
        type_groups.setdefault(sql_type, []).append(field.name)
    return type_groups


def distinct_counts(df: DataFrame) -> DataFrame:
    """Compute the exact ``missing_count`` and ``distinct_count`` for each column."""
    return column_variety(df).drop("top_frequency")


def column_variety(df: DataFrame) -> DataFrame:
    """Compute :func:`distinct_counts` plus ``top_frequency``, the most frequent value's count."""

    def count_type_group(as_type: str, names: list[str]) -> DataFrame:
        freq_df = cells(df, names, as_type=as_type).groupBy("slot", "value").count()
        column_stats = freq_df.groupBy("slot").agg(
            expr("sum(IF(value IS NULL, count, 0)) AS missing_count"),
            expr("count(value) AS distinct_count"),
            expr("max(IF(value IS NULL, 0, count)) AS top_frequency"),
        )
        return attach_slot_names(
            add_missing_slots(column_stats, names).fillna(0), names
        )

    return union_tables(
        count_type_group(*group) for group in _columns_by_type(df).items()
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``value_count`` and HyperLogLog ``distinct_estimate``.

    Only one sketch per column and task is shuffled. Zeros are excluded from the sketch and derived
    from the row count. Results are exact for empty and constant columns.
    """
    zero_count = f"({df.count()} - zeroifnull(listed))"
    nonzero_distinct = (
        "IF(varies, least(greatest(seen, 2), nonzero), least(zeroifnull(nonzero), 1))"
    )
    sketch = f"hll_sketch_agg(hashed, {SKETCH_REGISTER_BITS})"

    def estimate_type_group(as_type: str, names: list[str]) -> DataFrame:
        nonzero_or_null = cells(df, names, as_type=as_type).filter(
            f"NOT value <=> CAST(0 AS {as_type})"
        )
        hashed = nonzero_or_null.selectExpr(
            "slot", "IF(value IS NULL, NULL, xxhash64(value)) AS hashed"
        )
        column_stats = hashed.groupBy("slot").agg(
            expr("count(*) AS listed"),
            expr("count(hashed) AS nonzero"),
            expr("min(hashed) != max(hashed) AS varies"),
            expr(f"hll_sketch_estimate({sketch}) AS seen"),
        )
        return attach_slot_names(
            add_missing_slots(column_stats, names), names
        ).selectExpr(
            "column_name",
            f"{zero_count} + zeroifnull(nonzero) AS value_count",
            f"least({zero_count}, 1) + {nonzero_distinct} AS distinct_estimate",
        )

    return union_tables(
        estimate_type_group(*group) for group in _columns_by_type(df).items()
    )
