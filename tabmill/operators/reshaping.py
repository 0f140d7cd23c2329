"""Projections, unions, and conversions between wide and long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence, Sized
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import DataType, IntegralType, NumericType

from tabmill.functions.columns import (
    with_columns_no_inline,
    collection_literal,
    doubles_array,
    name_at,
    nan_to_null,
    numeric_columns,
    quote,
    require_columns,
    replace_columns,
    select_columns,
    string_columns,
)


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns."""
    return select_columns(df, numeric_columns(df))


def split_by_type(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into numeric and string tables, each with ``key`` as the first column."""
    numeric_df = nan_to_null(select_columns(df, [key, *numeric_columns(df, [key])]))
    return numeric_df, select_columns(df, [key, *string_columns(df, [key])])


def concat_columns(tables: Iterable[DataFrame], key: str) -> DataFrame:
    """Full outer join tables on a shared unique ``key``; unmatched rows get nulls."""
    return reduce(lambda left, right: left.join(right, key, "full"), tables)


def align_columns(scoring_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the training columns from a scoring table, in order; raise if any are missing."""
    return select_columns(
        require_columns(scoring_df, columns, "the scoring table"), columns
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union tables like :func:`union_tables`, with each table's name in a leading column."""
    return union_tables(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def _common_type(left: DataType, right: DataType) -> str:
    for base_type, sql_type in ((IntegralType, "BIGINT"), (NumericType, "DOUBLE")):
        if isinstance(left, base_type) and isinstance(right, base_type):
            return sql_type
    return "STRING"


def widen_to_common_types(
    left: DataFrame, right: DataFrame, columns: Iterable[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Cast shared columns with mismatched types to a common type: bigint, double or string."""
    left_types = {field.name: field.dataType for field in left.schema}
    candidate_cols = set(left_types if columns is None else columns) & set(left_types)
    cast_exprs = {
        f.name: f"CAST({quote(f.name)} AS {_common_type(left_types[f.name], f.dataType)})"
        for f in right.schema
        if f.name in candidate_cols and left_types[f.name] != f.dataType
    }
    return replace_columns(left, cast_exprs), replace_columns(right, cast_exprs)


def cells(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    as_type: str = "DOUBLE",
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, ``slot`` (column index) and ``value`` (NaN as null).

    A single aggregation over the result handles any number of columns with a constant-size plan.
    """
    quoted_id_cols = [quote(name) for name in id_cols]
    elements_sql = ", ".join(f"CAST({quote(name)} AS {as_type})" for name in columns)
    value_sql = "nanvl(value, NULL) AS value" if as_type == "DOUBLE" else "value"
    # For non-outer posexplode, Spark adds an empty-array filter that builds every array twice.
    explode_func = "posexplode_outer" if columns else "posexplode"
    return (
        df.selectExpr(
            *quoted_id_cols,
            f"CAST(array({elements_sql}) AS ARRAY<{as_type}>) AS _cells",
        )
        .selectExpr(*quoted_id_cols, f"{explode_func}(_cells) AS (slot, value)")
        .selectExpr(*quoted_id_cols, "slot", value_sql)
    )


def nonzero_cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot with :func:`cells` and drop zeros, for callers that derive them by subtraction."""
    return cells(df, columns, id_cols).filter("NOT value <=> 0D")


def build_slot_table(spark: SparkSession, num_slots: int) -> DataFrame:
    """Return one row for each ``slot`` from 0 to ``num_slots - 1``."""
    return spark.range(0, num_slots, 1, 1).selectExpr("CAST(id AS INT) AS slot")


def add_missing_slots(df: DataFrame, columns: Sized) -> DataFrame:
    """Add a row of nulls for each column whose ``slot`` is missing from ``df``."""
    return build_slot_table(df.sparkSession, len(columns)).join(df, "slot", "left")


def attach_slot_names(
    df: DataFrame, names: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace the ``slot`` index with the corresponding entry in ``names``."""
    return df.withColumn("slot", name_at(names, "slot")).withColumnRenamed(
        "slot", output_col
    )


def melt_features(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot features to long format: ``id_cols``, ``feature`` and a double ``value``."""
    return attach_slot_names(cells(df, features, id_cols), names or features, "feature")


def to_sparse_rows(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return ``id_cols`` plus ``positions`` and ``amounts`` of non-zero, non-missing features."""
    quoted_id_cols = [quote(name) for name in id_cols]
    all_indices = collection_literal(list(range(len(features))), "array<int>")
    nonzero_indices = F.filter(
        all_indices, lambda i: nanvl(col("_row")[i], lit(0.0)) != 0
    )
    return (
        with_columns_no_inline(df, _row=doubles_array(features))
        .select(*quoted_id_cols, "_row", nonzero_indices.alias("positions"))
        .selectExpr(
            *quoted_id_cols,
            "positions",
            "transform(positions, i -> _row[i]) AS amounts",
        )
    )
