"""Missing value handling, strict casting and type inference for CSV fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that replaces missing value tokens with null. Whitespace is not trimmed."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"IF({expr} IN ({tokens}), NULL, {expr})"


def strict_cast_sql(expr: str, data_type: str) -> str:
    """Return SQL that casts a string to ``data_type``, yielding null for invalid values.

    Spark's built-in casts are too lenient here: they accept whitespace, ``1d`` and ``Infinity``.
    """
    cast_sql = f"try_cast({expr} AS {data_type})"
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return f"IF({expr} RLIKE r'{_INTEGER_PATTERN}', {cast_sql}, NULL)"
    if data_type in ("float", "double"):
        is_valid = f"{expr} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_sql}) < double('Infinity')"
        return f"IF({is_valid}, {cast_sql}, NULL)"
    return cast_sql


def infer_field_types(fields_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the narrowest ``data_type`` and ``missing`` count per group of raw ``value`` strings.

    Groups with only missing values default to double.
    """
    # Most fields in wide tables are "0", which is valid for every type and needs no parsing.
    all_valid = "every(value IS NULL OR value = '0' OR {} IS NOT NULL)"
    type_sql = (
        "CASE WHEN count(value) = 0 THEN 'double' "
        f"WHEN {all_valid.format(strict_cast_sql('value', 'bigint'))} THEN 'bigint' "
        f"WHEN {all_valid.format(strict_cast_sql('value', 'double'))} THEN 'double' ELSE 'string' END"
    )
    return (
        fields_df.withColumn("value", F.expr(null_if_missing_sql("value")))
        .groupBy(*by)
        .agg(
            F.expr(f"{type_sql} AS data_type"),
            F.expr("count_if(value IS NULL) AS missing"),
        )
    )
