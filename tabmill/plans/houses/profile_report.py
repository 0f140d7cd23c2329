"""Column profiling and data quality report for the house table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, when

from tabmill.functions.columns import (
    nan_to_null,
    numeric_columns,
    columns_except,
    string_columns,
)
from tabmill.operators.correlation import redundant_columns
from tabmill.operators.frequencies import column_variety
from tabmill.operators.profiling import profile
from tabmill.operators.reshaping import (
    cells,
    add_missing_slots,
    attach_slot_names,
    union_tables,
)
from tabmill.operators.selection import head
from tabmill.plans.houses.columns import REDUNDANT_CORRELATION
from tabmill.plans.houses.tables import HOUSE, read_houses
from tabmill.sources.reports import Outputs, create_local_df

PREVIEW_ROWS = 5


def _collect_preview_values(
    preview: DataFrame, columns: list[str], value_type: str, output_col: str
) -> DataFrame:
    """Return one row per column, with an array of its preview values ordered by ``position``."""
    ordered_values = expr(
        "sort_array(collect_list(struct(position, value))).value"
    ).alias(output_col)
    values_by_slot = (
        cells(preview, columns, ["position"], value_type)
        .groupBy("slot")
        .agg(ordered_values)
    )
    filled = add_missing_slots(values_by_slot, columns).withColumn(
        output_col, coalesce(output_col, array())
    )
    return attach_slot_names(filled, columns)


def house_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing values, cardinality, preview values and a verdict for each house column.

    The verdict is ``empty``, ``constant``, ``correlated`` (with an earlier column) or ``ok``.
    The supporting tables are also written.
    """
    houses = read_houses(spark, data_dir)
    numeric_cols = numeric_columns(houses)
    measure_cols = numeric_columns(houses, [HOUSE])
    output_tables = Outputs(spark, output_dir, "house_profile_report").write_all(
        {
            "profile": partial(profile, houses),
            "variety": partial(column_variety, houses),
            "preview": lambda: nan_to_null(head(houses, HOUSE, PREVIEW_ROWS)),
            "correlated": partial(
                redundant_columns, houses, measure_cols, REDUNDANT_CORRELATION
            ),
        }
    )
    column_kinds = dict.fromkeys(numeric_cols, "numeric") | dict.fromkeys(
        string_columns(houses), "text"
    )
    column_metadata = create_local_df(
        spark,
        [
            (name, i, column_kinds.get(name, dtype))
            for i, (name, dtype) in enumerate(houses.dtypes)
        ],
        "column_name string, position int, kind string",
    )
    preview = output_tables["preview"]
    non_numeric_cols = columns_except(houses, numeric_cols)
    previews = [
        _collect_preview_values(preview, numeric_cols, "DOUBLE", "preview_numbers"),
        _collect_preview_values(preview, non_numeric_cols, "STRING", "preview_texts"),
    ]
    verdict = (
        when(col("distinct_count") == 0, "empty")
        .when(col("distinct_count") == 1, "constant")
        .when(col("max_r").isNotNull(), "correlated")
        .otherwise("ok")
    )
    return (
        column_metadata.join(output_tables["variety"], "column_name")
        .join(
            output_tables["correlated"].select("column_name", "max_r"),
            "column_name",
            "left",
        )
        .withColumn("verdict", verdict)
        .drop("max_r")
        .join(union_tables(previews), "column_name")
    )
