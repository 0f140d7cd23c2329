"""Reader and basic transformations for the house sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from tabmill.functions.columns import nan_to_null, number_sql, quote
from tabmill.functions.scalar import square_metres
from tabmill.operators import ordering, reshaping, selection
from tabmill.sources.reports import Outputs
from tabmill.sources.tables import read_table

HOUSE = "id"
PRICE = "sale_price"
LIVING_AREA = "gr_liv_area"

SEED = 1234
TOP_PRICED_HOUSE_COUNT = 20


def read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses", [HOUSE, PRICE], dataset="train")


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten houses in file order, with the table's row and column counts."""
    houses = read_houses(spark, data_dir)
    shape_exprs = (
        f"{houses.count()}L AS row_count",
        f"{len(houses.columns)} AS column_count",
    )
    head_df = nan_to_null(selection.head(houses, HOUSE))
    return head_df.selectExpr("position", *map(quote, houses.columns), *shape_exprs)


def split_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write numeric and string columns to separate tables and return both groups as arrays."""
    houses = read_houses(spark, data_dir)
    numeric_df, text_df = reshaping.split_by_type(houses, HOUSE)
    Outputs(spark, output_dir, "split_by_type").write_all(
        {"numeric": lambda: numeric_df, "text": lambda: text_df}
    )
    return houses.selectExpr(
        HOUSE,
        f"array({', '.join(map(number_sql, numeric_df.columns[1:]))}) AS numeric_values",
        f"CAST(array({', '.join(map(quote, text_df.columns[1:]))}) AS ARRAY<STRING>) AS text_values",
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns with missing values forward-filled in file order."""
    return ordering.forward_fill(
        reshaping.select_numeric(read_houses(spark, data_dir)), [HOUSE]
    )


def houses_by_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all houses by descending price per square metre, with missing areas last."""
    area_df = read_houses(spark, data_dir).select(
        HOUSE, PRICE, square_metres(LIVING_AREA).alias("area_m2")
    )
    unit_price_df = area_df.withColumn("price_per_m2", try_divide(PRICE, "area_m2"))
    return selection.sort_values(unit_price_df, "price_per_m2", HOUSE, ascending=False)


def dearest_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest-priced houses, which are the main outlier candidates."""
    houses = read_houses(spark, data_dir).select(
        HOUSE, "neighborhood", LIVING_AREA, PRICE
    )
    return selection.top_rows(houses, PRICE, HOUSE, TOP_PRICED_HOUSE_COUNT)
