"""End-to-end exploratory analysis of house prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabmill.operators.correlation import rank_pairs
from tabmill.operators.profiling import compute_skewness_kurtosis
from tabmill.plans.houses import columns, prices
from tabmill.plans.houses.tables import PRICE, read_houses
from tabmill.sources.reports import Outputs, create_local_df
from tabmill.sources.tables import resolve_parquet_dir

CHART_TABLES = (
    prices.price_area_density,
    prices.shapiro_wilk,
    prices.qq_points,
    columns.pearson_matrix,
    prices.box_stats,
    prices.scatter_cells,
)


def _price_summary(study: prices.PriceStudy) -> DataFrame:
    houses = study.houses
    raw_stats = study.raw
    log_stats = study.logged
    markers = study.markers
    moments = (
        compute_skewness_kurtosis(houses, [PRICE])
        .select("skewness", "kurtosis")
        .first()
    )
    inliers = houses.filter(study.is_inlier)
    double_cols = [
        *markers,
        "skewness",
        "kurtosis",
        "z_min",
        "z_max",
        "log_z_min",
        "log_z_max",
    ]
    fields_ddl = ", ".join(f"{name} double" for name in double_cols)
    return create_local_df(
        houses.sparkSession,
        [
            (
                raw_stats.count,
                *markers.values(),
                *moments,
                *raw_stats.z_range,
                *log_stats.z_range,
                inliers.count(),
            )
        ],
        f"row_count bigint, {fields_ddl}, inlier_count bigint",
    )


def house_price_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data for all price and correlation charts, and return a one-row summary."""
    outputs = Outputs(spark, output_dir, "house_price_exploration")
    data_dir = resolve_parquet_dir(spark, data_dir, "houses", dataset="train")
    chart_jobs = {job.__name__: partial(job, spark, data_dir) for job in CHART_TABLES}
    study = prices.PriceStudy(read_houses(spark, data_dir))
    output_tables = outputs.write_all(
        {
            "price_summary": partial(_price_summary, study),
            **chart_jobs,
            "price_zscore_histograms": study.zscore_histograms,
            "scatter_outlier_effect": study.outlier_effect,
            "price_relative_histogram": study.relative_histogram,
        }
    )

    corr_matrix = output_tables["pearson_matrix"]
    strong_pairs = outputs.write(
        "top_correlated_pairs", rank_pairs(corr_matrix, columns.STRONG_CORRELATION)
    )
    corr_stats = {
        "corr_min": lit(corr_matrix.agg(F.min("r")).first()[0]).cast("double"),
        "strong_pairs": lit(strong_pairs.count()).cast("bigint"),
    }
    return outputs.report(
        "summary", output_tables["price_summary"].withColumns(corr_stats)
    )
