"""Chart data for the sale price distribution and its outliers."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from tabmill.functions.columns import nan_to_null
from tabmill.functions.scalar import log_target, square_metres
from tabmill.operators import distributions, normality
from tabmill.operators.density import density_grid
from tabmill.operators.profiling import QUARTILES, describe
from tabmill.operators.reshaping import (
    cells,
    attach_slot_names,
    union_with_source_label,
)
from tabmill.plans.houses.tables import HOUSE, LIVING_AREA, PRICE, read_houses
from tabmill.runtime import run_concurrently
from tabmill.sources.reports import Outputs

OUTLIER_LIMIT = 2.5
PRICE_BINS, LOG_PRICE_BINS = 50, 70

# The (x, y) column pairs for the scatter plots.
SCATTER_VIEWS = [
    (PRICE, LIVING_AREA),
    (PRICE, "bsmt_full_bath"),
    ("heating_qc", "bsmt_full_bath"),
    ("heating_qc", PRICE),
    ("exter_qual", PRICE),
    ("garage_area", PRICE),
]


class PriceStudy:
    """Build price chart data from shared summary statistics, each computed only once."""

    def __init__(self, houses: DataFrame) -> None:
        self.houses = houses
        self.raw, self.logged = distributions.compute_series_stats(
            houses, PRICE, log_target(PRICE)
        )
        self.log_zscore = self.logged.zscore(log_target(PRICE))
        self.is_inlier = distributions.is_inlier(self.log_zscore, OUTLIER_LIMIT)

    @cached_property
    def markers(self) -> dict[str, float | None]:
        """The mean and exact quartiles of the sale price."""
        stats = describe(self.houses, [PRICE]).first()
        return {f"price_{name}": stats[name] for name in ("mean", *QUARTILES)}

    def relative_histogram(self) -> DataFrame:
        counts = distributions.histograms(
            self.houses, {PRICE: (PRICE, PRICE_BINS)}, [self.raw]
        )
        markers = {
            name: lit(value).cast("double") for name, value in self.markers.items()
        }
        share = try_divide("row_count", lit(self.raw.count))
        return counts.drop("series").withColumns({"share": share} | markers)

    def zscore_histograms(self) -> DataFrame:
        series = {
            "raw": (PRICE, PRICE_BINS),
            "log": (log_target(PRICE), LOG_PRICE_BINS),
        }
        return distributions.zscore_histograms(
            self.houses, series, [self.raw, self.logged]
        )

    def outlier_effect(self) -> DataFrame:
        bin_counts = distributions.compare_filtered_bins(
            self.houses, PRICE, LIVING_AREA, self.is_inlier
        )
        return bin_counts.withColumnsRenamed(
            {"x_bin": "price_bin", "y_bin": "area_bin"}
        )


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on prices, overall and per neighborhood."""
    houses = read_houses(spark, data_dir)
    houses_with_group = houses.withColumnRenamed("neighborhood", "group_name").dropna(
        subset="group_name"
    )
    run_test = partial(normality.shapiro_wilk, value=PRICE, key=HOUSE)
    per_group, overall = run_concurrently(
        spark,
        [
            partial(run_test, houses_with_group, by=["group_name"]),
            partial(run_test, houses),
        ],
    )
    results_by_scope = {
        "neighborhood": per_group,
        "table": overall.withColumn("group_name", lit("all")),
    }
    return union_with_source_label(results_by_scope, "scope")


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and fitted lines for raw and log prices."""
    prices = read_houses(spark, data_dir).withColumn("log_price", log_target(PRICE))
    points = normality.qq_points(
        cells(prices, [PRICE, "log_price"], [HOUSE]), "value", HOUSE, ["slot"]
    )
    return attach_slot_names(points, ["raw", "log"], "series")


def price_relative_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each price bin, with mean and quartile markers."""
    return PriceStudy(read_houses(spark, data_dir)).relative_histogram()


def price_zscore_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-score histograms of raw and log prices to help choose the outlier threshold."""
    return PriceStudy(read_houses(spark, data_dir)).zscore_histograms()


def zscore_outlier_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers by log-price z-score, and report the row counts and z-score range."""
    houses = read_houses(spark, data_dir)
    scored = nan_to_null(houses).withColumn("log_z", PriceStudy(houses).log_zscore)
    is_inlier = distributions.is_inlier("log_z", OUTLIER_LIMIT)
    filter_stats = scored.agg(
        count("*").alias("rows_before"),
        count_if(is_inlier).alias("rows_after"),
        F.min("log_z").alias("log_z_min"),
        F.max("log_z").alias("log_z_max"),
    )
    Outputs(spark, output_dir, "zscore_outlier_filter").report(
        "filter_effect", filter_stats
    )
    return scored.filter(is_inlier)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for living area (in square metres) and basement bathrooms."""
    stats = distributions.box_stats(
        read_houses(spark, data_dir), [LIVING_AREA, "bsmt_full_bath"]
    )
    is_area = col("column_name") == LIVING_AREA
    unit_conversions = {
        name: when(is_area, square_metres(name)).otherwise(col(name))
        for name in (*QUARTILES, "whisker_low", "whisker_high")
    }
    measure_name = when(is_area, f"{LIVING_AREA}_m2").otherwise(col("column_name"))
    return stats.withColumns(
        unit_conversions | {"column_name": measure_name}
    ).withColumnRenamed("column_name", "measure")


def price_area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of price and living area on a 300 by 300 grid."""
    return density_grid(read_houses(spark, data_dir), PRICE, LIVING_AREA)


def scatter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count houses per 2D bin for each of the six scatter plots."""
    return distributions.scatter_cells(read_houses(spark, data_dir), SCATTER_VIEWS)


def scatter_outlier_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare house counts per price and living area bin before and after outlier removal."""
    return PriceStudy(read_houses(spark, data_dir)).outlier_effect()
