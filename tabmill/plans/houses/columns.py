"""Distribution statistics, ranks and correlations for the numeric house columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.columns import numeric_columns
from tabmill.operators import correlation, frequencies, profiling, rank_correlation
from tabmill.plans.houses.tables import HOUSE, read_houses

STRONG_CORRELATION = 0.5
REDUNDANT_CORRELATION = 0.7


def _read_houses_and_numeric_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    houses = read_houses(spark, data_dir)
    return houses, numeric_columns(houses, [HOUSE])


def column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the maximum of each column, preserving data types."""
    return profiling.apply_per_column(read_houses(spark, data_dir), F.max)


def skewness_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness and kurtosis per column to identify candidates for a log transform."""
    return profiling.compute_skewness_kurtosis(
        *_read_houses_and_numeric_columns(spark, data_dir)
    )


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values in each column, assigning ties their average rank."""
    houses, numeric_cols = _read_houses_and_numeric_columns(spark, data_dir)
    return frequencies.average_ranks(houses, HOUSE, numeric_cols)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each column pair over pairwise-complete rows."""
    return correlation.pearson_matrix(
        *_read_houses_and_numeric_columns(spark, data_dir)
    )


def spearman_matrix_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of each column pair, re-ranking pairwise-complete rows."""
    houses, numeric_cols = _read_houses_and_numeric_columns(spark, data_dir)
    return rank_correlation.spearman_pairs(houses, HOUSE, numeric_cols)


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly correlated column pairs, strongest first."""
    return correlation.rank_pairs(pearson_matrix(spark, data_dir), STRONG_CORRELATION)


def reject_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant columns that are highly correlated with an earlier column."""
    houses, numeric_cols = _read_houses_and_numeric_columns(spark, data_dir)
    return correlation.redundant_columns(houses, numeric_cols, REDUNDANT_CORRELATION)
