"""Data profiling and missing-value reports for the credit tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabmill.functions.columns import numeric_columns, string_columns
from tabmill.operators import frequencies, profiling
from tabmill.operators.reshaping import union_with_source_label
from tabmill.plans.credit.tables import (
    APPLICANT,
    CREDIT,
    TARGET,
    read_applications,
    read_balances,
    read_credits,
)
from tabmill.runtime import run_concurrently


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the labelled applications."""
    return profiling.class_balance(read_applications(spark, data_dir), TARGET)


def profile_history(credits: DataFrame, balances: DataFrame) -> DataFrame:
    """Profile both history tables and union the results, labelled by ``table_name``."""
    history_tables = {"bureau": credits, "bureau_balance": balances}
    tasks = [partial(profiling.profile, df) for df in history_tables.values()]
    profiles = run_concurrently(credits.sparkSession, tasks)
    return union_with_source_label(dict(zip(history_tables, profiles)), "table_name")


def profile_credit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type, completeness and exact statistics for each column of both history tables."""
    return profile_history(
        read_credits(spark, data_dir), read_balances(spark, data_dir)
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the application columns with missing values, by ascending missing count."""
    return profiling.missing_report(read_applications(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for each string column of the applications."""
    applications = read_applications(spark, data_dir)
    return frequencies.value_counts(applications, string_columns(applications))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct and missing value counts for each application column."""
    return frequencies.distinct_counts(read_applications(spark, data_dir))


def describe_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of numeric credit columns in one scan, within 0.1% rank error."""
    credits = read_credits(spark, data_dir)
    return profiling.describe_approximately(
        credits, numeric_columns(credits, [APPLICANT, CREDIT])
    )
