"""Exports of applications and predictions for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmill.functions.columns import nan_to_null
from tabmill.operators.preparation import handle_missing_values
from tabmill.operators.reshaping import union_with_source_label
from tabmill.plans.credit.tables import (
    APPLICANT,
    TARGET,
    read_applications,
    read_new_applications,
)
from tabmill.sources.csv_tables import read_csv, write_csv
from tabmill.sources.reports import Outputs

BASELINE_PROBABILITY = 0.5


def union_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test applications; the target is null for test rows."""
    datasets = {
        "train": read_applications(spark, data_dir),
        "test": read_new_applications(spark, data_dir),
    }
    return nan_to_null(union_with_source_label(datasets, "dataset"))


def feature_table_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications as CSV with a header, and read them back as a downstream job would."""
    path = Outputs(spark, output_dir, "feature_table_sink").path("applications")
    write_csv(read_applications(spark, data_dir), path)
    return read_csv(spark, path)


def prediction_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write baseline predictions from an external score to CSV, and read them back."""
    path = Outputs(spark, output_dir, "prediction_sink").path("predictions")
    scores = read_new_applications(spark, data_dir).selectExpr(
        f"ext_source_2 AS {TARGET}", APPLICANT
    )
    imputed = handle_missing_values(scores, "impute", [APPLICANT]).fillna(
        BASELINE_PROBABILITY, TARGET
    )
    write_csv(imputed, path, single_file)
    return read_csv(spark, path)
