"""Readers and feature preparation for the train and test customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabmill.functions.columns import columns_except, select_columns
from tabmill.functions.scalar import log_target
from tabmill.operators.census import compute_table_stats
from tabmill.operators.cleaning import ConstantColumnDropper
from tabmill.operators.reshaping import (
    align_columns,
    to_sparse_rows,
    union_with_source_label,
)
from tabmill.operators.stages import DropColumns
from tabmill.sources.reports import Outputs, create_local_df
from tabmill.sources.tables import read_table

CUSTOMER, TARGET = "id", "target"


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "value_train", [CUSTOMER, TARGET], "train", [CUSTOMER]
    )


def read_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_test", [CUSTOMER], "test", [CUSTOMER])


def get_all_features(customers: DataFrame) -> list[str]:
    return columns_except(customers, [CUSTOMER, TARGET])


def find_non_constant_features(customers: DataFrame) -> list[str]:
    """Return the features that are not constant in the training data."""
    constant_columns = ConstantColumnDropper(protected=[CUSTOMER, TARGET]).fit(
        customers
    )["columns"]
    return columns_except(customers, [CUSTOMER, TARGET, *constant_columns])


def drop_constant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both tables without features constant in training; return a per-feature report."""
    customers = read_customers(spark, data_dir)
    features = get_all_features(customers)
    constants = compute_table_stats(
        select_columns(customers, features), find_constants=True
    ).constants
    dropper = DropColumns(columns=list(constants))
    Outputs(spark, output_dir, "drop_constant_columns").write_all(
        {
            "value_train": lambda: dropper.transform(customers),
            "value_test": lambda: dropper.transform(
                read_new_customers(spark, data_dir)
            ),
        }
    )
    report_rows = [
        (c, True, float(constants[c])) if c in constants else (c, False, None)
        for c in features
    ]
    return create_local_df(
        spark, report_rows, "feature string, dropped boolean, constant_value double"
    )


def feature_label_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build aligned sparse feature vectors for train and test, with the log target as the label."""
    train_df = read_customers(spark, data_dir)
    features = find_non_constant_features(train_df)
    test_df = align_columns(read_new_customers(spark, data_dir), [CUSTOMER, *features])
    vectors = {
        "train": to_sparse_rows(train_df, features, [CUSTOMER, TARGET]),
        "test": to_sparse_rows(test_df, features, [CUSTOMER]),
    }
    label = log_target(TARGET).alias("label")
    feature_count = lit(len(features)).alias("feature_count")
    return union_with_source_label(vectors, "dataset").select(
        "dataset", CUSTOMER, label, feature_count, "positions", "amounts"
    )
