"""Readers and constants for the application, credit history and monthly balance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmill.sources.tables import read_table

APPLICANT = "sk_id_curr"
CREDIT = "sk_id_bureau"
TARGET = "target"
MONTH = "months_balance"
STATUS = "status"
RECEIVED_AT = "received_at"

SEED = 1234
HOLDOUT_SHARE = 0.2

APPLICATION_CATEGORIES = [
    "contract_type",
    "flag_own_car",
    "income_type",
    "education_type",
    "family_status",
    "housing_type",
    "occupation_type",
    "organization_type",
]

# Categorical columns mapped to the prefixes of their one-hot encoded features.
BALANCE_PREFIXES = {STATUS: "BUREAU_BAL_STATUS"}
CREDIT_PREFIXES = {
    "credit_active": "BUREAU_CREDIT_ACTIVE",
    "credit_currency": "BUREAU_CREDIT_CURRENCY",
    "credit_type": "BUREAU_CREDIT_TYPE",
}


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train", [APPLICANT, TARGET])


def read_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_test", [APPLICANT])


def read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau", [APPLICANT, CREDIT, *CREDIT_PREFIXES])


def read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau_balance", [CREDIT, MONTH, STATUS])
