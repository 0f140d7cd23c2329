"""Aggregations and filters over the raw credit history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date
from pyspark.sql.types import StructType

from tabmill.functions.columns import nan_to_null
from tabmill.operators.joins import join_coverage, lookup_join, semi_join, anti_join
from tabmill.operators.reshaping import union_tables
from tabmill.operators.rollup import category_counts, sum_by_key, drop_null_keys
from tabmill.operators.selection import keep_first, keys_with_label
from tabmill.plans.credit import tables
from tabmill.plans.credit.tables import (
    APPLICANT,
    CREDIT,
    MONTH,
    RECEIVED_AT,
    STATUS,
    TARGET,
)
from tabmill.sources.reports import Outputs
from tabmill.sources.upserts import UpsertTable

# A month's base version covers all prior months; each later version is a delivery for that month.
VERSIONS_PER_MONTH = 1_000_000


def balance_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly balance reports per credit and status, including zero counts."""
    balances = tables.read_balances(spark, data_dir)
    dated_balances = drop_null_keys(balances, [MONTH])
    return category_counts(dated_balances, CREDIT, STATUS, balances, "reports")


def merge_repeated_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate reports into one row per applicant and credit, summing numeric columns."""
    return sum_by_key(
        tables.read_credits(spark, data_dir), [APPLICANT, CREDIT], "source_rows"
    )


def applicant_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the raw credit reports per applicant; null means no credit history."""
    totals = sum_by_key(
        tables.read_credits(spark, data_dir).drop(CREDIT), [APPLICANT], "credit_rows"
    )
    applicants = tables.read_applications(spark, data_dir).select(APPLICANT, TARGET)
    return applicants.join(totals, APPLICANT, "left")


def defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of applicants who defaulted."""
    return keys_with_label(tables.read_applications(spark, data_dir), APPLICANT, TARGET)


def defaulter_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit reports of applicants who defaulted."""
    credits = nan_to_null(tables.read_credits(spark, data_dir))
    return semi_join(credits, defaulters(spark, data_dir), APPLICANT)


def non_defaulter_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit reports that do not match a known defaulter."""
    credits = nan_to_null(tables.read_credits(spark, data_dir))
    return anti_join(credits, defaulters(spark, data_dir), APPLICANT)


def first_balance_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by credit and month, keeping the earliest report and ignoring corrections."""
    balances = drop_null_keys(tables.read_balances(spark, data_dir), [CREDIT, MONTH])
    return keep_first(balances, [CREDIT, MONTH], [RECEIVED_AT, STATUS])


def rollup_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched rows, unmatched rows and key skew for each join in the credit hierarchy."""
    credits = tables.read_credits(spark, data_dir)
    balances = tables.read_balances(spark, data_dir)
    applicants = union_tables(
        [
            tables.read_applications(spark, data_dir),
            tables.read_new_applications(spark, data_dir),
        ]
    )
    credit_coverage = join_coverage(
        balances, credits, CREDIT, ("balance_to_credit", "credit_to_balance")
    )
    applicant_coverage = join_coverage(
        credits, applicants, APPLICANT, ("credit_to_applicant", "applicant_to_credit")
    )
    return union_tables([credit_coverage, applicant_coverage])


def count_reports_per_applicant(balances: DataFrame, credits: DataFrame) -> DataFrame:
    """Count ``reports`` per applicant and status; a shared credit counts for each applicant."""
    credit_counts = (
        drop_null_keys(balances, [CREDIT, MONTH, STATUS])
        .groupBy(CREDIT, STATUS)
        .count()
    )
    credit_holders = (
        drop_null_keys(credits, [APPLICANT]).select(APPLICANT, CREDIT).distinct()
    )
    joined = lookup_join(credit_holders, credit_counts, [CREDIT], "inner")
    return joined.groupBy(APPLICANT, STATUS).agg(F.sum("count").alias("reports"))


def applicant_status_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest month's status counts and return the totals before and after.

    A month may be redelivered with more rows, in which case its new counts replace the old ones.
    The first run for a later month finalizes it. Finalized months are never recomputed, and
    rerunning an unchanged delivery is idempotent.
    """
    credits = tables.read_credits(spark, data_dir)
    balances = tables.read_balances(spark, data_dir)
    path = Outputs(spark, output_dir, "applicant_status_upsert").path("status_counts")
    schema = StructType([credits.schema[APPLICANT], balances.schema[STATUS]]).add(
        "reports", "long"
    )
    table = UpsertTable(spark, path, schema, [APPLICANT, STATUS])

    def count_reports(first_month: int, last_month: int) -> DataFrame:
        start, end = (
            expr(f"make_date({m // 12}, {m % 12 + 1}, 1)")
            for m in (first_month, last_month + 1)
        )
        in_date_range = (col(RECEIVED_AT) >= start) & (col(RECEIVED_AT) < end)
        return count_reports_per_applicant(balances.filter(in_date_range), credits)

    latest_date = balances.agg(to_date(F.max(RECEIVED_AT))).first()[0] or date.min
    month = 12 * latest_date.year + latest_date.month - 1
    latest_version = table.latest_version() or 12 * date.min.year * VERSIONS_PER_MONTH
    open_month = latest_version // VERSIONS_PER_MONTH
    base_version = month * VERSIONS_PER_MONTH
    if open_month > month:
        raise ValueError(
            f"{path} already holds a later delivery than that of {latest_date:%Y-%m}"
        )
    if open_month < month:
        first_open_version = open_month * VERSIONS_PER_MONTH + 1
        table.restate(
            count_reports(open_month, month - 1), first_open_version, base_version
        )
    table.restate(
        count_reports(month, month),
        base_version + 1,
        max(latest_version, base_version) + 1,
    )

    prior_counts = (
        table.read(before=base_version + 1)
        .filter("reports > 0")
        .toDF(*table.keys, "before")
    )
    action = (
        "IF(before IS NULL, 'inserted', IF(reports > before, 'updated', 'unchanged'))"
    )
    return (
        table.read()
        .filter("reports > 0")
        .join(prior_counts, table.keys, "left")
        .selectExpr(
            *table.keys,
            "zeroifnull(before) AS reports_before",
            "reports",
            f"{action} AS action",
        )
    )
