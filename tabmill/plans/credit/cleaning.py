"""Individual cleaning steps for the credit tables, and an audit of the data they drop."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabmill.functions.columns import nan_to_null
from tabmill.operators import cleaning, imputation
from tabmill.operators.census import compute_table_stats
from tabmill.operators.preparation import clean_table, handle_missing_values
from tabmill.operators.stages import DropColumns
from tabmill.plans.credit.tables import (
    APPLICANT,
    CREDIT,
    TARGET,
    read_applications,
    read_balances,
    read_credits,
)
from tabmill.runtime import run_concurrently
from tabmill.sources.reports import Outputs, build_shape_report, create_local_df


def credit_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and column counts of each credit table after each cleaning step."""
    tables = {
        "application_train": read_applications(spark, data_dir),
        "bureau": read_credits(spark, data_dir),
        "bureau_balance": read_balances(spark, data_dir),
    }
    pruned = run_concurrently(
        spark, [partial(cleaning.prune_table, df) for df in tables.values()]
    )
    return build_shape_report(
        spark, {name: result.shapes for name, result in zip(tables, pruned)}
    )


def clean_credit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse columns and incomplete credit reports, and encode strings as centred codes."""
    return clean_table(read_credits(spark, data_dir), [APPLICANT, CREDIT])


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications without columns under 80% populated; return a per-column report."""
    applications = read_applications(spark, data_dir)
    stats = compute_table_stats(applications)
    sparse_cols = cleaning.find_sparse_columns(stats)
    pruned_df = DropColumns(columns=sparse_cols).transform(applications)
    Outputs(spark, output_dir, "drop_sparse_columns").write("applications", pruned_df)

    min_count = cleaning.min_required_count(cleaning.MIN_NON_NULL_FRACTION, stats.rows)
    return create_local_df(
        spark,
        [
            (c, i, n, min_count, c not in sparse_cols)
            for i, (c, n) in enumerate(stats.present.items())
        ],
        "column_name string, position int, present_count bigint, required_count bigint, "
        "kept boolean",
    )


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications that are at least half populated, with their non-missing field count."""
    applications = read_applications(spark, data_dir)
    filtered_df = nan_to_null(cleaning.drop_sparse_rows(applications))
    return filtered_df.withColumn(
        "present_count", cleaning.non_missing_count(applications)
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit reports that have no missing values."""
    return cleaning.drop_incomplete_rows(read_credits(spark, data_dir))


def impute_mean_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing application values with the column mean or mode."""
    return handle_missing_values(
        read_applications(spark, data_dir), "impute", [APPLICANT, TARGET]
    )


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing credit report values with -1, so a model can use missingness as a signal."""
    return imputation.impute_constant(read_credits(spark, data_dir))


def impute_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep applications that are at least half populated, and impute missing values per class."""
    filtered_df = cleaning.drop_sparse_rows(read_applications(spark, data_dir))
    return imputation.impute_by_class(filtered_df, TARGET, [APPLICANT])
