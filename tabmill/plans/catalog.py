"""Registry of built-in jobs by name, with their equivalent SQL where available."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tabmill.plans.credit import (
    arrivals,
    classifiers,
    cleaning,
    default_risk,
    encoding,
    exports,
    features,
    history,
    outside_scores,
    profiles,
    rebalancing,
)
from tabmill.plans.houses import columns as house_columns
from tabmill.plans.houses import deliveries as house_deliveries
from tabmill.plans.houses import exploration as house_exploration
from tabmill.plans.houses import prices as house_prices
from tabmill.plans.houses import regression as house_regression
from tabmill.plans.houses import tables as house_tables
from tabmill.plans.houses.csv_prediction import house_csv_prediction
from tabmill.plans.houses.profile_report import house_profile_report
from tabmill.plans.value import exploration as value_exploration
from tabmill.plans.value import regression as value_regression
from tabmill.plans.value import tables as value_tables

Job = Callable[..., DataFrame]

_ALL_JOBS = (
    features.credit_feature_build,
    features.credit_training_matrix,
    default_risk.credit_default_prediction,
    default_risk.imputed_default_prediction,
    default_risk.selected_feature_prediction,
    classifiers.tuned_default_prediction,
    classifiers.random_forest_classifier,
    classifiers.gradient_boosted_classifier,
    classifiers.boosted_grid_search,
    classifiers.forest_grid_search,
    classifiers.select_by_importance,
    cleaning.credit_cleaning_audit,
    cleaning.clean_credit_reports,
    cleaning.drop_sparse_columns,
    cleaning.drop_sparse_rows,
    cleaning.drop_incomplete_rows,
    cleaning.impute_mean_mode,
    cleaning.impute_constant,
    cleaning.impute_by_class,
    encoding.one_hot_credits,
    encoding.label_encode_centered,
    encoding.prepare_scoring_set,
    encoding.fitted_preparation,
    history.balance_status_counts,
    history.merge_repeated_credits,
    history.applicant_credit_totals,
    history.defaulters,
    history.defaulter_credits,
    history.non_defaulter_credits,
    history.first_balance_reports,
    history.rollup_join_coverage,
    history.applicant_status_upsert,
    profiles.class_balance,
    profiles.profile_credit_tables,
    profiles.missing_report,
    profiles.value_counts,
    profiles.distinct_counts,
    profiles.describe_approximate,
    exports.union_train_test,
    exports.feature_table_sink,
    exports.prediction_sink,
    outside_scores.roc_curve,
    outside_scores.roc_auc,
    outside_scores.classification_report,
    rebalancing.stratified_split,
    rebalancing.undersample,
    rebalancing.oversample,
    rebalancing.smote,
    rebalancing.smote_approximate,
    rebalancing.adasyn,
    rebalancing.smote_enn,
    rebalancing.rebalancing_comparison,
    rebalancing.pca_project,
    rebalancing.undersampled_pca,
    arrivals.stream_balance_status_counts,
    arrivals.stream_column_profile,
    arrivals.stream_default_scoring,
    house_exploration.house_price_exploration,
    house_regression.random_split,
    house_regression.regression_metrics,
    house_regression.house_price_cross_validation,
    house_regression.adaboost_rounds,
    house_csv_prediction,
    house_profile_report,
    house_tables.table_preview,
    house_tables.split_by_type,
    house_tables.forward_fill,
    house_tables.houses_by_unit_price,
    house_tables.dearest_houses,
    house_deliveries.csv_load_train_test,
    house_deliveries.csv_rejected_lines,
    house_deliveries.csv_infer_schema,
    house_deliveries.stream_csv_ingest,
    house_columns.column_maxima,
    house_columns.skewness_kurtosis,
    house_columns.average_ranks,
    house_columns.pearson_matrix,
    house_columns.spearman_matrix_with_gaps,
    house_columns.top_correlated_pairs,
    house_columns.reject_correlated,
    house_prices.shapiro_wilk,
    house_prices.qq_points,
    house_prices.price_relative_histogram,
    house_prices.price_zscore_histograms,
    house_prices.zscore_outlier_filter,
    house_prices.box_stats,
    house_prices.price_area_density,
    house_prices.scatter_cells,
    house_prices.scatter_outlier_effect,
    value_exploration.describe_wide,
    value_exploration.distinct_counts_approximate,
    value_exploration.target_sorted_position,
    value_exploration.target_histograms,
    value_exploration.target_summary,
    value_exploration.wide_correlated_pairs,
    value_exploration.spearman_screen,
    value_exploration.spearman_matrix,
    value_exploration.value_exploration,
    value_regression.kfold_assign,
    value_regression.value_prediction,
    value_regression.value_csv_prediction,
    value_regression.early_stopping_curve,
    value_regression.split_count_importance,
    value_regression.forest_importance_spread,
    value_tables.drop_constant_columns,
    value_tables.feature_label_vectors,
)

# Each of these jobs demonstrates one generic operation and is registered under its name.
_OPERATOR_NAMES = {
    cleaning.clean_credit_reports: "clean_table",
    history.defaulters: "positive_keys",
    house_tables.houses_by_unit_price: "sort_values",
    house_tables.dearest_houses: "top_k",
    house_columns.column_maxima: "apply_per_column",
    value_exploration.target_summary: "location_stats",
}

JOBS: dict[str, Job] = {
    _OPERATOR_NAMES.get(job, job.__name__): job for job in _ALL_JOBS
}


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, if any; it reads views named after the tables."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
