"""Credit history aggregated into one row of features per applicant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabmill.operators.cleaning import (
    PruneResult,
    StepShape,
    count_missing_patterns,
    prune_by_missing_patterns,
)
from tabmill.operators.encoding import Indicator, OneHotEncoder
from tabmill.operators.preparation import TrainingMatrix, build_training_matrix
from tabmill.operators.reshaping import (
    melt_features,
    select_numeric,
    union_with_source_label,
)
from tabmill.operators.rollup import roll_up
from tabmill.plans.credit import tables
from tabmill.plans.credit.profiles import profile_history
from tabmill.plans.credit.tables import APPLICANT, CREDIT, MONTH, TARGET
from tabmill.runtime import materialize, run_concurrently
from tabmill.sources import csv_tables
from tabmill.sources.reports import Outputs, build_shape_report, create_local_df

MERGED_TABLES = {"train": "merged_train", "test": "merged_test"}
INDICATOR_NAMES = "indicator_names"
PREVIEW_ROWS = 10


def _encode_and_clean(
    raw: DataFrame, prefixes: Mapping[str, str], ids: Sequence[str]
) -> tuple[PruneResult, list[Indicator]]:
    """One-hot encode the categorical columns, then prune missing data.

    Encoding runs first, so a null category becomes all zeros, while a null numeric drops the row.
    """
    patterns = count_missing_patterns(raw, list(prefixes))
    encoder = OneHotEncoder(prefixes=prefixes).fit(patterns)
    numeric_df = select_numeric(encoder.transform(raw))
    table, (initial_shape, *pruned_shapes) = prune_by_missing_patterns(
        numeric_df, patterns, ids
    )
    shapes = [
        initial_shape._replace(column_count=len(raw.columns)),
        initial_shape._replace(stage="encoded"),
    ]
    return PruneResult(table, shapes + pruned_shapes), encoder.indicators


class CreditHistory:
    """Credit history totals for each applicant with at least one credit left after cleaning."""

    def __init__(self, credits: DataFrame, balances: DataFrame) -> None:
        tasks = [
            partial(
                _encode_and_clean, credits, tables.CREDIT_PREFIXES, [APPLICANT, CREDIT]
            ),
            partial(_encode_and_clean, balances, tables.BALANCE_PREFIXES, [CREDIT]),
        ]
        (clean_credits, credit_indicators), (clean_balances, status_indicators) = (
            run_concurrently(credits.sparkSession, tasks)
        )
        self.sums = materialize(
            roll_up(
                clean_credits.table, clean_balances.table.drop(MONTH), APPLICANT, CREDIT
            )
        )
        self.shapes = {
            "bureau": clean_credits.shapes,
            "bureau_balance": clean_balances.shapes,
        }
        self.exact_names = {
            ind.name: ind.feature for ind in credit_indicators + status_indicators
        }

    def attach(self, applications: DataFrame) -> DataFrame:
        """Left join the features onto applications; they are null without a valid credit record."""
        return applications.join(self.sums, APPLICANT, "left")

    def melt(
        self, df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Unpivot to long format, restoring the original feature names of suffixed columns."""
        return melt_features(
            df, id_cols, columns, [self.exact_names.get(c, c) for c in columns]
        )


def credit_feature_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate balances by credit and credits by applicant, and write the merged CSV tables.

    Also writes a profile and a preview of the history tables, and each step's table shapes.
    Returns the features in long format, one row per applicant and feature.
    """
    outputs = Outputs(spark, output_dir, "credit_feature_build")
    applications = {
        "train": tables.read_applications(spark, data_dir),
        "test": tables.read_new_applications(spark, data_dir),
    }
    credits = tables.read_credits(spark, data_dir)
    balances = tables.read_balances(spark, data_dir)
    history, *_ = run_concurrently(
        spark,
        [
            partial(CreditHistory, credits, balances),
            lambda: outputs.report(
                "history_profile", profile_history(credits, balances)
            ),
            partial(outputs.write, "bureau_preview", credits.limit(PREVIEW_ROWS)),
            partial(
                outputs.write, "bureau_balance_preview", balances.limit(PREVIEW_ROWS)
            ),
        ],
    )
    name_mapping = create_local_df(
        spark, history.exact_names.items(), "column_name string, feature string"
    )
    outputs.write(INDICATOR_NAMES, name_mapping)

    def write_merged(dataset: str) -> list[StepShape]:
        table = applications[dataset]
        merged = history.attach(applications[dataset])
        csv_tables.write_csv(merged, outputs.path(MERGED_TABLES[dataset]))
        row_count = table.count()
        return [
            StepShape("loaded", row_count, len(table.columns)),
            StepShape("joined", row_count, len(merged.columns)),
        ]

    results = run_concurrently(
        spark, [partial(write_merged, dataset) for dataset in applications]
    )
    shapes = {
        f"application_{dataset}": steps for dataset, steps in zip(applications, results)
    }
    outputs.report("shapes", build_shape_report(spark, history.shapes | shapes))

    applicants = union_with_source_label(applications, "dataset").select(
        "dataset", APPLICANT
    )
    return history.melt(
        history.attach(applicants), applicants.columns, history.sums.columns[1:]
    )


def load_or_build_merged_tables(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> list[DataFrame]:
    """Load the merged training and scoring tables, building them unless both are fully written."""
    paths = [outputs.path(name) for name in MERGED_TABLES.values()]
    if not all(csv_tables.is_write_complete(spark, path) for path in paths):
        credit_feature_build(spark, data_dir, outputs.folder)
    return [csv_tables.read_csv(spark, path, verbatim=True) for path in paths]


def read_indicator_feature_names(outputs: Outputs) -> dict[str, str]:
    """Read the indicator column to feature name mapping for the merged tables in ``outputs``."""
    return dict(outputs.spark.read.parquet(outputs.path(INDICATOR_NAMES)).collect())


def build_merged_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[CreditHistory, TrainingMatrix]:
    """Join applications with their credit history; return the history and the training matrix."""
    history = CreditHistory(
        tables.read_credits(spark, data_dir), tables.read_balances(spark, data_dir)
    )
    merged = materialize(history.attach(tables.read_applications(spark, data_dir)))
    return history, build_training_matrix(merged, APPLICANT, TARGET)


def credit_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the null-free numeric matrix of applications and history; return it in long format."""
    outputs = Outputs(spark, output_dir, "credit_training_matrix")
    history, matrix = build_merged_matrix(spark, data_dir)
    matrix_df = outputs.write("training_matrix", matrix.table)
    melted = history.melt(matrix_df, [APPLICANT, TARGET], matrix.features)
    return melted.select(APPLICANT, "feature", TARGET, "value")
