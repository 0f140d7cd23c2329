"""Convert a raw, mixed-type table into a null-free numeric feature matrix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from tabmill.functions.columns import (
    numeric_columns,
    columns_except,
    select_columns,
    string_columns,
)
from tabmill.operators.census import compute_table_stats
from tabmill.operators.cleaning import (
    MIN_NON_NULL_FRACTION,
    PruneResult,
    SparseColumnDropper,
    drop_incomplete_rows,
    prune_table,
)
from tabmill.operators.encoding import CenteredLabelEncoder, CenteredLabelModel
from tabmill.operators.imputation import FillMissing, MeanModeImputer
from tabmill.operators.stages import SelectFeatures
from tabmill.sources.reports import create_local_df

MISSING_STRATEGIES = ("drop_rows", "impute")


def validate_missing_strategy(strategy: str) -> None:
    """Raise ``ValueError`` if ``strategy`` is not a supported missing-value strategy."""
    if strategy not in MISSING_STRATEGIES:
        raise ValueError(f"action must be 'drop_rows' or 'impute', not {strategy!r}")


def handle_missing_values(
    df: DataFrame, strategy: str = "drop_rows", protected: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with missing values (``drop_rows``) or impute the values (``impute``)."""
    validate_missing_strategy(strategy)
    if strategy == "drop_rows":
        return drop_incomplete_rows(df)
    return MeanModeImputer(protected=list(protected)).fit(df).transform(df)


def clean_table(
    df: DataFrame,
    protected: Sequence[str] = (),
    min_share: float = MIN_NON_NULL_FRACTION,
    missing: str = "drop_rows",
) -> DataFrame:
    """Drop sparse columns, handle missing values and encode strings; encoded columns come last."""
    dropper = SparseColumnDropper(min_share=min_share, protected=list(protected))
    complete_df = handle_missing_values(
        dropper.fit(df).transform(df), missing, protected
    )
    string_cols = string_columns(complete_df, protected)
    encoded_df = (
        CenteredLabelEncoder(columns=string_cols)
        .fit(complete_df)
        .transform(complete_df)
    )
    return select_columns(
        encoded_df, columns_except(complete_df, string_cols) + string_cols
    )


def feature_columns(df: DataFrame, key: str, label: str) -> list[str]:
    """Return the feature column names: numeric columns first, then string columns."""
    return numeric_columns(df, [key, label]) + string_columns(df, [key, label])


@dataclass(frozen=True)
class TrainingMatrix:
    """Pruned training data and the fitted transformers to preprocess other tables the same way.

    ``filler`` is set if incomplete rows were kept; ``pruned`` then still has the missing values.
    """

    key: str
    label: str
    features: list[str]
    pruned: PruneResult
    encoder: CenteredLabelModel
    filler: FillMissing | None = None

    def prepare(self, df: DataFrame) -> DataFrame:
        """Impute and encode the features of training rows, keeping any other columns."""
        return self.encoder.transform(self.filler.transform(df) if self.filler else df)

    @property
    def table(self) -> DataFrame:
        """The key, label and numeric feature columns, with no nulls."""
        prepared_df = self.prepare(self.pruned.table)
        return select_columns(prepared_df, [self.key, self.label, *self.features])

    @cached_property
    def _scoring_filler(self) -> FillMissing:
        imputer = MeanModeImputer(protected=[self.key, self.label])
        return self.filler or imputer.fit(self.pruned.table)

    def scoring_preparation(self) -> PipelineModel:
        """Return a savable scoring pipeline using the training columns, imputer and encoder."""
        selector = SelectFeatures(
            carried=[self.key, self.label], features=self.features
        )
        return PipelineModel([selector, self._scoring_filler, self.encoder])

    def fill_report(self) -> DataFrame:
        """Report each feature's fill value and imputed row count, and rows lost to ``drop_rows``."""
        stats = compute_table_stats(self.pruned.table)
        fill_values = self._scoring_filler["fills"]
        row_counts = {shape.stage: shape.row_count for shape in self.pruned.shapes}
        dropped_count = row_counts["loaded"] - row_counts["complete_rows"]
        return create_local_df(
            self.pruned.table.sparkSession,
            [
                (c, str(fill_values[c]), stats.rows - stats.present[c], dropped_count)
                for c in self.features
            ],
            "feature string, fill_value string, filled_count bigint, rows_lost_by_dropping bigint",
        )


def build_training_matrix(
    df: DataFrame,
    key: str,
    label: str,
    min_share: float = MIN_NON_NULL_FRACTION,
    missing: str = "drop_rows",
) -> TrainingMatrix:
    """Drop sparse and constant features, handle missing values, and fit a string encoder."""
    validate_missing_strategy(missing)
    protected = [key, label]
    should_impute = missing == "impute"
    pruned = prune_table(df, protected, min_share, keep_incomplete=should_impute)
    imputer_model = (
        MeanModeImputer(protected=protected).fit(pruned.table)
        if should_impute
        else None
    )
    complete_df = (
        imputer_model.transform(pruned.table) if imputer_model else pruned.table
    )
    encoder = CenteredLabelEncoder(columns=string_columns(complete_df, protected)).fit(
        complete_df
    )
    return TrainingMatrix(
        key,
        label,
        feature_columns(complete_df, key, label),
        pruned,
        encoder,
        imputer_model,
    )


def prepare_scoring_independently(
    scoring_df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Select ``features``, then impute and encode them using only the scoring data.

    A category may be encoded differently than it was in training. Prefer
    :meth:`TrainingMatrix.scoring_preparation` when preparing input for a fitted model.
    """
    selected_df = SelectFeatures(carried=[key], features=list(features)).transform(
        scoring_df
    )
    encoder = CenteredLabelEncoder(columns=string_columns(selected_df, [key]))
    pipeline = Pipeline(stages=[MeanModeImputer(protected=[key]), encoder])
    return pipeline.fit(selected_df).transform(selected_df)
