"""House price prediction from raw train and test CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabmill.functions.columns import doubles_array, numeric_columns
from tabmill.models.adaboost import fit_adaboost
from tabmill.models.settings import AdaBoostSettings
from tabmill.models.shards import build_training_set
from tabmill.operators.cleaning import StepShape
from tabmill.operators.distributions import histogram
from tabmill.operators.metrics import regression_metrics
from tabmill.operators.ordering import forward_fill, with_position
from tabmill.operators.reshaping import union_tables
from tabmill.operators.sampling import assign_consecutive_folds, split_by_fold
from tabmill.plans.houses.deliveries import LAYOUT
from tabmill.plans.houses.regression import (
    FEATURE_BINS,
    FOLDS,
    HISTOGRAM_BINS,
    PRICE_MODEL,
)
from tabmill.plans.houses.tables import HOUSE, PRICE
from tabmill.runtime import materialize
from tabmill.sources import csv_lines
from tabmill.sources.csv_tables import write_csv
from tabmill.sources.reports import Outputs, build_shape_report


def _load_and_fill(data_dir: str, outputs: Outputs) -> tuple[DataFrame, list[str]]:
    """Return valid numeric records, indexed and forward-filled per dataset, and feature names."""
    lines = csv_lines.read_lines(outputs.spark, data_dir, list(LAYOUT.headers))
    parsed = outputs.write("parsed_lines", csv_lines.classify_lines(lines, LAYOUT))
    outputs.write("quarantine", csv_lines.rejected_lines(parsed))
    line_counts = outputs.report(
        "line_counts", csv_lines.count_line_outcomes(parsed, ["dataset"])
    )

    records = csv_lines.get_valid_records(parsed)
    feature_cols = numeric_columns(records, ["line_id", HOUSE, PRICE])
    numeric_cols = [HOUSE, *feature_cols, PRICE]
    shapes = {
        dataset: [
            StepShape("loaded", row_count, len(LAYOUT.headers[dataset])),
            StepShape(
                "numeric",
                row_count,
                len(set(numeric_cols) & set(LAYOUT.headers[dataset])),
            ),
        ]
        for dataset, row_count in line_counts.select(
            "dataset", "loaded_lines"
        ).collect()
    }
    outputs.report("shapes", build_shape_report(outputs.spark, shapes))

    indexed = with_position(
        records.select("dataset", "line_id", *numeric_cols), ["line_id"], ["dataset"]
    )
    filled = forward_fill(
        materialize(indexed), ["position"], [*feature_cols, PRICE], ["dataset"]
    )
    return materialize(filled), feature_cols


def house_csv_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AdaBoostSettings = PRICE_MODEL,
    single_file: bool = False,
) -> DataFrame:
    """Cross-validate and refit the price model on train.csv, then predict prices for test.csv.

    Labelled training rows get out-of-fold predictions; all other rows are scored by the refitted
    model. If there are fewer labelled rows than folds, all predictions are null.
    """
    outputs = Outputs(spark, output_dir, "house_csv_prediction")
    houses, feature_cols = _load_and_fill(data_dir, outputs)
    is_labelled = (col("dataset") == "train") & col(PRICE).isNotNull()
    labelled = assign_consecutive_folds(houses.filter(is_labelled), "position", FOLDS)
    outputs.write("price_histogram", histogram(labelled, PRICE, HISTOGRAM_BINS))

    training_set = build_training_set(
        labelled, "position", PRICE, feature_cols, "fold", FEATURE_BINS
    )
    scoring_dfs = {fold: split_by_fold(labelled, fold)[1] for fold in range(FOLDS)}
    scoring_dfs[None] = houses.filter(~is_labelled)
    if training_set.rows() < FOLDS:
        scored = union_tables(scoring_dfs.values()).withColumn(
            "prediction", lit(None).cast("double")
        )
    else:
        models = fit_adaboost(training_set, settings, list(scoring_dfs))
        scored = union_tables(
            model.transform(df) for model, df in zip(models, scoring_dfs.values())
        )

    feature_array = doubles_array(feature_cols).alias("features")
    predictions = outputs.write(
        "scores",
        scored.select(
            "dataset", "position", HOUSE, feature_array, PRICE, "fold", "prediction"
        ),
    )
    fold_metrics = regression_metrics(
        predictions.filter(is_labelled), PRICE, "prediction", ["fold"]
    )
    outputs.report("fold_scores", fold_metrics)
    test_predictions = predictions.filter("dataset = 'test'").selectExpr(
        HOUSE, f"prediction AS {PRICE}"
    )
    write_csv(test_predictions, outputs.path("predictions"), single_file)
    return predictions
