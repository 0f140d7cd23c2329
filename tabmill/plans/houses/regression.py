"""House price regression with AdaBoost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tabmill.functions.columns import columns_except
from tabmill.models.adaboost import fit_adaboost
from tabmill.models.settings import AdaBoostSettings
from tabmill.models.shards import build_training_set
from tabmill.operators import sampling
from tabmill.operators.cleaning import StepShape
from tabmill.operators.distributions import histogram
from tabmill.operators.joins import lookup_join
from tabmill.operators.metrics import regression_metrics as score_regression
from tabmill.operators.reshaping import union_tables
from tabmill.plans.houses.tables import HOUSE, PRICE, SEED, forward_fill, read_houses
from tabmill.runtime import materialize
from tabmill.sources.reports import Outputs, build_shape_report, create_local_df

FOLDS = 3
HOLDOUT_SHARE = 0.3
HISTOGRAM_BINS = 25
# Boosting upweights outliers, so the tails of the feature distributions need fine bins.
FEATURE_BINS = 64

# Default hyperparameters for the price model.
PRICE_MODEL = AdaBoostSettings(trees=100, max_depth=3, learning_rate=2)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the houses exactly 70/30 into training and holdout sets."""
    houses = read_houses(spark, data_dir).select(HOUSE, PRICE)
    split_df, quotas = sampling.holdout_split(houses, HOUSE, HOLDOUT_SHARE, SEED)
    return split_df.selectExpr("*", f"{sum(quotas.values())}L AS holdout_rows")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tax-assessed value as a predictor of the sale price."""
    return score_regression(read_houses(spark, data_dir), PRICE, "assessed_value")


def house_price_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AdaBoostSettings = PRICE_MODEL,
) -> DataFrame:
    """Cross-validate the price model on consecutive folds of the forward-filled houses.

    Return the out-of-fold predictions with each fold's R-squared.
    """
    outputs = Outputs(spark, output_dir, "house_price_cross_validation")
    houses = read_houses(spark, data_dir)
    filled = materialize(forward_fill(spark, data_dir))
    folds_df = sampling.assign_consecutive_folds(filled, HOUSE, FOLDS)
    training_set = build_training_set(
        folds_df,
        HOUSE,
        PRICE,
        columns_except(filled, [HOUSE, PRICE]),
        "fold",
        FEATURE_BINS,
    )
    shapes = [
        StepShape("loaded", training_set.rows(), len(houses.columns)),
        StepShape("numeric", training_set.rows(), len(filled.columns)),
    ]
    outputs.report("shapes", build_shape_report(spark, {"houses": shapes}))
    outputs.write("price_histogram", histogram(houses, PRICE, HISTOGRAM_BINS))

    models = fit_adaboost(training_set, settings, range(FOLDS))
    out_of_fold_df = union_tables(
        model.transform(sampling.split_by_fold(folds_df, fold)[1])
        for fold, model in enumerate(models)
    )
    predictions = outputs.write(
        "predictions", out_of_fold_df.select(HOUSE, "fold", PRICE, "prediction")
    )
    fold_metrics = outputs.report(
        "fold_scores", score_regression(predictions, PRICE, "prediction", ["fold"])
    )
    return lookup_join(
        predictions, fold_metrics.selectExpr("fold", "r2 AS fold_r2"), ["fold"]
    )


def adaboost_rounds(
    spark: SparkSession, data_dir: str, settings: AdaBoostSettings = PRICE_MODEL
) -> DataFrame:
    """Report the loss, tree weight and ensemble holdout R-squared for each boosting round."""
    filled = materialize(forward_fill(spark, data_dir))
    feature_cols = columns_except(filled, [HOUSE, PRICE])
    split_df = sampling.holdout_split(filled, HOUSE, HOLDOUT_SHARE, SEED).table
    training_set = build_training_set(
        sampling.get_training_rows(split_df),
        HOUSE,
        PRICE,
        feature_cols,
        max_bins=FEATURE_BINS,
    )
    (model,) = fit_adaboost(training_set, settings)

    rounds = range(1, len(model.tree_weights) + 1)
    stage_expr = posexplode(model.staged_predictions(spark, rounds)).alias(
        "stage", "prediction"
    )
    staged_predictions = sampling.holdout_rows(split_df).select(PRICE, stage_expr)
    stage_metrics = score_regression(staged_predictions, PRICE, "prediction", ["stage"])
    training_history = create_local_df(
        spark,
        zip(rounds, model.average_losses, model.tree_weights),
        "round_no int, average_loss double, tree_weight double",
    )
    return training_history.join(
        stage_metrics.selectExpr("stage + 1 AS round_no", "r2 AS holdout_r2"),
        "round_no",
        "left",
    )
