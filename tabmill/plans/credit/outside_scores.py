"""Evaluation of external credit scores as predictors of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmill.functions.columns import as_double
from tabmill.functions.scalar import predicted_class
from tabmill.operators import metrics
from tabmill.operators.reshaping import cells, add_missing_slots, attach_slot_names
from tabmill.plans.credit.tables import TARGET, read_applications

EXTERNAL_SCORE_COLUMNS = ["ext_source_1", "ext_source_2", "ext_source_3"]


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates for each external score at every threshold."""
    scores = cells(read_applications(spark, data_dir), EXTERNAL_SCORE_COLUMNS, [TARGET])
    return attach_slot_names(
        metrics.roc_curve(scores, TARGET, "value", ["slot"]),
        EXTERNAL_SCORE_COLUMNS,
        "score_name",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each external score."""
    scores = cells(read_applications(spark, data_dir), EXTERNAL_SCORE_COLUMNS, [TARGET])
    auc_by_score = add_missing_slots(
        metrics.roc_auc(scores, TARGET, "value", ["slot"]), EXTERNAL_SCORE_COLUMNS
    )
    return attach_slot_names(
        auc_by_score.fillna(0, ["positives", "negatives"]),
        EXTERNAL_SCORE_COLUMNS,
        "score_name",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for ``ext_source_2`` at a threshold of 0.5."""
    prediction = predicted_class(as_double("ext_source_2"))
    return metrics.classification_report(
        read_applications(spark, data_dir), TARGET, prediction
    )
