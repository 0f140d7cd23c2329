"""Exact classification and regression metrics, optionally computed per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from tabmill.functions.columns import column, as_double, quote
from tabmill.functions.scalar import ratio_or_zero
from tabmill.operators.ordering import running_totals
from tabmill.runtime import materialize


def _cumulative_counts_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Count positives and negatives at each distinct score, with running and overall totals."""
    score_counts = (
        df.filter(as_double(score).isNotNull())
        .groupBy(*map(column, by), as_double(score).alias("threshold"))
        .agg(
            count_if(column(label) == 1).alias("positives"),
            count_if(column(label) == 0).alias("negatives"),
        )
    )
    sum_cols = {"positives": "positives", "negatives": "negatives"}
    return running_totals(materialize(score_counts), [-col("threshold")], sum_cols, by)


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute true and false positive counts and rates per score; ties share one threshold."""
    return _cumulative_counts_by_score(df, label, score, by).selectExpr(
        *map(quote, by),
        "threshold",
        "positives_so_far AS true_positives",
        "negatives_so_far AS false_positives",
        "try_divide(positives_so_far, positives_total) AS tpr",
        "try_divide(negatives_so_far, negatives_total) AS fpr",
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, without binning; null unless both classes are present."""
    concordant_pairs = "sum(negatives * (positives_so_far - positives / 2))"
    return (
        _cumulative_counts_by_score(df, label, score, by)
        .groupBy(*map(column, by))
        .agg(
            expr("zeroifnull(sum(positives)) AS positives"),
            expr("zeroifnull(sum(negatives)) AS negatives"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def classification_report(
    df: DataFrame,
    label: str,
    prediction: str | Column,
    by: Sequence[str] = (),
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Compute precision, recall, F1 and support for each class.

    The ``weighted`` row holds the support-weighted averages. Undefined metrics are 0.
    """
    predictions = df.select(
        *map(column, by), column(label).alias("_is"), column(prediction).alias("_said")
    )
    metrics = ("precision", "recall", "f1")

    def build_class_metrics(class_label: int) -> Column:
        is_actual = col("_is") == class_label
        is_predicted = col("_said") == class_label
        true_positives, support, predicted_count = map(
            count_if, (is_actual & is_predicted, is_actual, is_predicted)
        )
        return struct(
            lit(str(class_label)).alias("label"),
            ratio_or_zero(true_positives, predicted_count).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(2 * true_positives, predicted_count + support).alias("f1"),
            support.alias("support"),
        )

    grouped = predictions.dropna(subset=["_is", "_said"]).groupBy(*map(column, by))
    class_metrics = grouped.agg(
        array(*map(build_class_metrics, classes)).alias("lines")
    )
    support = expr("aggregate(lines, 0L, (total, line) -> total + line.support)")
    weighted_sum = (
        "aggregate(lines, 0D, (total, line) -> total + line.support * line.{})"
    )
    weighted_avg = struct(
        lit("weighted").alias("label"),
        *[
            ratio_or_zero(expr(weighted_sum.format(m)), support).alias(m)
            for m in metrics
        ],
        support.alias("support"),
    )
    return class_metrics.select(
        *map(column, by), inline(array_append("lines", weighted_avg))
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows``, RMSE, RMSLE (on ``ln(1 + x)``) and R-squared (``1 - SSE / SST``)."""
    predictions = df.select(
        *map(column, by),
        as_double(label).alias("_is"),
        as_double(prediction).alias("_said"),
    )
    mse = "avg(pow(_said - _is, 2))"
    rmsle = "sqrt(avg(pow(log1p(_said) - log1p(_is), 2)))"
    return (
        predictions.dropna(subset=["_is", "_said"])
        .groupBy(*map(column, by))
        .agg(
            expr("count(*) AS scored_rows"),
            expr(f"sqrt({mse}) AS rmse"),
            expr(f"IF(min(least(_is, _said)) > -1, {rmsle}, NULL) AS rmsle"),
            expr(f"IF(min(_is) < max(_is), 1 - {mse} / var_pop(_is), NULL) AS r2"),
        )
    )
