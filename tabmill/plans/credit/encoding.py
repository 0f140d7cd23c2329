"""Categorical encoding of the credit tables, and preprocessing of new applications for scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabmill.functions.columns import collection_literal, quote
from tabmill.operators.cleaning import prune_table
from tabmill.operators.encoding import CenteredLabelEncoder, OneHotEncoder
from tabmill.operators.preparation import (
    feature_columns,
    prepare_scoring_independently,
    build_training_matrix,
)
from tabmill.operators.reshaping import melt_features
from tabmill.plans.credit import tables
from tabmill.plans.credit.tables import (
    APPLICANT,
    APPLICATION_CATEGORIES,
    CREDIT,
    TARGET,
)
from tabmill.sources.reports import Outputs


def one_hot_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the one-hot encoded credit reports; return the indicators as arrays."""
    credits = tables.read_credits(spark, data_dir)
    encoder = OneHotEncoder(prefixes=tables.CREDIT_PREFIXES).fit(credits)
    encoded = Outputs(spark, output_dir, "one_hot_credits").write(
        "credits", encoder.transform(credits)
    )

    indicators_sql = ", ".join(
        quote(indicator.name) for indicator in encoder.indicators
    )
    names = collection_literal(
        [indicator.feature for indicator in encoder.indicators], "array<string>"
    )
    assembled = encoded.selectExpr(
        APPLICANT, CREDIT, f"CAST(array({indicators_sql}) AS ARRAY<INT>) AS indicators"
    )
    return assembled.withColumn(
        "set_names", F.filter(names, lambda _, i: col("indicators")[i] == 1)
    )


def label_encode_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode application categories in sorted order, centred on each column's median code."""
    categories = tables.read_applications(spark, data_dir).select(
        APPLICANT, *APPLICATION_CATEGORIES
    )
    return (
        CenteredLabelEncoder(columns=APPLICATION_CATEGORIES)
        .fit(categories)
        .transform(categories)
    )


def prepare_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the scoring set to the training features; impute and encode from its own statistics."""
    pruned = prune_table(tables.read_applications(spark, data_dir), [APPLICANT, TARGET])
    features = feature_columns(pruned.table, APPLICANT, TARGET)
    scoring_df = tables.read_new_applications(spark, data_dir)
    return melt_features(
        prepare_scoring_independently(scoring_df, APPLICANT, features),
        [APPLICANT],
        features,
    )


def fitted_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessing pipeline, then reload it and transform new applications."""
    path = Outputs(spark, output_dir, "fitted_preparation").path("preparation")
    matrix = build_training_matrix(
        tables.read_applications(spark, data_dir), APPLICANT, TARGET
    )
    matrix.scoring_preparation().write().overwrite().save(path)

    prepared = PipelineModel.load(path).transform(
        tables.read_new_applications(spark, data_dir)
    )
    return melt_features(
        prepared, [APPLICANT], matrix.features if matrix.pruned.rows else []
    )
