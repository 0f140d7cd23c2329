"""Principal component analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import PCA, PCAModel, StandardScaler, StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, posexplode

from tabmill.functions.columns import column, collection_literal
from tabmill.functions.vectors import feature_vector


@dataclass(frozen=True)
class PCAProjection:
    """A fitted PCA projection of non-null features, which are mean-centered but not scaled.

    Centering is a separate step because Spark's PCA transform does not center its input.
    """

    features: Sequence[str]
    centring: StandardScalerModel
    axes: PCAModel

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> PCAProjection:
        """Fit all principal components. Requires at least two rows."""
        vectors_df = df.select(feature_vector(feature_cols).alias("_features"))
        scaler_model = StandardScaler(
            withMean=True, withStd=False, inputCol="_features", outputCol="_centred"
        ).fit(vectors_df)
        pca = PCA(k=len(feature_cols), inputCol="_centred", outputCol="scores")
        return cls(
            feature_cols, scaler_model, pca.fit(scaler_model.transform(vectors_df))
        )

    @property
    def variances(self) -> list[float]:
        """The variance explained by each component, in descending order."""
        total_variance = self.centring.std.dot(self.centring.std)
        return (self.axes.explainedVariance.toArray() * total_variance).tolist()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the principal component scores as the array column ``scores``."""
        centered_df = self.centring.transform(
            df.withColumn("_features", feature_vector(self.features))
        )
        projected_df = self.axes.transform(centered_df).drop("_features", "_centred")
        return projected_df.withColumn("scores", vector_to_array("scores"))


def principal_components(
    df: DataFrame, key: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each row's ``score`` on every ``component``, with the component's ``variance``.

    The features must not contain nulls and must not all be constant.
    """
    if not feature_cols:
        empty_array = "CAST(array() AS ARRAY<STRUCT<component: INT, score: DOUBLE, variance: DOUBLE>>)"
        return df.select(column(key), inline(expr(empty_array)))

    projection = PCAProjection.fit(df, feature_cols)
    scores = posexplode("scores").alias("component", "score")
    variance = collection_literal(projection.variances, "array<double>")[
        col("component")
    ]
    return (
        projection.transform(df)
        .select(column(key), scores)
        .withColumn("variance", variance)
    )
