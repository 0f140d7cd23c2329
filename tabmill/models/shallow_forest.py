"""Depth-limited random forest classifiers.

MLlib traverses every tree for every row at each level. On large tables, trees trained without
bootstrapping share histograms instead. They use the same split rules, but sample different features
for the same seed, and their thresholds are computed from all rows rather than from a sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from tabmill.functions.columns import column
from tabmill.functions.vectors import positive_probability
from tabmill.models.settings import ForestSettings
from tabmill.models.shards import choose_shard_count
from tabmill.models.shared_nodes import SharedForest, fit_shared_forest

# Limits for sharing histograms: the minimum row count, and the maximum nodes * features per level.
SHARE_SUMS_FROM_ROWS = 100_000
MAX_SHARED_HISTOGRAMS = 250_000


def balanced_class_weight(label_col: str, positives: int, negatives: int) -> Column:
    """Return sample weights that average to 1 and give both classes the same total weight."""
    class_count = when(column(label_col) == 1, positives).otherwise(negatives)
    return try_divide(lit((positives + negatives) / 2), class_count)


@dataclass(frozen=True)
class ShallowForest:
    """A fitted forest. If the training set was empty, ``model`` is ``None`` and it predicts 0.5."""

    model: RandomForestClassificationModel | SharedForest | None

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add a ``probability`` column for the positive class."""
        if self.model is None:
            return vectors.withColumn("probability", lit(0.5))
        if isinstance(self.model, SharedForest):
            features = vector_to_array(col("features"))
            return vectors.withColumn("probability", self.model.probability(features))
        scored_df = self.model.transform(vectors).drop("rawPrediction", "prediction")
        return scored_df.withColumn("probability", positive_probability("probability"))


def fit_shallow_forest(
    vectors: DataFrame,
    label_col: str,
    settings: ForestSettings,
    weight: Column | None = None,
) -> ShallowForest:
    """Fit a forest on the ``features`` vector column. Use ``fit_forests`` for deep trees."""
    if settings.min_split_rows > 2 * settings.min_leaf_rows:
        raise ValueError("MLlib has no limit on the rows per split")
    feature_fraction = settings.feature_share
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        bootstrap=settings.bootstrap,
        featureSubsetStrategy=(
            str(float(feature_fraction)) if feature_fraction else "sqrt"
        ),
        seed=settings.seed,
        weightCol="weight",
    )
    weight = lit(1.0) if weight is None else weight
    train_df = vectors.select(
        "features", column(label_col).alias("label"), weight.alias("weight")
    )
    num_rows, num_valid = train_df.selectExpr(
        "count(*)", "count_if(label IN (0, 1) AND weight >= 0)"
    ).first()
    if not num_rows:
        return ShallowForest(None)
    num_features = len(train_df.first().features)
    num_histograms = settings.trees * 2 ** (settings.max_depth - 1) * num_features
    can_share = (
        num_valid == num_rows
        and not settings.bootstrap
        and 0 < num_histograms <= MAX_SHARED_HISTOGRAMS
    )
    if can_share and num_rows >= SHARE_SUMS_FROM_ROWS:
        array_df = train_df.withColumn("features", vector_to_array(col("features")))
        return ShallowForest(fit_shared_forest(array_df, num_features, settings))
    row_bytes = 4 * (settings.trees + num_features)
    num_shards = choose_shard_count(vectors.sparkSession, num_rows, row_bytes)
    # Copying drops the training summary, which would serialize the session into every scoring task.
    return ShallowForest(classifier.fit(train_df.repartition(num_shards)).copy())
