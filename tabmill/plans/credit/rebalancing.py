"""Methods for handling class imbalance in the credit data, and a job to compare them."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabmill.functions.columns import columns_except
from tabmill.models.settings import ForestSettings
from tabmill.models.shallow_forest import balanced_class_weight, fit_shallow_forest
from tabmill.operators import sampling, synthetic
from tabmill.operators.cleaning import SparseColumnDropper, prune_table
from tabmill.operators.components import PCAProjection, principal_components
from tabmill.operators.metrics import roc_auc
from tabmill.operators.profiling import class_balance
from tabmill.operators.reshaping import (
    select_numeric,
    union_tables,
    union_with_source_label,
)
from tabmill.plans.credit.classifiers import SHALLOW_FOREST
from tabmill.plans.credit.features import build_merged_matrix
from tabmill.plans.credit.tables import (
    APPLICANT,
    HOLDOUT_SHARE,
    SEED,
    TARGET,
    read_applications,
)
from tabmill.runtime import materialize, run_concurrently
from tabmill.sources.reports import Outputs, create_local_df

# Features used for the nearest-neighbour search between applicants.
NEIGHBOUR_FEATURES = [
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
    "ext_source_2",
]
NEIGHBOUR_SLACK = 0.5

_LABEL_AS_TARGET = f"label AS {TARGET}"
_SYNTHETIC_POINT_COLUMNS = ("base_id", "neighbour_id", "gap", "features")


def _read_application_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthetic.to_points(
        read_applications(spark, data_dir), APPLICANT, TARGET, NEIGHBOUR_FEATURES
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the applicants exactly 80/20, stratified by target."""
    applicants = read_applications(spark, data_dir).select(APPLICANT, TARGET)
    split_df, quotas = sampling.holdout_split(
        applicants, APPLICANT, HOLDOUT_SHARE, SEED, TARGET
    )
    class_quota = when(col(TARGET) == 1, quotas.get(1, 0)).otherwise(quotas.get(0, 0))
    return split_df.withColumn("class_holdout_rows", class_quota.cast("bigint"))


def undersample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Undersample the majority class, write the result and return a ``kept`` flag per applicant."""
    flagged = sampling.mark_undersample(
        read_applications(spark, data_dir), APPLICANT, TARGET, SEED
    )
    balanced = flagged.filter("kept").drop("kept", "class_quota")
    Outputs(spark, output_dir, "undersample").write("balanced", balanced)
    return flagged.select(APPLICANT, TARGET, "kept", "class_quota")


def oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the minority class, write the result and return each row's origin."""
    oversampled = sampling.oversample(
        read_applications(spark, data_dir), APPLICANT, TARGET, SEED
    )
    balanced = Outputs(spark, output_dir, "oversample").write("balanced", oversampled)
    return balanced.selectExpr(
        "IF(sample_no IS NULL, 'original', 'copy') AS origin",
        f"coalesce(sample_no, {APPLICANT}) AS row_id",
        f"{APPLICANT} AS source_id",
        TARGET,
    )


def _write_balanced(
    outputs: Outputs, points: DataFrame, synthetic_points: DataFrame
) -> DataFrame:
    """Write the original and synthetic points, and return the written synthetic rows."""
    balanced = outputs.write(
        "balanced", synthetic.append_synthetic_points(points, synthetic_points)
    )
    return balanced.filter(col("tier") == synthetic.SYNTHETIC)


def smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the classes with SMOTE, using exact nearest neighbours in the minority class."""
    points = _read_application_points(spark, data_dir)
    outputs = Outputs(spark, output_dir, "smote")
    synthetic_points = _write_balanced(outputs, points, synthetic.smote(points, SEED))
    return synthetic_points.selectExpr(
        "id AS sample_no", _LABEL_AS_TARGET, *_SYNTHETIC_POINT_COLUMNS
    )


def smote_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SMOTE on all dense numeric features, using approximate nearest neighbours."""
    numeric_df = select_numeric(read_applications(spark, data_dir))
    feature_cols = columns_except(
        SparseColumnDropper().fit(numeric_df).transform(numeric_df), [APPLICANT, TARGET]
    )
    points = synthetic.to_points(numeric_df, APPLICANT, TARGET, feature_cols)
    synthetic_points = synthetic.smote(points, SEED, slack=NEIGHBOUR_SLACK)
    return synthetic_points.selectExpr(
        "sample_no", _LABEL_AS_TARGET, *_SYNTHETIC_POINT_COLUMNS
    )


def adasyn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample with ADASYN, favouring minority points with more majority-class neighbours."""
    points = _read_application_points(spark, data_dir)
    outputs = Outputs(spark, output_dir, "adasyn")
    synthetic_points = _write_balanced(outputs, points, synthetic.adasyn(points, SEED))
    return synthetic_points.selectExpr(
        "base_id",
        "copy_no",
        _LABEL_AS_TARGET,
        "majority_neighbours",
        *_SYNTHETIC_POINT_COLUMNS[1:],
    )


def smote_enn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply SMOTE and write the rows that pass the edited nearest neighbours (ENN) filter."""
    flagged = materialize(
        synthetic.smote_enn(_read_application_points(spark, data_dir), SEED)
    ).selectExpr(
        f"IF(tier = {synthetic.ORIGINAL}, 'original', 'synthetic') AS origin",
        "id AS row_id",
        _LABEL_AS_TARGET,
        *_SYNTHETIC_POINT_COLUMNS,
        "kept",
    )
    Outputs(spark, output_dir, "smote_enn").write(
        "training_rows", flagged.filter("kept").drop("kept")
    )
    return flagged


def rebalancing_comparison(
    spark: SparkSession, data_dir: str, settings: ForestSettings = SHALLOW_FOREST
) -> DataFrame:
    """Train the same forest with each rebalancing method and evaluate on one unmodified holdout."""
    split = sampling.holdout_split(
        _read_application_points(spark, data_dir), "id", HOLDOUT_SHARE, SEED, "label"
    )
    points = materialize(split.table)
    train_df = sampling.get_training_rows(points).drop("split")
    holdout_df = sampling.holdout_rows(points).withColumn(
        "features", array_to_vector("features")
    )
    smote_df = materialize(
        synthetic.append_synthetic_points(train_df, synthetic.smote(train_df, SEED))
    )
    methods = {
        "smote_enn": lambda: synthetic.flag_neighbour_agreement(smote_df).filter(
            "kept"
        ),
        "adasyn": lambda: synthetic.append_synthetic_points(
            train_df, synthetic.adasyn(train_df, SEED)
        ),
        "smote": lambda: smote_df,
        "oversample": lambda: sampling.oversample(train_df, "id", "label", SEED),
        "undersample": lambda: sampling.undersample(train_df, "id", "label", SEED),
        "class_weight": lambda: train_df,
        "none": lambda: train_df,
    }

    def evaluate_method(method: str) -> tuple:
        resampled_df = materialize(
            methods[method]().select(
                "label", array_to_vector("features").alias("features")
            )
        )
        positives, negatives = resampled_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        weight = (
            balanced_class_weight("label", positives, negatives)
            if method == "class_weight"
            else None
        )
        forest = fit_shallow_forest(resampled_df, "label", settings, weight)
        auc = roc_auc(forest.transform(holdout_df), "label", "probability").first().auc
        return method, sum(split.quotas.values()), positives, negatives, auc

    return create_local_df(
        spark,
        run_concurrently(
            spark,
            [partial(evaluate_method, method) for method in methods],
            len(methods),
        ),
        "method string, holdout_rows bigint, fit_positives bigint, fit_negatives bigint, "
        "holdout_auc double",
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply PCA to the applicants' dense numeric features, using complete rows only."""
    pruned = prune_table(
        select_numeric(read_applications(spark, data_dir)), [APPLICANT, TARGET]
    )
    feature_cols = (
        columns_except(pruned.table, [APPLICANT, TARGET]) if pruned.rows > 1 else []
    )
    return principal_components(pruned.table, APPLICANT, feature_cols)


def undersampled_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Undersample the credit training matrix, then fit and apply PCA on the sampled rows.

    Every applicant in the matrix is returned. ``scores`` is populated only for sampled rows, and
    only if there are at least two of them.
    """
    outputs = Outputs(spark, output_dir, "undersampled_pca")
    _, matrix = build_merged_matrix(spark, data_dir)
    flagged = sampling.mark_undersample(
        materialize(matrix.table), APPLICANT, TARGET, SEED
    )
    sampled = flagged.filter("kept")
    class_balances = {
        "before": class_balance(flagged, TARGET),
        "after": class_balance(sampled, TARGET),
    }
    outputs.report("class_balance", union_with_source_label(class_balances, "stage"))

    has_enough_rows = sampled.count() > 1
    if has_enough_rows and matrix.features:
        projected = PCAProjection.fit(sampled, matrix.features).transform(sampled)
    else:
        projected = sampled.withColumn(
            "scores", lit([] if has_enough_rows else None).cast("array<double>")
        )
    base_cols = [APPLICANT, TARGET, "kept", "class_quota"]
    train_df = outputs.write("training_rows", projected.select(*base_cols, "scores"))
    component_count = lit(len(matrix.features)).alias("component_count")
    all_applicants = union_tables(
        [train_df, flagged.filter("NOT kept").select(*base_cols)]
    )
    return all_applicants.select(*base_cols, component_count, "scores")
