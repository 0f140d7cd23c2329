"""Synthetic oversampling by interpolating between minority rows and their nearest neighbours.

SMOTE is from Chawla et al. (2002), ADASYN from He et al. (2008), and SMOTE followed by edited
nearest neighbours from Batista et al. (2004). All take the output of :func:`to_points`.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, size

from tabmill.functions.columns import (
    column,
    collection_literal,
    doubles_array,
    select_columns,
)
from tabmill.functions.draws import random_index, random_uniform
from tabmill.operators.cleaning import drop_incomplete_rows
from tabmill.operators.neighbours import nearest_neighbours
from tabmill.operators.reshaping import union_tables
from tabmill.operators.sampling import (
    ClassImbalance,
    sample_with_replacement,
    measure_imbalance,
)
from tabmill.runtime import materialize

ORIGINAL, SYNTHETIC = 0, 1
COPIES_PER_CHUNK = 10_000


def to_points(
    df: DataFrame, key: str, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Convert rows to labelled points, dropping incomplete ones; key and label must be integers."""
    return drop_incomplete_rows(
        select_columns(df, [key, label_col, *feature_cols])
    ).select(
        lit(ORIGINAL).alias("tier"),
        column(key).cast("bigint").alias("id"),
        column(label_col).cast("int").alias("label"),
        doubles_array(feature_cols).alias("features"),
    )


def _select_minority_points(points: DataFrame) -> tuple[DataFrame, ClassImbalance]:
    """Return the minority points and the class imbalance.

    A single minority point has no neighbour to interpolate with, so the deficit is set to zero.
    """
    imbalance = measure_imbalance(points, "label")
    if imbalance.minority_rows < 2:
        imbalance = imbalance._replace(deficit=0)
    return points.filter(col("label") == lit(imbalance.minority)), imbalance


def _interpolate(base_points: DataFrame, seed: int, *id_cols: str) -> DataFrame:
    """Interpolate by a random fraction between each base point and a randomly chosen neighbour."""
    index = random_index(size("neighbours"), seed, "neighbour", *id_cols).cast("int")
    pairs = base_points.withColumns(
        {
            "neighbour": get("neighbours", index),
            "gap": random_uniform(seed, "gap", *id_cols),
        }
    )
    features_expr = "zip_with(features, neighbour.features, (own, other) -> own + gap * (other - own))"
    synthetic = pairs.withColumns(
        {"features": expr(features_expr), "neighbour_id": col("neighbour.id")}
    )
    return synthetic.withColumnRenamed("id", "base_id").drop(
        "tier", "neighbour", "neighbours"
    )


def smote(points: DataFrame, seed: int, k: int = 5, slack: float = 0.0) -> DataFrame:
    """Generate enough synthetic points to balance the classes, sampling base points uniformly.

    The output columns are ``sample_no``, ``base_id``, ``label``, ``features``, ``gap`` and
    ``neighbour_id``. ``slack`` makes the neighbour search approximate.
    """
    minority, (_, rows, deficit) = _select_minority_points(points)
    base_points = materialize(nearest_neighbours(minority, minority, k, slack))
    return _interpolate(
        sample_with_replacement(base_points, "id", rows, deficit, seed),
        seed,
        "sample_no",
    )


def adasyn(points: DataFrame, seed: int, k: int = 5) -> DataFrame:
    """Generate synthetic points from each base point in proportion to its ``majority_neighbours``.

    Points from the same base are numbered by ``copy_no``. Quotas are rounded half to even, so the
    classes are only approximately balanced.
    """
    minority, (_, _, deficit) = _select_minority_points(points)
    majority_counts = materialize(
        nearest_neighbours(minority, points, k).selectExpr(
            "id",
            "size(filter(neighbours, other -> other.label != label)) AS majority_neighbours",
        )
    )
    total = majority_counts.agg(F.sum("majority_neighbours")).first()[0]
    quotas = [
        round(Fraction(deficit * count, total)) if total else 0
        for count in range(k + 1)
    ]
    quota = collection_literal(quotas, "array<bigint>")[col("majority_neighbours")]
    base_points = nearest_neighbours(minority, minority, k).join(
        majority_counts.withColumn("quota", quota), "id"
    )

    # One base point can account for most of the deficit, so chunk and repartition to avoid skew.
    last_copy = f"least(first_copy + {COPIES_PER_CHUNK}, quota) - 1"
    copies = (
        base_points.filter("quota > 0")
        .selectExpr(
            "*", f"explode(sequence(0, quota - 1, {COPIES_PER_CHUNK})) AS first_copy"
        )
        .repartition("id", "first_copy")
        .selectExpr("*", f"explode(sequence(first_copy, {last_copy})) AS copy_no")
    )
    return _interpolate(copies.drop("quota", "first_copy"), seed, "id", "copy_no")


def append_synthetic_points(points: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the original and synthetic points, tagging the latter with a higher ``tier``."""
    tagged = synthetic.withColumn("tier", lit(SYNTHETIC)).withColumnRenamed(
        "sample_no", "id"
    )
    return union_tables([points, tagged])


def flag_neighbour_agreement(points: DataFrame, k: int = 3) -> DataFrame:
    """Add a ``kept`` flag that is true if a point's ``k`` nearest neighbours all share its label."""
    points = materialize(points)
    agreement = nearest_neighbours(points, points, k).selectExpr(
        "tier", "id", "forall(neighbours, other -> other.label = label) AS kept"
    )
    return points.join(agreement, ["tier", "id"])


def smote_enn(points: DataFrame, seed: int) -> DataFrame:
    """Balance the classes with :func:`smote`, then set ``kept`` to false where they overlap."""
    return flag_neighbour_agreement(
        append_synthetic_points(points, smote(points, seed))
    )
