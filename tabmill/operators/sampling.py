"""Exact-size random splits, and class balancing by undersampling or oversampling.

The key must be unique. Results are deterministic for a given seed and set of keys, regardless of
partitioning or row order.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from tabmill.functions.columns import column
from tabmill.functions.draws import random_bits, random_index
from tabmill.operators.joins import lookup_join
from tabmill.operators.ordering import with_position
from tabmill.operators.reshaping import union_tables

FIT, HOLDOUT = "fit", "holdout"
MAX_CLASSES = 256
RANKED_ROWS = 100_000

_BUCKET_BITS = 12


class RandomOrder:
    """A pseudorandom ordering of the rows within each class, based on a hash of the key.

    Splitting at an exact position avoids a global sort: row counts per hash bucket identify the
    bucket containing the position, large buckets are subdivided the same way, and only the keys
    in the final small bucket are ranked. The row at that position becomes a threshold, so the
    split itself is a simple column expression.
    """

    def __init__(
        self, df: DataFrame, key: str, seed: int, salt: str, by: str | None = None
    ) -> None:
        bits = random_bits(seed, salt, key)
        self._class = column(by) if by else lit(0)
        self._place = struct(bits.alias("bits"), column(key).alias("key"))
        self._keys = df.select(
            self._class.alias("class"),
            shiftright(bits, 64 - _BUCKET_BITS).alias("bucket"),
            self._place.alias("place"),
        )
        counts = self._keys.groupBy("class", "bucket").count()
        counts_by_class = counts.groupBy("class").agg(
            expr("map_from_entries(collect_list(struct(bucket, count))) AS counts")
        )
        self._counts = dict(counts_by_class.limit(MAX_CLASSES + 1).collect())
        if len(self._counts) > MAX_CLASSES:
            raise ValueError(
                f"{by} has more than {MAX_CLASSES} values and is no class label"
            )
        self.sizes = {
            label: sum(self._counts[label].values())
            for label in sorted(
                self._counts, key=lambda label: (label is not None, label)
            )
        }

    def _locate(self, label: Any, position: int) -> tuple[Column, int]:
        """Return the bucket predicate and 1-based rank within the bucket for a 0-based position."""
        counts = self._counts[label]
        shift = 64 - _BUCKET_BITS
        while True:
            buckets, sizes = zip(*sorted(counts.items()))
            offsets = [0, *accumulate(sizes)]
            index = bisect_right(offsets, position) - 1
            position -= offsets[index]
            in_bucket = shiftright("place.bits", shift) == buckets[index]
            predicate = col("class").eqNullSafe(label) & in_bucket
            if sizes[index] <= RANKED_ROWS or shift < _BUCKET_BITS:
                return predicate, position + 1
            shift -= _BUCKET_BITS
            sub_buckets = self._keys.filter(predicate).groupBy(
                shiftright("place.bits", shift)
            )
            counts = dict(sub_buckets.count().collect())

    def segment(self, boundaries: Mapping[Any, Sequence[int]]) -> Column:
        """Return each row's segment index: the number of its class's boundaries at or before it."""
        targets = [
            (label, *self._locate(label, position))
            for label, positions in boundaries.items()
            for position in positions
            if position < self.sizes[label]
        ]
        segment_index = lit(0)
        if not targets:
            return segment_index
        tags = [
            when(predicate, struct(lit(index).alias("cut"), lit(rank).alias("wanted")))
            for index, (_, predicate, rank) in enumerate(targets)
        ]
        candidates = self._keys.select(inline(array(*tags)), "place").filter(
            "cut IS NOT NULL"
        )
        rank = row_number().over(Window.partitionBy("cut").orderBy("place"))
        matches = (
            candidates.withColumn("rank", rank)
            .filter("rank = wanted")
            .select("cut", "place")
        )
        for index, (bits, key) in matches.collect():
            threshold = struct(lit(bits).alias("bits"), lit(key).alias("key"))
            meets_threshold = self._class.eqNullSafe(targets[index][0]) & (
                self._place >= threshold
            )
            segment_index += meets_threshold.cast("int")
        return segment_index


def allocate_holdout_quotas(sizes: Mapping[Any, int], share: float) -> dict[Any, int]:
    """Allocate ``ceil(share * rows)`` across classes by largest remainder; ties go to the first."""
    rows = sum(sizes.values())
    holdout_size = math.ceil(Fraction(str(share)) * rows)
    quotas = {label: holdout_size * size // rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: -(holdout_size * sizes[label] % rows)
    )
    for label in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


class HoldoutSplit(NamedTuple):
    """A DataFrame with a ``split`` column, and the holdout row count for each class."""

    table: DataFrame
    quotas: dict[Any, int]


def holdout_split(
    df: DataFrame, key: str, share: float, seed: int, stratify_by: str | None = None
) -> HoldoutSplit:
    """Mark exactly ``ceil(share * rows)`` random rows as ``holdout`` and the others as ``fit``."""
    order = RandomOrder(df, key, seed, "holdout", stratify_by)
    quotas = allocate_holdout_quotas(order.sizes, share)
    segment = order.segment({label: [quota] for label, quota in quotas.items()})
    return HoldoutSplit(
        df.withColumn("split", when(segment == 0, HOLDOUT).otherwise(FIT)), quotas
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == FIT)


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows held out for model evaluation."""
    return df.filter(col("split") == HOLDOUT)


def _fold_boundaries(rows: int, num_folds: int) -> list[int]:
    fold_size, remainder = divmod(rows, num_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)]


def assign_shuffled_folds(
    df: DataFrame, key: str, num_folds: int, seed: int, stratify_by: str | None = None
) -> DataFrame:
    """Add a random ``fold`` column; within a class, earlier folds have at most one extra row."""
    order = RandomOrder(df, key, seed, "fold", stratify_by)
    boundaries = {
        label: _fold_boundaries(size, num_folds) for label, size in order.sizes.items()
    }
    return df.withColumn("fold", order.segment(boundaries))


def assign_consecutive_folds(df: DataFrame, key: str, num_folds: int) -> DataFrame:
    """Assign ``fold`` by contiguous ``key`` ranges of near-equal size, sorting only the keys."""
    ranked = with_position(df.select(column(key).alias("key")), ["key"])
    start_keys = ranked.filter(
        col("position").isin(_fold_boundaries(df.count(), num_folds))
    ).collect()
    boundary_flags = [(column(key) >= row.key).cast("int") for row in start_keys]
    return df.withColumn("fold", sum(boundary_flags, lit(0)))


def split_by_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for the given fold."""
    return df.filter(col("fold") != fold), df.filter(col("fold") == fold)


def mark_undersample(df: DataFrame, key: str, label_col: str, seed: int) -> DataFrame:
    """Add ``class_quota`` (the smallest class size) and flag that many per class as ``kept``."""
    order = RandomOrder(df, key, seed, "undersample", label_col)
    quota = min(order.sizes.values(), default=0)
    is_sampled = order.segment({label: [quota] for label in order.sizes}) == 0
    return df.withColumns(
        {"kept": is_sampled, "class_quota": lit(quota).cast("bigint")}
    )


def undersample(df: DataFrame, key: str, label_col: str, seed: int) -> DataFrame:
    """Randomly undersample every class to the size of the smallest."""
    return (
        mark_undersample(df, key, label_col, seed)
        .filter("kept")
        .drop("kept", "class_quota")
    )


class ClassImbalance(NamedTuple):
    """The minority class label, its row count, and the rows needed to match the majority."""

    minority: Any
    minority_rows: int
    deficit: int


def measure_imbalance(df: DataFrame, label_col: str) -> ClassImbalance:
    """Measure binary class imbalance; the minority is ``None`` with fewer than two classes."""
    counts = (
        df.filter(column(label_col).isNotNull())
        .groupBy(column(label_col))
        .count()
        .limit(3)
        .collect()
    )
    if len(counts) > 2:
        raise ValueError(f"{label_col} must have at most two classes")
    if len(counts) < 2:
        return ClassImbalance(None, 0, 0)
    (minority_size, minority), (majority_size, _) = sorted(
        (size, label) for label, size in counts
    )
    return ClassImbalance(minority, minority_size, majority_size - minority_size)


def sample_with_replacement(
    df: DataFrame, key: str, rows: int, num_samples: int, seed: int
) -> DataFrame:
    """Draw uniform samples numbered by ``sample_no``; ``rows`` is the row count of ``df``."""
    sample_ids = df.sparkSession.range(num_samples).toDF("sample_no")
    samples = sample_ids.withColumn(
        "position", random_index(max(rows, 1), seed, "pick", "sample_no")
    )
    return lookup_join(samples, with_position(df, [key]), ["position"], "inner").drop(
        "position"
    )


def oversample(df: DataFrame, key: str, label_col: str, seed: int) -> DataFrame:
    """Randomly oversample the minority class to match the majority; copies have a ``sample_no``."""
    minority, rows, deficit = measure_imbalance(df, label_col)
    minority_df = df.filter(column(label_col) == lit(minority))
    return union_tables(
        [df, sample_with_replacement(minority_df, key, rows, deficit, seed)]
    )
