"""Pearson correlation of all column pairs, using pairwise-complete observations.

One aggregate per pair does not scale to thousands of columns, so each task reduces its Arrow
batches to central moments with a few matrix products, and Spark merges them per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    transform,
    zeroifnull,
)

from tabmill.functions.arrays import to_matrix
from tabmill.functions.columns import doubles_array, name_at
from tabmill.operators.ordering import number_report_rows
from tabmill.operators.reshaping import build_slot_table, union_tables
from tabmill.runtime import ship_package, get_shuffle_partitions, get_task_slots

# Column pairs are processed in tiles to bound task memory regardless of table width.
TILE_COLUMNS = 1_024
# Correlations are rounded to this many decimals before sorting or comparison.
COMPARISON_DECIMALS = 9

_CANCELLATION_LIMIT = 1e-6


class _Moments(NamedTuple):
    """Matrices of counts, means and centered sums of squares and products per column pair (a, b)."""

    rows: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    spread_a: np.ndarray
    spread_b: np.ndarray
    cospread: np.ndarray

    def merge(self, other: _Moments) -> _Moments:
        counts = self.rows + other.rows
        other_fraction = other.rows / np.maximum(counts, 1)
        delta_a = other.mean_a - self.mean_a
        delta_b = other.mean_b - self.mean_b
        weight = self.rows * other_fraction
        return _Moments(
            counts,
            self.mean_a + delta_a * other_fraction,
            self.mean_b + delta_b * other_fraction,
            self.spread_a + other.spread_a + delta_a * delta_a * weight,
            self.spread_b + other.spread_b + delta_b * delta_b * weight,
            self.cospread + other.cospread + delta_a * delta_b * weight,
        )


def _shift_to_first_value(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subtract each column's first non-NaN value to remove its offset; constants become zero."""
    present = ~np.isnan(matrix)
    offset = np.nan_to_num(matrix[present.argmax(axis=0), np.arange(matrix.shape[1])])
    return np.where(present, matrix - offset, 0.0), present.astype(float), offset


def _masked_sums(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Sum each column of ``values`` over the rows selected by each mask column in ``present``."""
    sums = np.repeat(values.sum(axis=0)[:, None], present.shape[1], axis=1)
    has_missing = ~present.all(axis=0)
    sums[:, has_missing] = values.T @ present[:, has_missing]
    return sums


def _compute_moments(left: np.ndarray, right: np.ndarray) -> _Moments:
    a, mask_a, offset_a = shifted = _shift_to_first_value(left)
    b, mask_b, offset_b = shifted if right is left else _shift_to_first_value(right)
    counts = _masked_sums(mask_a, mask_b)
    mean_a = _masked_sums(a, mask_b) / np.maximum(counts, 1)
    mean_b = _masked_sums(b, mask_a).T / np.maximum(counts, 1)
    sum_sq_a = _masked_sums(a * a, mask_b)
    sum_sq_b = _masked_sums(b * b, mask_a).T
    moments = _Moments(
        counts,
        np.where(counts > 0, mean_a + offset_a[:, None], 0.0),
        np.where(counts > 0, mean_b + offset_b, 0.0),
        sum_sq_a - counts * mean_a * mean_a,
        sum_sq_b - counts * mean_b * mean_b,
        a.T @ b - counts * mean_a * mean_b,
    )
    # Recompute pairs where an offset from an excluded row may have caused catastrophic cancellation.
    is_unstable = (moments.spread_a < _CANCELLATION_LIMIT * sum_sq_a) | (
        moments.spread_b < _CANCELLATION_LIMIT * sum_sq_b
    )
    for i, j in np.argwhere(is_unstable & (counts < len(left))):
        pair_mask = mask_a[:, i] * mask_b[:, j] > 0
        for stat, recomputed in zip(
            moments,
            _compute_moments(left[pair_mask, i, None], right[pair_mask, j, None]),
        ):
            stat[i, j] = recomputed.item()
    return moments


def _compute_partition_moments(
    df: DataFrame, columns: Sequence[str], left: range, right: range
) -> DataFrame:
    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            matrices = [to_matrix(tile) for tile in batch.columns]
            moments = _compute_moments(matrices[0], matrices[-1])
            total = moments if total is None else total.merge(moments)
        if total is not None:
            slot_a, slot_b = np.meshgrid(np.int32(left), np.int32(right), indexing="ij")
            output_mask = (slot_a < slot_b) & (total.rows > 0)
            fields = {"slot_a": slot_a, "slot_b": slot_b, **total._asdict()}
            yield pa.record_batch(
                {name: matrix[output_mask] for name, matrix in fields.items()}
            )

    tiles = [left] if left == right else [left, right]
    arrays = [
        doubles_array([columns[i] for i in t]).alias(f"tile{t.start}") for t in tiles
    ]
    schema = "slot_a int, slot_b int, " + ", ".join(
        f"{name} double" for name in _Moments._fields
    )
    # Each task emits one row per pair, so coalesce into a few large partitions.
    num_partitions = max(
        get_task_slots(df.sparkSession), get_shuffle_partitions(df.sparkSession)
    )
    return (
        df.select(*arrays)
        .coalesce(num_partitions)
        .mapInArrow(aggregate_batches, schema)
    )


def correlate_slots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_rows`` and ``r`` for pairs ``slot_a < slot_b`` with at least one complete row."""
    ship_package(df.sparkSession)
    slots = range(len(columns))
    tiles = [
        slots[i : i + TILE_COLUMNS] for i in range(0, max(len(slots), 1), TILE_COLUMNS)
    ]
    moments_df = union_tables(
        _compute_partition_moments(df, columns, *pair)
        for pair in combinations_with_replacement(tiles, 2)
    )

    window_sql = "OVER (PARTITION BY slot_a, slot_b)"
    delta_sql = f"mean_{{0}} - sum(rows * mean_{{0}}) {window_sql} / sum(rows) {window_sql} AS gap_{{0}}"
    varies_sql = "(max(spread_{0}) > 0 OR min(mean_{0}) < max(mean_{0}))"
    norm_sql = "sqrt(sum(spread_{0} + rows * gap_{0} * gap_{0}))"
    corr_sql = f"sum(cospread + rows * gap_a * gap_b) / ({norm_sql.format('a')} * {norm_sql.format('b')})"
    is_defined_sql = " AND ".join(
        f"{varies_sql} AND {norm_sql} > 0".format(side) for side in "ab"
    )
    return (
        moments_df.selectExpr("*", delta_sql.format("a"), delta_sql.format("b"))
        .groupBy("slot_a", "slot_b")
        .agg(
            expr("CAST(sum(rows) AS BIGINT) AS pair_rows"),
            expr(
                f"IF({is_defined_sql}, greatest(-1D, least(1D, {corr_sql})), NULL) AS r"
            ),
        )
    )


def attach_pair_names(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the indices ``slot_a`` and ``slot_b`` with column names ``col_a`` and ``col_b``."""
    named_df = pairs_df.withColumns(
        {slot: name_at(columns, slot) for slot in ("slot_a", "slot_b")}
    )
    return named_df.withColumnsRenamed({"slot_a": "col_a", "slot_b": "col_b"})


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per unordered column pair; ``r`` is null if either column has no variance."""
    slots_df = build_slot_table(df.sparkSession, len(columns)).filter("slot > 0")
    all_pairs_df = slots_df.selectExpr(
        "explode(sequence(0, slot - 1)) AS slot_a", "slot AS slot_b"
    )
    corr_df = all_pairs_df.join(
        correlate_slots(df, columns), ["slot_a", "slot_b"], "left"
    )
    return attach_pair_names(
        corr_df.withColumn("pair_rows", zeroifnull("pair_rows")), columns
    )


def find_correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Return the pairs whose absolute correlation is strictly above ``threshold``."""
    above_threshold = F.round(F.abs("r"), COMPARISON_DECIMALS) > threshold
    return attach_pair_names(
        correlate_slots(df, columns).filter(above_threshold), columns
    )


def rank_pairs(
    corr_df: DataFrame, threshold: float = 0.5, ascending: bool = False
) -> DataFrame:
    """Rank pairs with ``abs(r) > threshold`` by absolute correlation, breaking ties by name."""
    pairs_df = corr_df.select("col_a", "col_b", "r", F.abs("r").alias("abs_r"))
    sort_key = F.round("abs_r", COMPARISON_DECIMALS)
    order = sort_key.asc() if ascending else sort_key.desc()
    return number_report_rows(
        pairs_df.filter(col("abs_r") > threshold), order, "col_a", "col_b"
    )


def redundant_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.7
) -> DataFrame:
    """Return the columns positively correlated with an earlier column above ``threshold``."""
    by_column = (
        correlate_slots(df, columns).filter(col("r") > threshold).groupBy("slot_b")
    )
    earlier_cols = transform(
        array_sort(collect_list("slot_a")), lambda s: name_at(columns, s)
    )
    redundant_df = by_column.agg(
        earlier_cols.alias("correlated_with"), F.max("r").alias("max_r")
    )
    name_col = name_at(columns, "slot_b").alias("column_name")
    return redundant_df.select(name_col, "correlated_with", "max_r")
