"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructType

from tabmill.functions.columns import column, collection_literal, quote, select_columns
from tabmill.operators.reshaping import widen_to_common_types
from tabmill.runtime import materialize, get_shuffle_partitions, compute_task_count

BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEYS = 1_000
HOT_KEY_SAMPLE_FRACTION = 0.01
STREAM_SALT_BUCKETS = 8

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DatetimeType)


def fits_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether ``df`` fits in ``limit_bytes``, based on its rows, not planner estimates."""
    remaining_bytes = limit_bytes - df.count() * 8 * (2 + len(df.columns))
    size_exprs = [
        f"zeroifnull(sum(octet_length(CAST({quote(field.name)} AS STRING))))"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return remaining_bytes >= 0 and (
        not size_exprs or sum(df.selectExpr(*size_exprs).first()) <= remaining_bytes
    )


def _is_hot_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Flag the most frequent keys, so that no other key has much over 1/HOT_KEYS of the rows."""
    key_hash = xxhash64(*map(column, keys))
    hot_keys = (
        facts.select(key_hash.alias("fingerprint"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("fingerprint")
        .count()
        .orderBy(desc("count"))
        .limit(HOT_KEYS)
    )
    return key_hash.isin([row.fingerprint for row in hot_keys.collect()])


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, salt_buckets: int
) -> DataFrame:
    """Join with fact rows salted by partition ID and lookup rows replicated for every salt."""
    salt_col = f"salt_{uuid.uuid4().hex}"
    salted_facts = facts.withColumn(salt_col, spark_partition_id() % salt_buckets)
    salted_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), lit(salt_buckets - 1)))
    )
    return salted_facts.join(salted_lookup, [*keys, salt_col], how).drop(salt_col)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one or a few rows per key.

    The lookup table is materialized, measured and broadcast if small enough. Otherwise only its
    hot-key rows are broadcast, which avoids shuffling the matching fact rows, and the remaining
    keys use a regular shuffle join. Falls back to salting if the hot-key rows are also too large,
    or if ``facts`` is a stream, whose hot keys are unknown. Null keys never match. The column
    order of ``facts`` is preserved.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    keys = list(keys)
    facts, lookup = widen_to_common_types(facts, lookup, keys)
    lookup = materialize(lookup)

    if fits_size_limit(lookup, broadcast_bytes):
        joined = facts.join(broadcast(lookup), keys, how)
    elif facts.isStreaming:
        joined = _salted_join(facts, lookup, keys, how, STREAM_SALT_BUCKETS)
    else:
        is_hot = _is_hot_key(facts, keys)
        hot_lookup = lookup.filter(is_hot)
        if fits_size_limit(hot_lookup, BROADCAST_BYTES):
            hot_joined = facts.filter(is_hot).join(broadcast(hot_lookup), keys, how)
        else:
            salt_buckets = get_shuffle_partitions(facts.sparkSession)
            hot_joined = _salted_join(
                facts.filter(is_hot), hot_lookup, keys, how, salt_buckets
            )
        joined = hot_joined.unionByName(facts.filter(~is_hot).join(lookup, keys, how))
    fact_cols = set(facts.columns)
    return select_columns(
        joined, facts.columns + [c for c in joined.columns if c not in fact_cols]
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``keys_df``, preserving duplicates."""
    return lookup_join(
        df, select_columns(keys_df, [key]).distinct(), [key], "left_semi"
    )


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or not in ``keys_df``, preserving duplicates."""
    return lookup_join(
        df, select_columns(keys_df, [key]).distinct(), [key], "left_anti"
    )


def apply_in_slices(
    work: DataFrame,
    shared: DataFrame,
    key: str,
    row_hash: Column,
    slice_rows: int,
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup ``work`` and ``shared`` by key and call ``answer(work rows, shared rows)`` per slice.

    Each key's work rows are split by ``row_hash`` into slices of at most roughly ``slice_rows``,
    and its shared rows are replicated to every slice. Keys must be small non-negative integers,
    and the caller must bound the number of shared rows per key.
    """
    work = materialize(work)
    row_counts = dict(work.groupBy(key).count().collect())
    slice_counts = [
        math.ceil(row_counts.get(i, 0) / slice_rows)
        for i in range(max(row_counts, default=0) + 1)
    ]
    offset, num_slices = (
        get(collection_literal(per_key, "array<int>"), col(key))
        for per_key in (list(accumulate(slice_counts, initial=0)), slice_counts)
    )
    num_tasks = min(
        compute_task_count(work.sparkSession, sum(row_counts.values()), slice_rows),
        max(sum(slice_counts), 1),
    )

    def group_by_slice(df: DataFrame, slice_id: Column) -> GroupedData:
        # Both sides may share lineage; re-alias the columns to avoid ambiguity in the cogroup.
        sliced = df.toDF(*df.columns).withColumn("_slice", slice_id)
        return sliced.repartitionById(num_tasks, "_slice").groupBy("_slice")

    work_groups = group_by_slice(work, offset + pmod(row_hash, num_slices).cast("int"))
    shared_groups = group_by_slice(
        shared, explode(when(num_slices > 0, sequence(offset, offset + num_slices - 1)))
    )
    return work_groups.cogroup(shared_groups).applyInArrow(
        lambda left, right: answer(left, right), schema
    )


def join_coverage(
    left: DataFrame, right: DataFrame, key: str, direction_names: tuple[str, str]
) -> DataFrame:
    """Report matched and unmatched row counts for a join on ``key``, in both directions.

    Both sides are reduced to per-key counts in one aggregation, without running the join.
    """
    combined = left.selectExpr(f"{quote(key)} AS key", "true AS is_left").unionByName(
        right.selectExpr(f"{quote(key)} AS key", "false AS is_left")
    )
    key_counts = combined.groupBy("key").agg(
        expr("count_if(is_left) AS on_left"), expr("count_if(NOT is_left) AS on_right")
    )

    def build_coverage(name: str, source: str, target: str) -> Column:
        metrics = {
            "source_rows": f"sum({source})",
            "null_key_rows": f"sum({source}) FILTER (WHERE key IS NULL)",
            "matched_rows": f"sum({source}) FILTER (WHERE key IS NOT NULL AND {target} > 0)",
            "unmatched_rows": f"sum({source}) FILTER (WHERE key IS NOT NULL AND {target} = 0)",
            "max_rows_per_key": f"max({source}) FILTER (WHERE key IS NOT NULL)",
        }
        counts = [
            expr(f"coalesce({sql}, 0) AS {metric}") for metric, sql in metrics.items()
        ]
        return struct(lit(name).alias("link"), *counts)

    forward, backward = direction_names
    coverage = array(
        build_coverage(forward, "on_left", "on_right"),
        build_coverage(backward, "on_right", "on_left"),
    )
    return key_counts.agg(coverage.alias("links")).select(inline("links"))
