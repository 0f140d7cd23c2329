"""Spearman correlation for wide, sparse tables.

Ranks are computed over distinct values, and aggregates for zeros are derived by subtraction, so
only non-zero values are joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tabmill.functions.columns import (
    column,
    collection_literal,
    doubles_array,
    as_double,
)
from tabmill.operators.correlation import (
    COMPARISON_DECIMALS,
    correlate_slots,
    attach_pair_names,
)
from tabmill.operators.frequencies import frequencies, rank_frequencies
from tabmill.operators.joins import lookup_join
from tabmill.operators.ordering import number_report_rows
from tabmill.operators.reshaping import (
    cells,
    add_missing_slots,
    attach_slot_names,
    nonzero_cells,
    build_slot_table,
    union_tables,
)
from tabmill.operators.selection import beyond
from tabmill.runtime import materialize
from tabmill.sources.reports import create_local_df


def spearman_with_target(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute Spearman's ``rho`` between each ``feature`` and the target, over labelled rows.

    ``rho`` is null if the feature has missing values, or if either column is constant.
    """
    labelled_df = df.withColumn("_target", as_double(target)).filter(
        "_target IS NOT NULL"
    )
    row_count = labelled_df.count()

    target_ranks_df = materialize(
        rank_frequencies(materialize(frequencies(labelled_df, ["_target"]))).selectExpr(
            "value AS _target", "frequency", "centred_rank AS target_rank"
        )
    )
    target_sum_squares = target_ranks_df.selectExpr(
        "sum(frequency * target_rank * target_rank)"
    ).first()[0]

    long_df = nonzero_cells(labelled_df, features, ["_target"])
    nonzero_df = materialize(
        lookup_join(long_df, target_ranks_df.drop("frequency"), ["_target"])
        .groupBy("slot", "value")
        .agg(count("*").alias("frequency"), F.sum("target_rank").alias("target_ranks"))
    )
    # Centred target ranks sum to 0 overall, so their sum over the zeros follows by subtraction.
    totals_df = build_slot_table(df.sparkSession, len(features)).selectExpr(
        "slot", f"{row_count}L AS frequency", "0D AS target_ranks"
    )
    negated_df = nonzero_df.selectExpr(
        "slot", "-frequency AS frequency", "-target_ranks AS target_ranks"
    )
    zeros_df = (
        union_tables([totals_df, negated_df])
        .groupBy("slot")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.sum("target_ranks").alias("target_ranks"),
        )
        .withColumn("value", lit(0.0))
    )

    sum_squares_product = expr("sum(frequency * centred_rank * centred_rank)") * lit(
        target_sum_squares
    )
    rho = try_divide(
        expr("sum(centred_rank * target_ranks)"), sqrt(sum_squares_product)
    )
    grouped = rank_frequencies(
        materialize(union_tables([nonzero_df, zeros_df]))
    ).groupBy("slot")
    correlations_df = grouped.agg(
        when(expr("every(value IS NOT NULL)"), rho).alias("rho")
    )
    return attach_slot_names(correlations_df, features, "feature")


def screen_features(correlations_df: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Return features whose absolute ``rho`` exceeds ``threshold``, ranked by ascending rho."""
    selected_df = beyond(correlations_df.select("feature", "rho"), "rho", threshold)
    return number_report_rows(
        selected_df, F.round("rho", COMPARISON_DECIMALS), "feature"
    )


def _correlate_complete_pairs(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    ranks_df: DataFrame,
    zero_ranks: Mapping[int, float],
) -> DataFrame:
    """Correlate the null-free slots in ``zero_ranks``, reusing global ranks for every pair."""
    # Correlation is shift-invariant, so offset each column's ranks to keep its zeros at zero.
    offsets = collection_literal(
        [zero_ranks.get(slot) for slot in range(len(columns))], "array<double>"
    )
    shifted_ranks_df = ranks_df.select(
        "slot", "value", (col("average_rank") - offsets[col("slot")]).alias("rank")
    )
    # Always keep slot 0 so that all-zero rows are still counted.
    long_df = cells(df, columns, [key]).filter("slot = 0 OR value != 0")
    pivot_exprs = {
        f"rank{slot}": (
            f"sum(IF(slot = {slot}, rank, 0))" if slot in zero_ranks else "double(NULL)"
        )
        for slot in range(len(columns))
    }
    grouped = lookup_join(long_df, shifted_ranks_df, ["slot", "value"]).groupBy(
        column(key)
    )
    wide_ranks_df = grouped.agg(
        *[expr(sql).alias(name) for name, sql in pivot_exprs.items()]
    )
    return correlate_slots(wide_ranks_df, list(pivot_exprs))


def _correlate_incomplete_pairs(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Correlate pairs of slots, re-ranking each pair over the rows where both are non-null."""
    pairs_array = collection_literal(pairs, "array<array<int>>")
    arrays_df = df.select(doubles_array(columns).alias("row"))
    exploded_df = arrays_df.select(
        "row", posexplode(pairs_array).alias("pair", "slots")
    )
    values_df = exploded_df.selectExpr(
        "pair", "row[slots[0]] AS x", "row[slots[1]] AS y"
    )
    joint_counts_df = materialize(values_df.dropna().groupBy("pair", "x", "y").count())

    long_df = joint_counts_df.selectExpr(
        "count", "stack(2, 2 * pair, x, 2 * pair + 1, y) AS (slot, value)"
    )
    marginal_counts_df = materialize(
        long_df.groupBy("slot", "value").agg(F.sum("count").alias("frequency"))
    )
    ranks_df = materialize(rank_frequencies(marginal_counts_df))
    for side, name in enumerate("xy"):
        side_ranks_df = ranks_df.filter(f"slot & 1 = {side}")
        lookup_df = side_ranks_df.selectExpr(
            "slot >> 1 AS pair", f"value AS {name}", f"centred_rank AS rank_{name}"
        )
        joint_counts_df = lookup_join(joint_counts_df, lookup_df, ["pair", name])

    sum_squares_product = "sum(count * rank_x * rank_x) * sum(count * rank_y * rank_y)"
    r = expr(
        f"try_divide(sum(count * rank_x * rank_y), sqrt({sum_squares_product})) AS r"
    )
    correlations_df = joint_counts_df.groupBy(col("pair").alias("slot")).agg(
        F.sum("count").alias("pair_rows"), r
    )
    slots = pairs_array[col("slot")]
    return add_missing_slots(correlations_df, pairs).select(
        slots[0].alias("slot_a"), slots[1].alias("slot_b"), "pair_rows", "r"
    )


def spearman_matrix(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return :func:`spearman_pairs` with only the column names and coefficient (``pair_rho``)."""
    return spearman_pairs(df, key, columns).selectExpr(
        "col_a", "col_b", "rho AS pair_rho"
    )


def spearman_pairs(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``rho`` for every ordered column pair over its ``pair_rows`` pairwise-complete rows.

    The diagonal is included, and ``rho`` is null if either column is constant. A column with
    missing values adds one intermediate row per input row for every other column.
    """
    row_count = df.count()
    ranks_df = materialize(rank_frequencies(materialize(frequencies(df, columns))))
    column_stats = (
        ranks_df.groupBy("slot")
        .agg(
            expr("count(*) > 1 AS varies"),
            expr("sum(frequency) AS present"),
            expr("sum(IF(value = 0, average_rank, 0)) AS zero_rank"),
        )
        .collect()
    )
    non_constant_slots = {row.slot for row in column_stats if row.varies}
    non_null_counts = {row.slot: row.present for row in column_stats}
    zero_ranks = {
        row.slot: row.zero_rank for row in column_stats if row.present == row_count
    }
    slots = range(len(columns))
    incomplete_pairs = [
        pair for pair in combinations(slots, 2) if not zero_ranks.keys() >= set(pair)
    ]

    triangle_dfs = (
        [_correlate_incomplete_pairs(df, columns, incomplete_pairs)]
        if incomplete_pairs
        else []
    )
    if len(zero_ranks) > 1:
        triangle_dfs.append(
            _correlate_complete_pairs(df, key, columns, ranks_df, zero_ranks)
        )
    mirror_expr = "stack(2, slot_a, slot_b, slot_b, slot_a) AS (slot_a, slot_b)"
    diagonal_df = create_local_df(
        df.sparkSession,
        [
            (
                slot,
                slot,
                non_null_counts.get(slot, 0),
                1.0 if slot in non_constant_slots else None,
            )
            for slot in slots
        ],
        "slot_a int, slot_b int, pair_rows bigint, rho double",
    )
    stat_exprs = (
        "zeroifnull(pair_rows) AS pair_rows",
        "IF(abs(r) > 1, sign(r), r) AS rho",
    )
    symmetric_dfs = [
        triangle_df.selectExpr(mirror_expr, *stat_exprs) for triangle_df in triangle_dfs
    ]
    return attach_pair_names(union_tables([diagonal_df, *symmetric_dfs]), columns)
