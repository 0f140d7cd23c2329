"""Distributed normality tests over groups of any size, without sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
)

from tabmill.functions.columns import column, as_double, quote
from tabmill.functions.normal import normal_quantile, normal_upper_tail
from tabmill.functions.scalar import polynomial
from tabmill.operators.joins import lookup_join
from tabmill.operators.ordering import running_totals
from tabmill.runtime import materialize

# Polynomials from Royston (1992), constant term first: the corrections to the two outermost
# weights in 1/sqrt(n), and the mean and log standard deviation of ln(1 - W) in ln(n).
_OUTERMOST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_LOG_1_MINUS_W_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LOG_1_MINUS_W_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)

MIN_ROWS_FOR_W = 6
P_VALUE_SAMPLE_SIZE_RANGE = (12, 5000)
MIN_P_VALUE = 1e-9


def _order_statistics(
    df: DataFrame, value: str, key: str, by: Sequence[str]
) -> DataFrame:
    """Return ``x``, its 1-based rank ``i``, and its group's key ``owner``, size ``n`` and ``mean``."""
    group_key = struct(*map(column, by)).alias("owner")
    values = df.select(
        group_key, as_double(value).alias("x"), column(key).alias("key")
    ).dropna(subset="x")
    cumulative = running_totals(
        values, ["x", "key"], {"rows": lit(1), "amount": "x"}, ["owner"] if by else []
    )
    return cumulative.selectExpr(
        "owner",
        "x",
        "rows_so_far AS i",
        "rows_total AS n",
        "amount_total / rows_total AS mean",
    )


def _with_p_value(stats_df: DataFrame) -> DataFrame:
    """Add the upper-tail p-value using the normal approximation of ``ln(1 - w)``."""
    w, log_n = col("w"), log("row_count")
    mean = polynomial(log_n, _LOG_1_MINUS_W_MEAN_COEFFS)
    std = exp(polynomial(log_n, _LOG_1_MINUS_W_LOG_STD_COEFFS))
    tail_prob = greatest(normal_upper_tail(col("z")), lit(MIN_P_VALUE))
    is_valid_size = col("row_count").between(*P_VALUE_SAMPLE_SIZE_RANGE)
    p_value = when(is_valid_size & (w < 1), tail_prob).when(
        is_valid_size & (w == 1), 1.0
    )
    standardized = stats_df.withColumn("z", (log(1 - w) - mean) / std)
    return standardized.withColumn("p_value", p_value).drop("z")


def shapiro_wilk(
    df: DataFrame, value: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and the Shapiro-Wilk ``w`` and ``p_value``, per group or overall.

    All but the four outermost weights are proportional to normal scores, so one aggregation of
    score times value is enough, with those four terms corrected afterwards.
    """
    scored = (
        _order_statistics(df, value, key, by)
        .withColumn("share", expr("(i - 0.375D) / (n + 0.25D)"))
        .withColumn("score", normal_quantile(col("share")))
    )
    aggregates = scored.groupBy(*[col("owner")[name].alias(name) for name in by]).agg(
        expr("count(*) AS row_count"),
        expr("min(x) < max(x) AS varies"),
        expr("sum(pow(x - mean, 2)) AS spread"),
        expr("sqrt(sum(score * score)) AS score_norm"),
        expr("sum(IF(i BETWEEN 3 AND n - 2, score * score, 0)) AS inner_squares"),
        expr("sum(IF(i BETWEEN 3 AND n - 2, score * (x - mean), 0)) AS inner_products"),
        expr("max(score) AS outer_score"),
        expr("max(IF(i = n - 1, score, NULL)) AS next_score"),
        expr("max(x) - min(x) AS outer_span"),
        expr("max(IF(i = n - 1, x, NULL)) - max(IF(i = 2, x, NULL)) AS next_span"),
    )
    inv_sqrt_n = expr("try_divide(1, sqrt(row_count))")
    corrected_weights = {
        f"{prefix}_weight": try_divide(f"{prefix}_score", "score_norm")
        + polynomial(inv_sqrt_n, coeffs)
        for prefix, coeffs in (
            ("outer", _OUTERMOST_WEIGHT_COEFFS),
            ("next", _SECOND_WEIGHT_COEFFS),
        )
    }
    inner_scale = (
        "sqrt((1 - 2 * pow(outer_weight, 2) - 2 * pow(next_weight, 2)) / inner_squares)"
    )
    outer_terms = "outer_weight * outer_span + next_weight * next_span"
    weighted_sum = f"{outer_terms} + {inner_scale} * inner_products"
    variance_ratio = f"least(pow({weighted_sum}, 2) / spread, 1)"
    w = f"IF(varies AND row_count >= {MIN_ROWS_FOR_W}, {variance_ratio}, NULL)"
    stats_df = aggregates.withColumns(corrected_weights).selectExpr(
        *map(quote, by), "row_count", f"{w} AS w"
    )
    return _with_p_value(stats_df)


def qq_points(df: DataFrame, value: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute normal Q-Q plot points (Filliben 1975) and a fitted line for each group."""
    # Rank from the nearer tail to keep the quantiles exactly symmetric.
    tail_rank = "least(i, n + 1 - i)"
    plotting_position = f"IF({tail_rank} = 1, -expm1(ln(0.5D) / n), ({tail_rank} - 0.3175D) / (n + 0.365D))"
    theoretical = expr("sign(2 * i - n - 1)") * F.abs(normal_quantile(col("share")))
    points = materialize(
        _order_statistics(df, value, key, by)
        .withColumn("share", expr(plotting_position))
        .select(
            "owner",
            expr("i AS position"),
            expr("x AS observed"),
            theoretical.alias("theoretical"),
        )
    )
    fitted_lines = points.groupBy("owner").agg(
        regr_slope("observed", "theoretical").alias("slope"),
        regr_intercept("observed", "theoretical").alias("intercept"),
    )
    return (
        lookup_join(points, fitted_lines, ["owner"])
        .select("owner.*", "*")
        .drop("owner")
    )
