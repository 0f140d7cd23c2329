"""Aggregations for histograms, box plots and scatter plots, plus z-score outlier detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    inline,
    lit,
    nanvl,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tabmill.functions.columns import column, string_columns, nan_to_null_exprs
from tabmill.operators.frequencies import frequencies
from tabmill.operators.profiling import QUARTILES, describe_frequencies
from tabmill.operators.reshaping import add_missing_slots, attach_slot_names
from tabmill.runtime import materialize
from tabmill.sources.reports import create_local_df

# Maps each series name to its value column and number of bins.
Series = Mapping[str, tuple[str | Column, int]]


def _to_double(value: str | Column) -> Column:
    return nanvl(column(value).cast("double"), lit(None))


class SeriesStats(NamedTuple):
    """Summary statistics for a numeric series; ``std`` is the population standard deviation."""

    count: int
    low: float | None
    high: float | None
    mean: float | None
    std: float | None

    @property
    def varies(self) -> bool:
        return self.count > 0 and self.low < self.high

    @property
    def z_range(self) -> tuple[float | None, float | None]:
        """The minimum and maximum z-scores."""
        if not self.varies:
            return None, None
        return (self.low - self.mean) / self.std, (self.high - self.mean) / self.std

    @property
    def bin_range(self) -> tuple[float, float]:
        """The range covered by the bins, padded by 0.5 on each side for a constant series."""
        if self.varies:
            return self.low, self.high
        return (self.low or 0.0) - 0.5, (self.high or 0.0) + 0.5

    def zscore(self, value: str | Column) -> Column:
        """Return the z-score of ``value``, or null if the series is constant."""
        if not self.varies:
            return lit(None).cast("double")
        return (_to_double(value) - self.mean) / self.std

    def bin(self, value: str | Column, bins: int) -> Column:
        """Return the equal-width bin index of ``value``; the last bin includes its upper edge."""
        low, high = self.bin_range
        bin_index = floor((_to_double(value) - low) * bins / (high - low)).cast("int")
        return when(bin_index >= bins, bins - 1).otherwise(bin_index)


def compute_series_stats(df: DataFrame, *series: str | Column) -> list[SeriesStats]:
    """Compute summary statistics for each series in a single scan."""
    agg_funcs = (F.count, F.min, F.max, avg, stddev_pop)
    summaries = [
        struct(*[func(x) for func in agg_funcs]) for x in map(_to_double, series)
    ]
    return (
        [SeriesStats(*summary) for summary in df.agg(*summaries).first()]
        if series
        else []
    )


def histograms(
    df: DataFrame, series: Series, series_stats: Sequence[SeriesStats] = ()
) -> DataFrame:
    """Compute equal-width histograms, including empty bins. Pass ``series_stats`` to save a scan."""
    series_stats = series_stats or compute_series_stats(
        df, *[value for value, _ in series.values()]
    )
    all_bins, bin_exprs = [], []
    for (name, (value, bins)), stats in zip(series.items(), series_stats):
        low, high = stats.bin_range
        edges = [low + i * (high - low) / bins for i in range(bins + 1)]
        all_bins += [
            (name, i, edges[i], edges[i + 1]) for i in range(bins) if stats.count
        ]
        bin_exprs.append(
            struct(lit(name).alias("series"), stats.bin(value, bins).alias("bin"))
        )

    counts = df.select(inline(array(*bin_exprs))).groupBy("series", "bin").count()
    schema = "series string, bin int, lower_edge double, upper_edge double"
    joined = create_local_df(df.sparkSession, all_bins, schema).join(
        counts, ["series", "bin"], "left"
    )
    return joined.withColumn("row_count", zeroifnull("count")).drop("count")


def histogram(df: DataFrame, value: str | Column, bins: int) -> DataFrame:
    """Compute an equal-width histogram for a single column."""
    return histograms(df, {"value": (value, bins)}).drop("series")


def zscore_histograms(
    df: DataFrame, series: Series, series_stats: Sequence[SeriesStats] = ()
) -> DataFrame:
    """Compute :func:`histograms` with bin edges as z-scores; constant series produce no rows."""
    series_stats = series_stats or compute_series_stats(
        df, *[value for value, _ in series.values()]
    )

    def to_zscore(edge_col: str) -> Column:
        cases = [
            when(col("series") == n, s.zscore(edge_col))
            for n, s in zip(series, series_stats)
        ]
        return coalesce(*cases)

    edges = to_zscore("lower_edge").alias("lower_z"), to_zscore("upper_edge").alias(
        "upper_z"
    )
    scaled = histograms(df, series, series_stats).select(
        "series", "bin", *edges, "row_count"
    )
    return scaled.filter("lower_z IS NOT NULL")


def is_inlier(zscore: str | Column, threshold: float = 2.5) -> Column:
    """Return whether the absolute z-score is strictly below ``threshold``; false if undefined."""
    return coalesce(F.abs(column(zscore)) < threshold, lit(False))


def box_stats(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers, and low and high outlier counts for each column."""
    freq_df = materialize(frequencies(df, columns))
    column_stats = describe_frequencies(freq_df).selectExpr(
        "slot",
        "value_count",
        *QUARTILES,
        f"q1 - {iqr_multiplier}D * (q3 - q1) AS low_fence",
        f"q3 + {iqr_multiplier}D * (q3 - q1) AS high_fence",
    )
    box_df = (
        freq_df.join(broadcast(column_stats), "slot")
        .groupBy("slot", "value_count", *QUARTILES)
        .agg(
            expr(
                "least(q1, min(value) FILTER (WHERE value >= low_fence)) AS whisker_low"
            ),
            expr(
                "greatest(q3, max(value) FILTER (WHERE value <= high_fence)) AS whisker_high"
            ),
            expr("sum(IF(value < low_fence, frequency, 0)) AS low_outliers"),
            expr("sum(IF(value > high_fence, frequency, 0)) AS high_outliers"),
        )
    )
    count_cols = ["value_count", "low_outliers", "high_outliers"]
    return attach_slot_names(
        add_missing_slots(box_df, columns).fillna(0, count_cols), columns
    )


def scatter_cells(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]], bins: int = 50
) -> DataFrame:
    """Count rows per grid cell for each column pair, skipping rows where either value is missing.

    String axes have one cell per value; numeric axes have ``bins`` equal-width cells. Takes two
    scans in total.
    """
    value_exprs = nan_to_null_exprs(df)
    string_cols = set(string_columns(df))
    axis_exprs = {
        (pair, name): expr(
            f"IF({value_exprs[other]} IS NULL, NULL, {value_exprs[name]})"
        )
        for pair in column_pairs
        for name, other in (pair, pair[::-1])
    }
    numeric_axes = [
        (pair, name) for pair, name in axis_exprs if name not in string_cols
    ]
    for axis, stats in zip(
        numeric_axes,
        compute_series_stats(df, *[axis_exprs[axis] for axis in numeric_axes]),
    ):
        axis_exprs[axis] = stats.bin(axis_exprs[axis], bins).cast("string")

    points = [
        struct(
            lit(x).alias("x_column"),
            lit(y).alias("y_column"),
            axis_exprs[(x, y), x].alias("x_cell"),
            axis_exprs[(x, y), y].alias("y_cell"),
        )
        for x, y in column_pairs
    ]
    binned = df.select(inline(array(*points))).dropna()
    return binned.groupBy(*binned.columns).agg(F.count("*").alias("row_count"))


def compare_filtered_bins(
    df: DataFrame, x: str, y: str, condition: Column, bins: int = 50
) -> DataFrame:
    """Count rows per 2D bin of two numeric columns, before and after filtering on ``condition``."""
    points = df.filter(_to_double(x).isNotNull() & _to_double(y).isNotNull())
    x_stats, y_stats = compute_series_stats(points, x, y)
    return points.groupBy(
        x_stats.bin(x, bins).alias("x_bin"), y_stats.bin(y, bins).alias("y_bin")
    ).agg(F.count("*").alias("rows_before"), count_if(condition).alias("rows_after"))
