"""Bivariate Gaussian kernel density estimation on a regular grid.

Evaluating every point at every grid node would be O(rows * nodes). Instead, a single aggregation
bins the points into cells much smaller than the kernel. Each cell is approximated by one Gaussian
based on its points' mean and covariance, and is evaluated only at nodes within the cutoff radius.
The approximation error stays well below 1% of the maximum true density on the grid.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from tabmill.functions.columns import as_double
from tabmill.runtime import get_task_slots

# Both are measured in kernel standard deviations.
CELL_WIDTH = 0.3
KERNEL_CUTOFF_RADIUS = 4.5

_UNDERFLOW_RADIUS = 38.0
_SINGULARITY_THRESHOLD = 1e-12


class _Kernel(NamedTuple):
    """Whitening transform from grid coordinates (ix, iy) to (u, v), giving a standard normal kernel."""

    u_per_ix: float
    v_per_ix: float
    v_per_iy: float

    @classmethod
    def by_scotts_rule(
        cls, num_points: int, std_ix: float, std_iy: float, r: float
    ) -> _Kernel:
        bandwidth = num_points ** (-1 / 6)
        residual_scale = math.sqrt(1 - r * r)
        u_per_ix = 1 / (bandwidth * std_ix)
        return cls(
            u_per_ix,
            -r * u_per_ix / residual_scale,
            1 / (bandwidth * std_iy * residual_scale),
        )

    @property
    def node_gap(self) -> float:
        """An upper bound on the distance from a point to its nearest grid node."""
        return math.hypot(self.u_per_ix, abs(self.v_per_ix) + self.v_per_iy) / 2

    @property
    def u_sql(self) -> str:
        return f"({self.u_per_ix}D * ix)"

    @property
    def v_sql(self) -> str:
        return f"({self.v_per_ix}D * ix + {self.v_per_iy}D * iy)"


def _aggregate_into_cells(points_df: DataFrame, kernel: _Kernel) -> DataFrame:
    """Bin the points and return each cell's Gaussian center, peak height and exponent coefficients."""
    # If the grid is coarse relative to the kernel, nodes fall in the tails, which need finer cells.
    cell_width = CELL_WIDTH / min(max(kernel.node_gap, 1.0), _UNDERFLOW_RADIUS)
    moments_df = (
        points_df.selectExpr(f"{kernel.u_sql} AS u", f"{kernel.v_sql} AS v")
        .groupBy(floor(col("u") / cell_width), floor(col("v") / cell_width))
        .agg(
            expr("count(*) AS points"),
            expr("avg(u) AS centre_u"),
            expr("avg(v) AS centre_v"),
            expr("1 + var_pop(u) AS var_u"),
            expr("1 + var_pop(v) AS var_v"),
            expr("covar_pop(u, v) AS covar"),
        )
    )
    return moments_df.withColumn(
        "det", expr("var_u * var_v - covar * covar")
    ).selectExpr(
        "centre_u",
        "centre_v",
        "points / sqrt(det) AS height",
        "-var_v / (2 * det) AS uu",
        "covar / det AS uv",
        "-var_u / (2 * det) AS vv",
    )


def _evaluate_kernel_on_grid(
    cells_df: DataFrame, kernel: _Kernel, nodes: int
) -> DataFrame:
    """Return ``ix``, ``iy`` and ``mass`` for each cell and grid node within its cutoff radius."""
    radius = min(KERNEL_CUTOFF_RADIUS + kernel.node_gap, _UNDERFLOW_RADIUS)

    def build_index_sql(center: str, half_width: str, step: float) -> str:
        first = f"greatest(ceil(({center} - {half_width}) / {step}D), 0)"
        last = f"least(floor(({center} + {half_width}) / {step}D), {nodes - 1})"
        return (
            f"explode(IF({first} <= {last}, sequence(int({first}), int({last})), NULL))"
        )

    ix_sql = build_index_sql("centre_u", f"{radius}D", kernel.u_per_ix)
    half_chord_sql = f"sqrt(greatest({radius**2}D - du * du, 0))"
    iy_sql = build_index_sql(
        f"centre_v - {kernel.v_per_ix}D * ix", half_chord_sql, kernel.v_per_iy
    )
    return (
        cells_df.repartition(
            get_task_slots(cells_df.sparkSession), "centre_u", "centre_v"
        )
        .selectExpr("*", f"{ix_sql} AS ix")
        .selectExpr("*", f"{kernel.u_sql} - centre_u AS du")
        .selectExpr("*", f"{iy_sql} AS iy")
        .selectExpr("*", f"{kernel.v_sql} - centre_v AS dv")
        .selectExpr(
            "ix",
            "iy",
            "height * exp(uu * du * du + uv * du * dv + vv * dv * dv) AS mass",
        )
    )


def density_grid(df: DataFrame, x_col: str, y_col: str, nodes: int = 300) -> DataFrame:
    """Return ``ix``, ``iy``, ``x``, ``y`` and ``density`` on a grid spanning both columns' ranges.

    The kernel covariance is the sample covariance times ``n ** (-1/3)``. With fewer than three
    points, or collinear points, the density is undefined and the result is empty.
    """
    spark = df.sparkSession
    points_df = df.select(
        as_double(x_col).alias("x"), as_double(y_col).alias("y")
    ).dropna()
    num_points, min_x, max_x, std_x, min_y, max_y, std_y, covariance = (
        points_df.selectExpr(
            "count(*)",
            *[f"{stat}({axis})" for axis in "xy" for stat in ("min", "max", "stddev")],
            "covar_samp(x, y)",
        ).first()
    )
    can_correlate = num_points >= 3 and min_x < max_x and min_y < max_y
    r = covariance / (std_x * std_y) if can_correlate else 1.0
    if 1 - r * r < _SINGULARITY_THRESHOLD:
        return spark.createDataFrame(
            [], "ix int, iy int, x double, y double, density double"
        )

    step_x = (max_x - min_x) / (nodes - 1)
    step_y = (max_y - min_y) / (nodes - 1)
    kernel = _Kernel.by_scotts_rule(num_points, std_x / step_x, std_y / step_y, r)
    scaled_df = points_df.selectExpr(
        f"(x - {min_x}D) / {step_x}D AS ix", f"(y - {min_y}D) / {step_y}D AS iy"
    )
    zero_grid_df = spark.range(nodes * nodes).selectExpr(
        f"int(id DIV {nodes}) AS ix",
        f"int(id - id DIV {nodes} * {nodes}) AS iy",
        "0D AS mass",
    )
    normalization = (
        kernel.u_per_ix * kernel.v_per_iy / (2 * math.pi * num_points * step_x * step_y)
    )
    return (
        _evaluate_kernel_on_grid(
            _aggregate_into_cells(scaled_df, kernel), kernel, nodes
        )
        .unionByName(zero_grid_df)
        .groupBy("ix", "iy")
        .agg((F.sum("mass") * normalization).alias("density"))
        .selectExpr(
            "ix",
            "iy",
            f"{min_x}D + ix * {step_x}D AS x",
            f"{min_y}D + iy * {step_y}D AS y",
            "density",
        )
    )
