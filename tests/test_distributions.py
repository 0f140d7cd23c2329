import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabmill.functions.normal import normal_quantile, normal_upper_tail
from tabmill.operators.density import density_grid
from tabmill.operators.distributions import (
    box_stats,
    histogram,
    compute_series_stats,
    zscore_histograms,
)
from tabmill.operators.normality import qq_points, shapiro_wilk
from tests.tables import collect_sorted_rows

SAMPLE_VALUES = [1, 2, 3, 4, 10]


def test_normal_quantile_and_upper_tail(frame):
    probabilities = [1e-15, 1e-9, 0.01, 0.075, 0.3, 0.5, 0.93, 1 - 1e-6]
    quantiles_df = frame(p=probabilities).select(
        "p", normal_quantile(col("p")).alias("z")
    )
    for p, quantile, tail in quantiles_df.withColumn(
        "tail", normal_upper_tail(-col("z"))
    ).collect():
        assert quantile == pytest.approx(NormalDist().inv_cdf(p), abs=1e-12)
        assert tail == pytest.approx(p, rel=1e-7, abs=0)


def test_histogram_includes_upper_bound_and_widens_constant_range(frame):
    df = frame(x=SAMPLE_VALUES + [None], fixed=[2] * 6)
    assert collect_sorted_rows(histogram(df, "x", 3)) == [
        (0, 1, 4, 3),
        (1, 4, 7, 1),
        (2, 7, 10, 1),
    ]
    assert collect_sorted_rows(histogram(df, "fixed", 2)) == [
        (0, 1.5, 2, 0),
        (1, 2, 2.5, 6),
    ]
    assert collect_sorted_rows(histogram(df.where("x > 99"), "x", 2)) == []
    assert collect_sorted_rows(zscore_histograms(df, {"fixed": ("fixed", 2)})) == []
    assert compute_series_stats(df, "x")[0].z_range == pytest.approx(
        (-0.948683, 1.897367)
    )


def test_box_stats(table):
    df = table("x int, empty int", [(x, None) for x in SAMPLE_VALUES])
    assert collect_sorted_rows(box_stats(df, df.columns)) == [
        ("empty", 0, *[None] * 5, 0, 0),
        ("x", 5, 2, 3, 4, 1, 4, 0, 1),
    ]


def test_qq_points(frame):
    points_df = qq_points(
        frame(id=np.arange(6), x=SAMPLE_VALUES + [3], g=list("aaaaab")),
        "x",
        "id",
        ["g"],
    )
    *group_a_rows, group_b_row = collect_sorted_rows(points_df)
    theoretical = [row[3] for row in group_a_rows]
    assert theoretical == pytest.approx(
        [-1.128998, -0.485653, 0, 0.485653, 1.128998], abs=1e-6
    )
    assert theoretical[2] == 0 and [row[2] for row in group_a_rows] == SAMPLE_VALUES
    assert group_a_rows[0][4:] == pytest.approx(
        np.polyfit(theoretical, SAMPLE_VALUES, 1)
    )
    assert group_b_row == ("b", 1, 3, 0, None, None)


def _reference_shapiro_wilk(values):
    x, n = np.sort(values), len(values)
    m = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    last = m[-1] / np.linalg.norm(m) + np.polyval(
        [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], n**-0.5
    )
    next_to_last = m[-2] / np.linalg.norm(m) + np.polyval(
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5
    )
    weights = m / math.sqrt(
        (m[2:-2] @ m[2:-2]) / (1 - 2 * last**2 - 2 * next_to_last**2)
    )
    weights[[0, 1, -2, -1]] = -last, -next_to_last, next_to_last, last
    w = (weights @ x) ** 2 / (n * x.var())
    mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
    std = math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n)))
    p = max(NormalDist().cdf((mean - math.log(1 - w)) / std), 1e-9)
    return n, w, p if 12 <= n <= 5000 else None


def test_shapiro_wilk_per_group(frame):
    rng = np.random.default_rng(6)
    groups = {
        "six": rng.normal(size=6),
        "twelve": rng.normal(size=12),
        "tied": rng.normal(size=300).round(1),
        "skewed": rng.lognormal(size=900),
        "large": rng.normal(size=5001),
    }
    degenerate_groups = {"one": [1.0], "five": SAMPLE_VALUES, "fixed": [0.1] * 20}
    names, values = zip(
        *[
            (name, float(x))
            for name, xs in (groups | degenerate_groups).items()
            for x in xs
        ]
    )
    df = frame(id=np.arange(len(names)), g=names, x=values)
    results = {
        name: tuple(stats)
        for name, *stats in shapiro_wilk(df, "x", "id", ["g"]).collect()
    }
    for name, xs in groups.items():
        actual, expected = np.array([results[name], _reference_shapiro_wilk(xs)], float)
        np.testing.assert_allclose(actual, expected, rtol=1e-7)
    for name, xs in degenerate_groups.items():
        assert results[name] == (len(xs), None, None)


def _point_cloud_cases():
    rng = np.random.default_rng(7)
    x = rng.lognormal(size=1500)
    noise = rng.normal(size=1500)
    yield pytest.param(x, 1e9 + x + noise, id="skewed")
    yield pytest.param(
        np.where(noise < 0, 1.0, x), np.maximum(noise, 0), id="half the points equal"
    )
    yield pytest.param(x, -x + noise / 100, id="nearly a line")
    yield pytest.param(
        np.append(x, [-3e3, 9e3]), np.append(noise, [4e3, 5e3]), id="far outliers"
    )
    yield pytest.param(x[:3], noise[:3], id="three points")


@pytest.mark.parametrize("x, y", list(_point_cloud_cases()))
def test_density_error_is_within_one_percent_of_peak(frame, x, y):
    grid = density_grid(
        frame(x=np.append(x, 5), y=np.append(y, np.nan)), "x", "y", nodes=50
    ).toPandas()
    points = np.column_stack([x, y])
    kernel_cov = np.cov(points.T) * len(x) ** (-1 / 3)
    offsets = grid[["x", "y"]].to_numpy()[:, None] - points
    exponents = (offsets @ np.linalg.inv(kernel_cov) * offsets).sum(axis=2) / 2
    expected = np.exp(-exponents).mean(axis=1) / (
        2 * np.pi * np.sqrt(np.linalg.det(kernel_cov))
    )
    assert len(grid) == 2500 and (grid["x"].min(), grid["x"].max()) == pytest.approx(
        (x.min(), x.max())
    )
    assert abs(grid["density"] - expected).max() <= 0.01 * expected.max()


def test_density_grid_is_empty_for_collinear_points(frame):
    assert (
        density_grid(
            frame(x=SAMPLE_VALUES, y=[3 * x + 1 for x in SAMPLE_VALUES]), "x", "y"
        ).count()
        == 0
    )
