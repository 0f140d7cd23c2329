import numpy as np
import pytest

from tabmill.operators.frequencies import (
    average_ranks,
    distinct_counts,
    estimate_distinct_counts,
)
from tabmill.operators.profiling import (
    class_balance,
    describe,
    describe_approximately,
    compute_skewness_kurtosis,
)
from tests.tables import collect_sorted_rows

NAN = float("nan")


@pytest.fixture(scope="module")
def numbers(frame):
    x = np.array([1, 2, 3, 4, 10.0])
    return frame(
        x=x,
        shifted=x + 1e9,
        fixed=np.full(5, 0.1),
        one=[7, NAN, NAN, NAN, NAN],
        none=[NAN] * 5,
    )


def test_describe(numbers):
    summary = {name: stats for name, *stats in collect_sorted_rows(describe(numbers))}
    assert summary["x"] == pytest.approx([5, 4, 3.535534, 1, 2, 3, 4, 10])
    assert summary["shifted"][2] == pytest.approx(3.535534)
    assert summary["fixed"] == [5, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1]
    assert summary["one"] == [1, 7, None, 7, 7, 7, 7, 7]
    assert summary["none"] == [0] + [None] * 7


def test_skewness_and_kurtosis(numbers):
    moments = {
        name: stats
        for name, *stats in collect_sorted_rows(
            compute_skewness_kurtosis(numbers, numbers.columns)
        )
    }
    assert (
        moments["x"]
        == pytest.approx([5, 1.13842, -0.212], abs=1e-5)
        == moments["shifted"]
    )
    assert moments["fixed"] == [5, None, None] and moments["none"] == [0, None, None]


def test_tied_values_get_average_rank(frame):
    ranks = average_ranks(frame(id=np.arange(6), x=[1, 2, 2, 4, 5, NAN]), "id", ["x"])
    assert [row[-1] for row in collect_sorted_rows(ranks)] == [1, 2.5, 2.5, 4, 5]


def test_class_balance_of_empty_table(table):
    assert collect_sorted_rows(class_balance(table("y int", []), "y")) == [(0, 0, None)]


def test_approximate_quartiles_are_within_rank_error_bound(frame):
    values = np.random.default_rng(3).lognormal(size=60_000)
    summary = describe_approximately(frame(x=np.append(values, NAN)), ["x"]).first()
    assert (summary.value_count, summary.min_value, summary.max_value) == (
        60_000,
        values.min(),
        values.max(),
    )
    for quantile, estimate in zip(
        (0.25, 0.5, 0.75), (summary.q1, summary.median, summary.q3)
    ):
        assert (
            estimate in values and abs((values < estimate).mean() - quantile) <= 0.001
        )


def test_distinct_counts_exact_and_estimated(spark):
    df = spark.range(50_000).selectExpr(
        "id + 1152921504606846976 AS huge",
        "string(id DIV 10) AS text",
        "IF(id < 3, id, 0) AS sparse",
        "0 AS zeros",
        "IF(id < 9, double('NaN'), 2.5) AS fixed",
        "double(NULL) AS empty",
    )
    expected = {
        "huge": 50_000,
        "text": 5_000,
        "sparse": 3,
        "zeros": 1,
        "fixed": 1,
        "empty": 0,
    }
    exact_counts = collect_sorted_rows(distinct_counts(df))
    assert {name: count for name, _, count in exact_counts} == expected
    for (name, value_count, estimate), (_, missing_count, _) in zip(
        collect_sorted_rows(estimate_distinct_counts(df)), exact_counts
    ):
        assert value_count == 50_000 - missing_count
        assert estimate == pytest.approx(expected[name], rel=0.05)
