from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabmill.operators import sampling
from tests.tables import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(20_003).selectExpr("id", "int(id < 1999) AS y")


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=6))
def test_quotas_sum_to_holdout_size_and_are_proportional_within_one_row(sizes):
    quotas = sampling.allocate_holdout_quotas(dict(enumerate(sizes)), 0.2)
    holdout_size = -(-sum(sizes) // 5)
    assert sum(quotas.values()) == holdout_size
    assert all(
        quotas[i] - holdout_size * size // sum(sizes) in (0, 1)
        for i, size in enumerate(sizes)
    )


def test_quota_remainder_tie_goes_to_first_class():
    assert sampling.allocate_holdout_quotas({0: 90, 1: 10}, 0.2) == {0: 18, 1: 2}
    assert sampling.allocate_holdout_quotas({0: 2, 1: 2}, 0.2) == {0: 1, 1: 0}


def test_holdout_split_is_exact_random_reproducible_and_avoids_shuffle(labelled):
    def get_holdout(df, seed):
        return sampling.holdout_rows(
            sampling.holdout_split(df, "id", 0.2, seed, "y").table
        )

    holdout_df = get_holdout(labelled, 1)
    rows = collect_sorted_rows(holdout_df)
    assert Counter(y for _, y, _ in rows) == {0: 3601, 1: 400}
    assert np.mean([key for key, *_ in rows]) == pytest.approx(10_000, rel=0.03)
    assert "Exchange" not in get_physical_plan(holdout_df)
    assert (
        collect_sorted_rows(get_holdout(labelled.repartition(5), 1))
        == rows
        != collect_sorted_rows(get_holdout(labelled, 2))
    )


@pytest.mark.parametrize(
    "rows, sizes", [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1]), (0, [])]
)
def test_fold_sizes(spark, rows, sizes):
    df = spark.range(rows).selectExpr("format_string('%03d', id) AS id")
    expected = [fold for fold, size in enumerate(sizes) for _ in range(size)]
    assert (
        sorted(
            fold
            for _, fold in collect_sorted_rows(
                sampling.assign_shuffled_folds(df, "id", 5, 1)
            )
        )
        == expected
    )
    assert [
        fold
        for _, fold in collect_sorted_rows(
            sampling.assign_consecutive_folds(df, "id", 5)
        )
    ] == expected


def test_undersampling_keeps_all_minority_rows(labelled):
    balanced = sampling.undersample(labelled, "id", "y", 1)
    assert collect_sorted_rows(balanced.groupBy("y").count()) == [(0, 1999), (1, 1999)]


def test_oversampling_draws_uniformly_from_minority_class(labelled):
    balanced = sampling.oversample(labelled, "id", "y", 1).toPandas()
    duplicates = balanced.dropna()
    assert balanced["y"].value_counts().tolist() == [18_004, 18_004]
    assert sorted(duplicates["sample_no"]) == list(range(16_005))
    assert (
        duplicates["id"].nunique() > 1990 and duplicates["id"].value_counts().max() < 25
    )


def test_resampling_single_class_preserves_row_count(labelled):
    single_class_df = labelled.where("y = 1")
    assert sampling.undersample(single_class_df, "id", "y", 1).count() == 1999
    assert sampling.oversample(single_class_df, "id", "y", 1).count() == 1999
