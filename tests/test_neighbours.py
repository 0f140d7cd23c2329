import numpy as np
import pandas as pd
import pytest

from tabmill.operators import neighbours, synthetic
from tabmill.plans.credit import rebalancing
from tests.tables import read_pandas


def brute_force_neighbours(queries, candidates, k):
    """Return the indices of each query's k nearest candidates, excluding the query itself.

    The queries must be the first rows of `candidates`, in the same order.
    """
    sq_distances = sum(
        (queries[:, None, i] - candidates[:, i]) ** 2 for i in range(queries.shape[1])
    )
    np.fill_diagonal(sq_distances, np.inf)
    return np.argsort(sq_distances, axis=1, kind="stable")[
        :, : min(k, len(candidates) - 1)
    ]


def _search(frame, values, k, **options):
    df = frame(
        id=np.arange(len(values)),
        y=[1] * len(values),
        **{f"x{i}": x for i, x in enumerate(values.T)},
    )
    points = synthetic.to_points(df, "id", "y", df.columns[2:])
    result = neighbours.nearest_neighbours(points, points, k, **options)
    return [ids for _, ids in sorted(result.select("id", "neighbours.id").collect())]


def test_search_is_exact_with_ties_outliers_and_duplicate_points(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS_PER_REGION", 200)
    rng = np.random.default_rng(8)
    values = np.round(rng.normal(size=(2400, 4)) * [1, 3, 10, 0])
    values[rng.random(2400) < 1 / 3] = [0, 1, 2, 0]
    values[:3] *= 1e6
    assert (
        _search(frame, values, 5) == brute_force_neighbours(values, values, 5).tolist()
    )


def test_search_with_fewer_than_k_points(frame):
    assert _search(frame, np.array([[0.0], [5.0], [1.0]]), 5) == [
        [2, 1],
        [2, 0],
        [0, 1],
    ]


@pytest.mark.parametrize("dimensions", [2, 14])
def test_approximate_search_has_high_recall(frame, dimensions):
    values = np.random.default_rng(9).normal(size=(2000, dimensions))
    result = _search(frame, values, 5, slack=rebalancing.NEIGHBOUR_SLACK)
    hits = [
        len(set(approx) & set(exact))
        for approx, exact in zip(result, brute_force_neighbours(values, values, 5))
    ]
    assert np.mean(hits) / 5 > 0.95


@pytest.fixture(scope="module")
def points(odd_dir):
    """Return applications with no missing target or neighbour features, minority class first."""
    applications = (
        read_pandas(odd_dir, "application_train").set_index("sk_id_curr").sort_index()
    )
    complete_cases = applications[["target", *rebalancing.NEIGHBOUR_FEATURES]].dropna()
    return complete_cases.sort_values("target", ascending=False, kind="stable")


def _assert_between_neighbours(synthetic_rows, points):
    minority = points[points["target"] == 1].drop(columns="target")
    nearest_ids = dict(
        zip(
            minority.index,
            minority.index.to_numpy()[
                brute_force_neighbours(minority.values, minority.values, 5)
            ],
        )
    )
    assert all(
        neighbour_id in nearest_ids[base_id]
        for base_id, neighbour_id in zip(
            synthetic_rows["base_id"], synthetic_rows["neighbour_id"]
        )
    )
    assert synthetic_rows["gap"].between(0, 1, inclusive="left").all() and set(
        synthetic_rows["target"]
    ) == {1}
    base, neighbour = (
        minority.loc[synthetic_rows[id_col]].to_numpy()
        for id_col in ("base_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        np.stack(synthetic_rows["features"]),
        base + synthetic_rows[["gap"]].values * (neighbour - base),
    )


def test_smote_enn_balances_classes_and_flags_neighbour_label_mismatches(
    spark, odd_dir, points
):
    resampled = (
        rebalancing.smote_enn(spark, odd_dir)
        .toPandas()
        .sort_values(["origin", "row_id"])
    )
    synthetic_rows = resampled[resampled["origin"] == "synthetic"]
    assert resampled["target"].mean() == 0.5 and len(resampled) - len(
        synthetic_rows
    ) == len(points)
    assert synthetic_rows["row_id"].tolist() == list(range(len(synthetic_rows)))
    _assert_between_neighbours(synthetic_rows, points)
    features = np.stack(resampled["features"])
    labels = resampled["target"].to_numpy()
    assert (
        resampled["kept"].tolist()
        == (labels[brute_force_neighbours(features, features, 3)].T == labels)
        .all(axis=0)
        .tolist()
    )


def test_adasyn_quotas_are_proportional_to_majority_neighbour_counts(
    spark, odd_dir, points
):
    synthetic_rows = rebalancing.adasyn(spark, odd_dir).toPandas()
    _assert_between_neighbours(synthetic_rows, points)
    features = points.drop(columns="target").to_numpy()
    num_minority = int(points["target"].sum())
    majority_counts = (
        brute_force_neighbours(features[:num_minority], features, 5) >= num_minority
    ).sum(axis=1)
    quotas = np.rint(
        (len(points) - 2 * num_minority) * majority_counts / majority_counts.sum()
    )
    expected = [
        (base_id, copy_no, majority_count)
        for base_id, quota, majority_count in zip(points.index, quotas, majority_counts)
        for copy_no in range(int(quota))
    ]
    assert (
        sorted(
            zip(
                synthetic_rows["base_id"],
                synthetic_rows["copy_no"],
                synthetic_rows["majority_neighbours"],
            )
        )
        == expected
    )


def test_smote_generates_no_samples_from_single_minority_point(frame):
    points = synthetic.to_points(
        frame(id=[1, 2, 3], y=[0, 0, 1], x=[1.0, 2.0, 3.0]), "id", "y", ["x"]
    )
    assert synthetic.smote(points, 1).count() == 0


def test_smote_writes_balanced_table_and_is_independent_of_row_order(
    spark, odd_dir, points, tmp_path
):
    synthetic_rows = (
        rebalancing.smote(spark, odd_dir, str(tmp_path))
        .toPandas()
        .sort_values("sample_no")
    )
    _assert_between_neighbours(synthetic_rows, points)
    assert pd.read_parquet(tmp_path / "balanced")["label"].mean() == 0.5

    reordered = spark.createDataFrame(points.reset_index()).repartition(3)
    rerun = synthetic.to_points(
        reordered, "sk_id_curr", "target", rebalancing.NEIGHBOUR_FEATURES
    )
    rerun = synthetic.smote(rerun, rebalancing.SEED).toPandas().sort_values("sample_no")
    np.testing.assert_array_equal(
        np.stack(rerun["features"]), np.stack(synthetic_rows["features"])
    )


def test_approximate_smote_uses_near_neighbours_across_all_dense_features(
    spark, odd_dir
):
    numeric = read_pandas(odd_dir, "application_train").select_dtypes("number")
    dense = (
        numeric.dropna(axis=1, thresh=len(numeric) * 4 // 5)
        .dropna()
        .set_index("sk_id_curr")
    )
    minority = dense[dense["target"] == 1].drop(columns="target")
    nearest_ids = dict(
        zip(
            minority.index,
            minority.index.to_numpy()[
                brute_force_neighbours(minority.values, minority.values, 5)
            ],
        )
    )
    synthetic_rows = rebalancing.smote_approximate(spark, odd_dir).collect()
    assert (
        len(synthetic_rows) == len(dense) - 2 * len(minority)
        and len(synthetic_rows[0].features) == minority.shape[1]
    )
    assert (
        np.mean(
            [row.neighbour_id in nearest_ids[row.base_id] for row in synthetic_rows]
        )
        >= 0.9
    )
