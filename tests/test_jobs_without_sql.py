"""Check the invariants of jobs with no SQL equivalent, using the edge-case tables."""

import numpy as np
import pandas as pd
import pytest

from tabmill.plans.catalog import JOBS
from tabmill.plans.houses.exploration import CHART_TABLES
from tabmill.sources.csv_tables import read_csv
from tests.tables import read_pandas


@pytest.fixture
def run(spark, odd_dir):
    return lambda name, *options: JOBS[name](
        spark, odd_dir, *map(str, options)
    ).toPandas()


@pytest.fixture(scope="module")
def applications(odd_dir):
    return (
        read_pandas(odd_dir, "application_train").set_index("sk_id_curr").sort_index()
    )


@pytest.fixture(scope="module")
def houses(odd_dir):
    return read_pandas(odd_dir, "houses")


def drop_sparse_columns_and_null_rows(pdf):
    return pdf.dropna(axis=1, thresh=len(pdf) * 4 // 5).dropna()


def test_clean_credit_reports(run, odd_dir):
    expected = drop_sparse_columns_and_null_rows(read_pandas(odd_dir, "bureau"))
    for name in expected.select_dtypes("object"):
        codes = expected.pop(name).rank(method="dense")
        expected[name] = codes - codes.median()
    actual = run("clean_table")
    assert list(actual) == list(expected)
    assert sorted(actual.to_numpy().tolist()) == sorted(expected.to_numpy().tolist())


def test_merged_tables_preserve_all_applicants_and_edge_case_categories(
    spark, run, applications, tmp_path
):
    features = run("credit_feature_build", tmp_path).query("dataset == 'train'")
    merged = read_csv(spark, f"{tmp_path}/merged_train", verbatim=True).toPandas()
    merged = merged.set_index("sk_id_curr").sort_index()
    pd.testing.assert_frame_equal(
        merged[list(applications)], applications, check_dtype=False
    )
    added_features = merged.drop(columns=list(applications))
    np.testing.assert_allclose(
        sorted(added_features.sum()), sorted(features.groupby("feature")["value"].sum())
    )


def test_describe_approximate(run, odd_dir):
    credits = read_pandas(odd_dir, "bureau")
    for stats in run("describe_approximate").itertuples():
        values = credits[stats.column_name].dropna()
        assert stats.value_count == len(values) and stats.max_value == values.max()
        for probability, estimate in (
            (0.25, stats.q1),
            (0.5, stats.median),
            (0.75, stats.q3),
        ):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("name, size", [("undersample", min), ("oversample", max)])
def test_resampling_balances_classes_and_preserves_row_values(
    run, applications, tmp_path, name, size
):
    run(name, tmp_path)
    balanced = pd.read_parquet(tmp_path / "balanced").set_index("sk_id_curr")
    assert set(balanced["target"].value_counts()) == {
        size(applications["target"].value_counts())
    }
    source_rows = applications.loc[balanced.index]
    pd.testing.assert_frame_equal(
        balanced[list(source_rows)], source_rows, check_dtype=False
    )


def test_pca_project_preserves_distances_and_matches_eigenvalues(run, applications):
    features = drop_sparse_columns_and_null_rows(
        applications.select_dtypes("number").drop(columns="target")
    )
    features = features.loc[:, features.nunique() > 1]
    actual = run("pca_project")
    squared_distances = (actual["score"] ** 2).groupby(actual["sk_id_curr"]).sum()
    np.testing.assert_allclose(
        squared_distances, ((features - features.mean()) ** 2).sum(axis=1)
    )
    variances = np.linalg.eigvalsh(features.cov())[::-1]
    per_component = actual.groupby("component")
    np.testing.assert_allclose(per_component["variance"].max(), variances, rtol=1e-3)
    np.testing.assert_allclose(per_component["score"].var(), variances, rtol=1e-3)


def test_house_price_exploration(run, houses, tmp_path):
    price = houses["sale_price"]
    log_price = np.log1p(houses["sale_price"])
    z, log_z = ((x - x.mean()) / x.std(ddof=0) for x in (price, log_price))
    corr_matrix = houses.select_dtypes("number").drop(columns="id").corr().to_numpy()
    r = corr_matrix[np.triu_indices_from(corr_matrix, 1)]
    expected = [
        *(len(houses), price.mean(), *price.quantile([0.25, 0.5, 0.75])),
        *((z**3).mean(), (z**4).mean() - 3, z.min(), z.max(), log_z.min(), log_z.max()),
        *((abs(log_z) < 2.5).sum(), np.nanmin(r), (abs(r) > 0.5).sum()),
    ]
    np.testing.assert_allclose(
        run("house_price_exploration", tmp_path).iloc[0], expected
    )

    outputs = {
        job.__name__: pd.read_parquet(tmp_path / job.__name__) for job in CHART_TABLES
    }
    assert (
        all(map(len, outputs.values()))
        and len(outputs["price_area_density"]) == 300 * 300
    )
    group_counts = (
        outputs["shapiro_wilk"].set_index("group_name")["row_count"].to_dict()
    )
    assert (
        group_counts
        == {"all": len(houses)} | houses["neighborhood"].value_counts().to_dict()
    )
    points = outputs["qq_points"].sort_values(["series", "position"])
    np.testing.assert_allclose(points["observed"], [*sorted(log_price), *sorted(price)])


def test_undersampled_pca_projects_only_sampled_rows(spark, odd_dir):
    result = JOBS["undersampled_pca"](spark, odd_dir).toPandas().set_index("sk_id_curr")
    long_features = JOBS["credit_training_matrix"](spark, odd_dir).toPandas()
    matrix = long_features.pivot(index="sk_id_curr", columns="feature", values="value")
    sampled = result[result["kept"]]
    minority_count = result["target"].value_counts().min()
    assert (
        len(result) == len(matrix)
        and sampled["target"].value_counts().tolist() == [minority_count] * 2
    )
    assert result["scores"][~result["kept"]].isna().all()
    scores = np.stack(sampled["scores"])
    points = matrix.loc[sampled.index].to_numpy()
    variances = np.abs(np.linalg.eigvalsh(np.cov(points.T))[::-1])
    tolerance = 1e-3 * np.sqrt(np.outer(variances, variances)) + 1e-13 * variances[0]
    assert (np.abs(np.cov(scores.T) - np.diag(variances)) <= tolerance).all()
    np.testing.assert_allclose(
        (scores**2).sum(1), ((points - points.mean(0)) ** 2).sum(1)
    )
