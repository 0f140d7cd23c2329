import numpy as np
import pandas as pd
import pytest

from tabmill.operators import correlation
from tabmill.operators.components import principal_components
from tabmill.operators.rank_correlation import spearman_matrix, spearman_with_target


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(4)
    a = rng.normal(size=400)
    first_half = np.arange(400) < 200
    return pd.DataFrame(
        {
            "a": a,
            "copy": 2 * a,
            "offset": 1e8 + np.round(100 * a + rng.normal(0, 50, 400)),
            "sparse": np.where(rng.random(400) < 0.1, np.round(a), 0),
            "late": np.where(first_half, np.nan, rng.normal(size=400)),
            "early": np.where(first_half, -a, np.nan),
            "flat_when_late": np.where(first_half, 1e6 * a, 0.1),
            "fixed": 0.3,
        }
    )


def _assert_matrix(rows, expected):
    for a, b, *_, r in rows:
        expected_r = pytest.approx(expected[a][b], abs=1e-8, nan_ok=True)
        assert (np.nan if r is None else r) == expected_r, (a, b)


@pytest.mark.parametrize("tile", [1024, 3])
def test_pearson_uses_pairwise_complete_rows(frame, data, monkeypatch, tile):
    monkeypatch.setattr(correlation, "TILE_COLUMNS", tile)
    rows = correlation.pearson_matrix(frame(**data), list(data)).collect()
    assert len(rows) == 8 * 7 // 2
    _assert_matrix(rows, data.corr())
    assert all(
        row.pair_rows == len(data[[row.col_a, row.col_b]].dropna()) for row in rows
    )


def test_rank_pairs_includes_perfect_and_tied_correlations(frame):
    df = frame(a=[1, 2, 2, 4, 5], b=[2, 4, 4, 8, 10], c=[5, 3, 4, 1, 2], k=[1] * 5)
    ranked = correlation.rank_pairs(
        correlation.pearson_matrix(df, df.columns)
    ).collect()
    assert [(row.col_a + row.col_b, row.position) for row in ranked] == [
        ("ab", 0),
        ("ac", 1),
        ("bc", 2),
    ]
    redundant = correlation.redundant_columns(df, df.columns).collect()
    assert [row[:2] for row in redundant] == [("b", ["a"])]


def test_spearman_with_target_ranks_zeros_as_ties(frame, data):
    features = list(data)[1:]
    expected = data.corr("spearman").where(data.notna().all(), axis=0)
    rows = spearman_with_target(frame(**data), features, "a").collect()
    assert len(rows) == len(features)
    _assert_matrix([("a", *row) for row in rows], expected)


def test_spearman_matrix_ranks_pairwise_complete_rows(frame, data):
    rows = spearman_matrix(frame(id=np.arange(400), **data), "id", list(data)).collect()
    assert len(rows) == 8 * 8
    _assert_matrix(rows, data.corr("spearman"))


def test_principal_components_diagonalize_covariance(frame):
    mixing_matrix = [[1e5, 3, 0], [0, 20, 1], [0, 0, 0.1]]
    values = np.random.default_rng(5).normal(size=(300, 3)) @ mixing_matrix + 1e6
    df = frame(id=np.arange(300), **dict(zip(["x.1", "y", "z"], values.T)))
    actual = principal_components(df, "id", df.columns[1:]).toPandas()
    variances, eigenvectors = np.linalg.eigh(np.cov(values.T))
    scores = actual.pivot(index="id", columns="component", values="score").to_numpy()
    np.testing.assert_allclose(
        actual.groupby("component")["variance"].max(), variances[::-1], rtol=1e-3
    )
    np.testing.assert_allclose(
        abs(scores), abs((values - values.mean(0)) @ eigenvectors[:, ::-1]), atol=1e-3
    )
