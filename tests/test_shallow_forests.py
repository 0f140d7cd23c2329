import numpy as np
import pytest

from tabmill.functions.vectors import feature_vector
from tabmill.models import shallow_forest, shards
from tabmill.models.settings import ForestSettings
from tabmill.models.shallow_forest import balanced_class_weight, fit_shallow_forest
from tabmill.models.shared_nodes import SharedForest

NUM_ROWS = 4000


@pytest.fixture(scope="module")
def vectors(frame):
    rng = np.random.default_rng(3)
    a, b, c = rng.integers(-4, 5, (3, NUM_ROWS)).astype(float)
    labels = (a + b * c / 3 + rng.normal(0, 2, NUM_ROWS) > 2).astype(int)
    df = frame(id=np.arange(NUM_ROWS), y=labels, a=a, b=b, c=c)
    return df.withColumn("features", feature_vector(["a", "b", "c"]))


@pytest.mark.parametrize("weighted", [False, True])
def test_shared_forest_predictions_match_mllib(vectors, monkeypatch, weighted):
    settings = ForestSettings(
        2, max_depth=4, min_leaf_rows=40, bootstrap=False, feature_share=1
    )
    weight = balanced_class_weight("y", 1100, 2900) if weighted else None
    mllib_forest = fit_shallow_forest(vectors, "y", settings, weight)
    monkeypatch.setattr(shallow_forest, "SHARE_SUMS_FROM_ROWS", 0)
    shared_forest = fit_shallow_forest(vectors, "y", settings, weight)
    assert isinstance(shared_forest.model, SharedForest) and not isinstance(
        mllib_forest.model, SharedForest
    )
    actual, expected = (
        sorted(forest.transform(vectors).select("id", "probability").collect())
        for forest in (shared_forest, mllib_forest)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_nodes_with_identical_rows_are_aggregated_once(vectors, monkeypatch):
    node_counts = []
    original_add_up = shards.Shards.add_up

    def add_up_spy(self, search, nodes, *args):
        node_counts.append(len(nodes))
        return original_add_up(self, search, nodes, *args)

    monkeypatch.setattr(shards.Shards, "add_up", add_up_spy)
    monkeypatch.setattr(shallow_forest, "SHARE_SUMS_FROM_ROWS", 0)
    nodes = fit_shallow_forest(
        vectors, "y", ForestSettings(200, 3, bootstrap=False)
    ).model.nodes
    roots = nodes[nodes["depth"] == 0]
    assert len(roots) == 200 and len(set(roots["channel"])) == 2
    assert node_counts[:2] == [1, 2] and node_counts[2] <= 8
