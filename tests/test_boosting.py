import pickle
import tracemalloc
import weakref
from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from tabmill.models import nodes, shards, splits
from tabmill.models.adaboost import AdaBoostModel, fit_adaboost
from tabmill.models.bins import Bins, fit_bins
from tabmill.models.settings import AdaBoostSettings
from tabmill.models.shards import build_training_set
from tabmill.models.splits import Histograms, build_histograms
from tabmill.plans.credit.arrivals import APPLICATION_MODEL
from tests.greedy_trees import FEATURES, grow_reference_tree, make_synthetic_data

X, COLUMNS = make_synthetic_data()
TRAIN_MASK = COLUMNS["fold"] != 0


@pytest.fixture(scope="module")
def amounts(frame):
    return build_training_set(frame(**COLUMNS), "id", "amount", FEATURES, "fold")


@pytest.fixture(scope="module")
def events(frame):
    return build_training_set(frame(**COLUMNS), "id", "event", FEATURES, "fold")


def predict(model, data):
    return (
        model.transform(data.source)
        .toPandas()
        .sort_values("id")["prediction"]
        .to_numpy()
    )


def test_fit_bins_preserves_bins_for_very_sparse_features(spark):
    sparse_exprs = [f"IF(id % 100000 = {i}, id, 0) AS x{i}" for i in (1, 2, 3)]
    df = spark.range(4_000_000).selectExpr(*sparse_exprs)
    assert (
        min(fit_bins(df, df.columns, 4_000_000, 32, min_leaf_rows=20).edge_counts) >= 30
    )


def test_checkpoint_writes_state_without_training_rows(spark, amounts):
    blocks_rdd = shards.store_blocks(amounts, 1)
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    with shards.Shards(blocks_rdd, amounts.bins, [2.0]) as training:
        existing_dirs = set(checkpoint_dir.iterdir())
        training.store_state(lambda block: block.state + block.label)
        (new_dir,) = set(checkpoint_dir.iterdir()) - existing_dirs
        assert (
            sum(part.stat().st_size for part in new_dir.glob("part-*"))
            < 8 * len(X) + 2000
        )
        totals = training.summarize(
            lambda blocks: sum(b.state[0] @ b.label for b in blocks)
        )
    assert sum(totals) == pytest.approx((2 + COLUMNS["amount"]) @ COLUMNS["amount"])


def test_dense_rows_use_one_byte_per_feature_and_match_sparse_histograms(amounts):
    block = shards.store_blocks(amounts, 1).first()
    assert block.rows.nbytes == amounts.bins.channels * len(block.label)
    roots = nodes.init_roots(np.arange(3), np.zeros(3))
    memberships = nodes.compute_node_memberships(
        roots, block.binned, block.fold == np.arange(3)[:, None]
    )

    def get_row_stats(node, row):
        return [block.label[row], node + 0.5, np.ones(len(row))]

    dense, sparse = (
        build_histograms(
            rows, amounts.bins, memberships, np.arange(3), get_row_stats
        ).sums
        for rows in (block.rows, amounts.bins.to_sparse(block.binned))
    )
    np.testing.assert_array_equal(dense, sparse)
    np.testing.assert_array_equal(dense[2, :, 0], np.bincount(block.fold))


def test_bundled_low_cardinality_features_match_sparse_histograms(monkeypatch):
    rng = np.random.default_rng(0)
    counts = [1, 4, 0, 2, 40, 3, 2, 16, 14, 250]
    edges = np.concatenate([np.arange(count) - 0.5 for count in counts])
    bins = Bins(map(str, counts), edges, counts)
    gradients = rng.integers(-9, 9, 6000) / 4
    binned = bins.encode(rng.integers(-1, np.maximum(counts, 1), (6000, len(counts))))
    roots = nodes.init_roots(np.arange(2), np.zeros(2))
    original_bundles = splits._bundles
    captured = []
    memberships = nodes.compute_node_memberships(
        roots, binned, np.arange(6000) % 2 == np.arange(2)[:, None]
    )
    monkeypatch.setattr(
        splits,
        "_bundles",
        lambda sizes: captured.append(original_bundles(sizes)) or captured[-1],
    )

    def get_row_stats(node, row):
        return [gradients[row], node + 0.5, np.ones(len(row))]

    for node_ids in (np.arange(2), np.array([1])):
        dense, sparse = (
            build_histograms(rows, bins, memberships, node_ids, get_row_stats).sums
            for rows in (binned, bins.to_sparse(binned))
        )
        np.testing.assert_array_equal(dense, sparse)
    assert list(map(len, captured)) == [5, 5]


def test_dense_blocks_are_merged_up_to_size_limit(frame):
    x = np.arange(130_000) % 7 + 1
    data = build_training_set(frame(id=np.arange(len(x)), x=x, y=x), "id", "y", ["x"])
    for num_models, max_rows in [(1, 40_000), (5, 10_000)]:
        blocks = shards.store_blocks(data, num_models, slots=2).collect()
        sizes = [len(block.label) for block in blocks]
        assert max(sizes) == max_rows and sum(sizes) == len(x)
        assert all((block.binned[1] + 1 == block.label).all() for block in blocks)


def test_histograms_are_serialized_without_empty_bins():
    rng = np.random.default_rng(0)
    sums = rng.integers(-3, 4, (2, 6, 5001)) * (rng.random((6, 5001)) < 0.02)
    first, second = Histograms(np.arange(6), sums.astype(np.float32)).pieces(
        np.array([2])
    )
    assert len(pickle.dumps([first, second])) < 4 * sums.size / 10
    np.testing.assert_array_equal(first.plus([]).sums, sums[:, :2])
    dense = Histograms(second.nodes, np.ones((2, 4, 5001)))
    np.testing.assert_array_equal(
        second.plus([dense, second]).sums, 2 * sums[:, 2:] + 1
    )


def test_rejoining_state_does_not_materialize_entire_shard(spark, amounts):
    bins, num_rows = amounts.bins, 10_000

    def generate_blocks_with_live_count_labels(_):
        block_refs = []
        for _ in range(30):
            live_count = np.full(
                num_rows, float(sum(ref() is not None for ref in block_refs))
            )
            block = shards.TrainingBlock(
                bins,
                np.zeros((bins.channels, num_rows), np.uint8),
                live_count,
                live_count,
                live_count,
            )
            block_refs.append(weakref.ref(block))
            yield block

    shard = spark.sparkContext.parallelize([0], 1)
    blocks_rdd = shard.flatMap(generate_blocks_with_live_count_labels)
    with shards.Shards(blocks_rdd, bins, [2.0]) as training:
        training.store_state(lambda block: block.state + 1)
        (summary,) = training.summarize(
            lambda blocks: [(b.label[0], b.state[0, 0]) for b in blocks]
        )
    live_counts, states = zip(*summary)
    assert max(live_counts) <= 2 and states == (3,) * 30


def test_zipped_rdd_is_cached_without_intermediate_python_step(amounts):
    with shards.Shards(
        shards.store_blocks(amounts, 1), amounts.bins, [2.0]
    ) as training:
        for _ in range(2):
            training.store_state(lambda block: block.state + 1)
        states = training.flat_map(lambda block: block.state[0].tolist())
        assert states.collect() == [4] * len(X)
        lineage = states.toDebugString().decode().splitlines()
    cached_step = next(
        line for line, next_line in pairwise(lineage) if "CachedPartitions" in next_line
    )
    assert "Zipped" in cached_step


def test_ensemble_scoring_peak_memory_is_close_to_bitmap_size():
    tree = nodes.init_roots(np.zeros(63, int), np.zeros(63))
    tree["depth"], tree["value"] = np.log2(np.arange(1, 64)), np.arange(63) - 31
    tree["left"][:31], tree["channel"][:31] = 2 * np.arange(31) + 1, tree["depth"][:31]
    ensemble = nodes.join([tree] * 300)
    ensemble["tree"] = np.arange(300).repeat(63)
    binned = np.random.default_rng(0).integers(0, 2, (5, 6400), np.uint8)
    tracemalloc.start()
    (predictions,) = nodes.add_up(ensemble, binned, np.zeros(len(ensemble), int), 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(predictions, 300 * (2 ** np.arange(5)[::-1] @ binned))
    assert peak_bytes < 1.3 * len(ensemble) * 6400 / 8


def test_node_memberships_use_less_than_one_byte_per_row_per_split():
    stump = nodes.init_roots(np.zeros(3, int), np.zeros(3))
    stump["depth"], stump["left"][0] = [0, 1, 1], 1
    ensemble = nodes.join([stump] * 1000)
    channel, threshold = np.divmod(np.arange(1000), 25)
    ensemble["channel"][::3], ensemble["bin"][::3] = channel, threshold
    binned = np.random.default_rng(0).integers(0, 26, (40, 6401), np.uint8)
    tracemalloc.start()
    memberships = nodes.compute_node_memberships(ensemble, binned)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    right_masks = nodes.unpack_bitmaps(memberships[2::3], 6401)
    np.testing.assert_array_equal(right_masks, binned[channel] > threshold[:, None])
    assert peak_bytes < right_masks.size


def test_adaboost_matches_reference_implementation(
    spark, amounts, tmp_path, monkeypatch
):
    monkeypatch.setattr("tabmill.models.adaboost.TREES_BETWEEN_CHECKPOINTS", 2)
    model, _ = fit_adaboost(
        amounts, AdaBoostSettings(trees=5, max_depth=2, learning_rate=2), [0, 1]
    )
    label = COLUMNS["amount"]
    weight = 1.0 * TRAIN_MASK
    tree_preds = []
    losses = []
    for _ in range(5):
        pred = grow_reference_tree(X, weight * label, weight, TRAIN_MASK, depth=2)[0]
        error = abs(pred - label) / abs(pred - label)[TRAIN_MASK].max()
        loss = np.average(error, weights=weight)
        if loss >= 0.5:
            break
        tree_preds.append(pred)
        losses.append(loss)
        weight = weight * (loss / (1 - loss)) ** (2 * (1 - error))
    tree_weights = 2 * np.log(1 / np.array(losses) - 1)
    assert model.average_losses == pytest.approx(losses, rel=1e-4) and len(losses) > 2
    assert model.tree_weights == pytest.approx(tree_weights, rel=1e-3)
    weighted_medians = [
        min(v for v in row if tree_weights[row <= v].sum() >= tree_weights.sum() / 2)
        for row in np.transpose(tree_preds)
    ]
    model.save(spark, str(tmp_path / "model"))
    actual = predict(AdaBoostModel.load(spark, str(tmp_path / "model")), amounts)
    np.testing.assert_allclose(
        actual[TRAIN_MASK], np.array(weighted_medians)[TRAIN_MASK], atol=1e-3
    )


def test_adaboost_stops_at_zero_loss_and_discards_high_loss_tree(frame):
    df = frame(
        id=np.arange(4),
        x=[0, 0, 1, 1],
        easy=[0.1, 0.1, 7.3, 7.3],
        hopeless=[1, 3, 1, 3],
    )
    (zero_loss_model,) = fit_adaboost(
        build_training_set(df, "id", "easy", ["x"]), AdaBoostSettings()
    )
    assert (zero_loss_model.average_losses, zero_loss_model.tree_weights) == ([0], [1])
    no_signal_data = build_training_set(df, "id", "hopeless", ["x"])
    (high_loss_model,) = fit_adaboost(no_signal_data, AdaBoostSettings())
    assert high_loss_model.tree_weights == [] and set(
        predict(high_loss_model, no_signal_data)
    ) == {2}
