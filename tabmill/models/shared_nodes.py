"""Shallow random forest classifiers trained without bootstrap sampling.

Without bootstrapping, trees differ only in the features sampled at each node, so many nodes cover
the same rows. Each pass over the shards builds one histogram per such row set, and only for the
smaller of two siblings; the larger sibling's histogram is derived by subtraction from the parent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id

from tabmill.functions.arrays import to_matrix
from tabmill.functions.draws import mix_bits
from tabmill.models import nodes as trees
from tabmill.models.bins import Bins
from tabmill.models.branches import deepen, tried_channels
from tabmill.models.settings import ForestSettings
from tabmill.models.shards import (
    TrainingBlock,
    Shards,
    store_blocks,
    build_training_set,
)
from tabmill.models.splits import (
    COUNT,
    Histograms,
    find_best_splits,
    leaf_values,
    build_histograms,
)
from tabmill.runtime import materialize

_NUM_STATS = 3
_SEARCH_BATCH_SIZE = 256

# The unordered set of (channel, bin, side) split conditions from the root to a node.
Path = frozenset[tuple[int, int, int]]


@dataclass(frozen=True)
class SharedForest:
    """A fitted forest whose leaves store the weighted fraction of rows with label 1."""

    bins: Bins
    nodes: np.ndarray

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array column, averaged over the trees."""

        def predict_batch(batch: pa.Array) -> pa.Array:
            binned = self.bins.encode(to_matrix(batch))
            (total,) = trees.add_up(
                self.nodes, binned, np.zeros(len(self.nodes), int), 1
            )
            return pa.array(total / np.count_nonzero(self.nodes["depth"] == 0))

        return arrow_udf(predict_batch, "double")(features)


@dataclass(frozen=True)
class _ForestSplitSearch:
    """Builds histograms for the ``summed`` nodes. Labels are row weights, negated for class 0."""

    nodes: np.ndarray
    summed: np.ndarray

    def measure(self, block: TrainingBlock) -> tuple[Histograms, tuple]:
        def get_row_stats(_: np.ndarray, row_idx: np.ndarray) -> list[np.ndarray]:
            signed_weights = block.label.take(row_idx)
            return [
                np.maximum(signed_weights, 0),
                np.abs(signed_weights),
                np.ones(len(row_idx)),
            ]

        memberships = trees.compute_node_memberships(*block.tested_by(self.nodes))
        return (
            build_histograms(
                block.rows,
                block.bins,
                memberships,
                self.summed,
                get_row_stats,
                np.float64,
            ),
            (),
        )


def _get_node_paths(nodes: np.ndarray) -> list[Path]:
    paths: list[Path] = [frozenset()] * len(nodes)
    for node, (left, channel, bin_idx) in enumerate(
        nodes[["left", "channel", "bin"]].tolist()
    ):
        if left != trees.LEAF:
            for side in (0, 1):
                paths[left + side] = paths[node] | {(channel, bin_idx, side)}
    return paths


def _compute_level_histograms(
    shards: Shards,
    nodes: np.ndarray,
    paths: list[Path],
    parent_sums: dict[Path, np.ndarray],
) -> dict[Path, np.ndarray]:
    """Compute histograms for all open nodes in one pass, reusing those of the previous level."""
    parents = np.flatnonzero(nodes["left"] != trees.LEAF)
    left = nodes["left"][parents]
    row_counts = nodes["sums"][:, COUNT]
    right_is_smaller = row_counts[left + 1] < row_counts[left]
    node_triples = np.column_stack(
        [parents, left + right_is_smaller, left + ~right_is_smaller]
    )
    node_triples = node_triples[
        nodes["is_open"][left] | nodes["is_open"][left + 1]
    ].tolist()

    node_by_path = {paths[smaller]: smaller for _, smaller, _ in node_triples}
    node_ids = np.array(sorted(node_by_path.values()) if parent_sums else [0])
    histograms, _ = shards.add_up(
        _ForestSplitSearch(trees.to_fitted_nodes(nodes), node_ids),
        node_ids,
        _NUM_STATS,
        np.inf,
    )
    sums = {paths[node]: histograms[:, i] for i, node in enumerate(node_ids)}
    for parent, smaller, larger in node_triples:
        if paths[larger] not in sums:
            sums[paths[larger]] = parent_sums[paths[parent]] - sums[paths[smaller]]
    return sums


def _grow_forest(shards: Shards, bins: Bins, settings: ForestSettings) -> np.ndarray:
    tree_ids = np.arange(settings.trees)
    rules = {"min_leaf_rows": settings.min_leaf_rows}
    nodes, sums = trees.init_roots(tree_ids, mix_bits(settings.seed, tree_ids)), {}
    while len(open_nodes := np.flatnonzero(nodes["is_open"])):
        paths, splits = _get_node_paths(nodes), []
        sums = _compute_level_histograms(shards, nodes, paths, sums)
        for batch in np.split(
            open_nodes, range(_SEARCH_BATCH_SIZE, len(open_nodes), _SEARCH_BATCH_SIZE)
        ):
            histograms = Histograms(
                batch, np.stack([sums[paths[node]] for node in batch], axis=1)
            )
            channel_mask = tried_channels(nodes["seed"][batch], bins, settings)
            splits.append(find_best_splits(histograms, bins, rules, channel_mask))
            nodes["sums"][batch] = splits[-1]["sums"]
        nodes = deepen(nodes, np.concatenate(splits), settings)
    nodes["value"] = leaf_values(nodes["sums"], {}).clip(0, 1)
    return trees.to_fitted_nodes(nodes)


def _prune_same_class_leaves(nodes: np.ndarray) -> np.ndarray:
    """Collapse each subtree whose leaves all predict the same class into a leaf, as MLlib does."""
    is_leaf = nodes["left"] == trees.LEAF
    is_positive = nodes["value"] > 0.5
    keep_mask = np.ones(len(nodes), bool)
    for level in reversed(trees.internal_nodes_by_depth(nodes)):
        left = nodes["left"][level]
        can_merge = (
            is_leaf[left]
            & is_leaf[left + 1]
            & (is_positive[left] == is_positive[left + 1])
        )
        is_leaf[level] = can_merge
        keep_mask[left] = keep_mask[left + 1] = ~can_merge
    return trees.select(nodes, keep_mask)


def fit_shared_forest(
    df: DataFrame, num_features: int, settings: ForestSettings
) -> SharedForest:
    """Fit a forest using Gini impurity on a ``features`` array, 0/1 ``label`` and ``weight``."""
    feature_cols = [f"x{slot}" for slot in range(num_features)]
    flat_df = df.select(
        monotonically_increasing_id().alias("row"),
        expr("IF(label = 1, weight, -weight) AS signed"),
        *[col("features")[slot].alias(name) for slot, name in enumerate(feature_cols)],
    )
    training_set = build_training_set(
        materialize(flat_df), "row", "signed", feature_cols
    )
    with Shards(store_blocks(training_set, 0), training_set.bins, []) as shards:
        return SharedForest(
            training_set.bins,
            _prune_same_class_leaves(_grow_forest(shards, training_set.bins, settings)),
        )
