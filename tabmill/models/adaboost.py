"""AdaBoost.R2 with linear loss (Drucker 1997), which MLlib does not provide.

Sample weights are colocated with their rows. Each tree takes one pass per level plus one to compute
its errors, and all models fitted in a call share those passes. Trees are fitted with sample weights
rather than by resampling, so training is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tabmill.functions.arrays import matrix_to_list_array, to_matrix
from tabmill.functions.columns import doubles_array
from tabmill.models import nodes as trees
from tabmill.models.bins import Bins
from tabmill.models.settings import AdaBoostSettings
from tabmill.models.shards import (
    TrainingBlock,
    Shards,
    TrainingSet,
    encode_folds,
    store_blocks,
)
from tabmill.models.splits import (
    WEIGHT,
    Histograms,
    find_best_splits,
    leaf_values,
    build_histograms,
)
from tabmill.models.storage import load_trees, save_trees
from tabmill.runtime import ship_package

TREES_BETWEEN_CHECKPOINTS = 16

# In single precision, smaller fractions of a node's weight or of the label range are rounding noise.
_MIN_LEAF_FRACTION = 1e-5
_NEGLIGIBLE_ERROR = 1e-6
# Smaller weights do not affect a total near 1, and their subnormal products would be very slow.
_NEGLIGIBLE_LOG_WEIGHT = -70


@dataclass(frozen=True)
class AdaBoostModel:
    """Predicts the weighted median of its trees, or ``fallback`` if no tree was accepted."""

    bins: Bins
    nodes: np.ndarray
    average_losses: Sequence[float]
    tree_weights: Sequence[float]
    fallback: float

    def staged_predictions(
        self, spark: SparkSession, tree_counts: Sequence[int]
    ) -> Column:
        """Return an array of predictions from the first n trees, for each n in ``tree_counts``."""
        ship_package(spark)

        def predict(values: pa.Array) -> pa.Array:
            binned = self.bins.encode(to_matrix(values))
            tree_preds = trees.add_up(
                self.nodes, binned, self.nodes["tree"], len(self.tree_weights)
            ).T
            tree_order = np.argsort(tree_preds, axis=1)
            weights = np.array(self.tree_weights)[tree_order]
            rows = np.arange(len(tree_preds))
            medians = np.full((len(tree_preds), len(tree_counts)), self.fallback)
            for stage in np.flatnonzero(tree_counts):
                cum_weights = np.cumsum(
                    weights * (tree_order < tree_counts[stage]), axis=1
                )
                median_idx = (cum_weights >= cum_weights[:, -1:] / 2).argmax(axis=1)
                medians[:, stage] = tree_preds[rows, tree_order[rows, median_idx]]
            return matrix_to_list_array(medians)

        return arrow_udf(predict, "array<double>")(doubles_array(self.bins.features))

    def predictions(self, spark: SparkSession) -> Column:
        """Return the prediction of the full ensemble."""
        return self.staged_predictions(spark, [len(self.tree_weights)])[0]

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the prediction column without a shuffle."""
        return df.withColumn(output, self.predictions(df.sparkSession))

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            name: value for name, value in vars(self).items() if name != "nodes"
        }
        save_trees(spark, path, metadata | {"bins": self.bins.to_dict()}, self.nodes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdaBoostModel:
        metadata, nodes = load_trees(spark, path)
        return cls(Bins(**metadata.pop("bins")), nodes, **metadata)


def _absolute_errors(nodes: np.ndarray, block: TrainingBlock) -> np.ndarray:
    """Return absolute errors with shape (models, rows). Each tree's ID is its model's index."""
    return np.abs(
        trees.add_up(nodes, block.binned, nodes["tree"], len(block.state)) - block.label
    )


class _WeightUpdate(NamedTuple):
    """An update that adds ``slope * tree_error + shift`` to each model's log sample weights."""

    nodes: np.ndarray
    slope: np.ndarray
    shift: np.ndarray


@dataclass(frozen=True)
class _AdaBoostSplitSearch:
    """One pass for the ``growing`` trees. Block state holds the log weights before ``updates``."""

    held_out: np.ndarray
    centre: float
    updates: tuple[_WeightUpdate, ...]
    growing: np.ndarray

    def log_weights(self, block: TrainingBlock) -> np.ndarray:
        deltas = (
            slope * _absolute_errors(nodes, block) + shift
            for nodes, slope, shift in self.updates
        )
        return sum(deltas, block.state)

    def _weights(self, block: TrainingBlock) -> np.ndarray:
        log_weights = self.log_weights(block)
        is_included = (block.fold != self.held_out[:, None]) & (
            log_weights > _NEGLIGIBLE_LOG_WEIGHT
        )
        return np.exp(np.where(is_included, log_weights, -np.inf))

    def measure(self, block: TrainingBlock) -> tuple[Histograms, tuple]:
        weights = self._weights(block)
        row_stats = np.array([weights * (block.label - self.centre), weights])
        memberships = trees.compute_node_memberships(self.growing, block.binned)
        open_nodes = np.flatnonzero(self.growing["is_open"])
        model_ids = self.growing["tree"]

        def get_row_stats(node: np.ndarray, row: np.ndarray) -> np.ndarray:
            return row_stats[:, model_ids[node], row]

        return (
            build_histograms(
                block.rows, block.bins, memberships, open_nodes, get_row_stats
            ),
            (),
        )

    def choose(self, histograms: Histograms, bins: Bins) -> np.ndarray:
        min_leaf_weight = _MIN_LEAF_FRACTION * histograms.sums[WEIGHT, :, 0]
        return find_best_splits(histograms, bins, {"min_leaf_weight": min_leaf_weight})

    def judge(self, blocks: Iterator[TrainingBlock]) -> np.ndarray:
        """Return the total weight, weighted error and maximum error for each model's new tree."""
        metrics = np.zeros((3, len(self.held_out)))
        for block in blocks:
            weights = self._weights(block)
            errors = _absolute_errors(self.growing, block) * (
                block.fold != self.held_out[:, None]
            )
            metrics[:2] += weights.sum(axis=1), (weights * errors).sum(axis=1)
            metrics[2] = np.maximum(metrics[2], errors.max(axis=1))
        return metrics


def _grow_trees(
    shards: Shards, search: _AdaBoostSplitSearch, model_ids: np.ndarray, max_depth: int
) -> np.ndarray:
    """Grow one tree for each of ``model_ids``, using one pass per level."""
    nodes = trees.init_roots(model_ids, model_ids)
    for _ in range(max_depth):
        open_nodes = np.flatnonzero(nodes["is_open"])
        level_search = replace(search, growing=nodes)
        splits, _ = shards.find_splits(level_search, open_nodes, amounts=2)
        nodes["is_open"] = False
        nodes = trees.apply_splits(nodes, splits)
    nodes["value"] = search.centre + leaf_values(nodes["sums"], {})
    return trees.to_fitted_nodes(nodes)


class _Ensemble:
    """Accumulates the accepted trees of one model during training."""

    def __init__(
        self, data: TrainingSet, held_out: int | None, learning_rate: float
    ) -> None:
        self.bins = data.bins
        self.learning_rate = learning_rate
        self.label_range = data.label_range(held_out)
        self.label_mean = data.label_mean(held_out)
        self.is_active = data.rows(held_out) > 0
        self.trees: list[np.ndarray] = []
        self.losses: list[float] = []
        self.weights: list[float] = []

    def offer(
        self,
        tree: np.ndarray,
        total_weight: float,
        weighted_error: float,
        max_error: float,
    ) -> tuple[float, float]:
        """Accept the tree if its loss is below 0.5, and return the log-weight slope and shift."""
        is_perfect = max_error <= _NEGLIGIBLE_ERROR * np.ptp(self.label_range)
        loss = 0.0 if is_perfect else float(weighted_error / (total_weight * max_error))
        self.is_active = 0 < loss < 0.5
        tree_weight = (
            self.learning_rate * math.log((1 - loss) / loss) if self.is_active else 1.0
        )
        if loss < 0.5:
            tree["tree"] = len(self.trees)
            self.trees.append(tree)
            self.losses.append(loss)
            self.weights.append(tree_weight)
        if not self.is_active:
            return 0.0, 0.0
        # The shift is the same for all rows; it only keeps the total weight near 1.
        return tree_weight / max_error, -tree_weight * loss - math.log(total_weight)

    def model(self) -> AdaBoostModel:
        nodes = trees.join(self.trees)
        return AdaBoostModel(
            self.bins, nodes, self.losses, self.weights, self.label_mean
        )


def _run_boosting_round(
    shards: Shards,
    search: _AdaBoostSplitSearch,
    ensembles: Sequence[_Ensemble],
    max_depth: int,
) -> _WeightUpdate:
    """Grow and evaluate one tree per active model, and return the sample weight update."""
    active_ids = np.flatnonzero([ensemble.is_active for ensemble in ensembles])
    nodes = _grow_trees(shards, search, active_ids, max_depth)
    label_min, label_max = np.array([ensemble.label_range for ensemble in ensembles])[
        nodes["tree"]
    ].T
    nodes["value"] = np.clip(nodes["value"], label_min, label_max)

    metrics = np.array(shards.summarize(replace(search, growing=nodes).judge))
    (total_weight, weighted_error), max_error = metrics[:, :2].sum(axis=0), metrics[
        :, 2
    ].max(axis=0)
    slope, shift = np.zeros((2, len(ensembles), 1))
    for i in active_ids:
        tree = trees.select(nodes, nodes["tree"] == i)
        slope[i], shift[i] = ensembles[i].offer(
            tree, total_weight[i], weighted_error[i], max_error[i]
        )
    return _WeightUpdate(nodes, slope, shift)


def fit_adaboost(
    data: TrainingSet,
    settings: AdaBoostSettings,
    held_out: Sequence[int | None] = (None,),
) -> list[AdaBoostModel]:
    """Fit one model for each held-out fold.

    Training stops early if a tree's average loss reaches 0.5, in which case the tree is discarded,
    or if a tree fits perfectly, in which case it is kept with weight 1.
    """
    ensembles = [_Ensemble(data, fold, settings.learning_rate) for fold in held_out]
    label_midpoint = np.mean(data.label_range())
    search = _AdaBoostSplitSearch(
        encode_folds(held_out), label_midpoint, (), trees.join([])
    )
    with Shards(
        store_blocks(data, len(ensembles)), data.bins, np.zeros(len(ensembles))
    ) as shards:
        for _ in range(settings.trees):
            if not any(ensemble.is_active for ensemble in ensembles):
                break
            if len(search.updates) == TREES_BETWEEN_CHECKPOINTS:
                shards.store_state(search.log_weights)
                search = replace(search, updates=())
            update = _run_boosting_round(shards, search, ensembles, settings.max_depth)
            search = replace(search, updates=(*search.updates, update))
    return [ensemble.model() for ensemble in ensembles]
