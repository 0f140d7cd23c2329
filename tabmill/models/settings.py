"""Hyperparameters for each ensemble type."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

LOGISTIC, SQUARED = "logistic", "squared"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees.

    Attributes:
        max_leaves: If set, trees grow leaf-wise (best-first) up to this many leaves.
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features sampled for each tree.
        min_leaf_weight: Minimum sum of Hessians in a leaf.
        l1_penalty, l2_penalty: L1 and L2 regularization on leaf values.
        leaf_step_cap: Maximum leaf value before the learning rate is applied.
        positive_weight: Weight of rows labelled 1 under the logistic loss.
        patience: Stop early after this many trees without improvement in validation loss, and
            keep the best iteration.
    """

    loss: str = LOGISTIC
    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 4
    max_leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    min_leaf_weight: float = 1.0
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    leaf_step_cap: float | None = None
    positive_weight: float = 1.0
    patience: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.loss not in (LOGISTIC, SQUARED):
            raise ValueError(
                f"loss must be {LOGISTIC!r} or {SQUARED!r}, not {self.loss!r}"
            )
        if not (self.max_depth or self.max_leaves):
            raise ValueError("set max_depth or max_leaves")
        if min(self.trees, self.learning_rate, self.min_leaf_rows) <= 0:
            raise ValueError("trees, learning_rate and min_leaf_rows must be positive")
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError("row_share and feature_share must be in (0, 1]")


@dataclass(frozen=True)
class AdaBoostSettings:
    """Hyperparameters for AdaBoost regression trees."""

    trees: int = 50
    max_depth: int = 3
    learning_rate: float = 1.0


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest.

    Attributes:
        feature_share: Fraction of features considered per split. By default, the square root of
            the feature count is used.
    """

    trees: int = 100
    max_depth: int = 20
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    bootstrap: bool = True
    feature_share: float | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.trees, self.min_leaf_rows) <= 0 or self.max_depth < 0:
            raise ValueError(
                "trees and min_leaf_rows must be positive, and max_depth at least 0"
            )
        if not 0 <= (self.feature_share or 0) <= 1:
            raise ValueError("feature_share must be in (0, 1]")


class Trial(NamedTuple):
    """One model to fit: its hyperparameters and the fold to exclude from training."""

    settings: BoostingSettings | ForestSettings
    held_out: int | None = None
