"""Shared utilities for linear text classifiers: sampling, feature selection and optimization."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    log,
    octet_length,
    when,
    xxhash64,
)

from tabmill.functions.columns import column
from tabmill.llm.corpus import select_id_and_text, apply_text_udf
from tabmill.llm.hashing import sorted_distinct
from tabmill.runtime import materialize
from tabmill.sources.reports import create_local_df


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Each class may use up to half of each limit."""

    documents: int = 10_000
    text_bytes: int = 32 * 1024 * 1024


@dataclass(frozen=True)
class LabelledSample:
    """Deduplicated ``draw, text, label`` rows, where ``draw`` is the text hash.

    ``taken`` and ``seen`` hold the sampled and total text counts per class.
    """

    rows: DataFrame
    taken: tuple[int, int]
    seen: tuple[int, int]

    @property
    def prior_logit(self) -> float:
        """The log odds of label 1 among all labelled texts, with add-one smoothing."""
        return float(np.log((self.seen[1] + 1) / (self.seen[0] + 1)))

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights with mean 1 that restore the original class distribution."""
        weights = np.divide(self.seen, self.taken)[labels]
        return weights / weights.mean()

    def collect(self, **columns: Column) -> pa.Table:
        """Collect the labels and given columns, sorted by text hash and label for determinism."""
        aliased_cols = [expr.alias(name) for name, expr in columns.items()]
        table = self.rows.select("draw", "label", *aliased_cols).toArrow()
        return table.sort_by([("draw", "ascending"), ("label", "ascending")])


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limits: SampleLimits
) -> LabelledSample:
    """Take a hash-based sample of full texts labelled 0 or 1, deduplicated per label.

    Other label values and labels with no matching document are ignored. Sampling shuffles only
    ids, hashes and sizes. The sampled ids, capped by ``limits``, are then broadcast.
    """
    valid_labels_df = labels_df.filter(column(label_col).isin(0, 1)).select(
        "doc_id", column(label_col).cast("int").alias("label")
    )
    texts_df = select_id_and_text(docs_df).withColumn("draw", xxhash64("text"))
    candidates_df = materialize(
        texts_df.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(valid_labels_df.distinct(), "doc_id")
        .groupBy("label", "draw", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    class_counts = dict(candidates_df.groupBy("label").count().collect())

    def sample_class(label: int) -> list[tuple[int, int, int]]:
        max_bytes = limits.text_bytes // 2
        eligible_df = candidates_df.filter(
            (col("label") == label) & (col("size") <= max_bytes)
        )
        rows = eligible_df.orderBy("draw").limit(limits.documents // 2).collect()
        cumulative_bytes = accumulate(row.size for row in rows)
        return [
            (row.doc_id, row.draw, label)
            for row, total in zip(rows, cumulative_bytes)
            if total <= max_bytes
        ]

    negatives = sample_class(0)
    positives = sample_class(1)
    sampled_ids_df = create_local_df(
        docs_df.sparkSession, negatives + positives, "doc_id long, draw long, label int"
    )
    sample_df = (
        texts_df.join(broadcast(sampled_ids_df), ["doc_id", "draw"])
        .drop("doc_id")
        .distinct()
    )
    return LabelledSample(
        materialize(sample_df),
        (len(negatives), len(positives)),
        (class_counts.get(0, 0), class_counts.get(1, 0)),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A model's sorted feature hashes and the function that extracts features from text."""

    extract: Callable[[bytes], np.ndarray]
    features: np.ndarray

    def __len__(self) -> int:
        return len(self.features)

    def positions(self, text: bytes) -> np.ndarray:
        """Return the vocabulary indices of the text's features, skipping unknown features."""
        hashes = self.extract(text)
        indices = np.searchsorted(self.features, hashes)
        in_bounds = indices < len(self)
        return indices[in_bounds][
            self.features[indices[in_bounds]] == hashes[in_bounds]
        ].astype(np.int32)


def select_informative_features(
    sample: LabelledSample,
    extract: Callable[[bytes], np.ndarray],
    min_g_statistic: float,
    max_features: int,
    only_for_ones: bool = False,
) -> Vocabulary:
    """Select the features whose presence is most associated with the label, using a G-test.

    Without this filter, noisy weights on the many rare words in a long text dominate the signal.
    A G statistic of 10.83 corresponds to p = 0.001.
    """
    if not all(sample.taken):
        return Vocabulary(extract, np.zeros(0, np.int64))
    distinct_features = apply_text_udf(
        lambda text: sorted_distinct(extract(text)), pa.list_(pa.int64()), "text"
    )
    counts_df = (
        sample.rows.select(explode(distinct_features).alias("feature"), "label")
        .groupBy("feature")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("ones"))
    )
    positive_count = col("ones")
    negative_count = col("texts") - col("ones")
    doc_fraction = col("texts") / sum(sample.taken)
    g_statistic = sum(
        when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0.0)
        for count, class_size in zip((negative_count, positive_count), sample.taken)
        for observed, expected in (
            (count, doc_fraction * class_size),
            (class_size - count, (1 - doc_fraction) * class_size),
        )
    )
    if only_for_ones:
        counts_df = counts_df.filter(positive_count > doc_fraction * sample.taken[1])
    top_features_df = (
        counts_df.select("feature", g_statistic.alias("evidence"))
        .filter(col("evidence") >= min_g_statistic)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return Vocabulary(
        extract,
        np.array(sorted(row.feature for row in top_features_df.collect()), np.int64),
    )


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logit))


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted logistic loss and its gradient with respect to the logits."""
    loss = weights @ (np.logaddexp(0, logits) - targets * logits)
    return loss, weights * (sigmoid(logits) - targets)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(history, gradient)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        params = params + step
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        loss, gradient = trial
        if improvement <= 1e-8 * max(loss, 1) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return params


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
