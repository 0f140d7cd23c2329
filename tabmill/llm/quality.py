"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between the two classes (Wang and
Manning 2012), and a linear hinge-loss model is fitted to the scaled indicators by dual coordinate
descent (Hsieh et al. 2008). A sigmoid fitted to out-of-fold margins converts margins to
calibrated probabilities (Platt 1999).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tabmill.llm.corpus import apply_text_udf
from tabmill.llm.hashing import hash_ngrams, sorted_distinct, hash_tokens
from tabmill.llm.linear import (
    SampleLimits,
    Vocabulary,
    sample_labelled_texts,
    log_loss,
    minimize,
    sigmoid,
    select_informative_features,
)

WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3)
# The value of the constant feature. It is large so that the bias is barely regularised.
BIAS_FEATURE = 10.0

# Map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "9".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"9" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters. ``cost`` is the penalty for margin violations, usually called C."""

    sample: SampleLimits = SampleLimits()
    smoothing: float = 1.0
    cost: float = 0.01
    epochs: int = 30
    tolerance: float = 0.05
    calibration_folds: int = 3
    min_evidence: float = 15.0
    max_features: int = 20_000


def gram_features(text: bytes) -> np.ndarray:
    """Return the distinct n-gram hashes of lowercased words and of word shapes.

    A shape, such as ``Aaaa,``, encodes case, length, punctuation and whether the word repeats
    the previous one. Shapes let the model generalize low-quality patterns to unseen words.
    """
    words = hash_tokens(text.lower().split())
    shapes = ~hash_tokens(text.translate(_CHAR_SHAPE_TABLE).split())
    shapes[1:] += words[1:] == words[:-1]
    ngrams = [hash_ngrams(words, n) for n in WORD_NGRAM_SIZES]
    ngrams += [hash_ngrams(shapes, n) for n in SHAPE_NGRAM_SIZES]
    return sorted_distinct(np.concatenate(ngrams).view(np.int64))


@dataclass(frozen=True)
class QualityModel:
    """Per-n-gram weights and a bias, with log-count ratios and calibration already applied."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def probability(self, text: bytes) -> float:
        """Return the probability that the text is high quality."""
        return float(
            sigmoid(self.bias + self.weights[self.vocabulary.positions(text)].sum())
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return each full text's quality probability. Null or empty text uses only the bias."""
        return apply_text_udf(self.probability, pa.float64(), text)


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int, smoothing: float
) -> np.ndarray:
    """Return each feature's log ratio of smoothed relative document frequency, class 1 to class 0."""
    counts = np.full((2, num_features), smoothing)
    for feature_indices, label in zip(rows, labels):
        counts[label, feature_indices] += 1
    frequencies = counts / (np.bincount(labels, minlength=2)[:, None] + 2 * smoothing)
    return np.log(frequencies[1] / frequencies[0])


def fit_linear_svm(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Fit an SVM on indicators multiplied by ``scales``; return the indicator weights and bias.

    Each dual coordinate descent step solves exactly for one row's alpha in ``[0, settings.cost]``.
    """
    squared_scales = scales**2
    squared_bias_feature = BIAS_FEATURE**2
    signs = (2.0 * labels - 1).tolist()
    hessian_diag = [
        squared_scales[feature_indices].sum() + squared_bias_feature
        for feature_indices in rows
    ]
    alphas = [0.0] * len(rows)
    weights = np.zeros(len(scales))
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            feature_indices = rows[i]
            violation = 1 - signs[i] * (weights.take(feature_indices).sum() + bias)
            new_alpha = min(
                max(alphas[i] + violation / hessian_diag[i], 0.0), settings.cost
            )
            if step := (new_alpha - alphas[i]) * signs[i]:
                alphas[i] = new_alpha
                weights[feature_indices] += step * squared_scales[feature_indices]
                bias += step * squared_bias_feature
                max_violation = max(max_violation, abs(violation))
        if max_violation < settings.tolerance:
            break
    return weights, bias


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the sigmoid's slope and intercept. Label smoothing keeps them finite on separable data."""
    num_negative, num_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(
            params[0] * margins + params[1], targets, sample_weights
        )
        return loss, np.array([gradient @ margins, gradient.sum()])

    return minimize(objective, 2)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit the classifier on documents labelled 0 or 1 in ``labels``, capped by ``settings.sample``.

    Features come from the text only. Null IDs and labels are ignored, null text is treated as
    empty, and texts are deduplicated. If a class is missing, as with empty input, the model
    predicts the smoothed positive-class prior for every text.
    """
    sample = sample_labelled_texts(docs, labels, label, settings.sample)
    vocabulary = select_informative_features(
        sample, gram_features, settings.min_evidence, settings.max_features
    )
    if not vocabulary:
        return QualityModel(vocabulary, np.zeros(0), sample.prior_logit)

    table = sample.collect(
        present=apply_text_udf(vocabulary.positions, pa.list_(pa.int32()), "text")
    )
    rows = [row.values.to_numpy() for row in table["present"]]
    targets = table["label"].to_numpy()

    def fit(train_indices: np.ndarray) -> tuple[np.ndarray, float]:
        train_rows = [rows[i] for i in train_indices]
        train_targets = targets[train_indices]
        ratios = log_count_ratios(
            train_rows, train_targets, len(vocabulary), settings.smoothing
        )
        return fit_linear_svm(train_rows, train_targets, ratios, settings)

    indices_by_class = np.argsort(targets, kind="stable")
    margins = np.zeros(len(rows))
    for fold in range(settings.calibration_folds):
        holdout_indices = indices_by_class[fold :: settings.calibration_folds]
        weights, bias = fit(np.setdiff1d(indices_by_class, holdout_indices))
        margins[holdout_indices] = [
            weights[rows[i]].sum() + bias for i in holdout_indices
        ]
    slope, intercept = _fit_platt_scaling(margins, targets, sample.weights(targets))
    weights, bias = fit(indices_by_class)
    return QualityModel(vocabulary, slope * weights, float(slope * bias + intercept))
