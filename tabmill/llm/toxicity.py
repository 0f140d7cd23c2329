"""A toxicity classifier regularized to reduce identity-term bias.

Abusive texts often mention an identity group, so a naive classifier learns to flag the term itself.
To counter this, each labelled text containing identity terms is paired with counterfactuals that
substitute other terms from the same category, and the squared logit difference is added to the
logistic loss (counterfactual logit pairing; Garg et al. 2019).
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from tabmill.llm.corpus import apply_text_udf
from tabmill.llm.hashing import hash_tokens
from tabmill.llm.linear import (
    SampleLimits,
    Vocabulary,
    sample_labelled_texts,
    log_loss,
    minimize,
    sigmoid,
    select_informative_features,
)

# Neutral English identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "indians", "mexicans"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
STEM_LENGTHS = (4, 5, 6, 7)

_WORD_RE = re.compile(r"\w+")
_SPARSE_ROW_TYPE = pa.struct(
    {"positions": pa.list_(pa.int32()), "amounts": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``pairing`` is the weight of the logit pairing penalty; 0 disables it."""

    sample: SampleLimits = SampleLimits()
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    twins: int = 4
    pairing: float = 1.0
    ridge: float = 0.05
    min_evidence: float = 10.83
    max_features: int = 5_000


def word_features(text: bytes) -> np.ndarray:
    """Hash the distinct words and their prefixes, so that inflected forms share features."""
    words = set(_WORD_RE.findall(text.decode(errors="replace").lower()))
    stems = [
        word[:length] for length in STEM_LENGTHS for word in words if len(word) > length
    ]
    return hash_tokens(list(map(str.encode, [*words, *stems]))).view(np.int64)


def _vectorize_text(
    vocabulary: Vocabulary, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values, each ``1 + log(distinct matching words)``."""
    indices, word_counts = np.unique(vocabulary.positions(text), return_counts=True)
    return indices, 1 + np.log(word_counts)


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]], count: int
) -> list[str]:
    """Return ``count`` lowercase variants of the text with every identity term replaced.

    Returns an empty list if there are no terms to replace. Substitutions are seeded with the
    text's hash, so they are deterministic across runs.
    """
    lowered = text.lower()
    words = set(_WORD_RE.findall(lowered))
    candidates_by_term = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
        if term in words and len(category) > 1
    }
    rng = random.Random(xxh3_64_intdigest(lowered.encode()))

    def sample_counterfactual() -> str:
        replacements = {
            term: rng.choice(candidates)
            for term, candidates in candidates_by_term.items()
        }
        return _WORD_RE.sub(lambda match: replacements.get(match[0], match[0]), lowered)

    return [sample_counterfactual() for _ in range(count)] if candidates_by_term else []


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on word features. A length term offsets chance matches in long texts."""

    vocabulary: Vocabulary
    weights: np.ndarray
    length_weight: float
    bias: float

    def probability(self, text: bytes) -> float:
        """Return the probability that the text is toxic."""
        indices, values = _vectorize_text(self.vocabulary, text)
        word_score = self.weights[indices] @ values
        return float(
            sigmoid(self.bias + self.length_weight * _length_term(text) + word_score)
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return the toxicity probability of each full text. Null or empty texts use only the bias."""
        return apply_text_udf(self.probability, pa.float64(), text)


def _length_term(text: bytes) -> float:
    return float(np.log1p(len(text) / 1000))


def _counterfactual_deltas(
    vocabulary: Vocabulary, settings: ToxicitySettings, text: bytes
) -> list[tuple]:
    """Return the changed feature indices and their deltas for each counterfactual of the text."""
    counterfactuals = generate_counterfactuals(
        text.decode(errors="replace"), settings.identity_terms, settings.twins
    )
    if not counterfactuals:
        return []
    original_indices, original_values = _vectorize_text(vocabulary, text)
    deltas = np.zeros((len(counterfactuals), len(vocabulary)))
    deltas[:, original_indices] = -original_values
    for delta, counterfactual in zip(deltas, counterfactuals):
        indices, values = _vectorize_text(vocabulary, counterfactual.encode())
        delta[indices] += values
    return [(np.flatnonzero(delta).tolist(), delta[delta != 0]) for delta in deltas]


class _SparseMatrix:
    """A COO matrix built from one ``_SPARSE_ROW_TYPE`` struct of indices and values per row."""

    def __init__(self, rows: pa.StructArray, width: int) -> None:
        indices, values = rows.flatten()
        self.rows = pc.list_parent_indices(indices).to_numpy()
        self.columns = indices.flatten().to_numpy().astype(np.intp)
        self.amounts = values.flatten().to_numpy()
        self.height = len(rows)
        self.width = width

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.amounts * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.amounts * vector[self.rows], self.width)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the classifier on documents labelled 0 or 1, up to the limits in ``settings.sample``.

    Features come from the text only. Null IDs and labels are ignored, null texts are treated as
    empty, and texts are deduplicated. If either class is missing, as with empty input, the model
    predicts the smoothed fraction of toxic labels for every text.
    """
    sample = sample_labelled_texts(docs, labels, label, settings.sample)
    vocabulary = select_informative_features(
        sample,
        word_features,
        settings.min_evidence,
        settings.max_features,
        only_for_ones=True,
    )
    if not vocabulary:
        return ToxicityModel(vocabulary, np.zeros(0), 0.0, sample.prior_logit)

    table = sample.collect(
        present=apply_text_udf(
            partial(_vectorize_text, vocabulary), _SPARSE_ROW_TYPE, "text"
        ),
        length=apply_text_udf(_length_term, pa.float64(), "text"),
        twins=apply_text_udf(
            partial(_counterfactual_deltas, vocabulary, settings),
            pa.list_(_SPARSE_ROW_TYPE),
            "text",
        ),
    )
    targets = table["label"].to_numpy()
    lengths = table["length"].to_numpy()
    sample_weights = sample.weights(targets)
    features = _SparseMatrix(table["present"].combine_chunks(), len(vocabulary))
    deltas = _SparseMatrix(table["twins"].combine_chunks().flatten(), len(vocabulary))
    pair_weight = settings.pairing / max(settings.twins, 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (length_weight, bias) = params[:-2], params[-2:]
        logits = features.times(weights) + length_weight * lengths + bias
        loss, logit_grad = log_loss(logits, targets, sample_weights)
        logit_diffs = deltas.times(weights)
        pairing_grad = 2 * pair_weight * deltas.transposed_times(logit_diffs)
        gradient = np.r_[
            features.transposed_times(logit_grad) + pairing_grad,
            logit_grad @ lengths,
            logit_grad.sum(),
        ]
        l2_params = np.r_[params[:-1], 0]
        penalty = pair_weight * (logit_diffs @ logit_diffs) + settings.ridge * (
            l2_params @ l2_params
        )
        return loss + penalty, gradient + 2 * settings.ridge * l2_params

    solution = minimize(objective, len(vocabulary) + 2)
    return ToxicityModel(
        vocabulary, solution[:-2], float(solution[-2]), float(solution[-1])
    )
