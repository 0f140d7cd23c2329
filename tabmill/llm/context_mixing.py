"""A byte-level language model that mixes hashed-context bit predictors (Mahoney 2005).

Each byte is predicted bit by bit. One predictor per context order counts zeros and ones in a hash
table. A gated mixer combines their logits, selecting its weights by bit position and by the
confidence levels of the two longest contexts. An adaptive probability map refines the result.

Training is online: the corpus is hash-partitioned into rounds (the ``lesson`` column). Each round
is first predicted from the previous rounds, with gradient updates to the weights and the map, and
only then added to the counts. A round is split across tasks, whose updates are averaged. A
prediction depends only on the byte and the few preceding it, so Spark aggregates identical n-grams
into counts and they are trained on or scored together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from tabmill.llm.corpus import (
    Batches,
    split_batches_by_text_size,
    map_batches,
    materialize,
)
from tabmill.llm.hashing import GOLDEN_RATIO_64
from tabmill.llm.unigrams import END_TOKEN, to_token_lines
from tabmill.operators.reshaping import union_tables

# Each predictor's context order (in bytes), mapped to the address bits of its hash table.
TABLE_BITS = {0: 8, 1: 16, 2: 18, 3: 20, 4: 22}
MAX_CONTEXT_ORDER = max(TABLE_BITS)
*TABLE_STARTS, SLOTS = accumulate(
    (1 << bits for bits in TABLE_BITS.values()), initial=0
)
# Observation counts at which a context moves to the next confidence level.
CONFIDENCE_THRESHOLDS = (1, 2, 5, 20, 200)
NUM_CONFIDENCE_LEVELS = len(CONFIDENCE_THRESHOLDS) + 1
NUM_GATES = 8 * NUM_CONFIDENCE_LEVELS**2
# A 16-bit state packs the logit (quantized by LOGIT_STEP) above LEVEL_BITS of confidence level.
LOGIT_STEP, LEVEL_BITS = np.float32(1 / 128), 3
COUNT_PRIOR = 0.3
MAX_LOGIT = 12
PROBABILITY_MAP_POINTS = 2 * MAX_LOGIT + 2
MIXER_RATE, MAP_RATE = 0.05, 0.02

TRAINING_ROUNDS = 4
NGRAMS_PER_TASK = 200_000
NGRAMS_PER_STEP = 512
GRAMS_HELD_AT_ONCE = 5_000_000
SCORING_BATCH_SIZE = 4_096
STRIPE_SLOTS = 1 << 15
MIXER_STRIPE = -1

_STRIPE_SCHEMA = "start long, cells binary"
_BIT_POSITIONS = np.arange(8)


def iter_byte_ngrams(lines: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode each byte and the preceding ``MAX_CONTEXT_ORDER`` bytes as one integer n-gram.

    Yields chunks of bounded size, each paired with its number of n-grams per line.
    """
    padding = END_TOKEN * 7
    stream = b"".join(padding + line for line in lines)
    windows = np.ndarray(max(len(stream) - 7, 0), ">i8", stream, strides=(1,))
    offsets = np.cumsum(
        [0, *(size for line in lines for size in (len(line), len(padding)))]
    )
    for start in range(0, len(windows), GRAMS_HELD_AT_ONCE):
        chunk = windows[start : start + GRAMS_HELD_AT_ONCE]
        sizes = np.diff(np.clip(offsets, start, start + len(chunk)))
        ends_in_line = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        yield (chunk & ((1 << 8 * (MAX_CONTEXT_ORDER + 1)) - 1))[ends_in_line], sizes[
            ::2
        ]


class _BitContexts:
    """The eight bits of each n-gram's last byte and the hash table slots used to predict them."""

    def __init__(self, ngrams: np.ndarray) -> None:
        with_sentinel = (ngrams & 0xFF | 0x100)[:, None]
        self.so_far = with_sentinel >> (8 - _BIT_POSITIONS)
        self.values = with_sentinel >> (7 - _BIT_POSITIONS) & 1
        self.slots = []
        for (order, bits), start in zip(TABLE_BITS.items(), TABLE_STARTS):
            context = (ngrams >> 8 & ((1 << 8 * order) - 1)).view(np.uint64)
            address = ((context + 1) * GOLDEN_RATIO_64 >> (64 - bits)).view(np.int64)
            self.slots.append((start + address)[:, None] ^ self.so_far)


class _ForwardPass:
    """Compute the ``mixed`` and ``refined`` logits from the predictors' logits."""

    def __init__(self, model: MixingModel, bits: _BitContexts) -> None:
        states = [model.states.take(slots) for slots in bits.slots]
        self.inputs = [(state >> LEVEL_BITS) * LOGIT_STEP for state in states]
        second_longest_level, longest_level = (
            state & (1 << LEVEL_BITS) - 1 for state in states[-2:]
        )
        self.gates = _BIT_POSITIONS * NUM_CONFIDENCE_LEVELS**2 + (
            longest_level * NUM_CONFIDENCE_LEVELS + second_longest_level
        )
        weighted_sum = sum(
            w.take(self.gates) * logits for w, logits in zip(model.weights, self.inputs)
        )
        self.mixed = np.clip(weighted_sum, -MAX_LOGIT, MAX_LOGIT)
        logit_floor = np.floor(self.mixed)
        self.points = bits.so_far * PROBABILITY_MAP_POINTS + (
            logit_floor + MAX_LOGIT
        ).astype(np.int64)
        self.between = self.mixed - logit_floor
        lower = model.refinement.take(self.points)
        upper = model.refinement.take(self.points + 1)
        self.refined = self.mixed + lower + self.between * (upper - lower)


@dataclass(frozen=True)
class MixingModel:
    """Model parameters: per-slot predictor states, per-gate weights and the probability map.

    The map stores corrections to the mixed logit, indexed by the byte's bit prefix and that logit.
    """

    states: np.ndarray
    weights: np.ndarray
    refinement: np.ndarray

    @classmethod
    def untrained(cls) -> MixingModel:
        """Return a uniform model, which assigns every byte a code length of eight bits."""
        weights = np.full((len(TABLE_BITS), NUM_GATES), 1 / len(TABLE_BITS), np.float32)
        return cls(
            np.zeros(SLOTS, np.int16),
            weights,
            np.zeros(256 * PROBABILITY_MAP_POINTS, np.float32),
        )

    def gram_bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, in bits."""
        code_lengths = np.zeros(len(ngrams))
        for start in range(0, len(ngrams), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            bits = _BitContexts(ngrams[batch])
            logits = _ForwardPass(self, bits).refined
            code_lengths[batch] = np.log1p(
                np.exp(np.where(bits.values, -logits, logits))
            ).sum(axis=1)
        return code_lengths / math.log(2)

    def line_bits(self, lines: list[bytes]) -> np.ndarray:
        """Return the code length of each line from ``to_token_lines``, in bits."""
        totals = np.zeros(len(lines))
        for ngrams, sizes in iter_byte_ngrams(lines):
            encoded = pc.dictionary_encode(pa.array(ngrams))
            code_lengths = self.gram_bits(encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]
            totals[sizes > 0] += np.add.reduceat(
                code_lengths, (np.cumsum(sizes) - sizes)[sizes > 0]
            )
        return totals


def _train_online(
    model: MixingModel, ngrams: np.ndarray, frequencies: np.ndarray
) -> MixingModel:
    """Run one AdaGrad epoch, splitting frequent n-grams into multiple weighted samples."""
    repeats = np.ceil(frequencies / frequencies.mean()).astype(int)
    shuffled_indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(ngrams)), repeats)
    )
    model = replace(
        model, weights=model.weights.copy(), refinement=model.refinement.copy()
    )
    weight_grad_sq = np.ones(model.weights.shape)
    map_grad_sq = np.ones(model.refinement.shape)
    for start in range(0, len(shuffled_indices), NGRAMS_PER_STEP):
        batch = shuffled_indices[start : start + NGRAMS_PER_STEP]
        bits = _BitContexts(ngrams[batch])
        sample_weights = (frequencies[batch] / repeats[batch])[:, None]
        forward = _ForwardPass(model, bits)

        error = sample_weights * (bits.values - 1 / (1 + np.exp(-forward.mixed)))
        grad = np.stack(
            [
                _sum_by_index(forward.gates, error * logits, NUM_GATES)
                for logits in forward.inputs
            ]
        )
        weight_grad_sq += grad**2
        model.weights[:] += MIXER_RATE * grad / np.sqrt(weight_grad_sq)

        error = sample_weights * (bits.values - 1 / (1 + np.exp(-forward.refined)))
        grad = _sum_by_index(
            forward.points, error * (1 - forward.between), len(map_grad_sq)
        )
        grad += _sum_by_index(
            forward.points + 1, error * forward.between, len(map_grad_sq)
        )
        map_grad_sq += grad**2
        model.refinement[:] += MAP_RATE * grad / np.sqrt(map_grad_sq)
    return model


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices.ravel(), values.ravel(), size)


def _count_bits(ngrams: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    counts = np.zeros(2 * SLOTS, np.float32)
    for start in range(0, len(ngrams), SCORING_BATCH_SIZE):
        batch = slice(start, start + SCORING_BATCH_SIZE)
        bits = _BitContexts(ngrams[batch])
        increments = np.repeat(frequencies[batch].astype(np.float32), 8)
        for slots in bits.slots:
            np.add.at(counts, (2 * slots + bits.values).ravel(), increments)
    return counts


def _counts_to_states(counts: np.ndarray) -> np.ndarray:
    """Convert per-slot counts of zeros and ones to packed predictor states."""
    zeros, ones = counts.reshape(-1, 2).T
    quantized_logits = np.rint(
        np.log((ones + COUNT_PRIOR) / (zeros + COUNT_PRIOR)) / LOGIT_STEP
    )
    levels = np.searchsorted(CONFIDENCE_THRESHOLDS, zeros + ones, side="right")
    limit = np.iinfo(np.int16).max >> LEVEL_BITS
    return np.clip(quantized_logits, -limit, limit).astype(
        np.int16
    ) << LEVEL_BITS | levels.astype(np.int16)


def _train_partition(model: MixingModel | None, batches: Batches) -> Batches:
    """Yield one partition's parameter deltas (if given a model), then its bit counts in stripes."""
    batch_list = list(batches)
    if not batch_list:
        return
    partition = pa.Table.from_batches(batch_list).sort_by("gram")
    ngrams = partition["gram"].to_numpy()
    frequencies = partition["times"].to_numpy()
    if model:
        trained = _train_online(model, ngrams, frequencies)
        deltas = np.append(
            trained.weights - model.weights, trained.refinement - model.refinement
        )
        yield pa.record_batch({"start": [MIXER_STRIPE], "cells": [deltas.tobytes()]})
    counts = _count_bits(ngrams, frequencies).reshape(SLOTS, 2)
    for start in range(0, SLOTS, STRIPE_SLOTS):
        cells = counts[start : start + STRIPE_SLOTS].tobytes()
        yield pa.record_batch({"start": [start], "cells": [cells]})


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a stripe's partial results and compute the ``summary`` used to update the model."""
    total = np.float64(0)
    for batch in batches:
        for cells in batch["cells"]:
            total = total + np.frombuffer(cells.as_buffer(), np.float32)
    start = batch["start"][0].as_py()
    cells = total.astype(np.float32).tobytes()
    summary = cells if start == MIXER_STRIPE else _counts_to_states(total).tobytes()
    yield pa.record_batch({"start": [start], "cells": [cells], "summary": [summary]})


def _update_model(
    model: MixingModel, stripes: DataFrame, num_tasks: int
) -> MixingModel:
    summaries = dict(sorted(stripes.select("start", "summary").collect()))
    weights = model.weights
    refinement = model.refinement
    if deltas := summaries.pop(MIXER_STRIPE, None):
        mean_deltas = np.frombuffer(deltas, np.float32) / num_tasks
        weights = weights + mean_deltas[: weights.size].reshape(weights.shape)
        refinement = refinement + mean_deltas[weights.size :]
    return MixingModel(
        np.frombuffer(b"".join(summaries.values()), np.int16), weights, refinement
    )


def _count_ngrams(batches: Batches) -> Batches:
    """Count n-grams per training round. Duplicate texts share a round to avoid data leakage."""
    for batch in split_batches_by_text_size(batches):
        lines_by_round: dict[int, list[bytes]] = {}
        for line in to_token_lines(batch["text"]):
            lines_by_round.setdefault(
                xxh3_64_intdigest(line) % TRAINING_ROUNDS, []
            ).append(line)
        for round_id, lines in lines_by_round.items():
            for chunk, _ in iter_byte_ngrams(lines):
                ngrams, frequencies = np.unique(chunk, return_counts=True)
                columns = {
                    "lesson": np.full(len(ngrams), round_id),
                    "gram": ngrams,
                    "times": frequencies,
                }
                yield pa.record_batch(columns)


def fit_mixing_model(texts: DataFrame) -> MixingModel:
    """Fit the model on every byte of the binary ``text`` column, which must not contain nulls.

    The n-gram counts grow with the corpus and stay distributed, as do the bit counts. Only the
    states, whose size is fixed by the hash tables, are collected to the driver and sent to tasks.
    """
    partial_counts = map_batches(
        texts.select("text"), _count_ngrams, "lesson long, gram long, times long"
    )
    ngram_counts = materialize(
        partial_counts.groupBy("lesson", "gram").agg(F.sum("times").alias("times")),
        "grams",
    )
    model = MixingModel.untrained()
    previous_counts = []
    for round_id, num_ngrams in sorted(
        ngram_counts.groupBy("lesson").count().collect()
    ):
        num_tasks = math.ceil(num_ngrams / NGRAMS_PER_TASK)
        partitioned = ngram_counts.filter(col("lesson") == round_id).repartitionById(
            num_tasks, F.hash("gram")
        )
        train_fn = partial(_train_partition, model if previous_counts else None)
        grouped = union_tables(
            [map_batches(partitioned, train_fn, _STRIPE_SCHEMA), *previous_counts]
        ).groupBy("start")
        summed = grouped.applyInArrow(_sum_stripes, f"{_STRIPE_SCHEMA}, summary binary")
        stripes = materialize(summed, "bit-counts")
        model = _update_model(model, stripes, num_tasks)
        previous_counts = [stripes.filter(col("start") != MIXER_STRIPE).drop("summary")]
    return model
