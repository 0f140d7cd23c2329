"""Split scoring and histogram-based split search for trees with few nodes.

Each row contributes three statistics: a target (``PULL``, its label or negative gradient), a weight
(1 or its Hessian) and a count. The count is omitted if it equals the weight or no rule needs it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tabmill.functions.draws import mix_bits
from tabmill.models.bins import Bins, SparseRows
from tabmill.models.nodes import unpack_bitmaps

PULL, WEIGHT, COUNT = 0, 1, -1

# Regularization parameters and split constraints; all keys are optional.
Rules = Mapping[str, np.ndarray | float]

# ``sums`` holds the node's totals; ``left`` holds the totals for rows at or below the split bin.
SPLIT_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("gain", "f8"),
        ("channel", "i4"),
        ("bin", "u1"),
        ("sums", "f8", 3),
        ("left", "f8", 3),
    ]
)

# Relative score differences below this tolerance are treated as rounding error.
SCORE_TOLERANCE = 1e-10

_CELLS_PER_BATCH = 1 << 16
_CELLS_PER_DENSE_ROW = 4
_CUTS_PER_BATCH = 1 << 14
# Channels are bundled if they have at most this many bin combinations and there are enough
# rows per node to amortize the cost of marginalizing the joint histogram.
_CODES_PER_BUNDLE = 255
_MIN_ROWS_FOR_BUNDLING = 1_500


def _step_and_score(
    sums: Sequence[np.ndarray], rules: Rules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the magnitude of a leaf's regularized Newton step and its loss reduction."""
    gradient = np.abs(sums[PULL])
    if "l1" in rules:
        gradient = np.maximum(gradient - rules["l1"], 0)
    hessian = np.maximum(sums[WEIGHT] + rules.get("l2", 0), 1e-12)
    step = gradient / hessian
    if "step_cap" not in rules:
        return step, step * gradient
    step = np.minimum(step, rules["step_cap"])
    return step, step * (2 * gradient - hessian * step)


def leaf_values(sums: np.ndarray, rules: Rules) -> np.ndarray:
    """Compute each node's prediction from its summed statistics."""
    return np.sign(sums[:, PULL]) * _step_and_score(sums.T, rules)[0]


def split_scores(one: np.ndarray, other: np.ndarray, rules: Rules) -> np.ndarray:
    """Return the combined loss reduction of two leaves, or 0 if either violates a constraint."""
    is_valid = np.minimum(one[COUNT], other[COUNT]) >= rules.get("min_leaf_rows", 0)
    if "min_leaf_weight" in rules:
        is_valid &= np.minimum(one[WEIGHT], other[WEIGHT]) >= rules["min_leaf_weight"]
    return (
        _step_and_score(one, rules)[1] + _step_and_score(other, rules)[1]
    ) * is_valid


def build_split_records(
    node: np.ndarray,
    channel: np.ndarray,
    bin_idx: np.ndarray,
    sums: np.ndarray,
    left_sums: np.ndarray,
    rules: Rules,
) -> np.ndarray:
    """Build ``SPLIT_DTYPE`` records; splits that are invalid or do not reduce loss get gain 0."""
    score = split_scores(left_sums, sums - left_sums, rules)
    gain = score - _step_and_score(sums, rules)[1]
    splits = np.zeros(len(node), SPLIT_DTYPE)
    splits["node"], splits["channel"], splits["bin"] = node, channel, bin_idx
    splits["gain"] = np.where((gain > SCORE_TOLERANCE * score) & (channel > 0), gain, 0)
    splits["sums"], splits["left"] = (
        stats[[PULL, WEIGHT, COUNT]].T for stats in (sums, left_sums)
    )
    return splits


def sample_channels(
    seeds: np.ndarray, num_channels: int, counts: np.ndarray
) -> np.ndarray:
    """Return one mask per seed that selects ``counts`` random features plus channel 0."""
    hashes = mix_bits(seeds[:, None], np.arange(num_channels))
    hashes[:, 0] = 0
    return hashes <= np.take_along_axis(
        np.sort(hashes), np.minimum(counts, num_channels - 1)[:, None], 1
    )


class Histograms(NamedTuple):
    """Per-node histograms of row statistics, with ``sums`` shaped (statistics, nodes, cells).

    For transfer between tasks, ``sums`` is cast to ``precision`` and may be stored sparsely, with
    only the cells set in the ``occupied`` bitmap.
    """

    nodes: np.ndarray
    sums: np.ndarray
    precision: type = np.float32
    occupied: np.ndarray | None = None
    cells: int = 0

    def plus(self, others: Sequence[Histograms]) -> Histograms:
        """Return the dense, element-wise sum of these histograms and ``others``."""
        total = np.zeros(
            (len(self.sums), len(self.nodes), self.cells or self.sums.shape[2])
        )
        for partial in (self, *others):
            if partial.occupied is None:
                total += partial.sums
                continue
            flat_idx = np.flatnonzero(np.unpackbits(partial.occupied).view(bool))
            for acc, values in zip(total, partial.sums):
                np.add.at(acc.reshape(-1), flat_idx, values.astype(float))
        return Histograms(self.nodes, total, self.precision)

    def _packed(self) -> Histograms:
        is_occupied = (self.sums != 0).any(axis=0).ravel()
        flat_idx = np.flatnonzero(is_occupied)
        if 2 * len(flat_idx) >= len(is_occupied):
            return self
        sums = self.sums.reshape(len(self.sums), -1).take(flat_idx, axis=1)
        return self._replace(
            sums=sums, occupied=np.packbits(is_occupied), cells=self.sums.shape[2]
        )

    def pieces(self, node_boundaries: np.ndarray) -> list[Histograms]:
        """Partition the histograms by node range and pack each partition for transfer."""
        offsets = np.searchsorted(self.nodes, node_boundaries)
        chunks = np.split(self.sums.astype(self.precision, copy=False), offsets, axis=1)
        return [
            part._packed()
            for part in map(Histograms, np.split(self.nodes, offsets), chunks)
        ]


def _bundles(sizes: Sequence[int]) -> list[list[int]]:
    """Group channels with the given bin counts so each bundle's joint bin code fits in a byte."""
    bundles, capacity = [], 0
    for channel in sorted(range(len(sizes)), key=sizes.__getitem__):
        if sizes[channel] > capacity:
            bundles.append([])
            capacity = _CODES_PER_BUNDLE
        bundles[-1].append(channel)
        capacity //= sizes[channel]
    return bundles


def _accumulate_bundled_features(
    rows: np.ndarray,
    bins: Bins,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
    amounts: Sequence[np.ndarray],
    totals: Sequence[np.ndarray],
) -> None:
    """Fill the (nodes, cells) ``totals`` with one pass per bundle of low-cardinality features."""
    sizes = (bins.last_cell - bins.first_cell + 1).tolist()
    offsets = bins.first_cell.tolist()
    num_nodes = len(totals[0])
    node_offsets = node_idx * (_CODES_PER_BUNDLE + 1)
    for bundle in _bundles(sizes):
        codes = rows[bundle[0]]
        num_codes = math.prod(sizes[channel] for channel in bundle)
        for channel in bundle[1:]:
            codes = codes * sizes[channel] + rows[channel]
        flat_idx = (
            codes.take(row_idx)
            if num_nodes == 1
            else node_offsets + codes.take(row_idx)
        )
        for total, values in zip(totals, amounts):
            joint = np.zeros((num_nodes, _CODES_PER_BUNDLE + 1), values.dtype)
            np.add.at(joint.reshape(-1), flat_idx, values)
            joint = joint[:, :num_codes]
            for channel in bundle[:-1]:
                joint = joint.reshape(num_nodes, sizes[channel], -1)
                total[:, offsets[channel] : offsets[channel] + sizes[channel]] = (
                    joint.sum(axis=2)
                )
                joint = joint.sum(axis=1)
            total[:, offsets[bundle[-1]] : offsets[bundle[-1]] + sizes[bundle[-1]]] = (
                joint
            )


def _sum_rows(
    rows: SparseRows | np.ndarray,
    bins: Bins,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
    amounts: Sequence[np.ndarray],
    num_nodes: int,
) -> list[np.ndarray]:
    """Aggregate the (row, node) pairs into one (nodes, cells) histogram per statistic."""
    totals = [np.zeros(num_nodes * bins.cells, values.dtype) for values in amounts]
    node_offsets = node_idx * bins.cells
    if isinstance(rows, SparseRows):
        lengths, cells = rows.take(row_idx)
        flat_idx = np.repeat(node_offsets, lengths) + cells
        for total, values in zip(totals, amounts):
            np.add.at(total, flat_idx, np.repeat(values, lengths))
    else:
        if len(row_idx) >= _MIN_ROWS_FOR_BUNDLING * num_nodes:
            _accumulate_bundled_features(
                rows,
                bins,
                row_idx,
                node_idx,
                amounts,
                [t.reshape(num_nodes, -1) for t in totals],
            )
        else:
            for offset, channel in zip(bins.first_cell, rows):
                flat_idx = node_offsets + channel.take(row_idx)
                for total, values in zip(totals, amounts):
                    np.add.at(total[offset:], flat_idx, values)
        for total in totals:
            total.reshape(num_nodes, -1)[:, (bins.first_cell + bins.zero_bin)[1:]] = 0
    return [total.reshape(num_nodes, -1) for total in totals]


def build_histograms(
    rows: SparseRows | np.ndarray,
    bins: Bins,
    memberships: np.ndarray,
    nodes: np.ndarray,
    amounts: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    precision: type = np.float32,
) -> Histograms:
    """Build histograms for ``nodes`` from the statistics ``amounts`` returns per (node, row) pair.

    ``memberships`` holds a row bitmap per node. Zero bins are left empty because they can be
    derived from the node total in cell 0.
    """
    if isinstance(rows, SparseRows):
        num_rows = len(rows.lengths)
        cells_per_row = len(rows.cells) // len(rows.lengths)
    else:
        num_rows = rows.shape[1]
        cells_per_row = _CELLS_PER_DENSE_ROW
    sums = np.empty(
        (len(amounts(nodes[:0], nodes[:0])), len(nodes), bins.cells), precision
    )
    entries_per_node = (
        np.bitwise_count(memberships[nodes]).sum(axis=1, dtype=int) * cells_per_row
    )
    batch_ids = (
        np.cumsum(entries_per_node + bins.cells + num_rows // 8) // _CELLS_PER_BATCH
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(nodes)]
    ):
        batch = nodes[start:end]
        pairs = np.flatnonzero(unpack_bitmaps(memberships[batch], num_rows).view(bool))
        node_idx = pairs // num_rows
        row_idx = pairs - node_idx * num_rows
        # Pack target and weight into a complex number to accumulate both in one scatter-add.
        target, weight, *rest = amounts(batch.take(node_idx), row_idx)
        packed, *rest = _sum_rows(
            rows, bins, row_idx, node_idx, [target + 1j * weight, *rest], len(batch)
        )
        for total, batch_sums in zip(sums, [packed.real, packed.imag, *rest]):
            total[start:end] = batch_sums
    return Histograms(nodes, sums, precision)


def _sums_above_cuts(sums: np.ndarray, bins: Bins) -> np.ndarray:
    """Compute the sums above each split threshold, using the side that excludes the zero bin."""
    prev_cell = bins.first_cell[bins.cut_channel] - 1
    first_cell = bins.first_cell[bins.cut_channel]
    boundary_cell = np.where(
        bins.cut_below_zero, np.maximum(prev_cell, 0), bins.last_cell[bins.cut_channel]
    )
    cumulative = np.cumsum(sums, axis=2, dtype=float)
    right_sums = cumulative.take(boundary_cell, axis=2) - cumulative.take(
        first_cell + bins.cut_bin, axis=2
    )
    right_sums[:, :, bins.cut_below_zero] += sums[:, :, :1]
    return right_sums


def find_best_splits(
    histograms: Histograms,
    bins: Bins,
    rules: Rules,
    channel_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Find each node's highest-gain split; ``rules`` and ``channel_mask`` are per histogram node."""
    nodes, sums = histograms.nodes, histograms.sums
    rules = {name: np.broadcast_to(limit, len(nodes)) for name, limit in rules.items()}
    totals = sums[:, :, 0].astype(float)
    best_cut = np.zeros(len(nodes), np.intp)
    best_left_sums = np.zeros_like(totals)
    batch_size = max(_CUTS_PER_BATCH // bins.cells, 1)
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        right_sums = _sums_above_cuts(sums[:, batch], bins)
        left_sums = totals[:, batch, None] - right_sums
        scores = split_scores(
            left_sums, right_sums, {n: limit[batch, None] for n, limit in rules.items()}
        )
        if channel_mask is not None:
            scores *= channel_mask[batch].take(bins.cut_channel, axis=1)
        best_cut[batch] = scores.argmax(axis=1)
        best_left_sums[:, batch] = left_sums[:, np.arange(len(scores)), best_cut[batch]]
    return build_split_records(
        nodes,
        bins.cut_channel[best_cut],
        bins.cut_bin[best_cut],
        totals,
        best_left_sums,
        rules,
    )
