"""Discretize features into small bin indices, which trees use to choose and apply splits."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr

from tabmill.functions.arrays import to_list_array, to_matrix
from tabmill.functions.columns import doubles_array
from tabmill.operators.reshaping import cells

MAX_BINS = 250

_QUANTILES_PER_BIN = 4


class SparseRows(NamedTuple):
    """Binned rows with zeros omitted, stored as per-row entry counts and flattened cell IDs."""

    lengths: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, list_array: pa.ListArray) -> SparseRows:
        """Build sparse rows from the output of :meth:`Bins.column`."""
        return cls(
            list_array.value_lengths().to_numpy(), list_array.flatten().to_numpy()
        )

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = self.lengths.take(indices)
        offsets = np.cumsum(self.lengths).take(indices) - np.cumsum(lengths)
        entries = np.repeat(offsets, lengths) + np.arange(lengths.sum())
        return SparseRows(lengths, self.cells.take(entries))


class Bins:
    """The bin edges of every feature. Missing values are treated as 0.

    Binned rows have a constant channel 0 followed by one *channel* per feature. The bins of all
    channels are numbered consecutively as *cells*, so cell 0 contains every row. Likewise, the
    edges are numbered as *cuts*, following a sentinel cut 0 that is below every value.
    """

    def __init__(
        self,
        features: Sequence[str],
        edges: Sequence[float],
        edge_counts: Sequence[int],
    ) -> None:
        self.features = list(features)
        self.edges = np.array(edges, float)
        self.edge_counts = np.array(edge_counts, np.int64)
        bin_counts = np.append(1, self.edge_counts + 1)
        cut_counts = np.append(1, self.edge_counts)
        self.channels = len(bin_counts)
        self.cells = int(bin_counts.sum())
        self.first_cell = np.cumsum(bin_counts) - bin_counts
        self.last_cell = np.cumsum(bin_counts) - 1
        self.channel_of = np.repeat(np.arange(self.channels), bin_counts)
        self.bin_of = (
            np.arange(self.cells) - np.repeat(self.first_cell, bin_counts)
        ).astype(np.uint8)
        self.cut_channel = np.repeat(np.arange(self.channels), cut_counts)
        self.cut_bin = np.arange(cut_counts.sum()) - np.repeat(
            np.cumsum(cut_counts) - cut_counts, cut_counts
        )
        self.cut_below_zero = np.append(True, self.edges < 0)
        negative_cut_channels = self.cut_channel[1:][self.edges < 0]
        self.zero_bin = np.bincount(
            negative_cut_channels, minlength=self.channels
        ).astype(np.uint8)

    def __reduce__(self):
        return Bins, (self.features, self.edges, self.edge_counts)

    def to_dict(self) -> dict:
        """Return the constructor arguments as a JSON-serializable dict."""
        edges = self.edges.tolist()
        counts = self.edge_counts.tolist()
        return {"features": self.features, "edges": edges, "edge_counts": counts}

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Encode a (rows, features) matrix as bin indices with shape (channels, rows)."""
        binned = np.repeat(self.zero_bin[:, None], len(values), axis=1)
        is_nonzero = np.ascontiguousarray(((values < 0) | (values > 0)).T)
        for i, end in enumerate(np.cumsum(self.edge_counts)):
            row_idx = np.flatnonzero(is_nonzero[i])
            edges = self.edges[end - self.edge_counts[i] : end]
            binned[i + 1, row_idx] = np.searchsorted(edges, values[row_idx, i])
        return binned

    def to_sparse(self, binned: np.ndarray) -> SparseRows:
        """Convert to sparse rows, keeping cell 0 and any cell that is not its channel's zero bin."""
        is_stored = binned != self.zero_bin[:, None]
        is_stored[0] = True
        row_idx, channel_idx = np.nonzero(is_stored.T)
        cell_ids = self.first_cell[channel_idx] + binned[channel_idx, row_idx]
        return SparseRows(is_stored.sum(axis=0), cell_ids.astype(np.int32))

    def to_dense(
        self, rows: SparseRows, channels: np.ndarray | None = None
    ) -> np.ndarray:
        """Invert :meth:`to_sparse` for the given channels, or for all channels by default."""
        channels = np.arange(self.channels) if channels is None else channels
        num_rows = len(rows.lengths)
        output_idx = np.full(self.channels, -1)
        output_idx[channels] = np.arange(len(channels))
        binned = np.empty((len(channels), num_rows), np.uint8)
        binned[:] = self.zero_bin[channels, None]
        if binned.size:
            output_idx = output_idx.take(self.channel_of)
            entries = np.flatnonzero((output_idx >= 0).take(rows.cells))
            cell_ids = rows.cells.take(entries)
            row_idx = np.repeat(np.arange(num_rows, dtype=np.int32), rows.lengths).take(
                entries
            )
            binned.reshape(-1)[output_idx.take(cell_ids) * num_rows + row_idx] = (
                self.bin_of.take(cell_ids)
            )
        return binned

    def column(self) -> Column:
        """Return a column expression that encodes each row as its sparse cell IDs."""

        def encode_rows(values: pa.Array) -> pa.Array:
            rows = self.to_sparse(self.encode(to_matrix(values)))
            return to_list_array(rows.cells, rows.lengths)

        return arrow_udf(encode_rows, "array<int>")(doubles_array(self.features))


def _choose_edges(quantiles: np.ndarray, has_zeros: bool, max_bins: int) -> np.ndarray:
    """Return equal-frequency bin edges for the non-zero values, plus edges on both sides of 0."""
    values = np.unique(np.append(quantiles, [0.0] if has_zeros else []))
    bin_ends = quantiles[np.arange(1, max_bins) * len(quantiles) // max_bins]
    lower, upper = values[:-1], values[1:]
    is_edge = (
        (len(lower) <= max_bins)
        | np.isin(lower, bin_ends)
        | (lower == 0)
        | (upper == 0)
    )
    return (lower / 2 + upper / 2)[is_edge]


def fit_bins(
    df: DataFrame,
    features: Sequence[str],
    num_rows: int,
    max_bins: int,
    min_leaf_rows: int = 1,
) -> Bins:
    """Fit equal-frequency bins using quantile sketches over all rows.

    Zero gets a dedicated bin, and a feature's non-zero values are divided into about ``max_bins``
    bins regardless of sparsity. A feature with fewer than ``min_leaf_rows`` non-zero values cannot
    be split and gets no edges.
    """
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must be between 2 and {MAX_BINS}")
    num_quantiles = _QUANTILES_PER_BIN * max_bins
    probabilities = ", ".join(f"{i / num_quantiles}D" for i in range(num_quantiles + 1))
    quantiles_df = (
        cells(df, features)
        .filter("value != 0")
        .groupBy("slot")
        .agg(
            count("*"),
            expr(
                f"percentile_approx(value, array({probabilities}), {8 * num_quantiles})"
            ),
        )
    )
    edges = [np.empty(0)] * len(features)
    for feature_idx, num_nonzero, quantiles in quantiles_df.collect():
        if num_nonzero >= min_leaf_rows:
            edges[feature_idx] = _choose_edges(
                np.array(quantiles), num_nonzero < num_rows, max_bins
            )
    return Bins(
        features,
        np.concatenate([[], *edges]),
        [len(feature_edges) for feature_edges in edges],
    )
