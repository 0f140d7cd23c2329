"""Partitioned training data and the distributed passes used to grow trees.

Rows stay on the executors, packed into blocks. Each pass sends the current trees to the tasks,
which build partial histograms by node and feature bin. These histograms are then merged per node.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tabmill.functions.columns import column, as_double
from tabmill.functions.draws import random_bits
from tabmill.models.bins import Bins, SparseRows, fit_bins
from tabmill.models.splits import SPLIT_DTYPE, Histograms
from tabmill.runtime import materialize, ship_package, get_task_slots

NO_FOLD = -1

MIN_ROWS_PER_SHARD = 3_000
MAX_BYTES_PER_SHARD = 256 * 1024 * 1024
# Dense blocks are coalesced up to these limits on the number of scores and bin indices.
SCORES_PER_BLOCK = 40_000
BINS_PER_BLOCK = 4_000_000
# Histograms are merged on the driver, avoiding a shuffle, up to this estimated total size.
MAX_COLLECT_BYTES = 24 * 1024 * 1024
BYTES_PER_REDUCER = 16 * 1024 * 1024

_MIN_OCCUPIED_FRACTION = 1 / 8
_MERGE_BATCH_SIZE = 8
_ZIP_BATCH_SIZE = 100
_FLUSH_PADDING_BYTES = 70_000
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK
_PACKED_SCHEMA = StructType().add("packed", "binary")


def choose_shard_count(
    spark: SparkSession, num_rows: int, row_bytes: int, slots: int | None = None
) -> int:
    """Choose enough shards to use the task slots and fit in memory; each adds merge overhead."""
    parallelism = min(slots or get_task_slots(spark), num_rows // MIN_ROWS_PER_SHARD)
    return max(2, parallelism, math.ceil(num_rows * row_bytes / MAX_BYTES_PER_SHARD))


def encode_folds(held_out: Sequence[int | None]) -> np.ndarray:
    """Encode held-out folds as integers, mapping ``None`` to a sentinel that matches no row."""
    return np.array([NO_FOLD - 1 if fold is None else fold for fold in held_out])


@dataclass(frozen=True)
class TrainingSet:
    """The labelled rows in ``source``, together with their binned form for training.

    ``table`` has the columns ``draw`` (random bits derived from the key), ``label``, ``fold`` and
    ``cells``. The methods return statistics that exclude the given held-out fold.
    """

    source: DataFrame
    key: str
    label: str
    fold: str | None
    table: DataFrame
    bins: Bins
    per_fold: Sequence[Row]

    def _figures(self, name: str, held_out: int | None) -> list:
        return [stats[name] for stats in self.per_fold if stats.fold != held_out]

    def rows(self, held_out: int | None = None) -> int:
        return sum(self._figures("rows", held_out))

    def label_mean(self, held_out: int | None = None) -> float:
        return sum(self._figures("total", held_out)) / max(self.rows(held_out), 1)

    def label_range(self, held_out: int | None = None) -> tuple[float, float]:
        bounds = self._figures("low", held_out) + self._figures("high", held_out) or [
            0.0
        ]
        return min(bounds), max(bounds)


def build_training_set(
    df: DataFrame,
    key: str,
    label_col: str,
    features: Sequence[str],
    fold_col: str | None = None,
    max_bins: int = 32,
    min_leaf_rows: int = 1,
) -> TrainingSet:
    """Bin the labelled rows of ``df``; ``key`` must be unique."""
    ship_package(df.sparkSession)
    labelled_df = df.filter(as_double(label_col).isNotNull())
    fold_id = (column(fold_col) if fold_col else lit(NO_FOLD)).cast("int").alias("fold")
    agg_fns = {"rows": count, "total": F.sum, "low": F.min, "high": F.max}
    aggregates = [
        agg_fn(as_double(label_col)).alias(name) for name, agg_fn in agg_fns.items()
    ]
    fold_stats = labelled_df.groupBy(fold_id).agg(*aggregates).collect()

    bins = fit_bins(
        labelled_df,
        features,
        sum(row.rows for row in fold_stats),
        max_bins,
        min_leaf_rows,
    )
    binned_df = labelled_df.select(
        random_bits(0, "training", key).alias("draw"),
        as_double(label_col).alias("label"),
        fold_id,
        bins.column().alias("cells"),
    )
    return TrainingSet(
        labelled_df, key, label_col, fold_col, binned_df, bins, fold_stats
    )


@dataclass(frozen=True)
class TrainingBlock:
    """A batch of training rows, with one ``state`` value per model and row.

    ``rows`` is either sparse or a dense matrix like ``binned``, whichever is smaller.
    """

    bins: Bins
    rows: SparseRows | np.ndarray
    draw: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    state: np.ndarray | None = None

    @classmethod
    def of(cls, batch: pa.RecordBatch, bins: Bins) -> TrainingBlock:
        columns = [batch[name].to_numpy() for name in ("draw", "label", "fold")]
        rows = SparseRows.of(batch["cells"])
        is_sparse = rows.cells.nbytes < bins.channels * len(batch)
        return cls(bins, rows if is_sparse else bins.to_dense(rows), *columns)

    def starting_from(self, start: Sequence[float]) -> TrainingBlock:
        """Return a copy with every row's state initialized to the per-model values in ``start``."""
        return replace(
            self, state=np.array(start, float)[:, None].repeat(len(self.label), axis=1)
        )

    @property
    def is_sparse(self) -> bool:
        return isinstance(self.rows, SparseRows)

    @cached_property
    def binned(self) -> np.ndarray:
        """Dense bin indices with shape (channels, rows)."""
        return self.bins.to_dense(self.rows) if self.is_sparse else self.rows

    def take(self, indices: np.ndarray) -> TrainingBlock:
        """Return a block containing the rows at the given indices."""
        rows = (
            self.rows.take(indices)
            if self.is_sparse
            else self.rows.take(indices, axis=1)
        )
        state = None if self.state is None else self.state.take(indices, axis=1)
        return TrainingBlock(
            self.bins,
            rows,
            self.draw[indices],
            self.label[indices],
            self.fold[indices],
            state,
        )

    def tested_by(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes and the bin matrix needed to evaluate their splits.

        For sparse rows, only the referenced channels are densified and nodes are remapped to match.
        """
        if not self.is_sparse:
            return nodes, self.rows
        remapped = nodes.copy()
        channels, remapped["channel"] = np.unique(nodes["channel"], return_inverse=True)
        return remapped, self.bins.to_dense(self.rows, channels)


class SplitSearch(Protocol):
    """The computation for one pass. Sent to every task, so it must be no larger than its trees."""

    def measure(self, block: TrainingBlock) -> tuple[Histograms, Sequence[np.ndarray]]:
        """Compute a block's histograms and any additional metrics to sum across blocks."""

    def choose(self, histograms: Histograms, bins: Bins) -> np.ndarray:
        """Choose node splits from fully aggregated histograms."""


def _serialize_block(block: TrainingBlock) -> pa.RecordBatch:
    return pa.record_batch({"packed": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]})


def _coalesce_blocks(
    blocks: Iterator[TrainingBlock], max_rows: int
) -> Iterator[TrainingBlock]:
    """Merge adjacent dense blocks, since each block costs a few calls per feature in every pass."""
    for is_sparse, group in groupby(blocks, attrgetter("is_sparse")):
        for first in group:
            num_extra = 0 if is_sparse else max(max_rows // len(first.label) - 1, 0)
            parts = [
                (b.rows, b.draw, b.label, b.fold)
                for b in (first, *islice(group, num_extra))
            ]
            yield (
                TrainingBlock(first.bins, *map(np.hstack, zip(*parts)))
                if num_extra
                else first
            )


def store_blocks(data: TrainingSet, num_models: int, slots: int | None = None) -> RDD:
    """Materialize the rows in shared storage as stateless blocks, reusable across training runs.

    Shards are sized to hold the state of ``num_models`` models and to use the given task ``slots``.
    """
    bins = data.bins
    row_bytes = 4 * bins.channels + 8 * (3 + num_models)
    num_shards = choose_shard_count(
        data.table.sparkSession, data.rows(), row_bytes, slots
    )
    # Don't coalesce for forests: they store no scores, but need a row bitmap for each of many nodes.
    max_rows = (
        min(SCORES_PER_BLOCK // num_models, BINS_PER_BLOCK // bins.channels)
        if num_models
        else 0
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (TrainingBlock.of(batch, bins) for batch in filter(len, batches))
        return map(_serialize_block, _coalesce_blocks(blocks, max_rows))

    packed_df = materialize(
        data.table.repartition(num_shards, "draw").mapInArrow(
            pack_blocks, _PACKED_SCHEMA
        )
    )
    return packed_df.rdd.map(lambda row: pickle.loads(row.packed))


def _merge_histograms(
    partials: Iterator[tuple[Histograms, Sequence[np.ndarray]]],
) -> Iterator[tuple[Histograms, Sequence[np.ndarray]]]:
    """Yield the sum of the partial histograms and metrics, or nothing if the input is empty."""
    for histograms, metrics in partials:
        while batch := list(islice(partials, _MERGE_BATCH_SIZE)):
            batch_histograms, batch_metrics = zip(*batch)
            histograms = histograms.plus(batch_histograms)
            metrics = list(map(sum, zip(metrics, *batch_metrics)))
        yield histograms, metrics


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    PySpark runs GC after every task, and scanning loaded modules takes longer than a small pass.
    """
    gc.freeze()


def _compute_shard_histograms(
    search: SplitSearch, first_nodes: np.ndarray, blocks: Iterator[TrainingBlock]
) -> Iterator:
    """Yield a shard's histograms, split by node range and keyed by reducer ID."""
    _freeze_gc()
    for histograms, metrics in _merge_histograms(map(search.measure, blocks)):
        for reducer_id, chunk in enumerate(histograms.pieces(first_nodes)):
            yield reducer_id, (chunk, () if reducer_id else metrics)


def _collect_without_ack_delay(rdd: RDD) -> list[tuple]:
    """Collect an RDD of tuples, with each task emitting padding first to force a socket flush.

    If a Python task has written no output, the end of its input waits up to 40 ms for a delayed
    TCP acknowledgement.
    """
    padded_rdd = rdd.mapPartitions(
        lambda partition: chain([bytes(_FLUSH_PADDING_BYTES)], partition)
    )
    return [record for record in padded_rdd.collect() if isinstance(record, tuple)]


def _finalize_histograms(
    conclusion: Callable[[Histograms], np.ndarray], measured: Iterable
) -> Iterator:
    for histograms, metrics in _merge_histograms(
        partial_result for _, partial_result in measured
    ):
        yield conclusion(
            histograms if histograms.occupied is None else histograms.plus([])
        ), metrics


def _zip_unbatched(left: RDD, right: RDD) -> RDD:
    """Zip RDDs of large records so that a task holds only one or two in memory at a time.

    ``zip`` transfers records in batches of 100, so each is padded with ``None`` to fill a batch.
    """
    padding = [None] * (_ZIP_BATCH_SIZE - 1)
    left, right = (
        rdd.flatMap(lambda record: [record, *padding]) for rdd in (left, right)
    )
    return left.zip(right)


def _attach_states(pairs: Iterator[tuple]) -> Iterator[TrainingBlock]:
    """Attach each state to its paired block, skipping padding records."""
    return (replace(block, state=state) for block, state in pairs if block is not None)


class Shards:
    """Materialized blocks, cached together with the state of one training run.

    Only the state is checkpointed; a lost shard is recovered by zipping it with the blocks again.
    The pairs are cached unmerged, as merging them first would need a third Python worker per task.
    Blocks are kept in an RDD because query planning would take longer than most passes.
    """

    def __init__(self, blocks_rdd: RDD, bins: Bins, start: Sequence[float]) -> None:
        """Cache the output of :func:`store_blocks`, with ``start`` as each model's initial state."""
        self._stored = blocks_rdd
        self._bins = bins
        self._count = blocks_rdd.getNumPartitions()
        self._blocks = blocks_rdd.map(
            lambda b: (b, b.starting_from(start).state)
        ).persist(_STORAGE_LEVEL)

    def __enter__(self) -> Shards:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    @property
    def _current(self) -> RDD:
        return self._blocks.mapPartitions(_attach_states)

    def store_state(self, state_fn: Callable[[TrainingBlock], np.ndarray]) -> None:
        """Update and checkpoint each block's state so later passes need not replay earlier trees."""
        states_rdd = self._current.map(state_fn).persist(_STORAGE_LEVEL)
        states_rdd.checkpoint()
        states_rdd.count()
        states_rdd.unpersist()
        self._blocks.unpersist()
        self._blocks = _zip_unbatched(self._stored, states_rdd).persist(_STORAGE_LEVEL)

    def cache_state(self, state_fn: Callable[[TrainingBlock], np.ndarray]) -> None:
        """Update and cache each block's state without checkpointing.

        Cheaper than :meth:`store_state`, but a lost shard is recomputed from the last checkpoint.
        """
        pairs_rdd = self._current.map(lambda b: (replace(b, state=None), state_fn(b)))
        pairs_rdd.persist(_STORAGE_LEVEL).count()
        self._blocks.unpersist()
        self._blocks = pairs_rdd

    def summarize(
        self, summary_fn: Callable[[Iterator[TrainingBlock]], Any]
    ) -> list[Any]:
        """Apply ``summary_fn`` to each shard's blocks and collect one small result per shard."""
        return self._current.mapPartitions(
            lambda blocks: [summary_fn(blocks)]
        ).collect()

    def flat_map(self, map_fn: Callable[[TrainingBlock], Iterable]) -> RDD:
        """Apply ``map_fn`` to each block and flatten the results."""
        return self._current.flatMap(map_fn)

    def _run_pass(
        self,
        search: SplitSearch,
        nodes: np.ndarray,
        amounts: int,
        conclusion: Callable[[Histograms], np.ndarray],
        estimated_entries: np.ndarray | float = math.inf,
    ) -> list[tuple[np.ndarray, Sequence[np.ndarray]]]:
        """Aggregate the histograms for each node range and apply ``conclusion`` to them.

        Small histograms are collected to the driver. Larger ones are shuffled by node range, and
        only the final results are collected. The first result carries the aggregated metrics.
        """
        max_cells = self._count * self._bins.cells
        occupied = np.clip(
            np.broadcast_to(estimated_entries, len(nodes)),
            _MIN_OCCUPIED_FRACTION * max_cells,
            max_cells,
        )
        estimated_bytes = 4 * amounts * occupied.sum()
        can_collect = estimated_bytes <= MAX_COLLECT_BYTES
        num_reducers = (
            1
            if can_collect
            else min(math.ceil(estimated_bytes / BYTES_PER_REDUCER), len(nodes))
        )
        first_nodes = nodes[np.arange(1, num_reducers) * len(nodes) // num_reducers]

        partials_rdd = self._current.mapPartitions(
            partial(_compute_shard_histograms, search, first_nodes)
        )
        finalize = partial(_finalize_histograms, conclusion)
        if can_collect:
            return list(finalize(_collect_without_ack_delay(partials_rdd)))
        return (
            partials_rdd.partitionBy(num_reducers, int)
            .mapPartitions(finalize)
            .collect()
        )

    def add_up(
        self,
        search: SplitSearch,
        nodes: np.ndarray,
        amounts: int,
        estimated_entries: np.ndarray | float,
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        """Sum ``amounts`` statistics per cell in one pass; return the histogram sums and metrics.

        ``estimated_entries`` is the approximate number of sparse entries in each node's rows, which
        bounds the number of occupied histogram cells.
        """
        sums, metrics = zip(
            *self._run_pass(
                search, nodes, amounts, attrgetter("sums"), estimated_entries
            )
        )
        return sums[0] if len(sums) == 1 else np.concatenate(sums, axis=1), metrics[0]

    def find_splits(
        self, search: SplitSearch, open_nodes: np.ndarray, amounts: int
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        """Like :meth:`add_up`, but return the chosen splits instead of the histogram sums."""
        choose_splits = partial(search.choose, bins=self._bins)
        results = self._run_pass(search, open_nodes, amounts, choose_splits)
        splits, metrics = zip(*results or [(np.empty(0, SPLIT_DTYPE), ())])
        return np.concatenate(splits), metrics[0]
