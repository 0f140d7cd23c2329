"""Packs tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

Documents are first split only where they fill a whole sequence. The remaining pieces are balanced
across as few windows as possible by repeatedly merging the two most imbalanced partial partitions,
pairing the heaviest window with the lightest, until one partition remains. If a window exceeds the
capacity, differencing is retried with more windows. If that leaves too much padding, such as when
every document fills just over half a window, the maximum piece length is halved.

Documents are hash-partitioned into groups of bounded size, each tokenized and packed independently.
Texts are therefore shuffled once, and the result does not depend on the input partitioning.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabmill.llm.corpus import (
    split_batches_by_text_size,
    select_id_and_text,
    to_utf8_bytes,
)
from tabmill.llm.tokenizing import ID_BYTES, Encoder, pack_ids
from tabmill.operators.joins import semi_join, anti_join
from tabmill.runtime import materialize, ship_package, get_task_slots
from tabmill.sources import files

TASK_BYTES = 256 * 1024 * 1024
# Per-row overhead added to the text size, so that groups of tiny documents stay bounded too.
ROW_BYTES = 256
SPLITS_PER_GROUP = 4
SEQUENCES_PER_GROUP = 1 << 32

_INT_COLUMNS = ("doc_id", "start", "doc_tokens", "length", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence capacity in tokens, end-of-document token ID and target group size in bytes.

    Documents are split further to keep padding within ``max_padding``; set it to 1 to disable this.
    """

    capacity: int = 4096
    end_id: int = 2
    group_bytes: int = 8 * 1024 * 1024
    max_padding: float = 0.02


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    length: int
    ids: bytes

    def cut(self, max_length: int) -> Iterator[_Piece]:
        for offset in range(0, self.length, max_length):
            ids = self.ids[offset * ID_BYTES : (offset + max_length) * ID_BYTES]
            yield self._replace(
                start=self.start + offset, length=len(ids) // ID_BYTES, ids=ids
            )


class _WindowAssignment:
    """An assignment of items to windows. Only non-empty windows are stored, in a min-heap."""

    def __init__(self, item: int, length: int, num_windows: int) -> None:
        self.used = [(length, [item])]
        self.heaviest = length
        self.windows = num_windows

    @property
    def imbalance(self) -> int:
        return self.heaviest - (
            self.used[0][0] if len(self.used) == self.windows else 0
        )

    def absorb(self, other: _WindowAssignment) -> None:
        """Merge in ``other``, pairing its heaviest windows with this assignment's lightest."""
        num_empty = min(self.windows - len(self.used), len(other.used))
        lightest = [(0, []) for _ in range(num_empty)]
        lightest += [
            heapq.heappop(self.used) for _ in range(len(other.used) - num_empty)
        ]
        for (load, items), (other_load, other_items) in zip(
            lightest, sorted(other.used, reverse=True)
        ):
            items.extend(other_items)
            heapq.heappush(self.used, (load + other_load, items))
            self.heaviest = max(self.heaviest, load + other_load)


def partition_by_differencing(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Return each non-empty window's load and item indices, using the largest differencing method."""
    queue = [
        (-size, item, _WindowAssignment(item, size, num_windows))
        for item, size in enumerate(lengths)
    ]
    heapq.heapify(queue)
    tie_breaker = count(len(queue))
    while len(queue) > 1:
        merged = heapq.heappop(queue)[2]
        other = heapq.heappop(queue)[2]
        if len(merged.used) < len(other.used):
            merged, other = other, merged
        merged.absorb(other)
        heapq.heappush(queue, (-merged.imbalance, next(tie_breaker), merged))
    return sorted(queue[0][2].used, reverse=True) if queue else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices for each window, adding windows until none exceeds ``capacity``."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"an item is longer than the capacity of {capacity}")
    num_windows = max(
        math.ceil(sum(lengths) / capacity), sum(2 * n > capacity for n in lengths), 1
    )
    while True:
        windows = partition_by_differencing(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        num_windows += math.ceil(overflow / capacity)


def _pack_sequences(
    documents: list[_Piece], settings: PackingSettings
) -> list[list[_Piece]]:
    max_length = capacity = settings.capacity
    pieces = [piece for document in documents for piece in document.cut(capacity)]
    full_sequences = [[piece] for piece in pieces if piece.length == capacity]
    remainders = [piece for piece in pieces if piece.length < capacity]
    ideal_count = sum(piece.length for piece in pieces) / capacity
    while True:
        windows = pack_windows([piece.length for piece in remainders], capacity)
        actual_count = len(full_sequences) + len(windows)
        if (
            actual_count == math.ceil(ideal_count)
            or actual_count - ideal_count <= settings.max_padding * actual_count
        ):
            return full_sequences + [
                [remainders[i] for i in items] for items in windows
            ]
        max_length //= 2
        remainders = [part for piece in remainders for part in piece.cut(max_length)]


def _pack_group(docs: pa.Table, encode: Encoder, settings: PackingSettings) -> pa.Table:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    end_token = pack_ids([settings.end_id])
    documents = []
    for batch in split_batches_by_text_size(docs.to_batches()):
        doc_ids = batch["doc_id"].to_pylist()
        copy_counts = batch["copies"].to_pylist()
        for doc_id, ids, num_copies in zip(doc_ids, encode(batch["text"]), copy_counts):
            num_tokens = len(ids) // ID_BYTES + 1
            documents += [
                _Piece(doc_id, 0, num_tokens, num_tokens, ids + end_token)
            ] * num_copies

    sequences = _pack_sequences(documents, settings)
    rows = []
    for sequence_id, pieces in enumerate(
        sequences, docs["group"][0].as_py() * SEQUENCES_PER_GROUP
    ):
        offset = 0
        for piece in pieces:
            rows.append(
                piece._asdict() | {"sequence_id": sequence_id, "offset": offset}
            )
            offset += piece.length
    return pa.Table.from_pylist(rows, _PIECE_SCHEMA)


def _add_group_hash(texts_df: DataFrame, split_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a grouping hash (``draw``) and a ``copies`` count, and their total size.

    Identical rows hash alike, so large sets of duplicates are counted and salted to avoid skew.
    """
    hashed_df = texts_df.withColumns(
        {"draw": xxhash64("doc_id", "text"), "copies": lit(1)}
    )
    row_size = octet_length("text") + ROW_BYTES
    hash_stats_df = hashed_df.groupBy("draw").agg(
        F.count("*").alias("rows"), F.sum(row_size).alias("size")
    )
    is_hot_key = (col("rows") > 1) & (col("size") > split_bytes)
    total_bytes, has_hot_keys = hash_stats_df.agg(
        F.sum("size"), bool_or(is_hot_key)
    ).first()
    if not has_hot_keys:
        return hashed_df, total_bytes or 1

    hot_keys_df = materialize(hash_stats_df.where(is_hot_key))
    rows_per_split = floor(split_bytes / row_size) + 1
    duplicate_counts_df = (
        semi_join(hashed_df, hot_keys_df, "draw")
        .groupBy("doc_id", "text", "draw")
        .count()
    )
    salted_df = duplicate_counts_df.withColumn(
        "dealt", explode(sequence(lit(0), col("count") - 1, rows_per_split))
    ).select(
        "doc_id",
        "text",
        xxhash64("draw", "dealt"),
        least(rows_per_split, expr("count - dealt")),
    )
    return anti_join(hashed_df, hot_keys_df, "draw").union(salted_df), total_bytes


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence and its token ``ids``.

    ``doc_id``, ``start`` and ``doc_tokens`` refer to the source document; ``length``, ``sequence_id``
    and ``offset`` locate the piece in its sequence. Every token, including the end token, belongs
    to exactly one piece, and null or empty text yields only the end token. All rows are packed,
    including duplicates and rows with a null ID. Empty input produces no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encode = Encoder(files.read_text(spark, tokenizer_path))
    texts_df = select_id_and_text(docs).withColumn("text", to_utf8_bytes("text"))
    hashed_df, total_bytes = _add_group_hash(
        texts_df, settings.group_bytes // SPLITS_PER_GROUP
    )
    num_groups = math.ceil(total_bytes / settings.group_bytes)
    # Run a few long tasks in full waves, since each task must tokenize common words from scratch.
    num_waves = math.ceil(total_bytes / (TASK_BYTES * get_task_slots(spark)))
    return (
        hashed_df.withColumn("group", pmod("draw", lit(num_groups)).cast("int"))
        .drop("draw")
        .repartitionById(min(num_groups, num_waves * get_task_slots(spark)), "group")
        .groupBy("group")
        .applyInArrow(
            lambda table: _pack_group(table, encode, settings),
            from_arrow_schema(_PIECE_SCHEMA),
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``tokens`` count and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded_ids = call_function(
        "rpad", token_ids, padded_length * ID_BYTES, lit(pack_ids([pad_id]))
    )
    return sequences_df.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
