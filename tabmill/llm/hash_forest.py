"""Approximate Euclidean nearest neighbour search using an LSH Forest (Bawa et al. 2005).

Each tree hashes a vector to one bit per random hyperplane and stores the hashes in a sorted array,
so hashes with a common prefix form a contiguous range. A query descends to the longest prefix
matched by any tree, then ascends all trees synchronously, one bit at a time. It stops once any
vector closer than the current k-th neighbour would have been found with the target probability
(Aumueller et al. 2019). The recall guarantee therefore holds for any data distribution, and more
clustered data needs fewer distance computations.

The index is a regular table with one row per shard of vectors. Queries run against the shards in
blocks, so task size does not grow with the index size, query count or number of duplicates.
The first pass only descends. Its global k-th distance then bounds the ascent in the second pass,
so shards that contain none of a query's neighbours need very little work.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tabmill.functions.columns import column
from tabmill.llm.corpus import Batches, map_batches
from tabmill.llm.hashing import sorted_distinct
from tabmill.runtime import materialize, ship_package

HASH_BITS = 32
HASH_BATCH_SIZE = 1_024
# Allow for floating-point rounding differences between machines.
BOUND_SLACK = 1 + 1e-9
INDEX_SCHEMA = (
    "dimensions int, shard long, trees int, seed long, "
    "ids binary, vectors binary, hashes binary, rows binary"
)
_NEIGHBOUR_SCHEMA = "query_id long, neighbour_id long, distance double"


@dataclass(frozen=True)
class ForestSettings:
    """Index parameters. More trees use more space but reduce distance computations."""

    trees: int = 64
    shard_rows: int = 8_192
    seed: int = 0


class _HyperplaneHasher:
    """Hashes vectors using random hyperplanes through the shard's centroid."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(
            size=(len(self.centre), trees * HASH_BITS)
        )

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Return one hash per vector and tree."""
        chunks = np.array_split(vectors, math.ceil(len(vectors) / HASH_BATCH_SIZE))
        bits = [
            np.packbits((chunk - self.centre) @ self.planes > 0, axis=1)
            for chunk in chunks
        ]
        return np.concatenate(bits).view(">u4").astype(np.uint32)


class IndexShard:
    """A searchable shard deserialized from one row of the index."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(self.ids), -1)
        self.hasher = _HyperplaneHasher(self.vectors, row["trees"], row["seed"])
        # Prefix each hash with its tree index so that all trees form a single sorted array.
        self.tree_marks = np.arange(row["trees"]) << HASH_BITS
        hashes = np.frombuffer(row["hashes"], "<u4").reshape(row["trees"], -1)
        self.keys = (self.tree_marks[:, None] | hashes).ravel()
        self.rows = np.frombuffer(row["rows"], "<i4")
        radii = np.linalg.norm(self.vectors - self.hasher.centre, axis=1)
        self.radii = radii.min(), radii.max()

    def candidates(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        recall: float,
        max_distance: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of all rows visited during the ascent.

        ``recall`` applies to rows within ``max_distance``. If it is 0, stop once k rows are found.
        """
        dropped_bits = np.arange(HASH_BITS + 1)[:, None]
        prefixes = (self.tree_marks | self.hasher(query[None])[0]) >> dropped_bits
        low = np.searchsorted(self.keys, prefixes << dropped_bits)
        high = np.searchsorted(self.keys, (prefixes + 1) << dropped_bits)
        start_level = np.argmax((high > low).any(axis=1))

        visited = self.ids == query_id
        ids = self.ids[:0]
        distances = np.zeros(0)
        prev_low = prev_high = low[start_level]
        for level in range(start_level, HASH_BITS + 1):
            key_indices = _concat_ranges(
                np.r_[low[level], prev_high], np.r_[prev_low, high[level]]
            )
            prev_low, prev_high = low[level], high[level]
            matched_rows = self.rows[key_indices]
            new_rows = sorted_distinct(matched_rows[~visited[matched_rows]])
            visited[new_rows] = True
            ids = np.r_[ids, self.ids[new_rows]]
            distances = np.r_[
                distances, np.linalg.norm(self.vectors[new_rows] - query, axis=1)
            ]
            if len(ids) >= k:
                max_distance = min(max_distance, np.partition(distances, k - 1)[k - 1])
                collision_prob = self._bit_agreement(query, max_distance)
                if (1 - collision_prob ** (HASH_BITS - level)) ** len(
                    self.tree_marks
                ) <= 1 - recall:
                    break
        return ids, distances

    def _bit_agreement(self, query: np.ndarray, distance: float) -> float:
        """Return the minimum per-bit collision probability within ``distance`` of the query.

        Measured at the centroid, the angle to such a row is largest at ``max_angle_radius``.
        """
        query_radius = np.linalg.norm(query - self.hasher.centre)
        max_angle_radius = np.clip(
            math.sqrt(max(query_radius**2 - distance**2, 0)), *self.radii
        )
        if not 0 < query_radius * max_angle_radius < math.inf:
            return 0.0
        cosine = (query_radius**2 + max_angle_radius**2 - distance**2) / (
            2 * query_radius * max_angle_radius
        )
        return 1 - math.acos(np.clip(cosine, -1, 1)) / math.pi


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers in each half-open range ``[start, end)``."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _filter_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        column(key).cast("long").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    return vectors_df.filter(is_valid).withColumn("dimensions", size("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions))


def _build_shard_index(settings: ForestSettings, table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    hashes = _HyperplaneHasher(vectors, settings.trees, settings.seed)(vectors).T
    order = np.argsort(hashes, axis=1, kind="stable")
    return pa.table(
        {
            "dimensions": table["dimensions"][:1],
            "shard": table["shard"][:1],
            "trees": pa.array([settings.trees], pa.int32()),
            "seed": [settings.seed],
            "ids": [table["id"].to_numpy().astype("<i8").tobytes()],
            "vectors": [vectors.astype("<f8").tobytes()],
            "hashes": [
                np.take_along_axis(hashes, order, axis=1).astype("<u4").tobytes()
            ],
            "rows": [order.astype("<i4").tobytes()],
        }
    )


def build_forest(
    df: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Build an LSH Forest index and materialize it in the shared directory.

    Skips null keys, null or zero vectors, and vectors with null or non-finite components.
    Duplicate rows are indexed once. Empty input produces an empty index.
    """
    ship_package(df.sparkSession)
    num_shards = max(math.ceil(df.count() / settings.shard_rows), 1)
    return materialize(
        _filter_valid_vectors(df, key, vector_col)
        .withColumn("shard", _hash_partition_id(num_shards))
        .repartition("dimensions", "shard")
        .distinct()
        .groupBy("dimensions", "shard")
        .applyInArrow(lambda table: _build_shard_index(settings, table), INDEX_SCHEMA)
    )


def _search_shards(k: int, recall: float, batches: Batches) -> Batches:
    for batch in batches:
        for row_idx in range(len(batch)):
            shard = IndexShard(
                batch.drop_columns("queries").slice(row_idx, 1).to_pylist()[0]
            )
            query_ids, vectors, bounds = batch["queries"][row_idx].values.flatten()
            vectors = vectors.flatten().to_numpy().reshape(len(query_ids), -1)
            results = []
            for query_id, query, bound in zip(
                query_ids.to_numpy(), vectors, bounds.to_numpy()
            ):
                ids, distances = shard.candidates(query_id, query, k, recall, bound)
                top_k = np.lexsort((ids, distances))[
                    : min(k, np.sum(distances <= bound))
                ]
                results.append(
                    (np.full(len(top_k), query_id), ids[top_k], distances[top_k])
                )
            columns = [np.concatenate(chunks) for chunks in zip(*results)]
            yield pa.record_batch(columns, ["query_id", "neighbour_id", "distance"])


def nearest_neighbours(
    index: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    key: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 2_048,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id, rank, neighbour_id, distance``.

    Each true neighbour is found with probability at least ``recall``. Distances are exact, in
    double precision, and ties are broken by ascending id. Results exclude the query's own key and
    vectors of a different dimension. If there are fewer than ``k`` candidates, all are returned.
    Queries are deduplicated, and those that would be invalid for indexing are dropped.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(queries_df.count() / block_rows), 1)

    def explode_partition_ids(num_partitions: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))

    def search(bounded_df: DataFrame, target_recall: float) -> DataFrame:
        query_blocks_df = (
            bounded_df.groupBy(
                "dimensions", _hash_partition_id(num_blocks).alias("block")
            )
            .agg(collect_list(struct("id", "vector", "bound")).alias("queries"))
            .withColumn("shard", explode_partition_ids(num_shards))
        )
        shard_queries_df = index.withColumn(
            "block", explode_partition_ids(num_blocks)
        ).join(query_blocks_df.hint("shuffle_hash"), ["dimensions", "shard", "block"])
        candidates_df = map_batches(
            shard_queries_df,
            partial(_search_shards, k, target_recall),
            _NEIGHBOUR_SCHEMA,
        )
        rank_window = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
        ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
        return ranked_df.filter(col("rank") <= k)

    valid_queries_df = _filter_valid_vectors(queries_df, key, vector_col).distinct()
    first_pass_df = search(valid_queries_df.withColumn("bound", lit(math.inf)), 0)
    kth_distance_df = first_pass_df.filter(col("rank") == k).select(
        "query_id", col("distance") * BOUND_SLACK
    )
    bounded_df = valid_queries_df.join(
        kth_distance_df.toDF("id", "bound"), "id", "left"
    ).fillna({"bound": math.inf})
    return search(bounded_df, recall).select(
        "query_id", "rank", "neighbour_id", "distance"
    )
