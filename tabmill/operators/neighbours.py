"""Euclidean k-nearest-neighbour search, implemented as two joins on regions of feature space.

Each query first searches its own region, which bounds the distance to its k-th neighbour. It is
then routed only to the other regions within that distance, and the results are merged, avoiding
an all-pairs comparison. To limit task skew, identical candidates are pruned to those that can
win a tie-break, and regions with many queries are split into slices.

Points have the columns ``tier``, ``id``, ``label`` and ``features``. ``(tier, id)`` is unique
and breaks ties in distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    first,
    flatten,
    get,
    lit,
    row_number,
    sort_array,
    xxhash64,
)

from tabmill.functions.arrays import to_list_array, to_matrix
from tabmill.functions.draws import random_uniform
from tabmill.operators.joins import apply_in_slices
from tabmill.operators.regions import Regions
from tabmill.runtime import materialize, ship_package, compute_task_count

POINTS_PER_REGION = 50_000
MAX_REGIONS = 16_384
SAMPLED_POINTS_PER_REGION = 64

POINT_COLUMNS = ["tier", "id", "label", "features"]
_POINT_SCHEMA = "tier int, id bigint, label int, features array<double>"
_NEIGHBOUR_FIELDS = "squared_distance: double, tier: int, id: bigint, label: int, features: array<double>"
_RESULT_SCHEMA = f"{_POINT_SCHEMA}, neighbours array<struct<{_NEIGHBOUR_FIELDS}>>"
_REGION_QUERY_SCHEMA = f"{_POINT_SCHEMA}, squared_radius double, region int"

_DISTANCE_BLOCK_SIZE = 96
_QUERY_BATCH_SIZE = 65_536


def _find_k_nearest(
    queries: pa.Table, candidates: pa.Table, blocks: Regions, k: int, shrink: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find squared distances and indices of each query's ``k`` nearest candidates, blockwise."""
    query_matrix = to_matrix(queries["features"])
    candidate_matrix = to_matrix(candidates["features"])
    key_arrays = [
        (queries[c].to_numpy(), candidates[c].to_numpy()) for c in ("tier", "id")
    ]
    squared_radii = queries["squared_radius"].to_numpy()
    distances = np.full((len(query_matrix), k), np.inf)
    indices = np.zeros((len(query_matrix), k), np.int64)
    candidates_by_block = dict(blocks.members(candidate_matrix))

    def search_block(block: int, rows: np.ndarray) -> None:
        candidate_rows = candidates_by_block[block]
        sq_dists = np.zeros((len(rows), len(candidate_rows)))
        for query_col, candidate_col in zip(
            query_matrix[rows].T, candidate_matrix[candidate_rows].T
        ):
            sq_dists += (query_col[:, None] - candidate_col) ** 2
        is_self = np.logical_and(
            *[
                query_col[rows, None] == candidate_col[candidate_rows]
                for query_col, candidate_col in key_arrays
            ]
        )
        sq_dists[is_self | (sq_dists > squared_radii[rows, None])] = np.inf
        can_improve = sq_dists.min(axis=1) <= distances[rows, -1]
        rows, sq_dists = rows[can_improve], sq_dists[can_improve]
        top_k = np.argsort(sq_dists, axis=1, kind="stable")[:, :k]
        sq_dists = np.hstack(
            [distances[rows], np.take_along_axis(sq_dists, top_k, axis=1)]
        )
        merged_indices = np.hstack([indices[rows], candidate_rows[top_k]])
        order = np.lexsort((merged_indices, sq_dists))[:, :k]
        distances[rows] = np.take_along_axis(sq_dists, order, axis=1)
        indices[rows] = np.take_along_axis(merged_indices, order, axis=1)

    for block, rows in blocks.members(query_matrix):
        search_block(block, rows)
    for block, rows in blocks.visitors(
        query_matrix, shrink * np.minimum(distances[:, -1], squared_radii)
    ):
        search_block(block, rows)
    return distances, indices


def _search_query_slice(
    k: int, shrink: float, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.select(POINT_COLUMNS).sort_by(
        [("tier", "ascending"), ("id", "ascending")]
    )
    distances = np.full((len(queries), k), np.inf)
    indices = np.zeros((len(queries), k), np.int64)
    if len(candidates):
        blocks = Regions(to_matrix(candidates["features"]), _DISTANCE_BLOCK_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            distances[batch], indices[batch] = _find_k_nearest(
                queries[batch], candidates, blocks, k, shrink
            )

    is_match = np.isfinite(distances)
    matches = candidates.take(indices[is_match]).add_column(
        0, "squared_distance", pa.array(distances[is_match])
    )
    fields = [field.combine_chunks() for field in matches.columns]
    neighbours = to_list_array(
        pa.StructArray.from_arrays(fields, matches.column_names), is_match.sum(axis=1)
    )
    return queries.select(POINT_COLUMNS).append_column("neighbours", neighbours)


def _route_to_other_regions(
    regions: Regions, shrink: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        squared_radii = shrink * batch["squared_radius"].to_numpy()
        for region, rows in regions.visitors(
            to_matrix(batch["features"]), squared_radii
        ):
            yield batch.take(rows).append_column(
                "region", np.full(len(rows), region, np.int32)
            )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, slack: float = 0.0
) -> DataFrame:
    """Return each query with up to ``k`` ``neighbours``, nearest first and excluding itself.

    The search is exact by default. With ``slack`` it prunes regions that could only improve a
    distance by a factor below ``1 + slack``, which helps most on high-dimensional data.
    """
    spark = queries.sparkSession
    ship_package(spark)
    shrink = 1 / (1 + slack) ** 2

    # Keep k + 1 duplicates of each point: a query needs at most k, and may itself be one of them.
    duplicate_rank = row_number().over(
        Window.partitionBy("features").orderBy("tier", "id")
    )
    ranked = candidates.select(*POINT_COLUMNS, duplicate_rank.alias("copy_no"))
    pruned_candidates = materialize(
        ranked.filter(f"copy_no <= {k + 1}").drop("copy_no")
    )

    num_candidates = max(pruned_candidates.count(), 1)
    num_regions = min(
        compute_task_count(spark, num_candidates, POINTS_PER_REGION), MAX_REGIONS
    )
    sample_fraction = min(
        0.25, num_regions * SAMPLED_POINTS_PER_REGION / num_candidates
    )
    sample = pruned_candidates.filter(
        random_uniform(0, "regions", "tier", "id") < sample_fraction
    ).toArrow()
    regions = Regions(
        to_matrix(sample["features"]), max(math.ceil(len(sample) / num_regions), k)
    )
    region_udf = arrow_udf(
        lambda features: pa.array(regions.locate(to_matrix(features))), "int"
    )

    search = partial(
        apply_in_slices,
        shared=pruned_candidates.withColumn("region", region_udf("features")),
        key="region",
        row_hash=xxhash64("tier", "id"),
        slice_rows=2 * max(POINTS_PER_REGION, num_candidates // num_regions),
        answer=partial(_search_query_slice, k, shrink),
        schema=_RESULT_SCHEMA,
    )
    infinite_radius = lit(math.inf).alias("squared_radius")
    same_region_results = materialize(
        search(
            queries.select(
                *POINT_COLUMNS, infinite_radius, region_udf("features").alias("region")
            )
        )
    )
    squared_radius = coalesce(get("neighbours.squared_distance", k - 1), lit(math.inf))
    bounded_queries = same_region_results.select(
        *POINT_COLUMNS, squared_radius.alias("squared_radius")
    )
    cross_region_results = search(
        bounded_queries.mapInArrow(
            partial(_route_to_other_regions, regions, shrink), _REGION_QUERY_SCHEMA
        )
    )

    top_k = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, k)
    results = same_region_results.unionByName(
        cross_region_results.filter("size(neighbours) > 0")
    )
    return results.groupBy("tier", "id", "label").agg(
        first("features").alias("features"), top_k.alias("neighbours")
    )
