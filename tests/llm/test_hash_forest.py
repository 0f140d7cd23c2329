import math

import numpy as np
import pytest

from tabmill.llm.hash_forest import (
    ForestSettings,
    IndexShard,
    build_forest,
    nearest_neighbours,
)
from tests.llm.corpora import with_conflicting_columns
from tests.tables import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RNG = np.random.default_rng(0)
VECTOR_DISTRIBUTIONS = {
    "uniform": RNG.normal(size=(3000, 32)),
    "unequal lengths": RNG.normal(3, 1, (3000, 8)) * RNG.lognormal(size=(3000, 1)),
    "clustered": RNG.normal(RNG.normal(size=(60, 32)).repeat(50, axis=0), 0.1),
}


@pytest.mark.parametrize("shard_rows", [1600, 150])
@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_recall_against_brute_force(table, shape, shard_rows):
    points = VECTOR_DISTRIBUTIONS[shape]
    vectors = table(VECTOR_SCHEMA, enumerate(points.tolist()))
    index = build_forest(vectors, settings=ForestSettings(shard_rows=shard_rows))
    neighbours = nearest_neighbours(
        index, vectors.filter("vec_id % 100 = 0"), block_rows=8
    ).collect()
    distances = {
        i: np.linalg.norm(points - points[i], axis=1) for i in range(0, 3000, 100)
    }
    ground_truth = {
        (i, j)
        for i, query_distances in distances.items()
        for j in np.argsort(query_distances)[1:11]
    }
    assert (
        len(neighbours) == 300
        and len(ground_truth & {(r.query_id, r.neighbour_id) for r in neighbours})
        >= 270
    )
    assert all(
        r.distance == pytest.approx(distances[r.query_id][r.neighbour_id])
        for r in neighbours
    )


def test_candidate_search_stops_early_on_clustered_data(table):
    points = VECTOR_DISTRIBUTIONS["clustered"]
    shard = IndexShard(
        build_forest(table(VECTOR_SCHEMA, enumerate(points.tolist()))).first().asDict()
    )
    assert len(shard.ids) == 3000 and (np.diff(shard.keys) >= 0).all()
    assert 10 <= len(shard.candidates(0, points[0], 10, 0.95)[0]) < 100


def test_shared_distance_bound_prunes_candidates_when_cluster_spans_shards(table):
    points = VECTOR_DISTRIBUTIONS["clustered"]
    settings = ForestSettings(shard_rows=300)
    index = build_forest(
        table(VECTOR_SCHEMA, enumerate(points.tolist())), settings=settings
    )
    shards = [IndexShard(row.asDict()) for row in index.collect()]

    def get_candidate_distances(*limits):
        return np.sort(
            np.hstack([s.candidates(0, points[0], 10, *limits)[1] for s in shards])
        )

    unbounded = get_candidate_distances(0.95)
    bounded = get_candidate_distances(0.95, get_candidate_distances(0)[9])
    assert (
        bounded[:10].tolist() == unbounded[:10].tolist()
        and len(bounded) < len(unbounded) / 5
    )


def test_handles_ties_duplicates_and_invalid_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        table(VECTOR_SCHEMA, rows * 2 + list(enumerate(invalid_vectors, 10)))
    )
    index = build_forest(vectors, settings=ForestSettings(shard_rows=5))
    neighbours = nearest_neighbours(index, vectors.filter("vec_id NOT IN (1, 2, 3)"))
    assert collect_sorted_rows(neighbours) == [(0, 1, 3, 0), (0, 2, 1, 2), (0, 3, 2, 2)]


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(table):
    vectors = table(
        VECTOR_SCHEMA, [(i, [1.0, 1.0] if i % 3 else [-1.0, i]) for i in range(600)]
    )
    index = build_forest(vectors, settings=ForestSettings(shard_rows=100))
    neighbours = collect_sorted_rows(
        nearest_neighbours(index, vectors.filter("vec_id = 100"), k=4)
    )
    assert [row[2] for row in neighbours] == [1, 2, 4, 5]


def test_empty_table(table):
    assert nearest_neighbours(
        build_forest(table(VECTOR_SCHEMA, [])), table(VECTOR_SCHEMA, [])
    ).isEmpty()
