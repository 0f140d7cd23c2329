"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from tabmill.llm.corpus import Batches, map_batches, materialize
from tabmill.operators.joins import lookup_join

EDGE_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[parent]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def spanning_edges(edge_arrays: Iterable[np.ndarray]) -> Batches:
    """Sparsify a stream of 2 x n edge arrays in bounded memory, preserving connectivity."""
    buffer = [np.zeros((2, 0), np.int64)]
    num_buffered = 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered > 2 * LINKS_PER_TASK:
            star_edges = _to_star_edges(np.hstack(buffer))
            if star_edges.shape[1] > LINKS_PER_TASK:
                yield pa.record_batch(list(star_edges), ["node", "root"])
                star_edges = star_edges[:, :0]
            buffer = [star_edges]
            num_buffered = star_edges.shape[1]
    yield pa.record_batch(list(_to_star_edges(np.hstack(buffer))), ["node", "root"])


def _contract_edges(batches: Batches) -> Batches:
    def iter_edge_arrays() -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])

    return spanning_edges(iter_edge_arrays())


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given ``(node, root)`` edges, return each ``node`` with its component's minimum as ``root``.

    Roots and isolated nodes are omitted. Two steps alternate until the graph is a star forest,
    which takes a logarithmic number of iterations in practice (Kiveris et al. 2014): each task
    contracts the edges in its partition, then pointer jumping redirects each edge to its root's
    root. Edges are partitioned by their larger endpoint, so large components do not cause skew.
    """
    edges = materialize(edges.select("node", "root"), "links")
    num_edges = edges.count()
    while True:
        partitioned = edges.repartition(
            max(math.ceil(num_edges / links_per_task), 1), "node"
        )
        contracted = map_batches(
            partitioned.sortWithinPartitions("node"), _contract_edges, EDGE_SCHEMA
        )
        edges = materialize(contracted, "links")
        if _is_star_forest(edges):
            return edges
        num_edges = edges.count()
        next_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        edges = lookup_join(edges, next_roots, ["root"]).select(
            "node", coalesce("next_root", "root").alias("root")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, has_root)")
    is_unresolved = bool_or("has_root") & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
