"""Connected components of a graph with numeric node IDs.

The graph is reduced to a star forest by alternating the large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the
edge count, and a chain converges in a number of iterations logarithmic in its length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize, materialize_as_table

# Number of edges a task buffers in memory for local contraction.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node ID in its component.

    ``edges`` must have two ``bigint`` columns. Edge direction and duplicates are ignored.
    """
    graph = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        graph = materialize_as_table(graph.filter("node != root").distinct())
        graph = materialize(_contract_local_components(graph, edges_per_chunk))
        if _is_all_stars(graph):
            return graph
        graph = _small_star(materialize(_large_star(graph)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = edges.selectExpr("stack(2, node, root, root, root) AS (root, seen)")
    min_neighbours = aggregate(
        neighbours, ["root"], "min(seen) AS lowest", "count(*) AS degree"
    )
    joined = join_lookup(edges, min_neighbours, ["root"], matches="degree")
    return joined.selectExpr("node", "lowest AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = aggregate(
        edges, ["node"], "min(root) AS lowest", "count(*) AS degree"
    )
    joined = join_lookup(edges, min_neighbours, ["node"], matches="degree")
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")


def _is_all_stars(edges: DataFrame) -> bool:
    """Return whether the graph is a star forest, where every non-root node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = aggregate(
        endpoints, ["node"], "bool_or(points) AS points", "count(*) AS degree"
    )
    return degrees.filter("points AND degree > 1").isEmpty()


def _contract_local_components(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each chunk's components into stars, saving iterations without a shuffle."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.concatenate(chunk.columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        is_leaf = nodes != nodes[parent]
        return pa.record_batch(
            [nodes[is_leaf], nodes[parent][is_leaf]], names=["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer = [*buffer, batch]
            buffered_rows = buffered_rows + batch.num_rows
            if buffered_rows >= edges_per_chunk:
                yield contract_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield contract_chunk(pa.Table.from_batches(buffer))

    coalesced = edges.coalesce(edges.count() // edges_per_chunk + 1)
    return coalesced.mapInArrow(contract_partition, "node bigint, root bigint")
