"""Compute connected components without collecting edges to the driver.

An edge is a row of two distinct integers, `node` and `parent`, where `parent` is the smaller.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.partitioning import skew_safe_lookup
from matchlake.scratch import CheckpointChain, stage

EDGE_SCHEMA = "node long, parent long"

# A task contracts about this many edges at a time.
MAX_BUFFERED_EDGES = 1_000_000


def _stars(edges: np.ndarray) -> np.ndarray:
    """Reduce edges to a star forest in which each node points directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def contract_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges, given as two-row arrays, into stars. A clique of n nodes reduces to n - 1 edges."""
    buffer, num_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered >= MAX_BUFFERED_EDGES:
            yield pa.record_batch(list(_stars(np.hstack(buffer))), ["node", "parent"])
            buffer, num_buffered = [], 0
    if num_buffered:
        yield pa.record_batch(list(_stars(np.hstack(buffer))), ["node", "parent"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge per non-root node, with `parent` set to the smallest node in its component.

    Edges are first contracted within each partition. Large-star and small-star steps (Kiveris et al., 2014) then
    merge components across partitions, roughly halving path lengths in each iteration.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )

    checkpoints = CheckpointChain(edges.sparkSession)
    edges = checkpoints.advance(
        edges.select("node", "parent").distinct().mapInArrow,
        contract_partition,
        EDGE_SCHEMA,
    )
    while not _is_star_forest(edges):
        edges = checkpoints.advance(
            lambda df: _small_star(stage(_large_star(df))), edges
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return node_stats.filter("is_child = 1 AND links > 1").isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent. The root of a very large component is a hot join key."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return skew_safe_lookup(edges, grandparents, "parent").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_parent = skew_safe_lookup(edges, _get_min_parents(edges), "node")
    return with_min_parent.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()
