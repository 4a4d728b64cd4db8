"""Distributed connected components for graphs too large for a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.tasks import (
    Batches,
    coalesce_batches,
    map_batches,
    materialize_and_cleanup,
)
from lanewise.operators.combine import join_skewed_lookup
from lanewise.sources.scratch import release

EDGE_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 1 << 20


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := parents[parents], parents):
            parents = compressed
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the (``node``, ``parent``) edge list to the smallest node in its component.

    The result has the same two columns and omits each component's smallest node. In each iteration,
    every task runs union-find on its partition of the edges, and pointer jumping then halves the
    path lengths. Only partial aggregates and joins that Spark can split are keyed by parent, so
    even a very large component is distributed across many tasks.
    """
    edges = materialize_and_cleanup(edges.select("node", "parent"), "links")
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    forest = _contract_edges(edges, num_partitions)
    release(edges)
    while not _is_flat(forest):
        previous = forest
        forest = _contract_edges(_jump_pointers(forest), num_partitions)
        release(previous)
    return forest.distinct()


def _contract_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Run union-find within each partition, coalescing first because larger partitions need fewer iterations."""
    batch_limit = 16 * LINKS_PER_TASK

    def find_local_roots(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, batch_limit):
            nodes, roots = union_find(
                batch["node"].to_numpy(), batch["parent"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "parent": roots}).filter(
                nodes != roots
            )

    return materialize_and_cleanup(
        map_batches(
            edges.hint("rebalance", "node").coalesce(num_partitions),
            find_local_roots,
            EDGE_SCHEMA,
        ),
        "forest",
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr("explode(array(node, parent)) AS node", "parent")
    return (
        endpoints.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .where("torn")
        .count()
        == 0
    )


def _jump_pointers(forest: DataFrame) -> DataFrame:
    """Connect each node to its grandparents, and those grandparents to the node's smallest parent."""
    min_parents = forest.groupBy("node").agg(F.min("parent").alias("smallest"))
    with_grandparents = join_skewed_lookup(
        forest.join(min_parents, "node"),
        min_parents.toDF("parent", "grandparent"),
        "parent",
    )
    ancestors_sql = "smallest, coalesce(grandparent, parent)"
    new_edges = with_grandparents.selectExpr(
        f"explode(array(node, greatest({ancestors_sql}))) AS node",
        f"least({ancestors_sql}) AS parent",
    )
    return new_edges.where("node != parent")
