"""Distributed connected components for graphs too large for a single machine.

Each task first contracts its local edges into stars. Stars that span tasks are then merged by the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond".
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from fadeline.llm import tables

EDGE_SCHEMA = "node long, root long"


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each node to the smallest node in its component, excluding self-loops."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 19) -> DataFrame:
    """Given edges (`node`, `root`), map each node to the smallest node in its component.

    The smallest node itself has no row. Each task holds at most roughly `edges_per_task` edges.
    """

    def contract_batches(batches):
        nodes = roots = np.empty(0, np.int64)
        for batch in batches:
            nodes = np.append(nodes, batch["node"])
            roots = np.append(roots, batch["root"])
            if len(nodes) > 2 * edges_per_task:
                yield pa.record_batch(
                    list(contract_edges(nodes, roots)), ["node", "root"]
                )
                nodes = roots = nodes[:0]
        yield pa.record_batch(list(contract_edges(nodes, roots)), ["node", "root"])

    while True:
        edges = tables.store(edges)
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        edges = tables.store(
            edges.repartition(n_tasks).mapInArrow(contract_batches, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(tables.store(_large_star(edges)))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour and its edge counts to lower and higher nodes."""
    outgoing = edges.select("node", "root")
    incoming = edges.select(col("root").alias("node"), lit(None).alias("root"))
    return (
        outgoing.union(incoming)
        .groupBy("node")
        .agg(
            F.min("root").alias("lowest"),
            count("root").alias("down"),
            count_if(col("root").isNull()).alias("up"),
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _aggregate_neighbours(edges)
        .filter("down > 1 OR (down > 0 AND up > 0)")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with its own smallest lower neighbour, if any."""
    targets = (
        _aggregate_neighbours(edges)
        .filter("up > 0")
        .selectExpr("node AS root", "lowest", "up AS uses")
    )
    joined = tables.skew_aware_join(
        edges, tables.store(targets), ["root"], vary=["node"]
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    targets = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("uses")
    )
    joined = tables.skew_aware_join(
        edges, tables.store(targets), ["node"], vary=["root"]
    )
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()
