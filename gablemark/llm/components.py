"""Distributed connected components for graphs that need not fit on a single machine.

In each iteration, every task contracts its partition of the edges into star graphs. Each node is
then attached to its smallest neighbour's smallest neighbour, and its other edges are relinked
accordingly (Liu and Tarjan, 2019). This roughly halves every path, so the graph converges to one
star per component in a few iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from gablemark.llm.batches import Batches, Columns, map_batches
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import drop_scratch_table, observed, scratch_table

EDGES_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given (``node``, ``parent``) edges.

    The root is the smallest node in a component and has no output row of its own. Edges are
    undirected and may be duplicated; self-loops and edges with a null endpoint are ignored. Each
    iteration is checkpointed to the shared directory and kept until the next one is written. To
    handle skew, high-degree nodes are aggregated before the shuffle and salted in joins.
    """
    stale_tables = []
    while True:
        edges = edges.select("node", "parent").filter(col("node") != col("parent"))
        edges, edge_metrics = observed(edges, n_links=count("*"))
        edges = scratch_table(edges)
        n_tasks = math.ceil(edge_metrics.get["n_links"] / links_per_task) or 1
        star_edges = scratch_table(
            _contract_edges(edges.coalesce(n_tasks), 2 * links_per_task)
        )
        for table in (*stale_tables, edges):
            drop_scratch_table(table)
        min_parents, convergence = observed(
            _find_min_parents(star_edges), n_unsettled=count_if("is_unsettled")
        )
        min_parents = scratch_table(min_parents.select("node", "root"))
        if not convergence.get["n_unsettled"]:
            drop_scratch_table(star_edges)
            return min_parents
        rooted_edges = scratch_table(
            lookup(star_edges, min_parents, ["node"], spread_by="parent")
        )
        edges = _relink_edges(rooted_edges, min_parents)
        stale_tables = [star_edges, min_parents, rooted_edges]


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph indexed from 0."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def build_local_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal equivalent edge list, joining each node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *np.split(node_indices, 2))]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_edges(edges: DataFrame, max_buffered_edges: int) -> DataFrame:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> Columns:
        return build_local_star_edges(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_edges:
                yield contract_buffer(buffer)
                buffer = []
        if buffer:
            yield contract_buffer(buffer)

    return map_batches(edges, contract_partition, EDGES_SCHEMA)


def _find_min_parents(star_edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent, flagging nodes that also have another parent or a child."""
    as_child = star_edges.withColumn("has_child", lit(False))
    as_parent = star_edges.select(
        col("parent").alias("node"), lit(True).alias("has_child")
    )
    is_unsettled = F.max("has_child") | (F.min("parent") != F.max("parent"))
    return (
        as_child.unionByName(as_parent, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("parent").alias("root"), is_unsettled.alias("is_unsettled"))
        .filter(col("root").isNotNull())
    )


def _relink_edges(rooted_edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    joined = lookup(
        rooted_edges, min_parents.toDF("parent", "beyond"), ["parent"], spread_by="node"
    )
    node = when(col("parent") == col("root"), col("node")).otherwise(col("root"))
    return (
        joined.select(node, coalesce("beyond", "parent"))
        .toDF("node", "parent")
        .distinct()
    )
