"""Distributed connected components that never collects the edge list or a whole component on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from tallymill.operators.skew import salted_lookup_join
from tallymill.scratch import materialize

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a (``node``, ``parent``) edge list to the minimum node id in its component.

    The result has the same columns and omits the component roots. Each iteration connects every node to its
    grandparent and rewires all other edges to the parents of their endpoints (Liu and Tarjan, 2019), so even long
    chains converge quickly. Each iteration is materialized, so losing an executor recomputes at most one.
    """
    while True:
        # Contraction depends on edge order, so materialize the result before a task retry can change it.
        edges = materialize(edges.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA))
        nodes = materialize(_aggregate_neighbours(edges))
        if nodes.filter("parents > 0 AND degree > 1").count() == 0:
            return edges
        for endpoint, other_endpoint in (("node", "parent"), ("parent", "node")):
            lookup = nodes.select(
                col("id").alias(endpoint),
                col("smallest").alias(f"above_{endpoint}"),
                "degree",
            )
            edges = salted_lookup_join(
                edges, lookup, endpoint, "degree", col(other_endpoint)
            ).drop("degree")
        new_node = when(col("parent") == col("above_node"), col("node")).otherwise(
            col("above_node")
        )
        edges = edges.select(
            new_node.alias("node"), col("above_parent").alias("parent")
        )


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` with ``right`` pairwise and return the new labels (the minimum index in each component)."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("node", "parent")).alias("id"), "parent")
    return endpoints.groupBy("id").agg(
        F.min("parent").alias("smallest"),
        count("*").alias("degree"),
        count_if(col("id") != col("parent")).alias("parents"),
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into star graphs rooted at their minimum nodes, preserving connectivity."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(np.array([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        buffered_rows += batch.num_rows
        if buffered_rows >= _EDGES_PER_BATCH:
            yield _build_star_edges(np.hstack(buffer))
            buffer, buffered_rows = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[
        union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    ]
    return pa.record_batch(
        {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
    )
