"""Connected components over an edge list DataFrame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import map_partitions
from millrace.storage import store

EDGES_PER_TASK = 1_000_000


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def _label_components_locally(batches):
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        yield ids, ids[min_reachable_nodes(len(ids), *node_indices.reshape(2, -1))]


def relabel_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each endpoint of ``edges(a, b)`` with its owner from ``nodes(id, owner)``."""
    for endpoint in ("a", "b"):
        joined = edges.join(
            nodes.select(F.col("id").alias(endpoint), "owner"), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("owner", endpoint)
    return edges


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Materialize each ``id`` with its ``component``, the smallest id reachable via ``edges(a, b)``.

    Each pass contracts every node into the neighbour with the lowest random rank, which shrinks the
    graph by a constant factor regardless of topology. Only partial aggregates and equi-joins are
    used, so node degree is unrestricted. Once at most ``edges_per_task`` edges remain, a single
    task finishes with union-find. Ids with no edge to another id are omitted.
    """
    edges = store(edges.filter("a != b").select("a", "b"), "links")
    if edges.count() <= edges_per_task:
        labels = map_partitions(
            edges.coalesce(1), "id bigint, component bigint", _label_components_locally
        )
        return store(labels, "components")

    def rank_key(endpoint: str):
        return F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"), F.col(endpoint).alias("id")
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("id"),
        F.least(rank_key("a"), rank_key("b")).alias("lowest"),
    )
    hubs = store(
        endpoints.groupBy("id").agg(F.min("lowest")["id"].alias("hub")), "hubs"
    )
    contracted_edges = (
        edges.join(hubs.toDF("a", "hub_a"), "a")
        .join(hubs.toDF("b", "hub_b"), "b")
        .select(
            F.least("hub_a", "hub_b").alias("a"),
            F.greatest("hub_a", "hub_b").alias("b"),
        )
        .distinct()
    )
    hub_roots = connected_components(contracted_edges, edges_per_task, seed + 1).toDF(
        "hub", "root"
    )
    node_roots = hubs.join(hub_roots, "hub", "left").select(
        "id", F.coalesce("root", "hub").alias("root")
    )
    component_ids = node_roots.groupBy("root").agg(F.min("id").alias("component"))
    return store(
        node_roots.join(store(component_ids), "root").select("id", "component"),
        "components",
    )
