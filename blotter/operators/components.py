"""Connected components of a graph of any size and diameter."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join
from blotter.settings import EDGES_PER_TASK
from blotter.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, the smallest connected node ID.

    ``edges`` has two bigint columns; direction, self-loops and duplicates are ignored. Each task
    computes local components for a bounded partition of the edges. Local components that share a
    node form a much smaller graph, which is solved recursively. Edges are range-partitioned by
    node ID, so two or three levels of recursion are enough if nearby nodes have similar IDs.
    """
    endpoints_sql = ", ".join(edges.columns)
    edges = edges.selectExpr(
        f"least({endpoints_sql}) AS low", f"greatest({endpoints_sql}) AS high"
    )
    edges = checkpoint(edges.filter("low != high").distinct())
    num_partitions = (
        math.ceil(edges.count() / EDGES_PER_TASK.value(edges.sparkSession)) or 1
    )
    local_components = checkpoint(
        _merge_within_partitions(
            edges.repartitionByRange(num_partitions, "high", "low")
        )
    )
    if num_partitions == 1:
        return local_components

    # A node occurs at most once per partition, which bounds the size of this window.
    local_components = local_components.selectExpr(
        "*", "min(component) OVER (PARTITION BY node) AS piece"
    )
    merged = connected_components(local_components.select("piece", "component")).toDF(
        "piece", "merged"
    )
    nodes = lookup_join(
        local_components.select("node", "piece").distinct(), merged, ["piece"], "left"
    )
    return checkpoint(nodes.selectExpr("node", "coalesce(merged, piece) AS component"))


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = lookup_join(df, connected_components(edges), ["node"], "left")
    return joined.withColumn("component", F.expr("coalesce(component, node)"))


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    # Keep this function self-contained so executors do not need this package installed.
    def union_find(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        active_edges = node_indices.reshape(endpoints.shape)
        parents = np.arange(len(nodes))
        while active_edges.size:
            np.minimum.at(parents, active_edges.max(axis=0), active_edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            active_edges = parents[active_edges]
            active_edges = active_edges[:, active_edges[0] != active_edges[1]]
        yield pa.record_batch({"node": nodes, "component": nodes[parents]})

    return edges.mapInArrow(union_find, "node bigint, component bigint")
