"""Compute the connected components of an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.skew import skew_join
from rainledger.scratch import materialize
from rainledger.session import ship_package


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to ``root``, the minimum id in its component.

    Root nodes have no output row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, which takes a logarithmic number of steps even on a path graph.
    Before each iteration, tasks compress paths locally within each batch.
    """
    ship_package(edge_list.sparkSession)
    edges = _contract_local_components(edge_list)
    while not _is_star_forest(edges):
        # The edge count never grows, so cap tasks and output files at the input partition count.
        num_partitions = edges.rdd.getNumPartitions()
        edges = materialize(_large_star(edges).coalesce(num_partitions))
        edges = _contract_local_components(_small_star(edges).coalesce(num_partitions))
    return edges


def _contract_local_components(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInArrow(_edges_to_stars, "node bigint, root bigint"))


def _edges_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with one from each non-root node to its local component's minimum id."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_child = nodes[roots] != nodes
        yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_child)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("max(is_child) = 1 AND count(*) > 1 AS inner_node")
    )
    return node_flags.filter("inner_node").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
