"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from creditloom.operators.joins import join_summary
from creditloom.runtime import checkpoint, materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_BLOCK = 500_000


def find_connected_components(
    links: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Given (``node``, ``root``) edges, return one row per node with its component's smallest node as ``root``.

    The smallest node itself has no row. Each iteration contracts blocks of edges to stars within
    tasks, then merges stars across blocks with a large-star and a small-star step (Kiveris et al., 2014).
    Both steps aggregate a minimum per node, so a high-degree node's neighbours are never collected.
    """
    while True:
        links = materialize(links.distinct())
        blocks = links.coalesce(max(math.ceil(links.count() / links_per_block), 1))
        links = checkpoint(
            blocks.mapInArrow(
                partial(shrink_to_stars, links_per_block=links_per_block), EDGE_SCHEMA
            )
        )
        if _is_star_forest(links):
            return links
        links = _small_star(checkpoint(_large_star(links)))


def shrink_to_stars(
    links: Iterator[pa.RecordBatch], links_per_block: int = EDGES_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Buffer edges into blocks and connect each node to the smallest node of its component within the block."""
    block, n_edges = [], 0
    for batch in links:
        block.append(np.array([column.to_numpy() for column in batch.columns]))
        n_edges += len(batch)
        if n_edges >= links_per_block:
            yield _local_components(np.hstack(block))
            block, n_edges = [], 0
    if n_edges:
        yield _local_components(np.hstack(block))


def _local_components(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots, (src, dst) = np.arange(len(nodes)), node_indices.reshape(2, -1)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return join_summary(links, min_neighbours, "root", "left").selectExpr(
        "node", "nvl(smallest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = join_summary(links, min_neighbours, "node")
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
