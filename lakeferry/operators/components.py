"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.scaling import (
    broadcast_if_small,
    materialize,
    broadcast_if_small_with_metrics,
)
from lakeferry.session import ship_package

EDGES_PER_TASK = 1_000_000

_STAR_EDGE_SCHEMA = "node bigint, component bigint"


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``; that root node is omitted.

    ``links`` is an edge list with bigint endpoints ``left`` and ``right``. In each iteration, every node
    takes its smallest neighbour as parent and each edge's endpoints are replaced by their parents, until
    only stars remain; see Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"
    (2019). Tasks also contract their edges locally, up to ``links_per_task`` at a time, which saves most
    iterations. To handle skew, high-degree nodes pass only through partial aggregates and splittable joins.
    """
    ship_package(links.sparkSession)
    links, metrics = materialize(links.select("left", "right").where("left <> right"))
    # The edge count never grows, so the initial count determines the parallelism of every iteration.
    num_tasks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["rows"] / links_per_task),
    )

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= links_per_task:
                yield from _build_star_edges(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffered_rows = [], 0
        if buffer:
            yield from _build_star_edges(pa.Table.from_batches(buffer)).to_batches()

    while True:
        edges = links.selectExpr(
            "greatest(left, right) AS left", "least(left, right) AS right"
        ).where("left <> right")
        stars, _ = materialize(
            edges.coalesce(num_tasks)
            .distinct()
            .coalesce(num_tasks)
            .mapInArrow(contract_edges, _STAR_EDGE_SCHEMA)
        )
        edges_by_node = stars.selectExpr(
            "explode(array(node, component)) AS child", "component"
        ).groupBy("child")
        parents = edges_by_node.agg(
            F.min("component").alias("parent"), F.count("*").alias("degree")
        ).where("parent < child")
        parents, metrics = broadcast_if_small_with_metrics(
            parents.coalesce(num_tasks), unsettled=F.expr("count_if(degree > 1)")
        )
        if not metrics["unsettled"]:
            return parents.selectExpr("child AS node", "parent AS component")
        links = (
            stars.join(parents.selectExpr("child AS node", "parent"), "node")
            .join(
                parents.selectExpr("child AS component", "parent AS beyond"),
                "component",
                "left",
            )
            .selectExpr(
                "if(component = parent, node, parent) AS left",
                "coalesce(beyond, component) AS right",
            )
        )


def components_within_blocks(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute `connected_components` when all edges of a component share the same ``block`` key.

    Blocks are hashed into bins. A bin that fits in one task is solved locally in a single pass; the edges
    of larger bins fall back to the distributed algorithm.
    """
    spark = links.sparkSession
    ship_package(spark)
    links, metrics = materialize(links.where("left <> right"))
    num_bins = max(
        spark.sparkContext.defaultParallelism, 4 * metrics["rows"] // links_per_task
    )
    binned = links.select(
        F.pmod(F.xxhash64("block"), F.lit(num_bins)).alias("bin"), "left", "right"
    )
    if metrics["rows"] <= links_per_task:
        return binned.groupBy("bin").applyInArrow(_build_star_edges, _STAR_EDGE_SCHEMA)
    large_bins = broadcast_if_small(
        binned.groupBy("bin")
        .count()
        .where(F.col("count") > links_per_task)
        .select("bin")
    )
    local_labels = (
        binned.join(large_bins, "bin", "left_anti")
        .groupBy("bin")
        .applyInArrow(_build_star_edges, _STAR_EDGE_SCHEMA)
    )
    return local_labels.unionByName(
        connected_components(
            binned.join(large_bins, "bin", "left_semi"), links_per_task
        )
    )


def label_local_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges as a (2, n) array of zero-based node indices."""
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _build_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["left"].to_numpy(), links["right"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[label_local_components(len(nodes), endpoints.reshape(2, -1))]
    is_child = roots < nodes
    return pa.table({"node": nodes[is_child], "component": roots[is_child]})
