"""Connected components (string or integer nodes) and shortest paths (string nodes) on `(src, dst)` edge lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import fits_broadcast, lookup_join
from larder.runtime import materialize, union_by_name

EDGES_PER_TASK = 500_000

_SOURCES_PER_TASK = 512


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the nodes, returning their names and each edge's source and destination indices."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    return endpoints.dictionary, *np.split(endpoints.indices.to_numpy(), 2)


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, for an in-memory graph with nodes 0, 1, 2, ..."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        nodes, src, dst = _index_nodes(pa.Table.from_batches(batches))
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(component_roots(len(nodes), src, dst)),
            }
        )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` with its connected `component`, omitting nodes that have only self-loops.

    Uses graph contraction: each node merges into the neighbour, or itself, with the lowest random
    priority. Each round removes a constant fraction of the nodes, even from a long chain (Lacki, Mirrokni
    and Wlodarczyk, 2018). Rounds repeat until the remaining edge count fits in a single task.
    """
    undirected = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    edges = materialize(undirected.filter(F.col("src") != F.col("dst")).distinct())
    if edges.count() <= EDGES_PER_TASK:
        return edges.coalesce(1).mapInArrow(
            _label_local_components, edges.toDF("node", "component").schema.toNullable()
        )

    min_end = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("name"))
            for end in ("src", "dst")
        )
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_end.alias("offer")
    )
    merges = materialize(
        candidates.groupBy("node").agg(F.min("offer")["name"].alias("merged"))
    )
    for end, other_end in (("src", "dst"), ("dst", "src")):
        remapped = lookup_join(
            edges,
            merges.withColumnRenamed("node", end),
            [end],
            "inner",
            spread_by=other_end,
        )
        edges = remapped.select(F.col("merged").alias(end), other_end).distinct()
    labels = materialize(
        connected_components(edges, seed + 1).withColumnRenamed("node", "merged")
    )
    labelled = lookup_join(merges, labels, ["merged"], "left", spread_by="node")
    return labelled.select("node", F.coalesce("component", "merged").alias("component"))


def _hops_by_broadcast_bfs(edges: DataFrame) -> DataFrame:
    """Broadcast the graph and run a breadth-first search from every node, partitioning the sources across tasks."""
    spark = edges.sparkSession
    names, src, dst = _index_nodes(edges.toArrow())
    src_order = np.argsort(src)
    edge_offsets = np.searchsorted(src[src_order], np.arange(len(names) + 1))
    graph = spark.sparkContext.broadcast((names, edge_offsets, dst[src_order]))

    def run_bfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, offsets, targets = graph.value
        for source in (
            source for batch in batches for source in batch["id"].to_numpy()
        ):
            hops = np.full(len(nodes), -1, np.int32)
            frontier, depth = np.array([source]), 0
            while len(frontier):
                hops[frontier] = depth
                degrees = offsets[frontier + 1] - offsets[frontier]
                base_offsets = np.repeat(
                    offsets[frontier + 1] - degrees.cumsum(), degrees
                )
                neighbours = targets[base_offsets + np.arange(len(base_offsets))]
                frontier = np.unique(neighbours[hops[neighbours] < 0])
                depth = depth + 1
            reachable = np.flatnonzero(hops > 0)
            yield pa.record_batch(
                {
                    "src": pa.repeat(nodes[source], len(reachable)),
                    "dst": nodes.take(reachable),
                    "hops": hops[reachable],
                }
            )

    sources = spark.range(len(names), numPartitions=-(-len(names) // _SOURCES_PER_TASK))
    return sources.mapInArrow(run_bfs, "src string, dst string, hops int")


def _hops_by_joins(edges: DataFrame) -> DataFrame:
    """Run a breadth-first search with iterative joins, adding one hop per round and keeping only unvisited pairs."""
    next_edges = edges.select(F.col("src").alias("via"), "dst")
    levels = [edges.withColumn("hops", F.lit(1))]
    while not levels[-1].isEmpty():
        frontier = levels[-1].select("src", F.col("dst").alias("via"))
        paths = lookup_join(
            frontier, next_edges, ["via"], "inner", spread_by="src"
        ).filter(F.col("src") != F.col("dst"))
        unvisited = (
            paths.select("src", "dst")
            .distinct()
            .join(union_by_name(levels), ["src", "dst"], "anti")
        )
        levels.append(materialize(unvisited.withColumn("hops", F.lit(len(levels) + 1))))
    return union_by_name(levels)


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the shortest path length in `hops` from each `src` to every other reachable node `dst`."""
    edges = materialize(
        edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    )
    return (
        _hops_by_broadcast_bfs(edges)
        if fits_broadcast(edges) and not edges.isEmpty()
        else _hops_by_joins(edges)
    )
