"""Connected components and traversal for undirected graphs given as `(a, b)` edge rows.

No task has to hold all neighbours of a high-degree node. Every iteration is checkpointed to shared
storage, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.operators.joins import broadcast_within_limit, with_key_aggregates
from oddslens.session import estimate_num_partitions
from oddslens.sources.storage import (
    materialize,
    materialize_with_count,
    materialize_as_parquet,
)

# Maps `(node, source)` rows to a `(node, source)` row for each neighbour of those nodes.
TraversalStep = Callable[[DataFrame], DataFrame]

# One million edges at the default Arrow batch size.
_BATCHES_IN_MEMORY = 100
_EDGES_PER_TASK = 250_000
_LEVELS_PER_CHECKPOINT = 16


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(
        F.inline(directions),
        *[name for name in edges.columns if name not in ("a", "b")],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in `edges`; a component's ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration rehashes the nodes
    and merges each into the lowest-hash node it is connected to within any one partition. This
    shrinks any graph, including long chains, by at least a constant factor per iteration.
    """
    contractions = []
    edges, n_edges = materialize_with_count(edges.select("a", "b"))
    for salt in count():
        # Coalesce, because larger partitions allow more contraction per iteration.
        coalesced = edges.coalesce(
            estimate_num_partitions(edges.sparkSession, n_edges, _EDGES_PER_TASK)
        )
        min_hash_root = F.min_by("root", "draw").alias("component")
        parents = materialize_as_parquet(
            _find_partition_roots(coalesced, salt).groupBy("node").agg(min_hash_root)
        )
        contractions.append(parents)
        edges = materialize_as_parquet(
            edges.join(parents.toDF("a", "new_a"), "a")
            .join(parents.toDF("b", "new_b"), "b")
            .filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        if not (n_edges := edges.count()):
            break

    # Propagate labels back from the smallest graph so that each level is joined only once.
    labels = contractions.pop()
    for parents in reversed(contractions):
        labels = parents.join(
            labels.toDF("component", "root"), "component", "left"
        ).select("node", F.coalesce("root", "component").alias("component"))
    return labels


def _find_partition_roots(edges: DataFrame, salt: int) -> DataFrame:
    """Find the lowest-hash node that each node is connected to within a partition.

    Returns `(node, root, draw)`, where `draw` is the salted hash of the root.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, _BATCHES_IN_MEMORY)):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
            nodes = endpoints.dictionary
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(nodes), np.int64)
            hashes[codes] = np.concatenate([chunk["draw_a"], chunk["draw_b"]])
            hash_order = hashes.argsort()
            pairs = hash_order.argsort()[codes].reshape(2, -1)
            parent = np.arange(len(nodes))
            while (pairs[0] != pairs[1]).any():
                np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                pairs = parent[pairs]
            roots = hash_order[parent]
            yield pa.record_batch(
                {
                    "node": nodes.take(hash_order),
                    "root": nodes.take(roots),
                    "draw": hashes[roots],
                }
            )

    hashed_edges = edges.withColumns(
        {f"draw_{end}": F.xxhash64(F.lit(salt), end) for end in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return hashed_edges.mapInArrow(
        find_roots, f"node {node_type}, root {node_type}, draw bigint"
    )


def assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for all `nodes`; an isolated node is its own component."""
    labelled = nodes.toDF("node").join(connected_components(edges), "node", "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))


def canonicalize_groups(labels: DataFrame) -> DataFrame:
    """Map `(node, group)` to `(node, first_node, size)`, the group's minimum node ID and size."""
    labels = materialize(labels.toDF("node", "group"))
    aggregates = [F.min("node").alias("first_node"), F.count("*").alias("size")]
    return with_key_aggregates(labels, ["group"], *aggregates).drop("group")


def make_edge_step(edges: DataFrame) -> TraversalStep:
    """Build a traversal step that expands a frontier to its neighbours in `edges`."""
    arcs = symmetrize_edges(materialize(edges.select("a", "b")))

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        neighbours = arcs.join(frontier.withColumnRenamed("node", "a"), "a")
        return neighbours.select(F.col("b").alias("node"), "source")

    return expand_frontier


def find_nearest_sources(step: TraversalStep, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search and return `(node, hops, source)`.

    The result includes the sources and every reachable node. Ties go to the smallest source ID.
    """
    frontier, frontier_size = materialize_with_count(
        sources.toDF("node").withColumn("source", F.col("node"))
    )
    previous_frontier = frontier
    visited = frontier.withColumn("hops", F.lit(0))
    for hops in count(1):
        # In an undirected graph, only nodes from the last two levels can be revisited.
        next_frontier = (
            step(broadcast_within_limit(frontier, frontier_size))
            .groupBy("node")
            .agg(F.min("source").alias("source"))
            .join(frontier.unionByName(previous_frontier), "node", "left_anti")
        )
        previous_frontier = frontier
        frontier, frontier_size = materialize_with_count(next_frontier)
        if not frontier_size:
            return visited.select("node", "hops", "source")
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(hops)))
        if hops % _LEVELS_PER_CHECKPOINT == 0:
            visited = materialize(visited)
