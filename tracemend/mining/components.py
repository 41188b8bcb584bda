"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.operators.skew import SALT_COLUMN, find_hot_keys, lookup_join, with_salt
from tracemend.shipping import ship_package
from tracemend.sources.folders import Steps, materialize

_LOCAL_COMPONENT_SCHEMA = "node bigint, part bigint, rank bigint"


def connected_components(edges: DataFrame, chunk_edges: int = 2_000_000) -> DataFrame:
    """Return (node, component) for every node in an edge list with bigint source and target.

    Each iteration finds local components within chunks of at most ``chunk_edges`` edges. Local
    components that share a node are linked in the next, much smaller graph, until it fits in one
    chunk. Representatives are re-randomized in each iteration, so even a long chain shrinks by a
    constant factor, and a high-degree node's edges are never collected in one task. Each component
    is identified by one of its nodes.
    """
    ship_package(edges.sparkSession)
    with Steps() as steps:
        edges, labels = steps.keep(edges.select("source", "target")), None
        for iteration in count():
            num_edges = edges.count()
            local_components = _find_local_components(
                edges, num_edges, chunk_edges, seed=iteration
            )
            if num_edges <= chunk_edges:
                return materialize(
                    _relabel(labels, local_components.select("node", "part"))
                )
            local_components = steps.keep(local_components)
            assignments = local_components.groupBy("node").agg(
                F.min_by("part", "rank").alias("component")
            )
            contracted = (
                lookup_join(local_components, assignments, "node")
                .filter(F.col("part") != F.col("component"))
                .select(
                    F.col("part").alias("source"), F.col("component").alias("target")
                )
                .distinct()
            )
            stale_dfs = (edges, local_components, labels)
            edges, labels = steps.keep(contracted), steps.keep(
                _relabel(labels, assignments)
            )
            steps.release(*stale_dfs)


def _relabel(labels: DataFrame | None, assignments: DataFrame) -> DataFrame:
    if labels is None:
        return assignments.toDF("node", "component")
    mapping = assignments.toDF("component", "renamed")
    return lookup_join(
        labels, mapping, "component", hot=find_hot_keys(labels, "component")
    ).select("node", F.coalesce("renamed", "component").alias("component"))


def _find_local_components(
    edges: DataFrame, num_edges: int, chunk_edges: int, seed: int
) -> DataFrame:
    """Return each node's local component (part) and that component's rank, per chunk of edges."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_edges):
            endpoints = np.concatenate(
                [chunk["source"].to_numpy(), chunk["target"].to_numpy()]
            )
            ranks, unique_idx, inverse_idx = np.unique(
                _random_ranks(endpoints, seed), True, True
            )
            nodes = endpoints[unique_idx]
            roots = _min_connected_index(len(nodes), *inverse_idx.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "part": nodes[roots], "rank": ranks[roots]}
            )

    # Co-locate edges with the same target, salting high-degree targets to avoid skew.
    salted = with_salt(edges, find_hot_keys(edges, "target", count=num_edges), "target")
    bucket = F.pmod(
        F.xxhash64("target", SALT_COLUMN),
        F.lit(max(1, math.ceil(num_edges / chunk_edges))),
    )
    return (
        salted.withColumn("area", bucket)
        .groupBy("area")
        .applyInArrow(label_chunks, _LOCAL_COMPONENT_SCHEMA)
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        table = pa.table(batch)
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and len(buffer):
        yield buffer


def _random_ranks(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Rank nodes by a seeded permutation of the bigint range that is consistent across tasks."""
    ranks = nodes.view(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        1 << 63, size=2, dtype=np.uint64
    ):
        ranks = ((ranks ^ (ranks >> 32)) + multiplier) * (multiplier | 1)
    return ranks.view(np.int64)


def _min_connected_index(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while not np.array_equal(left := roots[sources], right := roots[targets]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
