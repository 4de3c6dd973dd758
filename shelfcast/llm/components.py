"""Distributed connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from shelfcast.operators.joins import HotKeys
from shelfcast.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a component ``label`` for every ``node`` in the edge list (``a``, ``b``).

    Edges are partitioned evenly regardless of node degree, and each task contracts its partition to
    star graphs. Every node is then merged into its lowest-ranked star centre, and the remaining edges
    connect the merged nodes. Ranks are rehashed on each iteration, so even a long path shrinks by a
    constant factor per iteration. Every step is materialized as a table.
    """
    edges = materialize(edges.select("a", "b").filter("a != b"))
    label_maps = []
    while n_edges := edges.count():
        ranks = [
            xxhash64(lit(len(label_maps)), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ]
        partitioned = edges.repartition(math.ceil(n_edges / edges_per_task)).select(
            "a", "b", *ranks
        )
        stars = materialize(
            partitioned.mapInArrow(
                _contract_to_stars, "node long, centre long, rank long"
            )
        )
        label_map = materialize(
            stars.groupBy("node").agg(min_by("centre", "rank").alias("label"))
        )
        star_edges = stars.join(label_map, "node").select(
            col("label").alias("a"), col("centre").alias("node")
        )
        joined = _attach_labels(materialize(star_edges.distinct()), label_map).filter(
            "a != label"
        )
        endpoints = least("a", "label").alias("a"), greatest("a", "label").alias("b")
        edges = materialize(joined.select(*endpoints).distinct())
        label_maps.append(label_map)

    labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        relabelled = _attach_labels(label_map.toDF("member", "node"), labels)
        labels = materialize(relabelled.select(col("member").alias("node"), "label"))
    return labels


def _attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join ``labels`` on ``node``, defaulting a missing label to the node itself."""
    joined = HotKeys.of(df, ["node"]).join(df, labels, "left")
    return joined.withColumn("label", coalesce("label", "node"))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (all_batches := list(batches)):
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
    )
    # A seeded hash of a single long is injective, so a rank uniquely identifies its node.
    ranks, first_indices, endpoints = np.unique(
        np.append(rank_a, rank_b), return_index=True, return_inverse=True
    )
    nodes = np.append(a, b)[first_indices]
    centres = find_local_components(len(ranks), *np.split(endpoints, 2))
    yield pa.record_batch(
        {"node": nodes, "centre": nodes[centres], "rank": ranks[centres]}
    )


def find_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its component, within one task."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots
