"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.joins import Lookup
from stormledger.workspace import materialize

EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a ``component``, identified by a member ID.

    Edges are range-partitioned by ID into partitions of bounded size, which spreads a high-degree
    node's edges over many tasks. Each task contracts its partition to one root per local component.
    A node in several partitions links their roots; these links form a smaller graph that is solved
    recursively. Roots are chosen by a different hash at each level, so even a long chain shrinks
    by a steady factor.
    """
    edges = materialize(edges.filter("a <> b").select("a", "b").distinct())
    return _label_components(edges, edges.count(), level=0)


def with_component_totals(
    nodes: DataFrame, key: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component ``aggregates`` to each node; an isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", key)
    members = materialize(
        nodes.join(labels, key, "left").withColumn(
            "component", F.coalesce("component", key)
        )
    )
    totals = Lookup.of(members.groupBy("component").agg(*aggregates))
    return totals.join_to(members, ["component"], "inner").drop("component")


def _label_components(edges: DataFrame, edge_count: int, level: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    # A node has one row per edge partition that contains it, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy("root")
    num_partitions = math.ceil(edge_count / EDGES_PER_TASK)
    partitioned_df = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_roots = materialize(
        partitioned_df.selectExpr(
            "a",
            "b",
            *(f"xxhash64({level}, {column}) AS {column}_hash" for column in "ab"),
        )
        .mapInArrow(_make_root_finder(), f"node {node_type}, root {node_type}")
        .withColumn("component", F.first("root").over(node_window))
        .withColumn("sighting", F.row_number().over(node_window))
    )
    labels = local_roots.filter("sighting = 1").select("node", "component")
    root_edges = local_roots.filter("root <> component").selectExpr(
        "root AS a", "component AS b"
    )
    root_edge_count = root_edges.count()
    if root_edge_count == 0:
        return labels
    root_labels = _label_components(
        root_edges.distinct(), root_edge_count, level + 1
    ).toDF("component", "merged")
    relabelled_df = Lookup.of(root_labels).join_to(labels, ["component"])
    return relabelled_df.selectExpr("node", "coalesce(merged, component) AS component")


def _make_root_finder() -> Callable:
    """Build a self-contained ``mapInArrow`` function, so executors do not need this package."""

    def find_roots(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batch_iter)
        if not batches:
            return

        def concat_endpoints(suffix: str) -> pa.Array:
            return pa.concat_arrays(
                [batch[column + suffix] for column in "ab" for batch in batches]
            )

        # Assign node indices in hash order.
        endpoints = concat_endpoints("").dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = concat_endpoints("_hash").to_numpy()
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)

        # Union-find: link each root to its smallest neighbor and compress paths until no edge
        # connects two trees.
        parent = np.arange(len(hash_order))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    return find_roots
