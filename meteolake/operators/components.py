"""Connected components by iterative partition-local graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meteolake import session
from meteolake.workspace import materialize, materialize_measured


def _local_roots(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node ID connected to it within each partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not chunks:
            return
        nodes, endpoints = np.unique(
            np.concatenate(chunks, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return edges.mapInArrow(contract, "node BIGINT, component BIGINT")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge with its ``component``, the smallest connected node ID.

    ``input_edges`` must have two bigint columns and no self-loops. Edges are range-partitioned so
    that each partition fits in one task. Each task contracts its local components, and only edges
    between those components carry over to the next iteration. If neighbours have similar IDs, as
    grid cells do, almost everything merges in the first iteration regardless of path length.
    """
    max_rows_per_task = session.rows_per_task(input_edges.sparkSession)
    edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    parent_mappings = []
    while True:
        edges, num_edges = materialize_measured(edges, "edges", count("*"))
        num_tasks = max(1, math.ceil(num_edges / max_rows_per_task))
        # All edges from a node to smaller IDs share a partition, so every iteration removes nodes.
        partitioned = (
            edges.repartitionByRange(num_tasks, "high")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        labels = materialize(_local_roots(partitioned), "roots")
        if num_tasks == 1:
            break
        parents = labels.groupBy("node").agg(F.min("component").alias("parent"))
        parent_mappings.append(parents)
        conflicting_labels = labels.join(parents, "node").filter("component != parent")
        edges = conflicting_labels.selectExpr(
            "component AS high", "parent AS low"
        ).distinct()

    for parents in reversed(parent_mappings):
        joined = parents.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, parent) AS component")
    return labels
