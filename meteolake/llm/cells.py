"""Top level of the nearest-neighbour index: partitions vectors into cells and routes queries.

One random-projection tree is built on a bounded sample, and its leaves are the cells. Each row
belongs to one cell. A query visits cells in the order of the tree's priority queue. The number of
visits is calibrated by finding the exact neighbours of a few queries by brute force over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, xxhash64

from meteolake.llm.forest import Forest
from meteolake.llm.texts import CHUNK_BYTES, Columns, iter_chunks, with_computed_columns

# Fallback cell for all vectors whose dimension differs from the tree's.
_OTHER_CELL = -1
_SAMPLED_PER_CELL, _LEAST_PER_CELL = 256, 16
_NUM_PROBES = 128


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length embeddings to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _sample_vectors(
    df: DataFrame, dimensions: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``limit`` rows of the given dimension by id hash; return ids and vectors."""
    df = df.filter(col("dimensions") == dimensions)
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    # Pre-filter so that the tasks emit only about twice the limit in total.
    candidates = df.filter(sample_key * df.count() <= 2 * limit + 100)
    sample = candidates.orderBy(sample_key, "embedding").limit(limit).toArrow()
    return sample["vec_id"].to_numpy(), as_matrix(sample["embedding"], dimensions)


def _nearest_neighbour_cells(
    assigned: DataFrame, ids: np.ndarray, probes: np.ndarray, k: int
) -> DataFrame:
    """Find the ``cells`` of each probe's exact ``k`` nearest rows without shuffling vectors."""

    def partition_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dists, cells = np.full((len(ids), k), np.inf), np.zeros((len(ids), k), np.int32)
        for chunk in (
            part for batch in batches for part in iter_chunks(batch, CHUNK_BYTES)
        ):
            vectors = as_matrix(chunk["embedding"], probes.shape[1])
            # Squared distance minus the probe's squared norm, which does not affect the ranking.
            chunk_dists = (
                np.einsum("ij,ij->i", vectors, vectors) - 2 * probes @ vectors.T
            )
            chunk_dists[ids[:, None] == chunk["vec_id"].to_numpy()] = np.inf
            dists = np.hstack([dists, chunk_dists])
            cells = np.hstack(
                [cells, np.broadcast_to(chunk["cell"].to_numpy(), chunk_dists.shape)]
            )
            top_k = np.argpartition(dists, k - 1, axis=1)[:, :k]
            dists, cells = (
                np.take_along_axis(values, top_k, axis=1) for values in (dists, cells)
            )
        finite = np.nonzero(np.isfinite(dists))
        yield pa.record_batch(
            {"probe": finite[0], "gap": dists[finite], "cell": cells[finite]}
        )

    comparable = assigned.filter(col("cell") != _OTHER_CELL).select(
        "vec_id", "embedding", "cell"
    )
    candidates = comparable.mapInArrow(
        partition_top_k, "probe BIGINT, gap DOUBLE, cell INT"
    )
    rank = row_number().over(Window.partitionBy("probe").orderBy("gap", "cell"))
    nearest = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return nearest.groupBy("probe").agg(collect_list("cell").alias("cells"))


@dataclass(frozen=True)
class CellPartitioner:
    """Assigns vectors to cells using a broadcast tree.

    All input DataFrames must have ``vec_id``, ``embedding`` and ``dimensions`` columns.
    """

    tree: Broadcast[Forest]
    dimensions: int

    @classmethod
    def fit(
        cls, df: DataFrame, dimensions: int, n_cells: int, sample_bytes: int
    ) -> CellPartitioner:
        """Fit about ``n_cells`` balanced cells, or as many as ``sample_bytes`` of rows support."""
        limit = min(
            n_cells * _SAMPLED_PER_CELL,
            math.ceil(sample_bytes / (8 * dimensions + 128)),
        )
        _, sample = _sample_vectors(df, dimensions, limit)
        tree = Forest(
            sample, 1, max(_LEAST_PER_CELL, math.ceil(len(sample) / n_cells)), seed=0
        )
        return cls(df.sparkSession.sparkContext.broadcast(tree), dimensions)

    def place(self, df: DataFrame) -> DataFrame:
        """Add a ``cell`` column with each row's assigned cell."""

        def assign_cells(embeddings: pa.Array) -> Columns:
            dims_match = pc.list_value_length(embeddings).to_numpy() == self.dimensions
            vectors = as_matrix(embeddings.filter(dims_match), self.dimensions)
            cells = np.full(len(embeddings), _OTHER_CELL, np.int32)
            cells[dims_match] = self.tree.value.leaves_of(vectors, tree=0)
            return {"cell": cells}

        return with_computed_columns(df, col("embedding"), assign_cells, "cell INT")

    def _route(self, query: np.ndarray) -> Iterator[int]:
        if len(query) != self.dimensions:
            return iter([_OTHER_CELL])
        return (leaf for _, leaf in self.tree.value.route(query.astype(np.float64)))

    def visits_for_recall(
        self, assigned: DataFrame, queries: DataFrame, k: int, recall: float
    ) -> int:
        """Estimate how many cells a query must visit to reach the given ``recall`` at ``k``."""
        ids, probes = _sample_vectors(queries, self.dimensions, _NUM_PROBES)
        required_visits = [1]
        for probe, cells in _nearest_neighbour_cells(
            assigned, ids, probes, k
        ).collect():
            cell_ranks = {
                cell: rank for rank, cell in enumerate(self._route(probes[probe]), 1)
            }
            required_visits += map(cell_ranks.get, cells)
        return math.ceil(np.quantile(required_visits, recall))

    def plan_visits(
        self, assigned: DataFrame, queries: DataFrame, k: int, min_visits: int
    ) -> DataFrame:
        """Add a ``cells`` column listing the cells to search for each query.

        Takes the first ``min_visits`` cells, then adds more until they contain over ``k`` rows.
        """
        # Safe to collect: one row per cell, and the bounded sample limits the number of cells.
        cell_sizes = dict(assigned.groupBy("cell").count().collect())

        def select_cells(query: np.ndarray) -> list[int]:
            route = self._route(query)
            cells = list(islice(route, min_visits))
            n_rows = sum(cell_sizes.get(cell, 0) for cell in cells)
            while n_rows <= k and (cell := next(route, None)) is not None:
                cells.append(cell)
                n_rows += cell_sizes.get(cell, 0)
            return cells

        def plan_batch(embeddings: pa.Array) -> Columns:
            return {
                "cells": list(
                    map(select_cells, embeddings.to_numpy(zero_copy_only=False))
                )
            }

        return with_computed_columns(
            queries, col("embedding"), plan_batch, "cells ARRAY<INT>"
        )
