"""A forest of random-projection trees over a bounded number of vectors."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np

_NUM_PROBES = 32
# Offset splits by this fraction of the vector norm so rounding cannot separate identical vectors.
_SPLIT_EPSILON = 1e-12


def nearest_rows(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray, count: int):
    """Return the ``count`` rows nearest to ``query`` and their exact distances.

    ``rows`` holds the candidate row indexes in ascending order.
    """
    diffs = vectors[rows] - query
    distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    if len(rows) > count:
        within_cutoff = distances <= np.partition(distances, count - 1)[count - 1]
        rows = rows[within_cutoff]
        distances = distances[within_cutoff]
    order = np.argsort(distances, kind="stable")[:count]
    return rows[order], distances[order]


class Forest:
    """Trees that recursively split vectors by projection onto the line through two random ones.

    Splitting at the median keeps the trees balanced, even with duplicate vectors. Each tree is thus
    stored as an array: node n has children 2n and 2n + 1, and nodes from ``_leaves`` on are leaves.
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> None:
        self.vectors = vectors
        self._random = np.random.default_rng(seed)
        self._leaves = 1 << max(0, math.ceil(math.log2(len(vectors) / leaf_size)))
        self._normals = np.zeros((trees, self._leaves, vectors.shape[1]))
        self._cuts = np.zeros((trees, self._leaves))
        self._leaf_rows = [self._grow(tree) for tree in range(trees)]

    def _grow(self, tree: int) -> list[np.ndarray]:
        node_rows = {1: np.arange(len(self.vectors))}
        for node in range(1, self._leaves):
            rows = node_rows.pop(node)
            first, second = self.vectors[self._random.choice(rows, 2)]
            normal = first - second
            if not normal.any():
                normal = self._random.standard_normal(len(normal))
            normal /= np.linalg.norm(normal)
            projections = self.vectors[rows] @ normal
            order = np.argsort(projections, kind="stable")
            mid = len(rows) // 2
            self._normals[tree, node] = normal
            tolerance = _SPLIT_EPSILON * np.linalg.norm(self.vectors[rows[order[mid]]])
            self._cuts[tree, node] = (
                projections[order[[mid - 1, mid]]].mean() + tolerance
            )
            node_rows[2 * node], node_rows[2 * node + 1] = (
                rows[order[:mid]],
                rows[order[mid:]],
            )
        return list(node_rows.values())

    def leaves_of(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        """Return the zero-based leaf index in ``tree`` for each vector, indexed or not."""
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self._leaves.bit_length() - 1):
            projections = np.einsum("ij,ij->i", self._normals[tree, nodes], vectors)
            nodes = 2 * nodes + (projections > self._cuts[tree, nodes])
        return nodes - self._leaves

    def route(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield all (tree, leaf) pairs in best-first order, using one shared priority queue.

        A node's priority is the sum of the squared distances from the query to the hyperplanes that
        separate it from the node.
        """
        queue = [(0.0, tree, 1) for tree in range(len(self._leaf_rows))]
        while queue:
            penalty, tree, node = heapq.heappop(queue)
            while node < self._leaves:
                margin = float(
                    self._normals[tree, node] @ query - self._cuts[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (penalty + margin * margin, tree, node ^ 1))
            yield tree, node - self._leaves

    def _leaves_by_promise(self, query: np.ndarray) -> Iterator[np.ndarray]:
        return (self._leaf_rows[tree][leaf] for tree, leaf in self.route(query))

    def search(
        self, query: np.ndarray, count: int, leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest rows and distances in the top ``leaves``, with exact reranking."""
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[
            np.concatenate(list(islice(self._leaves_by_promise(query), leaves)))
        ] = True
        return nearest_rows(self.vectors, np.flatnonzero(is_candidate), query, count)

    def leaves_for_recall(self, count: int, recall: float) -> int:
        """Estimate the leaves needed to reach ``recall``, by brute force on sampled vectors."""
        all_rows = np.arange(len(self.vectors))
        required_visits = [1]
        for probe in self._random.permutation(all_rows)[:_NUM_PROBES]:
            query = self.vectors[probe]
            missing = np.zeros(len(all_rows), bool)
            nearest, _ = nearest_rows(
                self.vectors, np.delete(all_rows, probe), query, count
            )
            missing[nearest] = True
            expected_len = len(required_visits) + np.count_nonzero(missing)
            for n_visited, rows in enumerate(self._leaves_by_promise(query), 1):
                required_visits += [n_visited] * np.count_nonzero(missing[rows])
                missing[rows] = False
                if len(required_visits) == expected_len:
                    break
        return max(
            2 * len(self._leaf_rows), math.ceil(np.quantile(required_visits, recall))
        )
