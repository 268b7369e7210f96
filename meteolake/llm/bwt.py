"""Longest common prefix (LCP) arrays, capped at a threshold, from the Burrows-Wheeler transform.

Implements the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). Blocks are treated as
cyclic, so they need no sentinel and may contain arbitrary bytes.
"""

from __future__ import annotations

import numpy as np

from meteolake.llm import arrays

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BLOCK_BYTES = 1 << 21


def suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``block``, comparing the first ``depth`` bytes of each suffix.

    Uses prefix doubling, packing as many ranks as fit into each sort key.
    """
    size = len(block)
    if size > MAX_BLOCK_BYTES:
        raise ValueError(f"a block of {size} bytes is too large to sort")
    position_bits = (size - 1).bit_length()
    order = positions = np.arange(size)
    ranks = block.astype(np.int64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        next_depth = min(depth, sorted_depth * ((63 - position_bits) // rank_bits))
        keys = ranks.copy()
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys <<= rank_bits
            keys |= np.roll(ranks, -min(offset, next_depth - sorted_depth))
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = keys & ((1 << position_bits) - 1)
        sorted_depth = next_depth
        if sorted_depth == depth:
            return order
        keys >>= position_bits
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        rank_bits = max(1, int(ranks[order[-1]]).bit_length())


class BackwardIndex:
    """Backward search over BWT runs: extends suffix array intervals one byte to the left."""

    def __init__(self, bwt: np.ndarray) -> None:
        size = len(bwt)
        rows_by_byte = np.argsort(bwt, kind="stable")
        # Last-to-first (LF) mapping: the row of the suffix that starts one byte earlier.
        self._earlier_row = np.empty(size, np.int32)
        self._earlier_row[rows_by_byte] = np.arange(size, dtype=np.int32)
        self._run_edges = np.append(arrays.run_starts(bwt), size)
        n_runs = len(self._run_edges) - 1
        self._run_of = np.repeat(
            np.arange(n_runs, dtype=np.int32), np.diff(self._run_edges)
        )

        run_bytes = bwt[self._run_edges[:-1]]
        runs_by_byte = np.argsort(run_bytes, kind="stable")
        same_byte = run_bytes[runs_by_byte[1:]] == run_bytes[runs_by_byte[:-1]]
        self._previous_alike = np.full(n_runs, -1)
        self._next_alike = np.full(n_runs, n_runs)
        self._previous_alike[runs_by_byte[1:][same_byte]] = runs_by_byte[:-1][same_byte]
        self._next_alike[runs_by_byte[:-1][same_byte]] = runs_by_byte[1:][same_byte]

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given the disjoint intervals of strings w, return those of every cw that occurs."""
        # Most intervals lie within one run, so their rows share a preceding byte and map together.
        multi_run = self._run_of.take(starts) != self._run_of.take(ends - 1)
        parts = self._split(starts[multi_run], ends[multi_run])
        starts = starts[~multi_run]
        ends = ends[~multi_run]
        mapped = self._earlier_row.take(starts)
        return np.concatenate([mapped, parts[0]]), np.concatenate(
            [mapped + ends - starts, parts[1]]
        )

    def _split(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one interval per preceding byte, from its first and last row in each interval."""
        first_runs = self._run_of[starts]
        last_runs = self._run_of[ends - 1]
        interval, run_offset = arrays.enumerate_sizes(last_runs - first_runs + 1)
        first_run = first_runs[interval]
        run = first_run + run_offset
        is_first = self._previous_alike[run] < first_run
        is_last = self._next_alike[run] > last_runs[interval]
        first_rows = np.maximum(self._run_edges[run], starts[interval])[is_first]
        last_rows = np.minimum(self._run_edges[run + 1], ends[interval])[is_last] - 1
        return (
            np.sort(self._earlier_row[first_rows]),
            np.sort(self._earlier_row[last_rows]) + 1,
        )


def lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each suffix array row's LCP length with the previous row, capped at ``threshold``.

    Level n of the breadth-first search holds intervals of strings of n + 1 bytes. The row after
    such an interval has an LCP of exactly n with the interval's last row, unless a lower level has
    already set that entry, in which case the interval is pruned. Each row is thus visited once.
    The suffixes behind ``bwt`` only need to be sorted to a depth of ``threshold``.
    """
    index = BackwardIndex(bwt)
    lcp = np.full(len(bwt) + 1, threshold, np.int32)
    lcp[[0, -1]] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for level in range(threshold):
        starts, ends = index.extend(starts, ends)
        unvisited = lcp.take(ends) == threshold
        starts, ends = starts[unvisited], ends[unvisited]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:-1]


def count_occurrences(
    block: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return the weighted occurrence count of the ``length``-byte substring at each position."""
    order = suffix_array(block, length)
    group_starts = np.flatnonzero(lcp_array(block[order - 1], length) < length)
    totals = np.empty_like(weights)
    group_sizes = np.diff(group_starts, append=len(block))
    totals[order] = np.repeat(
        np.add.reduceat(weights[order], group_starts), group_sizes
    )
    return totals
