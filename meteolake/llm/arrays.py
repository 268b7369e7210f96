"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence sizes, return each element's sequence index and position in that sequence."""
    sequence_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - (np.cumsum(sizes) - sizes)[sequence_ids],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into consecutive batches, each smaller than ``limit`` excluding its last item."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with a bijective mixer that diffuses each input bit across the output."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed
