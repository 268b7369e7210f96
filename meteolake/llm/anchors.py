"""Minimizer-based text segmentation: identical windows get the same anchor at any position.

A window is any ``window_size`` consecutive bytes of a text. Its anchor is the hash of its
minimizer, the n-gram that ranks first in a fixed pseudorandom order. Adjacent windows usually share
an anchor, and a run of such windows forms a segment. Each window belongs to exactly one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from meteolake.llm import arrays

_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, offset in that text, window count and anchor.

    ``recurs`` indicates whether the minimizer occurs at multiple positions within one run of
    windows. If it does not, all windows in the run are distinct.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two possibly overlapping spans."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _minimizer_changes(
    data: np.ndarray, window_size: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows where the minimizer position changes."""
    chunk_results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_STEP):
        chunk = (
            data[start : start + _WINDOWS_PER_STEP + window_size - 1].astype(np.uint64)
            + 1
        )
        hashes = _sliding_reduce(
            chunk, anchor_bytes, lambda a, b: arrays.mix64(a) + 3 * b
        )
        sort_keys = arrays.mix64(hashes) & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_reduce(
            sort_keys, window_size - anchor_bytes + 1, np.minimum
        )
        window_starts = arrays.run_starts(min_keys)
        positions = (min_keys[window_starts] & _POSITION_MASK).view(np.int64)
        chunk_results.append(
            np.stack(
                [
                    start + window_starts,
                    start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    window_starts, positions, anchors = np.concatenate(chunk_results, axis=1)
    change_indices = arrays.run_starts(positions)
    return window_starts[change_indices], anchors[change_indices]


def segment_texts(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_bytes: int
) -> Segments:
    """Segment the texts in ``data``, which are delimited by consecutive ``offsets``."""
    change_offsets, anchors = _minimizer_changes(data, window_size, anchor_bytes)
    # Find spans of windows that share a minimizer, excluding windows that cross a text boundary.
    starts = np.union1d(change_offsets, offsets[:-1])
    text_ids = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_ids + 1] - window_size + 1
    )
    starts, text_ids, ends = (
        column[starts < ends] for column in (starts, text_ids, ends)
    )
    anchors = anchors[np.searchsorted(change_offsets, starts, "right") - 1]

    # Periodic text produces long runs with one anchor; split them at the normal maximum size.
    run_starts = arrays.run_starts(text_ids, anchors)
    span_counts = np.diff(run_starts, append=len(starts))
    run_sizes = ends[run_starts + span_counts - 1] - starts[run_starts]
    max_windows = window_size - anchor_bytes + 1
    run_ids, split_indices = arrays.enumerate_sizes(-(-run_sizes // max_windows))
    first_spans = run_starts[run_ids]
    return Segments(
        text=text_ids[first_spans],
        start=starts[first_spans]
        - offsets[text_ids[first_spans]]
        + split_indices * max_windows,
        windows=np.minimum(
            max_windows, run_sizes[run_ids] - split_indices * max_windows
        ),
        anchor=anchors[first_spans],
        recurs=span_counts[run_ids] > 1,
    )
