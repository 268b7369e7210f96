"""PartEnum signatures for exact Jaccard similarity joins (Arasu, Ganti and Kaushik, 2006).

Similarly sized sets that meet the similarity threshold have a bounded Hamming distance. Features
are hash-partitioned into groups, and each group into parts. There are enough groups that at least
one contains at most one differing feature. Each leave-one-out subset of a group's parts produces a
signature, so both sets share the signature that omits the differing part.

Set sizes are bucketed into bands, each with its own group count. A pair is matched in the band of
its smaller set, so a set gets signatures for its own band and sometimes for the band below.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from meteolake.llm import arrays

_BAND_RATIO = 1.6
# Use more groups than the bound requires, so that a set can skip its most frequent signatures.
_SPARE_GROUPS = 1.15


class Sets(NamedTuple):
    """Sets of 64-bit features, stored as a flat array plus the size of each set."""

    features: np.ndarray
    sizes: np.ndarray


class Signatures(NamedTuple):
    """Signature ``values``, with one row per group and one column per omitted part.

    ``entry`` maps each row to a (set, band) pair. For each entry, ``owner`` is the set index and
    ``differences`` is the maximum Hamming distance to a matching set in that band.
    """

    values: np.ndarray
    entry: np.ndarray
    owner: np.ndarray
    differences: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the set index for each element of the flattened ``values``."""
        return np.repeat(self.owner[self.entry], self.values.shape[1])


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for pairs with a Jaccard similarity of at least ``percent`` percent."""

    percent: int
    parts: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.parts >= 2):
            raise ValueError(
                "the similarity is 1 to 100 percent, and a group has 2 or more parts"
            )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 40:
            upper_bounds.append(
                math.ceil((upper_bounds[-1] + 1) * max(_BAND_RATIO, 100 / self.percent))
            )
        return np.array(upper_bounds)

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def signatures(self, sets: Sets) -> Signatures:
        """Compute all signatures for the non-empty sets."""
        own_band = np.searchsorted(self._band_tops, sets.sizes)
        lowest_band = np.searchsorted(
            self._band_tops, -(-sets.sizes * self.percent // 100)
        )
        set_idx, band_offset = arrays.enumerate_sizes(
            (own_band - lowest_band + 1) * (sets.sizes > 0)
        )
        size = sets.sizes[set_idx]
        band = own_band[set_idx] - band_offset
        upper_bound = self._band_tops[band]
        max_band_distance = self._differences(
            upper_bound, 100 * upper_bound // self.percent
        )
        group_counts = (
            np.ceil(_SPARE_GROUPS * (max_band_distance + 1) / 2).astype(np.int64) + 1
        )

        # Hash each part as the sum of its feature hashes, so omitting a part is a subtraction.
        entry_idx, feature_idx = arrays.enumerate_sizes(size)
        features = sets.features[
            arrays.sizes_to_offsets(sets.sizes)[set_idx][entry_idx] + feature_idx
        ]
        part_idx = (features >> np.uint64(33)).view(np.int64) * (
            group_counts * self.parts
        )[entry_idx] >> 31
        part_sums = np.zeros((group_counts.sum(), self.parts), np.uint64)
        part_offsets = arrays.sizes_to_offsets(group_counts * self.parts)
        np.add.at(
            part_sums.reshape(-1),
            part_offsets[entry_idx] + part_idx,
            arrays.mix64(features),
        )
        subset_sums = part_sums.sum(axis=1, keepdims=True) - part_sums

        entry_idx, group_idx = arrays.enumerate_sizes(group_counts)
        slots = (band[entry_idx] << 40 | group_idx * self.parts)[:, None] + np.arange(
            self.parts
        )
        values = subset_sums + arrays.mix64(arrays.mix64(slots.view(np.uint64)))
        max_match_size = np.where(band_offset, upper_bound, 100 * size // self.percent)
        max_distances = self._differences(size, max_match_size)
        return Signatures(values.view(np.int64), entry_idx, set_idx, max_distances)


def select_signatures(signatures: Signatures, frequency: np.ndarray) -> np.ndarray:
    """Select enough signatures to find every match, and return their indices in the flattened values.

    ``frequency`` ranks each signature consistently across sets, and is 0 for signatures unique to one
    set. As in prefix filtering, each entry selects its rarest signatures until mismatching all of
    them would exceed its maximum Hamming distance. It takes one differing feature to mismatch some
    of a group's signatures and two to mismatch all. Two matching sets therefore both select their
    rarest shared signature. Unique signatures count towards the distance but are not returned, so a
    set with enough of them selects none.
    """
    num_groups, num_parts = signatures.values.shape
    shared_idx = np.flatnonzero(frequency)
    entry_idx = signatures.entry[shared_idx // num_parts]
    shared_idx = shared_idx[
        np.lexsort(
            (
                signatures.values.reshape(-1)[shared_idx],
                frequency[shared_idx],
                entry_idx,
            )
        )
    ]
    group_idx = shared_idx // num_parts

    shared_counts = np.bincount(group_idx, minlength=num_groups)
    unique_counts = num_parts - shared_counts
    rank_in_group = unique_counts[group_idx]
    rank_in_group[np.argsort(group_idx, kind="stable")] += arrays.enumerate_sizes(
        shared_counts
    )[1]
    gain = (rank_in_group == 0).astype(np.int64) + (rank_in_group == num_parts - 1)

    num_entries = len(signatures.owner)
    base_distance = np.bincount(
        signatures.entry,
        (unique_counts > 0) * 1 + (unique_counts == num_parts),
        num_entries,
    )
    gain_offsets = arrays.sizes_to_offsets(
        np.bincount(entry_idx, gain, num_entries).astype(np.int64)
    )
    prefix_distance = (
        base_distance[entry_idx] + np.cumsum(gain) - gain - gain_offsets[entry_idx]
    )
    return shared_idx[prefix_distance <= signatures.differences[entry_idx]]
