"""Word shingling and exact Jaccard comparison for a bounded number of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meteolake.llm import arrays
from meteolake.llm.partenum import Sets
from meteolake.llm.texts import Words

_CELLS_PER_PRODUCT = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return the 64-bit hashes of each text's distinct ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    text_idx, hashes = Words.of(pc.ascii_lower(texts)).phrase_hashes(width)
    for start, end in pairwise([*arrays.run_starts(text_idx).tolist(), len(text_idx)]):
        hashes[start:end].sort()
    distinct_idx = arrays.run_starts(text_idx, hashes)
    return Sets(
        hashes[distinct_idx], np.bincount(text_idx[distinct_idx], minlength=len(texts))
    )


def pairwise_similar(
    sets: Sets, left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of pairs with at least ``percent``% Jaccard similarity.

    Intersection sizes are computed by multiplying incidence matrices, restricted to features that
    occur in more than one set.
    """
    order = np.argsort(sets.features)
    doc_freq = np.diff(arrays.run_starts(sets.features[order]), append=len(order))
    rows = np.repeat(np.arange(len(sets.sizes)), sets.sizes)[order][
        np.repeat(doc_freq > 1, doc_freq)
    ]
    columns = arrays.enumerate_sizes(doc_freq[doc_freq > 1])[0]

    overlap = np.zeros((len(left), len(right)), np.int64)
    n_features = np.count_nonzero(doc_freq > 1)
    step = _CELLS_PER_PRODUCT // len(sets.sizes)
    for start in range(0, n_features, step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros(
            (len(sets.sizes), min(step, n_features - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return 100 * overlap >= percent * (
        sets.sizes[left, None] + sets.sizes[right] - overlap
    )
