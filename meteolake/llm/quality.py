"""A k-nearest-neighbours classifier for document quality.

Texts are converted to hashed term vectors and reduced to a few dimensions with latent semantic
analysis (LSA). The labelled sample's vectors are broadcast, and documents are compared with all of
them in blocks by exact cosine similarity. Scoring is a single pass and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meteolake.llm import arrays
from meteolake.llm.texts import (
    Columns,
    Words,
    unflatten_bytes,
    flatten_bytes,
    hash_strings,
    sanitize_text,
    with_computed_columns,
)
from meteolake.llm.training import draw_sample
from meteolake.workspace import scratch_scope

# Sizes of the term vector's segments: hashed words, hashed word shapes and trigram repetition counts.
_WORD_TERMS = 1536
_SHAPE_TERMS = 508
_REPEAT_TERMS = 4
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS
_TEXTS_PER_BLOCK = 512
# Weight votes by cosine similarity to this power, so one close neighbour outweighs several distant ones.
_SHARPNESS = 8

_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


def _word_shapes(words: pa.Array) -> pa.Array:
    """Map words to character classes and collapse runs, so ``Hello!!`` becomes ``Aa!``."""
    data, offsets = flatten_bytes(words)
    char_classes = _BYTE_CLASSES[data]
    run_starts = arrays.run_starts(
        char_classes, np.repeat(np.arange(len(words)), np.diff(offsets))
    )
    return unflatten_bytes(
        char_classes[run_starts], np.searchsorted(run_starts, offsets)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return an L2-normalized vector of square-root term counts for each text.

    Structure is a stronger signal of low quality than vocabulary, so the features also include word
    shapes and how often each word trigram occurs in the text.
    """
    words = Words.of(texts)

    def count_terms(
        text_idx: np.ndarray, term_idx: np.ndarray, num_terms: int, weights=None
    ) -> np.ndarray:
        return np.bincount(
            text_idx * num_terms + term_idx, weights, len(texts) * num_terms
        ).reshape(-1, num_terms)

    def hash_features(vocabulary: pa.Array, num_terms: int) -> np.ndarray:
        return count_terms(
            words.text,
            (hash_strings(vocabulary) % num_terms).astype(int)[words.entry],
            num_terms,
        )

    text_idx, trigram_hashes = words.phrase_hashes(3)
    keys = np.sort(text_idx << 40 | (trigram_hashes >> np.uint64(24)).astype(np.int64))
    run_starts = arrays.run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    repeats = count_terms(
        keys[run_starts] >> 40,
        counts.clip(max=_REPEAT_TERMS) - 1,
        _REPEAT_TERMS,
        counts,
    )
    hashed = [
        hash_features(words.vocabulary, _WORD_TERMS),
        hash_features(_word_shapes(words.vocabulary), _SHAPE_TERMS),
    ]
    return _normalize_rows(np.sqrt(np.hstack([*hashed, repeats])))


def _latent_axes(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_TERMS, dimensions + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(vectors.T @ (vectors @ basis)).Q
    rotation = np.linalg.svd(vectors @ basis, full_matrices=False).Vh
    return (basis @ rotation[:dimensions].T).astype(np.float64)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the LSA axes plus each training example's unit vector, label and sample weight."""

    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` to ``docs``: the weighted fraction of nearest neighbours labelled high quality.

        The full ``text`` is the only input. Examples tied with the k-th neighbour also vote. Text that
        is null or has no words scores 0. Text with no similar examples scores 0.5, including when the
        training set is empty. Rows are scored independently, and any existing ``score`` is replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            starts = range(0, len(texts), _TEXTS_PER_BLOCK)
            block_scores = [
                broadcast_model.value.vote(texts[start : start + _TEXTS_PER_BLOCK])
                for start in starts
            ]
            return {"score": np.concatenate(block_scores)}

        return with_computed_columns(docs, sanitize_text(), score_batch, "score DOUBLE")

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score one block of texts by weighted nearest-neighbour voting."""
        vectors = term_vectors(texts)
        scores = np.where(vectors.any(axis=1), 0.5, 0.0)
        if not len(self.labels):
            return scores
        similarities = _normalize_rows(vectors @ self.axes) @ self.examples.T
        kth = -min(self.neighbours, len(self.labels))
        threshold = np.partition(similarities, kth, axis=1)[:, [kth]]
        text_idx, example_idx = np.nonzero(
            similarities >= (threshold - 1e-12).clip(min=1e-6)
        )
        votes = (
            similarities[text_idx, example_idx] ** _SHARPNESS
            * self.weights[example_idx]
        )
        positive_votes = np.bincount(
            text_idx, votes * self.labels[example_idx], len(texts)
        )
        total_votes = np.bincount(text_idx, votes, len(texts))
        return np.divide(
            positive_votes, total_votes, out=scores, where=total_votes > 0
        ).round(9)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 2048,
    dimensions: int = 64,
    neighbours: int = 10,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``), where 1 is high quality and 0 is low quality.

    At most ``per_label`` documents are sampled per class, which bounds the data collected to the
    driver (8 KB per document) and broadcast. Votes are reweighted to match the original class
    distribution. Other label values are ignored.
    """

    def vectorize_batch(texts: pa.Array) -> Columns:
        return {
            "terms": [row.tobytes() for row in term_vectors(texts).astype(np.float32)]
        }

    with scratch_scope(docs.sparkSession):
        sample = draw_sample(docs, labels.filter("label IN (0, 1)"), per_label)
        vectorized = with_computed_columns(
            sample.rows, col("text"), vectorize_batch, "terms BINARY"
        )
        examples = sorted(vectorized.select("label", "draw", "terms").collect())
    vectors = np.frombuffer(
        b"".join(row.terms for row in examples), np.float32
    ).reshape(-1, _TERMS)
    axes = _latent_axes(vectors, dimensions)
    return QualityModel(
        axes=axes,
        examples=_normalize_rows(vectors @ axes),
        labels=np.array([row.label for row in examples], float),
        weights=np.array([sample.weight(row.label) for row in examples]),
        neighbours=neighbours,
    )
