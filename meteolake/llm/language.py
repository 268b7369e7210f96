"""Language identification by kernel ridge regression with a string kernel.

Uses a blended spectrum kernel over presence bits: the number of character n-grams, of every length
up to a maximum, that two texts share, normalized so that self-similarity is 1. The
Nyström method restricts the solution to a combination of landmark texts, and each language is
fitted one-vs-rest. N-grams are hashed, so the model has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meteolake.llm import arrays
from meteolake.llm.texts import Columns, sanitize_text, with_computed_columns
from meteolake.llm.training import draw_sample
from meteolake.workspace import scratch_scope

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_TEXTS_PER_PRODUCT = 32
_CHARACTERS_PER_STEP = 1 << 16
_LETTER = regex.compile(r"\p{L}")


def presence_bits(text: str, max_n: int) -> np.ndarray:
    """Return a mask of the hashed n-grams, up to ``max_n`` characters, in the lowercased text."""
    padded = f" {text.lower()} ".replace("\n", " ")
    present = np.zeros(_FEATURES, bool)
    for start in range(0, len(padded), _CHARACTERS_PER_STEP):
        chunk = padded[start : start + _CHARACTERS_PER_STEP + max_n - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes = np.ones(len(code_points) + 1, np.uint64)
        for offset in range(min(max_n, len(code_points))):
            hashes = arrays.mix64(hashes[:-1] + code_points[offset:])
            present[(hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)] = True
    return present


def _feature_products(texts: list[str], max_n: int, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per feature."""
    products = []
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        bits = [
            presence_bits(text, max_n)
            for text in texts[start : start + _TEXTS_PER_PRODUCT]
        ]
        norms = np.sqrt([np.count_nonzero(row) for row in bits])
        products.append(np.array(bits, np.float32) @ matrix / norms[:, None])
    return np.concatenate(products)


def _landmark_matrix(packed_bits: np.ndarray) -> np.ndarray:
    """Unpack presence bits into a matrix with one L2-normalized column per landmark."""
    matrix = np.unpackbits(packed_bits, axis=1).astype(np.float32)
    matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
    return matrix.T


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` is the landmark matrix times the landmarks' coefficients.

    Precomputing this product gives the same scores as evaluating the kernel against every landmark,
    and makes prediction cost independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_ngram: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language, ``lang_pred``, and its ``score``, clipped to [0, 1].

        Uses the full ``text`` and no other column. Text that is null or has no letters gets ``und``
        with score 0, as does all text if the model has no languages. Ties are broken
        alphabetically. Rows are scored independently; existing output columns are replaced.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred STRING, score DOUBLE"
        return with_computed_columns(
            docs, sanitize_text(), lambda texts: model_bc.value.judge(texts), schema
        )

    def judge(self, texts: pa.Array) -> Columns:
        """Compute the output columns of :meth:`predict` for a batch of texts."""
        strings = texts.to_pylist()
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(strings),
                "score": np.zeros(len(strings)),
            }
        scores = _feature_products(strings, self.longest_ngram, self.weights)
        has_letter = np.array([_LETTER.search(text) is not None for text in strings])
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        }


def _choose_landmarks(sample: DataFrame, per_language: int, max_n: int) -> np.ndarray:
    """Return the packed presence bits of each language's first ``per_language`` sampled texts."""

    def pack_features(texts: pa.Array) -> Columns:
        return {
            "bits": [
                np.packbits(presence_bits(t, max_n)).tobytes() for t in texts.tolist()
            ]
        }

    landmarks = sample.filter(col("draw") <= per_language)
    with_bits = with_computed_columns(
        landmarks, col("text"), pack_features, "bits BINARY"
    )
    rows = sorted(with_bits.select("bits").collect())
    return np.array([np.frombuffer(row.bits, np.uint8) for row in rows])


def _normal_equations(
    sample: DataFrame, landmarks: np.ndarray, languages: tuple[str, ...], max_n: int
) -> np.ndarray:
    """Sum K'[K Y] across tasks, where K is the landmark kernel matrix and Y the one-hot labels."""
    landmarks_bc = sample.sparkSession.sparkContext.broadcast(landmarks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = _landmark_matrix(landmarks_bc.value)
        for batch in batches:
            kernel = _feature_products(batch["text"].to_pylist(), max_n, matrix)
            labels = batch["label"].to_numpy(zero_copy_only=False)
            targets = labels[:, None] == np.array(languages, object)
            sums = (kernel.T @ np.hstack([kernel, targets])).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partials = sample.mapInArrow(compute_partial_sums, "cell BIGINT, value DOUBLE")
    totals = (
        partials.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(len(landmarks), -1)


def fit(
    docs: DataFrame,
    per_language: int = 2000,
    n_landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model predicting ``lang`` from ``text`` on up to ``per_language`` docs per language.

    Rows with a null id, language or text are ignored. Each language gets at least two landmarks,
    provided it has that many texts.
    """
    labels = docs.filter("text IS NOT NULL").selectExpr("doc_id", "lang AS label")
    with scratch_scope(docs.sparkSession):
        sample = draw_sample(docs, labels, per_language)
        languages = tuple(sorted(sample.population))
        if not languages:
            return LanguageModel(
                (), np.zeros((_FEATURES, 0), np.float32), longest_ngram
            )
        landmarks = _choose_landmarks(
            sample.rows, max(2, n_landmarks // len(languages)), longest_ngram
        )
        sums = _normal_equations(sample.rows, landmarks, languages, longest_ngram)
    matrix = _landmark_matrix(landmarks)
    gram, moments = np.hsplit(sums, [len(landmarks)])
    # Landmarks may be near-duplicates; diagonal jitter keeps the system nonsingular.
    system = gram + ridge * (matrix.T @ matrix + 1e-3 * np.eye(len(landmarks)))
    weights = matrix @ np.linalg.solve(system, moments).astype(np.float32)
    # Quantize the weights so that float32 sums are exact and scores do not depend on batching.
    quant_step = 2.0 ** (math.frexp(np.abs(weights).sum(axis=0).max())[1] - 23)
    return LanguageModel(
        languages, np.rint(weights / quant_step) * quant_step, longest_ngram
    )
