"""Context-weighted toxicity scoring with a fuzzy lexicon that matches misspellings.

Every word is looked up by Levenshtein automata over the lexicon's trie (see ``lexicon``). A match
is weighted by its term and edit distance. The weight increases if the context addresses someone
directly, and decreases if the term is quoted or in reported speech. A logistic curve maps a
document's total to a score. Scoring is one pass with no shuffle; ``toxic_terms`` trains the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteolake.llm import arrays
from meteolake.llm.lexicon import FuzzyLexicon, allowed_edits, spellings
from meteolake.llm.texts import Columns, Words, sanitize_text, with_computed_columns

# Default match weights for edit distances 0, 1 and 2. Training on labelled documents adjusts them.
EDIT_WEIGHTS = (1.0, 0.7, 0.5)
# The logistic curve's intercept and its coefficients for log evidence and log word count.
# With these defaults, one directed insult or any two undirected ones score above 0.7.
DEFAULT_CURVE = (-4.0, 6.0, 0.0)

_CONTEXT_WORDS = 6
_ADDRESSED, _REPORTED, _QUOTED = 2.0, 0.5, 0.2
_CACHED_TOKENS, _CACHED_LETTERS = 1 << 17, 32
_TOKEN_FEATURE_DTYPE = np.dtype([("weight", "f8"), ("roles", "u1")])

# Second-person words, and words that introduce reported speech or a mention of a term, in
# English, French, German and Spanish.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself tu toi vous dich dir dein deine bist eres usted".split()
)
_REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quoted word term dit écrit mot terme sagte schrieb nannte wort begriff "
    "dijo escribió llamó palabra término".split()
)
_QUOTATION_MARKS = tuple("\"'«»‘’‚“”„")
_ADDRESSES, _REPORTS, _OPENS, _CLOSES = 1, 2, 4, 8


def _role_flags(token: str, variants: list[str]) -> int:
    """Return a token's role bitmask: direct address, reported speech, opening or closing quote."""
    return (
        _ADDRESSES * (not _SECOND_PERSON_WORDS.isdisjoint(variants))
        + _REPORTS * (not _REPORTED_SPEECH_WORDS.isdisjoint(variants))
        + _OPENS * token.lstrip("([").startswith(_QUOTATION_MARKS)
        + _CLOSES * token.rstrip(".,;:!?)]").endswith(_QUOTATION_MARKS)
    )


def _context_factors(
    words: Words, roles: np.ndarray, hit_idx: np.ndarray
) -> np.ndarray:
    """Return each hit's weight multiplier, based on its context window within the same text."""
    text_offsets = arrays.sizes_to_offsets(words.per_text)
    text_idx = words.text[hit_idx]
    window_start = np.maximum(hit_idx - _CONTEXT_WORDS, text_offsets[text_idx])
    window_end = np.minimum(hit_idx + _CONTEXT_WORDS, text_offsets[text_idx + 1] - 1)

    def find_positions(role: int) -> np.ndarray:
        return np.concatenate([[-1], np.flatnonzero(roles & role), [len(roles)]])

    def find_last(role: int, up_to: np.ndarray) -> np.ndarray:
        positions = find_positions(role)
        return positions[np.searchsorted(positions, up_to, "right") - 1]

    quote_start = find_last(_OPENS, hit_idx)
    is_quote_open = (quote_start >= window_start) & (
        quote_start > find_last(_CLOSES, hit_idx - 1)
    )
    is_quoted = is_quote_open & (find_last(_CLOSES, window_end) >= hit_idx)
    is_reported = find_last(_REPORTS, hit_idx) >= window_start
    is_addressed = find_last(_ADDRESSES, window_end) >= window_start
    return np.select(
        [is_quoted, is_reported, is_addressed], [_QUOTED, _REPORTED, _ADDRESSED], 1.0
    )


class _TokenFeatureCache(dict[str, tuple[float, int]]):
    """Bounded cache of token weights and roles. Never evicts, as frequent tokens appear early."""

    def __init__(self, weights: Mapping[tuple[str, int], float]) -> None:
        super().__init__()
        self._weights = weights
        self._lexicon = FuzzyLexicon({term for term, _ in weights})

    def __missing__(self, token: str) -> tuple[float, int]:
        variants, weight = spellings(token), 0.0
        for variant in variants:
            for match in self._lexicon.matches(variant).items():
                weight = max(weight, self._weights.get(match, 0.0))
        features = weight, _role_flags(token, variants)
        if len(self) < _CACHED_TOKENS and len(token) <= _CACHED_LETTERS:
            self[token] = features
        return features


def curve_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the logistic curve's design matrix: intercept, log evidence and log word count."""
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words / 100)]
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer with a weight per (term, edit distance) and logistic curve coefficients."""

    weights: Mapping[tuple[str, int], float]
    curve: tuple[float, float, float] = DEFAULT_CURVE

    @classmethod
    def from_terms(cls, terms: Iterable[str]) -> ToxicityModel:
        """Build a model with default weights from lower-case words and stems such as ``idiot*``."""
        return cls(
            {
                (t, n): EDIT_WEIGHTS[n]
                for t in terms
                for n in range(allowed_edits(t) + 1)
            }
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 to ``docs``, with its inputs ``evidence`` and ``n_words``.

        Uses the full ``text`` and no other column. A word that matches several terms counts once,
        with the highest weight. Null texts, empty texts and texts without evidence score 0. Rows
        are scored independently; existing columns with the three output names are replaced.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            ToxicityModel(self.weights, self.curve)
        )
        schema = "score DOUBLE, evidence DOUBLE, n_words BIGINT"
        return with_computed_columns(
            docs, sanitize_text(), lambda texts: model_bc.value.judge(texts), schema
        )

    @cached_property
    def _meanings(self) -> _TokenFeatureCache:
        return _TokenFeatureCache(self.weights)

    def judge(self, texts: pa.Array) -> Columns:
        """Compute the output columns of :meth:`score` for a batch of texts."""
        words = Words.of(texts)
        tokens = words.vocabulary.to_numpy(zero_copy_only=False)
        features = np.fromiter(
            map(self._meanings.__getitem__, tokens), _TOKEN_FEATURE_DTYPE
        )
        hit_idx = np.flatnonzero((features["weight"] > 0)[words.entry])
        factors = _context_factors(words, features["roles"][words.entry], hit_idx)
        weights = features["weight"][words.entry[hit_idx]] * factors
        evidence = np.bincount(words.text[hit_idx], weights, len(texts)).astype(float)
        score = logistic(
            (curve_features(evidence, words.per_text) * self.curve).sum(axis=1)
        )
        return {
            "score": score * (evidence > 0),
            "evidence": evidence,
            "n_words": words.per_text,
        }
