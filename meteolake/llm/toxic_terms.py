"""Train a toxicity model on labelled documents: select terms, fit weights and the logistic curve."""

from __future__ import annotations

import math
import sys
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, length

from meteolake.llm import arrays, toxicity
from meteolake.llm.lexicon import STEM, FuzzyLexicon, spellings
from meteolake.llm.texts import Columns, Words, map_chunks
from meteolake.llm.toxicity import ToxicityModel
from meteolake.llm.training import LabelledSample, draw_sample, deduplicate_sample
from meteolake.workspace import materialize, scratch_scope

_STEM_LETTERS = range(4, 9)
# Maximum number of candidate terms held in memory at once; later passes fetch the rest.
_TERMS_PER_PASS = 1000
# Multiples of this step sum exactly, so term selection does not depend on summation order.
_HIT_QUANTUM = 2.0**-22
# Share of a term's hits in toxic documents that the likelihood-ratio test compares with chance.
_PRECISION = 0.95
# Minimum log-likelihood gain per term, to guard against false positives from multiple testing.
_MIN_GAIN = 8.0
# Long texts contain rare words by chance, so hits are down-weighted above this many distinct words.
_FULL_WEIGHT_WORDS = 150
_MAX_HITS_PER_TEXT = 2
# A document's weight ("say") decays by the first factor for each hit that a selected term explains.
# A term is only eligible if its ratio of weighted to unweighted support reaches the second value.
_SAY_LEFT, _LEAST_SAY = 0.75, 0.25
# Prior strength of a default weight, in labelled documents, and the minimum weight to retain.
_PRIOR_DOCUMENTS, _LEAST_WEIGHT = 2.0, 0.4
_CURVE_REGULARIZATION = 0.5


def _distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(words.text << 32 | words.entry)
    keys = keys[arrays.run_starts(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def _text_item_pairs(
    words: Words, entry_items: list[list[str]]
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Explode the items of each vocabulary entry over the distinct words of each text.

    Returns the text indices, the item indices and the item dictionary.
    """
    item_lists = pa.array(entry_items, pa.list_(pa.string()))
    items = item_lists.flatten().dictionary_encode()
    text_idx, entry_idx = _distinct_words(words)
    word_items = pa.ListArray.from_arrays(item_lists.offsets, items.indices).take(
        entry_idx
    )
    item_text_idx = text_idx[pc.list_parent_indices(word_items).to_numpy()]
    return item_text_idx, word_items.flatten().to_numpy(), items.dictionary


def _hit_weights(words: Words) -> np.ndarray:
    """Return the length-normalized weight of a single hit in each text."""
    distinct_counts = np.bincount(
        _distinct_words(words)[0], minlength=len(words.per_text)
    )
    return _FULL_WEIGHT_WORDS / distinct_counts.clip(min=_FULL_WEIGHT_WORDS)


def _quantize_hits(hits: np.ndarray) -> np.ndarray:
    return np.round(hits / _HIT_QUANTUM) * _HIT_QUANTUM


def _term_hits(texts: pa.Array) -> pa.Table:
    """Count length-normalized ``hits`` per ``text`` and candidate ``term`` (a word or a stem)."""
    words = Words.of(texts)
    tokens = words.vocabulary.to_numpy(zero_copy_only=False)
    text_idx, word_idx, variants = _text_item_pairs(words, list(map(spellings, tokens)))
    lengths = pc.utf8_length(variants).to_numpy()[word_idx]
    pair_tables = [pa.table({"text": text_idx, "term": variants.take(word_idx)})]
    for stem_length in _STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(variants, 0, stem_length), STEM, ""
        )
        has_stem = lengths >= stem_length
        pair_tables.append(
            pa.table(
                {"text": text_idx[has_stem], "term": stems.take(word_idx[has_stem])}
            )
        )
    by_pair = pa.concat_tables(pair_tables).group_by(
        ["text", "term"], use_threads=False
    )
    counts = by_pair.aggregate([([], "count_all")])
    hits = (
        counts["count_all"].to_numpy() * _hit_weights(words)[counts["text"].to_numpy()]
    )
    return counts.append_column(
        "hits", [_quantize_hits(hits.clip(max=_MAX_HITS_PER_TEXT))]
    )


def _hits_by_label(docs: pa.RecordBatch) -> Columns:
    term_hits = _term_hits(docs["text"])
    terms = term_hits["term"].combine_chunks().dictionary_encode()
    hits = term_hits["hits"].to_numpy()
    is_toxic = docs["label"].to_numpy()[term_hits["text"].to_numpy()]
    sum_by_term = partial(
        np.bincount, terms.indices.to_numpy(), minlength=len(terms.dictionary)
    )
    toxic_hits = sum_by_term(hits * is_toxic)
    return {
        "term": terms.dictionary,
        "toxic": toxic_hits,
        "clean": sum_by_term(hits) - toxic_hits,
    }


class _ResidualHits:
    """Hits not yet explained by a selected term, sorted by term, and document weights (``say``)."""

    def __init__(self, term_hits: pa.Table, say: np.ndarray) -> None:
        encoded_terms = term_hits["term"].combine_chunks().dictionary_encode()
        term_order = pc.sort_indices(encoded_terms.dictionary).to_numpy()
        term_idx = np.argsort(term_order)[encoded_terms.indices.to_numpy()]
        cell_order = np.argsort(term_idx)
        self.terms = encoded_terms.dictionary.take(term_order).to_pylist()
        self.column = term_idx[cell_order]
        self.text, self.hits = (
            term_hits[name].to_numpy()[cell_order] for name in ("text", "hits")
        )
        self.say = say
        self._offsets = arrays.sizes_to_offsets(np.bincount(term_idx))

    @classmethod
    def of(cls, texts: pa.Array, chosen: Sequence[str]) -> _ResidualHits:
        """Compute the residual hits in ``texts`` after applying the ``chosen`` terms in order."""
        residual = cls(_term_hits(texts), np.ones(len(texts)))
        for term in chosen:
            residual.explain(term)
        return residual

    def _cells(self, first: str, last: str) -> slice:
        start = bisect_left(self.terms, first)
        end = bisect_right(self.terms, last)
        return slice(self._offsets[start], self._offsets[end])

    def explain(self, term: str) -> None:
        """Subtract the hits of ``term`` and down-weight the documents that contain them."""
        term_cells = self._cells(term, term)
        if term_cells.start == term_cells.stop:
            return
        explained = np.bincount(
            self.text[term_cells], self.hits[term_cells], len(self.say)
        )
        self.say = self.say * _SAY_LEFT**explained
        # Avoid double counting: a word is attributed only to the first selected term it matches.
        prefix = term.removesuffix(STEM)
        overlaps = [
            self._cells(s, s)
            for s in {prefix[:n] + STEM for n in _STEM_LETTERS} - {term}
        ]
        overlaps.append(
            term_cells
            if term == prefix
            else self._cells(prefix, prefix + chr(sys.maxunicode))
        )
        for cells in overlaps:
            self.hits[cells] = (self.hits[cells] - explained[self.text[cells]]).clip(
                min=0
            )

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's support (total residual hits) and its document-weighted support."""
        sum_by_term = partial(np.bincount, self.column, minlength=len(self.terms))
        return sum_by_term(self.hits), sum_by_term(
            _quantize_hits(self.hits * self.say[self.text])
        )


def _residual_totals(chosen: Sequence[str], docs: pa.RecordBatch) -> Columns:
    residual = _ResidualHits.of(docs["text"], chosen)
    support, weighted_support = residual.totals()
    return {"term": residual.terms, "support": support, "heard": weighted_support}


def _residual_rows(
    chosen: Sequence[str], terms: pa.Array, docs: pa.RecordBatch
) -> Columns:
    residual = _ResidualHits.of(docs["text"], chosen)
    positions = pc.index_in(pa.array(residual.terms, pa.string()), terms)
    term_idx = positions.fill_null(-1).to_numpy()[residual.column]
    matrix = np.zeros((len(docs), len(terms)), np.float32)
    is_candidate = term_idx >= 0
    matrix[residual.text[is_candidate], term_idx[is_candidate]] = residual.hits[
        is_candidate
    ]
    return {"hits": [row.tobytes() for row in matrix], "say": residual.say}


def _choose_from_candidates(
    toxic: DataFrame, chosen: Sequence[str], top_terms: list[Row]
) -> Iterator[str]:
    """Greedily select from ``top_terms`` until a term outside the list could have a higher gain.

    Gains never increase, so the last gain in a full list is an upper bound for all terms outside it.
    """
    cutoff = (
        (-top_terms[-1].gain, top_terms[-1].term)
        if len(top_terms) == _TERMS_PER_PASS
        else (math.inf, "")
    )
    by_term = sorted(top_terms, key=lambda row: row.term)
    terms = pa.array([row.term for row in by_term])
    reward, cost = np.array([(row.worth, row.cost) for row in by_term]).T
    compute_residuals = partial(_residual_rows, chosen, terms)
    rows = map_chunks(toxic, compute_residuals, "hits BINARY, say DOUBLE").collect()
    hits = np.array([np.frombuffer(row.hits, np.float32) for row in rows])
    text_idx, term_idx = hits.nonzero()
    term_hits = pa.table(
        {
            "text": text_idx,
            "term": terms.take(term_idx),
            "hits": hits[text_idx, term_idx],
        }
    )
    residual = _ResidualHits(term_hits, np.array([row.say for row in rows]))

    term = top_terms[0].term
    while True:
        yield term
        residual.explain(term)
        support, weighted_support = residual.totals()
        eligible = (reward * support - cost >= _MIN_GAIN) & (
            weighted_support >= _LEAST_SAY * support
        )
        gain = np.where(eligible, reward * weighted_support - cost, -np.inf)
        term = residual.terms[gain.argmax()]
        if not eligible.any() or (-gain.max(), term) > cutoff:
            return


def _choose_terms(sample_df: DataFrame, toxic_rate: float) -> list[str]:
    """Greedily select the words and stems that explain the toxic documents, by likelihood ratio.

    Documents lose weight as selected terms explain them. Each pass re-ranks all terms by their
    residual gain, and passes repeat until no term is eligible.
    """
    reward = math.log(_PRECISION / toxic_rate)
    penalty = math.log((1 - toxic_rate) / (1 - _PRECISION))
    # Discount stems so that each must clearly outperform longer stems and the full word.
    discount = 0.7 * col("term").endswith(STEM).cast("int") / length("term")
    counts_df = map_chunks(
        sample_df, _hits_by_label, "term STRING, toxic DOUBLE, clean DOUBLE"
    )
    candidates_df = materialize(
        counts_df.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), (penalty * F.sum("clean")).alias("cost"))
        .withColumn("worth", reward * (1 - discount))
        .filter(expr("worth * toxic - cost") >= _MIN_GAIN),
        "terms",
    )

    toxic_df = sample_df.filter("label = 1")
    chosen = []
    while True:
        compute_totals = partial(_residual_totals, chosen)
        top_terms = (
            map_chunks(
                toxic_df, compute_totals, "term STRING, support DOUBLE, heard DOUBLE"
            )
            .groupBy("term")
            .agg(F.sum("support").alias("support"), F.sum("heard").alias("heard"))
            .join(candidates_df, "term")
            .filter(expr("worth * support - cost") >= _MIN_GAIN)
            .filter(col("heard") >= _LEAST_SAY * col("support"))
            .selectExpr("term", "worth", "cost", "worth * heard - cost AS gain")
            .orderBy(desc("gain"), "term")
            .take(_TERMS_PER_PASS)
        )
        if not top_terms:
            return chosen
        chosen = [*chosen, *_choose_from_candidates(toxic_df, chosen, top_terms)]


def _fit_match_weights(
    sample: LabelledSample, terms: Iterable[str], toxic_rate: float
) -> dict[tuple[str, int], float]:
    """Fit each match weight to its excess toxic rate over chance, using the default as a prior.

    This drops fuzzy matches that are ordinary words rather than misspellings of a term.
    """
    defaults = ToxicityModel.from_terms(terms).weights
    lexicon_terms = sorted({term for term, _ in defaults})

    def find_matches(docs: pa.RecordBatch) -> Columns:
        words = Words.of(docs["text"])
        lexicon = FuzzyLexicon(lexicon_terms)
        token_matches = [
            [
                f"{t} {n}"
                for word in spellings(token)
                for t, n in lexicon.matches(word).items()
            ]
            for token in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        text_idx, match_idx, match_keys = _text_item_pairs(words, token_matches)
        hits = _hit_weights(words)[text_idx]
        return {
            "match": match_keys.take(match_idx),
            "label": docs["label"].take(text_idx),
            "hits": hits,
        }

    matches_df = map_chunks(
        sample.rows, find_matches, "match STRING, label INT, hits DOUBLE"
    )
    totals = matches_df.groupBy("match", "label").sum("hits").collect()
    hit_counts = Counter({(match, label): hits for match, label, hits in totals})
    weights = {}
    for (term, edits), default in defaults.items():
        toxic_hits, clean_hits = (
            hit_counts[f"{term} {edits}", label] for label in (1, 0)
        )
        excess = toxic_hits - clean_hits * toxic_rate / (1 - toxic_rate)
        weight = (excess + _PRIOR_DOCUMENTS * default) / (
            toxic_hits + clean_hits + _PRIOR_DOCUMENTS
        )
        if weight >= _LEAST_WEIGHT:
            weights[term, edits] = min(weight, default)
    return weights


def _fit_curve(
    sample: LabelledSample, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit a logistic regression with damped Newton steps, regularized towards the default curve."""
    scored_df = (
        model.score(sample.rows)
        .filter("evidence > 0")
        .select("evidence", "n_words", "label")
    )
    evidence, n_words, labels = (
        np.array(sorted(scored_df.collect()), float).reshape(-1, 3).T
    )
    features = toxicity.curve_features(evidence, n_words)
    weights = np.where(labels == 1, 1.0, sample.weight(0) / sample.weight(1))
    coefs = prior = np.array(toxicity.DEFAULT_CURVE)
    for _ in range(100):
        probs = toxicity.logistic(features @ coefs)
        gradient = features.T @ (weights * (labels - probs)) - _CURVE_REGULARIZATION * (
            coefs - prior
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _CURVE_REGULARIZATION * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(1.0, np.abs(step).max())
    return tuple(coefs.tolist())


def fit(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    per_label: int = 4096,
) -> ToxicityModel:
    """Fit a toxicity model to ``labels`` (``doc_id``, ``label``), where 1 is toxic and 0 is clean.

    Samples at most ``per_label`` documents per class and removes near-duplicates. The lexicon holds
    ``known_terms`` plus the words and stems that separate the classes, with no size limit. Other
    labels are ignored; if either class is missing, the model contains only the known terms.
    """
    binary_labels_df = labels.filter("label IN (0, 1)").selectExpr(
        "doc_id", "CAST(label AS INT)"
    )
    with scratch_scope(docs.sparkSession):
        sample = draw_sample(docs, binary_labels_df, per_label)
        if len(sample.population) < 2:
            return ToxicityModel.from_terms(known_terms)
        sample = deduplicate_sample(sample)
        toxic_rate = min(sample.rows.agg(avg("label")).first()[0], 0.8)
        terms = [*known_terms, *_choose_terms(sample.rows, toxic_rate)]
        model = ToxicityModel(_fit_match_weights(sample, terms, toxic_rate))
        return ToxicityModel(model.weights, _fit_curve(sample, model))
