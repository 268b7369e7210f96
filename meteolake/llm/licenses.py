"""Detect license notices and SPDX tags in documents.

A single Aho-Corasick automaton matches all notice phrases and the SPDX tag in one pass over a
text's words, ignoring punctuation and line breaks. The expression after each tag is then evaluated
(see ``license_expressions``). The scan is a single pass over the rows and needs no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteolake.llm.license_expressions import (
    FAMILY_RESTRICTIONS,
    OTHER,
    Grant,
    RestrictionLevel,
    evaluate,
)
from meteolake.llm.texts import Columns, sanitize_text, with_computed_columns

# Maps phrases from common license notices to their license family.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "business source license": "busl",
    "server side public license": "sspl",
    "free and unencumbered software": "unlicense",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}

_TAG = "spdx license identifier"
_AFTER_TAG = re.compile(r"[ \t:=\"']*")
# Probability that a single match is a false positive.
_NOTICE_DOUBT, _TAG_DOUBT = 0.2, 0.01
_SCHEMA = (
    "n_words BIGINT, notices ARRAY<STRUCT<phrase: STRING, label: STRING, word: BIGINT>>,"
    " expressions ARRAY<STRING>, labels ARRAY<STRING>, terms STRING, score DOUBLE"
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_WORDS = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def _pad_words(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class LicenseScanner:
    """Aho-Corasick matcher for license notice phrases and SPDX tags."""

    def __init__(self, notices: Mapping[str, str]) -> None:
        self._labels = dict(notices)
        self._automaton = ahocorasick.Automaton()
        for phrase in [*notices, _TAG]:
            words = phrase.encode().translate(_TO_WORDS).split()
            if not words:
                raise ValueError(f"the notice phrase {phrase!r} has no word")
            self._automaton.add_word(_pad_words(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def _find(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Yield the start word index, exclusive end word index and phrase of each match."""
        padded_text = _pad_words(words)
        prev_offset = 0
        end_word = 0
        for end_offset, (phrase, num_words) in self._automaton.iter(padded_text):
            end_word += padded_text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            yield end_word - num_words, end_word, phrase

    def _notice_terms(
        self, notices: list[tuple[int, int, str]]
    ) -> Iterator[RestrictionLevel]:
        """Yield the restriction level of each notice that is not contained in a longer one."""
        max_end = 0
        for _, end, phrase in sorted(
            notices, key=lambda notice: (notice[0], -notice[1])
        ):
            if end > max_end:
                max_end = end
                yield FAMILY_RESTRICTIONS.get(
                    self._labels[phrase], RestrictionLevel.UNKNOWN
                )

    def scan(self, text: bytes) -> dict[str, Any]:
        """Return the license detection results for a single text."""
        normalized = text.translate(_TO_WORDS)
        words = normalized.split()
        matches = sorted(self._find(words))
        notices = [match for match in matches if match[2] != _TAG]
        tags = list(
            _parse_spdx_tags(
                text, normalized, [end for _, end, phrase in matches if phrase == _TAG]
            )
        )
        labels = {self._labels[phrase] for _, _, phrase in notices}
        # Open licenses also start with "all rights reserved", so it only counts without other notices.
        non_proprietary = [
            match for match in notices if self._labels[match[2]] != "proprietary"
        ]
        levels = [grant.terms for grant, _ in tags] or list(
            self._notice_terms(non_proprietary or notices)
        )
        return {
            "n_words": len(words),
            "notices": [
                (phrase, self._labels[phrase], start_word)
                for start_word, _, phrase in notices
            ],
            "expressions": [expression for _, expression in tags if expression],
            "labels": sorted(labels.union(*(grant.families for grant, _ in tags))),
            "terms": max(levels).name.lower() if levels else None,
            "score": 1 - _NOTICE_DOUBT ** len(notices) * _TAG_DOUBT ** len(tags),
        }


def _parse_spdx_tags(
    text: bytes, normalized: bytes, end_words: list[int]
) -> Iterator[tuple[Grant, str]]:
    """Yield the grant and expression text for each tag. Malformed expressions get level UNKNOWN."""
    if not end_words:
        return
    in_word = np.frombuffer(normalized + b" ", np.uint8) != ord(" ")
    end_offsets = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    decoded = text.decode("latin-1")
    for end_word in end_words:
        try:
            yield evaluate(
                decoded, _AFTER_TAG.match(decoded, end_offsets[end_word - 1]).end()
            )
        except ValueError:
            yield Grant(RestrictionLevel.UNKNOWN, frozenset([OTHER])), ""


def scan(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan the full ``text`` of each document and add license detection columns to ``docs``.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Matching is
    case-insensitive for ASCII only. These columns are added, replacing any with the same name:

    - ``n_words``: the word count;
    - ``notices``: every matched ``phrase``, including nested matches, with its ``label`` and the
      zero-based index of its first ``word``;
    - ``expressions``: the expressions that follow SPDX tags;
    - ``labels``: the sorted license families from both notices and expressions;
    - ``terms``: the strictest restriction level of the tags, falling back to the notices, or null;
    - ``score``: the confidence, from 0 to 1, that the text declares a license.

    Null text is treated as empty and has no matches. Rows are scanned independently, so duplicate
    rows and nulls in other columns pass through.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(notices)
    )

    def scan_batch(texts: pa.Array) -> Columns:
        rows = [broadcast_scanner.value.scan(text) for text in texts.to_pylist()]
        return {name: [row[name] for row in rows] for name in rows[0]}

    return with_computed_columns(
        docs, sanitize_text().cast("binary"), scan_batch, _SCHEMA
    )
