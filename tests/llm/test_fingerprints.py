"""Tests for Order MinHash: parity with a pure-Python reference and sensitivity to edits."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from meteolake.llm import fingerprints
from meteolake.llm.fingerprints import OrderMinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    random_text,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

HASH_MASK = 2**64 - 2**32


def chained_hash(*parts: bytes) -> int:
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed & HASH_MASK


def reference_tuples(text: str, scheme: OrderMinHash) -> list[tuple[int, ...]]:
    tokens = [token.encode() for token in re.findall(scheme.unit, text)]
    kmer_counts = Counter()
    hashes = []
    for end in range(len(tokens)):
        kmer = chained_hash(*tokens[max(0, end - scheme.k + 1) : end + 1][::-1])
        hashes.append(
            chained_hash(
                kmer.to_bytes(8, "little"), kmer_counts[kmer].to_bytes(4, "little")
            )
        )
        kmer_counts[kmer] += 1
    tuples = []
    for permutation in range(scheme.size):
        offset = 2**63 + permutation * 2**64 // scheme.size
        ranked = sorted(
            range(len(hashes)), key=lambda pos: (hashes[pos] - offset) % 2**64
        )
        tuples.append(
            tuple(hashes[pos] for pos in sorted(ranked[: scheme.tuple_length]))
        )
    return tuples


def similarity_to_first(spark, texts, scheme=OrderMinHash(size=256)):
    first, *others = collect_sorted_by_id(
        fingerprints.fingerprint(make_documents(spark, texts), scheme)
    )
    pairs = [(first["signature"], other["signature"]) for other in others]
    df = spark.createDataFrame(pairs, "a ARRAY<INT>, b ARRAY<INT>")
    return [
        value
        for (value,) in df.select(
            fingerprints.signature_similarity(df.a, df.b)
        ).collect()
    ]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(16, 3, 4, fingerprints.CHARACTER_PATTERN)]
)
def test_signature_values_map_one_to_one_to_reference_tuples(spark, scheme):
    rng = random.Random(0)
    original = random_text(rng, 80, ["ba", "ke"])
    texts = [
        apply_random_edits(rng, original, num_edits) for num_edits in range(30)
    ] + ["ha " * 40, "東京 と 京都 " * 9]
    rows = collect_sorted_by_id(
        fingerprints.fingerprint(make_documents(spark, texts), scheme)
    )
    hashes = [value for row in rows for value in row["signature"]]
    tuples = [
        kmer_tuple for text in texts for kmer_tuple in reference_tuples(text, scheme)
    ]
    assert (
        len(set(zip(hashes, tuples, strict=True)))
        == len(set(hashes))
        == len(set(tuples))
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    original = random_text(rng, 2000)
    similarities = similarity_to_first(
        spark, [apply_random_edits(rng, original, n) for n in (0, 0, 40, 200, 800)]
    )
    assert (
        1 == similarities[0] > similarities[1] > similarities[2] > similarities[3] > 0
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    lines = [random_text(random.Random(n), 50) for n in range(40)]
    texts = [" ".join(lines), " ".join(lines[20:] + lines[:20]), " ".join(lines * 2)]
    assert similarity_to_first(spark, texts) == pytest.approx([0.5, 0.25], abs=0.12)


def test_fingerprint_handles_edge_cases_and_long_shared_prefixes(spark):
    rng = random.Random(2)
    prefix = random_text(rng, 100_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prefix, f"{prefix} {random_text(rng, 20_000)}"]),
        (4, "x"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        make_documents_from_rows(spark, rows), "signature fingerprint"
    )
    actual = collect_sorted_by_id(fingerprints.fingerprint(docs))
    pairs = {((row["text"] or "").strip(), row["fingerprint"]) for row in actual}
    assert len(actual) == len(rows)
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert all(re.fullmatch("[0-9a-f]{512}", fingerprint) for _, fingerprint in pairs)


def test_fingerprint_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    plan = get_physical_plan(
        fingerprints.fingerprint(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert fingerprints.fingerprint(make_documents(spark, [])).collect() == []
