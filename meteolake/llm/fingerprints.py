"""Order MinHash fingerprints (Marçais et al., 2019), using only built-in Spark functions.

Each k-mer is tagged with its occurrence index, so repeats are counted. For each of several
permutations, the smallest tagged k-mers are selected, sorted by position in the text, and hashed
as a tuple. Two signatures match at an index only if the texts share those k-mers in the same order,
so similarity decreases with edit distance, even when passages are only reordered.

The permutations are rotations of one hash ring: the smallest k-mers under a rotation are those that
follow its starting point. Each rotation is a uniformly random permutation, and all of them share a
single sort. All work is done per row, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Tokens for k-mers: words, with long words split and each East Asian character as its own token.
WORD_PATTERN = r"[^\s⺀-鿿]{1,16}|\S"
CHARACTER_PATTERN = r"(?s)."

# Pack a k-mer into one bigint (hash high, position low), because numeric arrays sort fastest.
_POSITION_MASK = (1 << 32) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _hash_part(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _position_part(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of ``sorted_array`` that are less than ``value``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = log2(F.size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), advance)


def _hash_with_occurrence_index(kmers: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence index, the number of equal k-mers before it."""

    def is_repeat(index: Column) -> Column:
        return _hash_part(kmers[index]).eqNullSafe(_hash_part(get(kmers, index - 1)))

    def rehash_all(run_starts: Column) -> Column:
        def rehash_kmer(kmer: Column, index: Column) -> Column:
            run_offset = index - run_starts[count_below(run_starts, index) - 1]
            occurrence = when(is_repeat(index), run_offset).otherwise(0)
            return _hash_part(xxhash64(_hash_part(kmer), occurrence)) + _position_part(
                kmer
            )

        return transform(kmers, rehash_kmer)

    indexes = sequence(lit(0), F.size(kmers) - 1)
    return _let(F.filter(indexes, lambda index: ~is_repeat(index)), rehash_all)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``size`` tuples, each containing ``tuple_length`` k-mers.

    A k-mer is ``k`` consecutive tokens, and a token is a match of the regex ``unit``.
    """

    size: int = 64
    tuple_length: int = 2
    k: int = 2
    unit: str = WORD_PATTERN

    def signature(self, text: Column) -> Column:
        """Return the signature of the full text as an int array of ``size`` tuple hashes.

        Null or blank text is treated as one empty token. The leading k-mers of a text are shorter
        than the rest, and k-mers are repeated if there are too few to fill a tuple.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.unit), 0)
        kmers = sort_array(_let(tokens, self._kmers))
        return _let(
            sort_array(_let(kmers, _hash_with_occurrence_index)), self._tuple_hashes
        )

    def _kmers(self, tokens: Column) -> Column:
        def pack_kmer(token: Column, index: Column) -> Column:
            preceding = (get(tokens, index - offset) for offset in range(1, self.k))
            return _hash_part(xxhash64(token, *preceding)) + index

        placeholder = array(lit(0).cast("bigint"))
        return when(F.size(tokens) > 0, transform(tokens, pack_kmer)).otherwise(
            placeholder
        )

    def _tuple_hashes(self, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            smallest = (
                ring[(start + step) % F.size(ring)] for step in range(self.tuple_length)
            )
            by_position = (
                shiftleft(k, 32) + shiftrightunsigned(k, 32) for k in smallest
            )
            in_text_order = sort_array(array(*by_position))
            return F.hash(transform(in_text_order, lambda kmer: shiftleft(kmer, 32)))

        spacing = (1 << 32) // self.size << 32
        points = array(
            *(lit(i * spacing - (1 << 63)).cast("bigint") for i in range(self.size))
        )
        return transform(
            transform(points, lambda point: count_below(ring, point)), hash_tuple
        )


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as lowercase hexadecimal, with eight digits per tuple."""
    unsigned = transform(signature, lambda value: F.hex(value.bitwiseAND(0xFFFFFFFF)))
    return lower(
        array_join(transform(unsigned, lambda digits: lpad(digits, 8, "0")), "")
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of positions, from 0 to 1, at which two signatures match."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return F.size(matches) / F.size(left)


def fingerprint(docs: DataFrame, scheme: OrderMinHash = OrderMinHash()) -> DataFrame:
    """Add the ``signature`` of each row's full ``text`` and its hex encoding, ``fingerprint``.

    Identical texts get identical fingerprints; null, empty and blank texts all share one. Rows are
    processed independently, so duplicates and nulls in other columns are preserved. Existing
    columns with either name are replaced.
    """
    with_signature = docs.withColumn("signature", scheme.signature(col("text")))
    return with_signature.withColumn("fingerprint", signature_to_hex(col("signature")))
