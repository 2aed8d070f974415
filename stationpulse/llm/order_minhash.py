"""Fingerprints of texts that follow their edit distance (Order MinHash).

A plain MinHash ignores the order of a text's parts. Here each value of the
fingerprint comes from the few k-mers that come first under one permutation,
taken in the order in which they stand in the text. A k-mer that occurs again
counts as another one, by its occurrence number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationpulse.llm.expressions import let

#: A run of letters and signs of up to 16 characters, or one character of a script written without spaces.
TOKEN = r"[^\s⺀-퟿]{1,16}|[⺀-퟿]"
KMER_TOKENS = 3
VALUES = 64
HEX_DIGITS = 4
#: Bits of a sorting key that hold the place in the text; 38 bits above them hold a hash.
PLACE_BITS = 25


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``VALUES`` hexadecimal numbers of
    ``HEX_DIGITS`` digits.

    K-mers are runs of three tokens; a shorter text is one k-mer. Each value
    belongs to one rotation of the k-mers' hash order and hashes the two k-mers
    that come first in it, in text order. Equal texts have equal fingerprints;
    a null text counts as empty, and all texts without a token are alike.
    """
    tokens = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))
    return let(let(let(tokens, _kmers), _numbered), _values)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal values in two fingerprints, from 0 to 1."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(VALUES - 1)), lambda i: (
        F.substring(one, i * HEX_DIGITS + 1, F.lit(HEX_DIGITS)) == F.substring(other, i * HEX_DIGITS + 1, F.lit(HEX_DIGITS))))
    return F.size(equal) / F.lit(float(VALUES))


def _key(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hashed, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(place.cast("long"))


def _hash_of(key: Column) -> Column:
    return F.shiftright(key, PLACE_BITS)


def _place_of(key: Column) -> Column:
    return key.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _kmers(tokens: Column) -> Column:
    """The k-mers as sorting keys, sorted: equal ones stand together in text order."""
    count = F.greatest(F.size(tokens) - (KMER_TOKENS - 1), F.lit(1))
    return F.sort_array(F.transform(F.slice(tokens, F.lit(1), count), lambda token, i: _key(
        F.xxhash64(token, *(F.get(tokens, i + k) for k in range(1, KMER_TOKENS))), i)))


def _steps(keys: Column) -> Column:
    """Powers of two up to the number of keys, the largest first."""
    return F.filter(F.array(*(F.lit(1 << k) for k in reversed(range(PLACE_BITS)))), lambda step: step <= F.size(keys))


def _numbered(keys: Column) -> Column:
    """Sorted keys whose hashes also cover the k-mers' occurrence numbers."""
    def numbered(steps: Column) -> Column:
        def number(key: Column, i: Column) -> Column:
            equal = lambda back: F.get(keys, i - back).isNotNull() & (_hash_of(F.get(keys, i - back)) == _hash_of(key))
            earlier = F.aggregate(steps, F.lit(0), lambda n, step: F.when((i >= n + step) & equal(n + step), n + step).otherwise(n))
            return F.when((i > 0) & equal(F.lit(1)), earlier).otherwise(0)

        return F.sort_array(F.transform(keys, lambda key, i: _key(F.xxhash64(_hash_of(key), number(key, i)), _place_of(key))))

    return let(_steps(keys), numbered)


def _values(keys: Column) -> Column:
    """One value for each of the rotations that begin at evenly spaced hashes."""
    count = F.size(keys)

    def value(begin: Column, steps: Column) -> Column:
        below = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
            (n + step <= count) & (F.get(keys, n + step - 1) < begin), n + step).otherwise(n))
        return let(below, lambda n: let(F.get(keys, n % count), lambda a: let(F.get(keys, (n + 1) % count), lambda b: F.when(
            _place_of(a) <= _place_of(b), F.xxhash64(_hash_of(a), _hash_of(b))).otherwise(F.xxhash64(_hash_of(b), _hash_of(a))))))

    begins = F.array(*(F.lit(k * ((1 << 63) // VALUES)) for k in range(VALUES)))
    digits = lambda hashed: F.lpad(F.hex(F.shiftrightunsigned(hashed, 64 - 4 * HEX_DIGITS)), HEX_DIGITS, "0")
    return F.when(count == 0, F.lit("0" * (VALUES * HEX_DIGITS))).otherwise(
        let(_steps(keys), lambda steps: F.array_join(F.transform(begins, lambda begin: digits(value(begin, steps))), "")))
