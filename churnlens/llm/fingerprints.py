"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once.  The top bits of the hash choose one
of ``BINS`` bins, and a bin keeps the smallest hash that falls into it.  An
empty bin takes the value of another one that a fixed sequence of hashes of
its own number finds first (optimal densification), so two documents that
share their shingles agree in filled bins too.  Only the lowest ``BITS`` bits
of each bin are stored, packed into 64-bit words; :func:`likeness` corrects
for bins that agree by chance.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
BITS = 8
PROBES = 24
"""Bins that an empty bin tries one by one before it compares all filled ones."""

_REST = 64 - BIN_BITS
_LOW = (1 << _REST) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """Hashes of every run of ``words`` words; a shorter text is one run."""
    blanks = "\n\r\t "
    spaced = F.translate(F.btrim(text, F.lit(blanks)), blanks, " " * len(blanks))
    return _let(
        F.split(spaced, " "),
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (words - 1), F.lit(1))),
            lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, words))),
        ),
    )


def _smallest_per_bin(hashes: Column) -> Column:
    """The ``BINS`` smallest hashes by bin; an empty bin holds its upper end."""
    ends = F.transform(
        F.sequence(F.lit(-(BINS // 2)), F.lit(BINS // 2 - 1)),
        lambda b: F.shiftleft(b.cast("long"), _REST).bitwiseOR(F.lit(_LOW)),
    )
    return _let(
        F.sort_array(F.concat(hashes, ends)),
        lambda h: F.filter(
            h, lambda x, i: (i == 0) | (F.shiftright(x, _REST) != F.shiftright(F.get(h, i - 1), _REST))
        ),
    )


def _densified(smallest: Column) -> Column:
    """The low bits of each bin, empty bins filled from others."""
    low = F.transform(
        smallest,
        lambda x: F.when(x.bitwiseAND(F.lit(_LOW)) != _LOW, x.bitwiseAND(F.lit((1 << BITS) - 1))),
    )

    def filled(bins: Column) -> Column:
        numbered = F.filter(
            F.transform(bins, lambda v, j: F.struct(j.alias("bin"), v.alias("value"))),
            lambda b: b["value"].isNotNull(),
        )

        def value(full: Column) -> Column:
            def of(v: Column, i: Column) -> Column:
                tried = (F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES))
                nearest = F.array_min(F.transform(full, lambda b: F.struct(F.xxhash64(i, b["bin"]), b["value"].alias("value"))))
                return F.coalesce(v, *tried, nearest["value"])

            return F.transform(bins, of)

        return _let(numbered, value)

    return _let(low, filled)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as an array of packed 64-bit words.

    Equal texts have equal fingerprints.  An empty text has the fingerprint
    of its one empty shingle; a NULL text gives NULL.
    """
    per_word = 64 // BITS
    return _let(
        _densified(_smallest_per_bin(shingle_hashes(text))),
        lambda bins: F.transform(
            F.sequence(F.lit(0), F.lit(BINS // per_word - 1)),
            lambda w: F.aggregate(
                F.slice(bins, w * per_word + 1, F.lit(per_word)),
                F.lit(0).cast("long"),
                lambda packed, v: F.shiftleft(packed, BITS).bitwiseOR(v),
            ),
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1.

    Bins that differ agree in their stored bits once in ``2**BITS`` times;
    the estimate takes that share off.
    """

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        any_bit = bits
        for k in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(bits, k))
        ones = sum(1 << k for k in range(0, 63, BITS))
        return F.bit_count(any_bit.bitwiseAND(F.lit(ones)))

    apart = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, d: n + d)
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (1 - apart / F.lit(float(BINS)) - chance) / (1 - chance))


def as_text(packed: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(packed, lambda w: F.lpad(F.hex(w), 16, "0")), "")
