"""Document fingerprints: the lowest share of each text's shingle hashes.

A fingerprint keeps every hash of a five-word shingle below a fixed fraction of all hashes.  As the
fraction is the same for all texts, a short text's fingerprint is comparable with a part of a long
one's.  Texts with few shingles keep their lowest hashes beyond the fraction, so that they can be
compared as well; ``merged`` and ``likeness`` use only hashes that both fingerprints keep.  All work
is done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Share of all hashes that is kept.
FRACTION = 1 / 8

#: Hashes kept at least, if a text has as many shingles.
LEAST = 16

WORDS = 5

#: Signed hashes below this bound are the lowest ``FRACTION``.
BOUND = int(-(2**63) + FRACTION * 2**64)


def add_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the sorted hashes (array of long) that make up the text's fingerprint.

    Words are lower-cased and split at ASCII white space; a text with fewer than five words is
    one shingle.  NULL, empty and blank texts have an empty fingerprint.
    """
    hashed, all_hashes = f"_{name}_words", f"_{name}_all"
    blank = " \t\n\x0b\f\r"
    bare = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(blank))
    words = F.when(F.length(bare) == 0, F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))
    word = F.col(hashed)
    run = lambda h, i: F.xxhash64(h, *(F.get(word, i + k) for k in range(1, WORDS)))
    shingles = F.when(F.size(word) < WORDS, F.when(F.size(word) > 0, F.array(F.xxhash64(word))).otherwise(F.array().cast("array<bigint>"))).otherwise(
        F.slice(F.transform(word, run), F.lit(1), F.greatest(F.size(word) - WORDS + 1, F.lit(0)))
    )
    low = F.size(F.filter(all_hashes, lambda h: h < BOUND))
    return (
        texts.withColumn(hashed, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(all_hashes, F.sort_array(F.array_distinct(shingles)))
        .withColumn(name, F.slice(all_hashes, F.lit(1), F.greatest(low, F.lit(LEAST))))
        .drop(hashed, all_hashes)
    )


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _limit(a: str, b: str) -> Column:
    """The highest hash that both fingerprints are sure to keep."""
    top = lambda x: F.coalesce(F.element_at(x, -1), F.lit(BOUND))
    return F.greatest(F.lit(BOUND), F.least(top(F.col(a)), top(F.col(b))))


def merged(a: str, b: str) -> Column:
    """The fingerprint of two texts' shingles together, from the fingerprints of both.

    An empty fingerprint adds nothing to the other.
    """
    both = F.array_sort(F.array_union(a, b))
    limit = _limit(a, b)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), both).otherwise(F.filter(both, lambda h: h <= limit))


def likeness(a: str, b: str) -> Column:
    """Estimated share of the smaller text's shingles that the other contains, 0 to 1.

    Only hashes that both fingerprints would keep are compared.  Two empty fingerprints are alike
    (1.0), an empty and a filled one are not (0.0).
    """
    limit = _limit(a, b)
    within = lambda x: F.size(F.filter(x, lambda h: h <= limit))
    smaller = F.least(within(a), within(b))
    return (
        F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
        .when(smaller == 0, F.lit(0.0))
        .otherwise(F.least(F.size(F.array_intersect(a, b)) / smaller, F.lit(1.0)))
    )
