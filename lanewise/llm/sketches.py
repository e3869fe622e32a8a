"""Document fingerprints that tell how much of one text another holds, however unequal their lengths.

A fingerprint keeps every shingle hash below a fixed share of all hash values, so
it grows with its text, and the fingerprints of two texts hold the same sample of
the shingles that both have.  Those of parts merge into that of the whole.  The
smallest hash is kept in any case, so that short texts have one too.  Everything
here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a shingle, and one in how many hashes is kept.
WORDS, KEPT_OF = 5, 8
#: Hashes are signed, so the least of all is this one.
LEAST = -(1 << 63)
DIGITS = 16


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the whole ``text`` as ascending hashes in the column ``name``.

    Words are what white space (ASCII) parts, in lower case. A text of fewer words than a shingle is one
    shingle; a missing text, or one without words, has an empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = docs.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    at = F.col(f"`{name}`")
    whole = F.when(F.size(at) > 0, F.array(F.xxhash64(at))).otherwise(F.array().cast("array<bigint>"))
    shingles = F.transform(F.slice(at, 1, F.greatest(F.size(at) - WORDS + 1, F.lit(0))),
                           lambda h, i: F.xxhash64(h, *(F.get(at, i + k) for k in range(1, WORDS))))
    hashed = hashed.withColumn(name, F.when(F.size(at) < WORDS, whole).otherwise(shingles))
    return hashed.withColumn(name, kept(at))


def kept(hashes: Column) -> Column:
    """The hashes that a fingerprint keeps of ``hashes``, in order and once each."""
    below = F.filter(hashes, lambda h: h < LEAST + (1 << 64) // KEPT_OF)
    smallest = F.when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(F.array().cast("array<bigint>"))
    return F.array_sort(F.array_union(below, smallest))


def merged(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of all shingles of two texts together."""
    return kept(F.array_union(a, b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The estimated share of the smaller text's shingles that the other holds, from 0 to 1.

    Two empty fingerprints are alike, an empty one and another are not.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), DIGITS, "0")), ""))
