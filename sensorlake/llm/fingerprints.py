"""Order-independent document fingerprints that can be updated in place.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each coordinate modulo a power of two.  Sums do
not depend on order, so texts with the same paragraphs have the same fingerprint,
and adding or removing a paragraph is adding or subtracting its own fingerprint.

The first coordinates sum hashes of whole paragraphs, punctuation included, and
tell different texts apart.  The others count, over the clauses of the
paragraphs, how often each bit of a hash is set.  Every count is an independent
random projection of the clauses, so two fingerprints tell how much of their
texts is the same.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLAUSE_BREAK = r"[.,;:!?|\n]+"
#: Coordinates are taken modulo 2^62, so that no sum of two overflows.
BITS = 62
MASK = (1 << BITS) - 1
PARAGRAPH_SUMS = 4
#: Two counters to a coordinate, each longer than any text has clauses.
COUNTER_BITS = BITS // 2
COUNTERS = (0, COUNTER_BITS)
ONES = sum(1 << c for c in COUNTERS)
HASHES = 2
WIDTH = HASHES * BITS


def _pieces(text: Column, separator: str) -> Column:
    return F.filter(F.transform(F.split(text, separator), lambda p: F.trim(p)), lambda p: p != "")


def _add(a: Column, b: Column) -> Column:
    return (a + b).bitwiseAND(F.lit(MASK))


def fingerprint(text: Column) -> Column:
    """array<long>: the number of clauses, the paragraph sums, then ``WIDTH`` packed counters.

    A null text counts as empty; blank text gives all zeros.
    """
    text = F.coalesce(text, F.lit(""))
    hashed = lambda pieces, n: F.transform(pieces, lambda p: F.struct(*[F.xxhash64(p, F.lit(seed)).alias(f"h{seed}") for seed in range(n)]))

    def total(hashes: Column, seed: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda t, h: _add(t, h[f"h{seed}"].bitwiseAND(F.lit(MASK))))

    def count(hashes: Column, seed: int, bit: int) -> Column:
        return F.aggregate(
            hashes, F.lit(0).cast("long"),
            lambda t, h: t + F.shiftrightunsigned(h[f"h{seed}"], bit).bitwiseAND(F.lit(ONES)),
        )

    # The outer transform hashes the text once rather than for every coordinate.
    both = F.struct(hashed(_pieces(text, "\n"), PARAGRAPH_SUMS).alias("paragraphs"), hashed(_pieces(text, CLAUSE_BREAK), HASHES).alias("clauses"))
    return F.transform(F.array(both), lambda b: F.array(
        F.size(b["clauses"]).cast("long"),
        *[total(b["paragraphs"], seed) for seed in range(PARAGRAPH_SUMS)],
        *[count(b["clauses"], seed, bit) for seed in range(HASHES) for bit in range(COUNTER_BITS)],
    ))[0]


def insert(document: Column, added: Column) -> Column:
    """The fingerprint after adding the paragraphs fingerprinted as ``added``."""
    return F.zip_with(document, added, _add)


def delete(document: Column, removed: Column) -> Column:
    return F.zip_with(document, removed, lambda a, b: (a - b).bitwiseAND(F.lit(MASK)))


def to_hex(document: Column) -> Column:
    return F.array_join(F.transform(document, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(first: Column, second: Column) -> Column:
    """Estimated share of all clauses that both texts have, from 0 to 1.

    Exactly 1 for equal fingerprints; otherwise the standard error is about
    one over the square root of ``WIDTH``.
    """
    def centred(document: Column) -> Column:
        packed = F.slice(document, 2 + PARAGRAPH_SUMS, F.size(document))
        return F.flatten(F.transform(packed, lambda x: F.array(*[
            (F.shiftrightunsigned(x, c).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1)) * 2 - document[0]).cast("double") for c in COUNTERS
        ])))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def share(s: Column) -> Column:
        common = dot(s["a"], s["b"])
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(common, dot(s["a"], s["a"]) + dot(s["b"], s["b"]) - common)))

    both = F.array(F.struct(centred(first).alias("a"), centred(second).alias("b")))
    return F.when(first == second, F.lit(1.0)).otherwise(F.coalesce(F.transform(both, share)[0], F.lit(0.0)))
