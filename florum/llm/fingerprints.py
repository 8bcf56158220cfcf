"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph hashes to a wide vector and the fingerprint is the sum of these vectors modulo
powers of two.  The order of paragraphs therefore does not matter, and a paragraph is inserted
into or deleted from a fingerprint by adding or subtracting its own, without the text.

The vector has two parts: full-width lanes, hashed from whole paragraphs, which tell different
texts apart, and 120 narrow lanes that count set bits in the hashes of the paragraphs' clauses
(between sentence marks and commas), three packed into each 64-bit number.  The narrow lanes of
two texts correlate as far as the texts share clauses, which gives a likeness.

Defined cases: null equals the empty text; both hold no clause.  Two texts without a
clause are alike (1.0); one without any is unlike every other (0.0).  Lanes wrap around at
2^20 clauses, which leaves equality intact and blurs the likeness of such texts only.
Everything is a column expression: there is no grouping, so no row can be a hot one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLAUSE_END = r"[\n.,;:!?|]+"
MODULUS_MASK = (1 << 60) - 1        # sums are taken modulo 2^60
LANE_BITS, LANES_PER_WORD = 20, 3
LANE_MASK = (1 << LANE_BITS) - 1
SPREAD = sum(1 << (LANE_BITS * i) for i in range(LANES_PER_WORD))
SHIFTS = 20                         # 20 shifts x 3 lanes = 60 lanes from each hash
EXACT, HASHES = 2, 2                # full-width sums; hashes that feed the narrow lanes
WIDTH = 1 + EXACT + HASHES * SHIFTS  # the first number counts the clauses


def _sum(values: Column, word) -> Column:
    """The sum of ``word(v)`` over an array, modulo 2^60; no step can overflow."""
    return F.aggregate(values, F.lit(0).cast("bigint"),
                       lambda total, v: (total + word(v)).bitwiseAND(F.lit(MODULUS_MASK)))


def _hashed(clauses: Column, seed: int) -> Column:
    return F.transform(clauses, lambda c: F.xxhash64(c, F.lit(seed)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as ``array<bigint>`` of :data:`WIDTH` numbers."""
    clauses = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), CLAUSE_END), lambda c: F.trim(c)), lambda c: c != "")
    hashes = [_hashed(clauses, seed) for seed in range(HASHES)]
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.trim(p) != "")

    def sums(a: Column) -> Column:
        full = [_sum(a[f"p{k}"], lambda h: h.bitwiseAND(F.lit(MODULUS_MASK))) for k in range(EXACT)]
        lanes = [_sum(a[f"h{k}"], lambda h, s=s: F.shiftrightunsigned(h, s).bitwiseAND(F.lit(SPREAD)))
                 for k in range(HASHES) for s in range(SHIFTS)]
        return F.array(F.size(a["h0"]).cast("bigint"), *full, *lanes)

    # A one-element array holds the hashes, so that they are computed once for all sums.
    held = F.array(F.struct(*(h.alias(f"h{k}") for k, h in enumerate(hashes)),
                            *(_hashed(paragraphs, HASHES + k).alias(f"p{k}") for k in range(EXACT))))
    return F.element_at(F.transform(held, sums), 1)


def insert(whole: Column, part: Column) -> Column:
    """The fingerprint after clauses with fingerprint ``part`` are added."""
    return F.zip_with(whole, part, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def delete(whole: Column, part: Column) -> Column:
    """The fingerprint after clauses with fingerprint ``part`` are taken out."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def as_hex(fp: Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers."""
    return F.array_join(F.transform(fp, F.hex), "-")


def _centred(fp: Column) -> Column:
    """The narrow lanes as signed counts: set bits minus unset bits."""
    words = F.slice(fp, 2 + EXACT, HASHES * SHIFTS)
    return F.flatten(F.transform(words, lambda w: F.array(*(
        F.shiftrightunsigned(w, LANE_BITS * i).bitwiseAND(F.lit(LANE_MASK)).cast("double") * 2
        - F.element_at(fp, 1).cast("double") for i in range(LANES_PER_WORD)))))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, v: total + v)


def likeness(a: Column, b: Column) -> Column:
    """Share of clauses two texts have in common, estimated from their fingerprints (0 to 1)."""
    held = F.array(F.struct(_centred(a).alias("a"), _centred(b).alias("b")))
    cosine = F.element_at(F.transform(held, lambda x: _dot(x["a"], x["b"]) / F.nullif(
        F.sqrt(_dot(x["a"], x["a"]) * _dot(x["b"], x["b"])), F.lit(0.0))), 1)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))
