"""Incremental paragraph-level text fingerprints, using only built-in functions.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo 2^32
(Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). It depends on how often each
paragraph occurs but not on their order, and an update only needs to hash the paragraphs that changed.

The leading lanes hold hash bits and determine equality. In each remaining lane a paragraph contributes +1 or -1,
chosen by one of those bits, so their sums form a sketch for estimating the similarity of two texts.
The width protects against accidental collisions, not against collision attacks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    concat,
    conv,
    getbit,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from tunemart.functions.arrays import let
from tunemart.functions.numbers import ColumnOrName
from tunemart.llm.expressions import null_to_empty

HASH_LANES = 32
SKETCH_LANES = 96
MODULUS = 1 << 32
_LANE_DIGITS = 8
_LANES_PER_DIGEST = 16


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Compute ``fingerprint`` from each row's ``text`` without a shuffle. Other columns pass through."""
    return documents.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: ColumnOrName) -> Column:
    """Fingerprint a text of any length. Paragraphs are non-empty lines; null text or no paragraphs gives all zeros."""
    paragraphs = array_remove(split(null_to_empty(text), "\n"), "")
    zeros = array_repeat(lit(0).cast("long"), HASH_LANES + SKETCH_LANES)
    return aggregate(paragraphs, zeros, _add_paragraph, _reduce_modulo)


def insert(lanes: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` added."""
    return _reduce_modulo(
        zip_with(lanes, fingerprint(text), lambda current, added: current + added)
    )


def delete(lanes: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` removed."""
    return _reduce_modulo(
        zip_with(lanes, fingerprint(text), lambda current, removed: current - removed)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of paragraph counts to about 0.1. Equal fingerprints give exactly 1."""

    def dot(x: Column, y: Column) -> Column:
        sketches = (F.slice(lanes, HASH_LANES + 1, SKETCH_LANES) for lanes in (x, y))
        products = zip_with(*sketches, lambda a, b: _to_signed(a) * _to_signed(b))
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: ColumnOrName) -> Column:
    """Encode a fingerprint as a fixed-length lowercase hex string."""
    return lower(
        array_join(
            transform(lanes, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0")), ""
        )
    )


def _add_paragraph(sums: Column, paragraph: Column) -> Column:
    def parse_lanes(hex_digest: Column) -> Column:
        starts = lit(list(range(1, HASH_LANES * _LANE_DIGITS, _LANE_DIGITS)))
        chunks = transform(
            starts,
            lambda start: substring(hex_digest, start, _LANE_DIGITS).cast("string"),
        )
        return transform(chunks, lambda chunk: conv(chunk, 16, 10).cast("long"))

    def accumulate(hash_lanes: Column) -> Column:
        def lane_delta(i: Column) -> Column:
            bits = hash_lanes[i % HASH_LANES]
            is_set = getbit(bits, (i / HASH_LANES).cast("int")) == 1
            return when(i < HASH_LANES, bits).when(is_set, 1).otherwise(-1)

        return transform(sums, lambda total, i: total + lane_delta(i))

    digests = (
        sha2(concat(lit(f"{block}:"), paragraph), 512)
        for block in range(HASH_LANES // _LANES_PER_DIGEST)
    )
    return let(let(concat(*digests).cast("binary"), parse_lanes), accumulate)


def _reduce_modulo(sums: Column) -> Column:
    return transform(sums, lambda total: pmod(total, MODULUS))


def _to_signed(lane: Column) -> Column:
    return when(lane >= MODULUS // 2, lane - MODULUS).otherwise(lane).cast("double")
