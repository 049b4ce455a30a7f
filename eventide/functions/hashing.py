"""Hash offsets for bitmap-based distinct counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The visitor hash: h starts at 0 and, for every character c of the decimal text of
# the id, becomes h * 61 + code(c), kept within 29 bits.
OFFSET_SEED = 61
OFFSET_BITS = 29


def offset_hash(col: Column, seed: int = OFFSET_SEED, bits: int = OFFSET_BITS) -> Column:
    """Polynomial string hash of ``col``'s text, reduced modulo ``2**bits`` at every
    step (so it never overflows a BIGINT). Null stays null."""
    modulus = F.lit(1 << bits).cast("long")
    text = col.cast("string")
    chars = F.split(text, "")
    return F.when(
        text.isNotNull(),
        F.aggregate(
            F.filter(chars, lambda c: F.length(c) > 0),
            F.lit(0).cast("long"),
            lambda h, c: F.pmod(h * F.lit(seed) + F.ascii(c).cast("long"), modulus),
        ),
    )


def bitmap_distinct_parts(offset: Column) -> tuple[Column, Column]:
    """``(bucket, position)`` of a non-negative offset for Spark's bitmap aggregates.

    Offsets are shifted by one because the bitmap functions number positive values
    from 1; every offset then maps to exactly one bit of one 32,768-bit bucket.
    """
    shifted = offset + F.lit(1)
    return F.bitmap_bucket_number(shifted), F.bitmap_bit_position(shifted)
