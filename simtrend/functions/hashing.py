"""SimHash building blocks (Charikar, STOC 2002) as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNATURE_BITS = 60


def term_hash(term: Column) -> Column:
    """First 15 hex digits (60 bits) of the MD5 digest of the term's UTF-8 bytes."""
    return F.conv(F.substring(F.md5(term), 1, 15), 16, 10).cast("long")


def bit(value: Column, j: int) -> Column:
    """Bit ``j`` of a BIGINT (0 is the least significant)."""
    return F.shiftright(value, j).bitwiseAND(F.lit(1))


def signed_vote(h: Column, weight: Column, j: int) -> Column:
    """``weight`` when bit ``j`` of ``h`` is set, else ``-weight``."""
    return F.when(bit(h, j) == 1, weight).otherwise(-weight)


def assemble_signature(votes: list[Column]) -> Column:
    """BIGINT whose bit j is 1 exactly when vote j is positive."""
    parts = [F.when(v > 0, F.lit(1 << j)).otherwise(F.lit(0)).cast("long") for j, v in enumerate(votes)]
    return reduce(lambda a, b: a.bitwiseOR(b), parts)


def hamming(a: Column, b: Column) -> Column:
    """Number of differing bits between two signatures."""
    return F.bit_count(a.bitwiseXOR(b)).cast("int")


def band(value: Column, start: int, width: int) -> Column:
    """Bits ``start`` to ``start + width - 1`` of a signature, as a BIGINT."""
    return F.shiftright(value, start).bitwiseAND(F.lit((1 << width) - 1))


def band_layout(bits: int, bands: int) -> list[tuple[int, int]]:
    """Split ``bits`` into ``bands`` contiguous (start, width) ranges of near-equal width."""
    base, extra = divmod(bits, bands)
    layout, start = [], 0
    for i in range(bands):
        width = base + (1 if i < extra else 0)
        layout.append((start, width))
        start += width
    return layout
