"""The one-hash visitor bitmap offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_offset(user_id: Column, bits: int = 29, multiplier: int = 61) -> Column:
    """Bit offset of a visitor in a ``2**bits``-bit bitmap.

    The decimal text of the id, without sign, is folded as ``h = (h * multiplier + code(c)) mod 2**bits``
    starting from 0. Reducing at every step gives the same value as a wrapping 64-bit fold
    masked at the end, and cannot overflow. The count of distinct offsets is what a bitmap
    would report as set bits, computed with an ordinary distinct count instead of a
    ``2**bits``-bit structure per window.
    """
    modulus = 1 << bits
    chars = F.split(F.abs(user_id.cast("long")).cast("string"), "")  # one element per character
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(multiplier) + F.ascii(c).cast("long"), F.lit(modulus)),
    )
