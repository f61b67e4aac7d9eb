"""Bitmap filter for set similarity joins: a fixed-size bitmap per set prunes most dissimilar pairs cheaply.

Each member flips one bit. Shared members flip the same bits in both bitmaps, so the Hamming distance between two
bitmaps never exceeds the size of the sets' symmetric difference. See Sandes, Teodoro and Melo, Bitmap Filter: Speeding
up Exact Set Similarity Joins with Bitwise Operations, 2020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One column per 64-bit word. The bound is tight for sets with up to about half as many members as the bitmap has bits.
BITMAP_WORD_COLUMNS = ("bits_a", "bits_b", "bits_c", "bits_d")


def bitmap_aggregates(member_col: str) -> list[Column]:
    """Return one aggregate expression per bitmap word, computed over the distinct values in ``member_col``."""
    bit_position = (
        f"int(pmod(xxhash64(`{member_col}`), {64 * len(BITMAP_WORD_COLUMNS)}))"
    )
    return [
        F.expr(
            f"bit_xor(IF({bit_position} DIV 64 = {index}, shiftleft(1L, {bit_position} % 64), 0L))"
        ).alias(word)
        for index, word in enumerate(BITMAP_WORD_COLUMNS)
    ]


def bitmap_hamming_distance() -> Column:
    """Return the Hamming distance between the bitmaps suffixed ``_1`` and ``_2``.

    This is a lower bound on the size of the two sets' symmetric difference.
    """
    return F.expr(
        " + ".join(f"bit_count({word}_1 ^ {word}_2)" for word in BITMAP_WORD_COLUMNS)
    )
