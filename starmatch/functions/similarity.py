"""Numerically stable similarity measures: floating-point error never determines a sign, a zero or a rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# At unit scale, absolute values below this are treated as floating-point error around an exact zero.
ZERO_TOLERANCE = 1e-12
RANKING_DECIMALS = 9


def snap_to_zero(value: Column, scale: Column | float = 1.0) -> Column:
    """Return exactly 0 where ``value`` is negligible relative to ``scale``, otherwise ``value``."""
    return F.when(F.abs(value) < scale * ZERO_TOLERANCE, 0.0).otherwise(value)


def scaled_deviation(stars: Column, count: Column, total: Column) -> Column:
    """Return the deviation of ``stars`` from the mean ``total / count``, multiplied by ``count``.

    The factor cancels out in a correlation. It avoids the division, so for whole and half stars, sums of these values
    are exact regardless of the order in which Spark adds them.
    """
    return snap_to_zero(stars * count - total, total)


def correlation(xy: Column, xx: Column, yy: Column) -> Column:
    """Return the Pearson correlation from sums of products of deviations, or null if either variance is zero."""
    coefficient = snap_to_zero(xy / F.sqrt(xx * yy))
    return F.when(
        xx * yy > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))
    )


def jaccard_similarity(
    intersection_size: Column, size_1: Column, size_2: Column
) -> Column:
    """Return the size of two sets' intersection divided by the size of their union."""
    return intersection_size / (size_1 + size_2 - intersection_size)


def rounded_score_desc(score: Column) -> Column:
    """Return a descending sort order on ``score`` rounded to nine decimals, so the next sort key breaks near-ties."""
    return F.rint(score * 10.0**RANKING_DECIMALS).desc()
