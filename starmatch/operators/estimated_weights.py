"""Estimate correlations from a sample of users, for pairs with enough common raters.

Two popular businesses may share few raters, so acceptance is based on the sample: an estimate is kept only if its
relative standard error is small, or if it is significantly negative, in which case the neighbor is dropped anyway. The
remaining pairs are retried with a larger sample, and any still unresolved are left for exact computation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.functions.similarity import correlation
from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.pearson import (
    ITEM_PAIR,
    compute_requested_sums,
    build_rating_entries,
    with_item_pair,
)
from starmatch.operators.ratings import BUSINESS, USER
from starmatch.plans.joins import suffix_columns
from starmatch.plans.settings import HUB_DEGREE
from starmatch.plans.staging import stage

# Relative standard error of a weight. Even with neighbors rated 1 and 5 stars, it shifts a prediction by only 0.035.
RELATIVE_ERROR = 0.03
# The sampling rate grows by this factor each round, up to a final rate of 1 / factor.
_SAMPLE_RATE_FACTOR = 8
_MIN_EFFECTIVE_SAMPLES = 500
_CONFIDENCE_Z_SCORE = 5


def estimate_pair_sums(
    matrix: RatingMatrix, requested_pairs: DataFrame, relative_error: float
) -> DataFrame | None:
    """Estimate correlation sums for the ``requested_pairs`` that sampling can resolve; None if no pair is large enough.

    Users are sampled by ID hash, so results are deterministic. Hub users are excluded, to be added exactly later.
    """
    popular = matrix.businesses.filter(
        F.col(BUSINESS.degree) >= _SAMPLE_RATE_FACTOR * _MIN_EFFECTIVE_SAMPLES
    )
    top_degrees = (
        popular.orderBy(F.desc(BUSINESS.degree)).select(BUSINESS.degree).take(2)
    )
    if len(top_degrees) < 2:
        return None
    inverse_rates = [_SAMPLE_RATE_FACTOR]
    while (
        inverse_rates[0] * _SAMPLE_RATE_FACTOR * _MIN_EFFECTIVE_SAMPLES
        <= top_degrees[1][0]
    ):
        inverse_rates.insert(0, inverse_rates[0] * _SAMPLE_RATE_FACTOR)

    entries = build_rating_entries(matrix, BUSINESS, center_on_all_rows=True)
    scales = popular.select(BUSINESS.no, BUSINESS.rows).toDF("item", "scale")
    pending = stage(
        requested_pairs.filter(
            F.col("smaller_degree") >= _SAMPLE_RATE_FACTOR * _MIN_EFFECTIVE_SAMPLES
        ).distinct()
    )
    accepted = []
    for inverse_rate in inverse_rates:
        is_sampled = (F.pmod(F.xxhash64(USER.id), F.lit(inverse_rate)) == 0) & (
            F.col(USER.degree) <= HUB_DEGREE.of(entries)
        )
        sampled_users = matrix.users.filter(is_sampled).select(
            F.col(USER.no).alias("link")
        )
        sample = stage(
            entries.filter(
                F.col("item_degree") >= inverse_rate * _MIN_EFFECTIVE_SAMPLES
            ).join(sampled_users, "link", "left_semi")
        )
        estimates = _filter_precise_estimates(
            compute_requested_sums(sample, pending), scales, relative_error
        )
        sum_columns = estimates.drop(*ITEM_PAIR).columns
        accepted.append(
            stage(
                estimates.withColumns(
                    {name: F.col(name) * inverse_rate for name in sum_columns}
                )
            )
        )
        pending = with_item_pair(pending, "smaller", "larger").join(
            accepted[-1], ITEM_PAIR, "left_anti"
        )
    return reduce(DataFrame.union, accepted)


def _filter_precise_estimates(
    sums: DataFrame, scales: DataFrame, relative_error: float
) -> DataFrame:
    """Keep estimates that are precise enough or significantly negative.

    Ratings near the mean carry little information about the few that deviate, so the effective sample size is capped
    by each item's sum of squared deviations, measured in stars.
    """
    with_scales = sums.join(suffix_columns(scales, "_1"), "item_1").join(
        suffix_columns(scales, "_2"), "item_2"
    )
    effective_samples = F.expr(
        "least(common, xx / pow(scale_1, 2), yy / pow(scale_2, 2))"
    )
    estimate = correlation(F.col("xy"), F.col("xx"), F.col("yy"))
    unexplained_variance = 1 - estimate**2
    z_score = estimate * F.sqrt(effective_samples)
    is_precise = (unexplained_variance <= relative_error * z_score) | (
        z_score <= -_CONFIDENCE_Z_SCORE
    )
    return with_scales.filter(
        (effective_samples >= _MIN_EFFECTIVE_SAMPLES) & is_precise
    ).select(*sums.columns)
