"""Profile the ratings for data quality, cardinality and skew. Run these checks before sizing a cluster."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.stars import is_valid_rating
from starmatch.functions.values import power_of_two_floor
from starmatch.operators.ratings import (
    BUSINESS,
    PAIR_KEYS,
    USER,
    has_both_ids,
    is_usable,
)
from starmatch.plans.joins import join_totals
from starmatch.plans.summaries import build_summary_rows

# 2^14 HyperLogLog buckets, for a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def audit_data_quality(
    ratings: DataFrame, user_profiles: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    """Return the ``row_count`` of each data quality ``finding``. A row can count toward several findings."""
    row_checks = {
        "null_user": F.count_if(F.isnull("user_id")),
        "null_business": F.count_if(F.isnull("business_id")),
        "null_stars": F.count_if(F.isnull("stars")),
        "bad_stars": F.count_if(~is_valid_rating(F.col("stars"))),
    }
    pairs = (
        ratings.filter(is_usable())
        .groupBy(*PAIR_KEYS, "stars")
        .agg(F.count("*").alias("copies"), F.max("rating_id").alias("last_id"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("copies").alias("rated"),
            F.max_by("copies", "last_id").alias("agreeing"),
        )
    )
    pair_checks = {
        "usable": F.sum("rated"),
        "superseded": F.expr("sum(rated - 1)"),
        "contradicted": F.expr("sum(rated - agreeing)"),
    }
    for side, profiles in ((USER, user_profiles), (BUSINESS, business_profiles)):
        profile_ids = (
            profiles.select(side.id)
            .distinct()
            .withColumn(f"{side.name}_found", F.lit(True))
        )
        pairs = join_totals(pairs, profile_ids, side.id, "left")
        pair_checks[f"no_{side.name}_profile"] = F.sum(
            F.when(F.isnull(f"{side.name}_found"), F.col("rated"))
        )
    return _summarize_findings(ratings, row_checks).union(
        _summarize_findings(pairs, pair_checks)
    )


def estimate_matrix_shape(ratings: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct counts of users, businesses and pairs in a single scan."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    shape = ratings.filter(has_both_ids()).agg(
        F.count("*").alias("row_count"),
        estimate_distinct("user_id").alias("user_count"),
        estimate_distinct("business_id").alias("business_count"),
        estimate_distinct(*PAIR_KEYS).alias("pair_count"),
    )
    return shape.withColumn(
        "density", F.expr("try_divide(pair_count, double(user_count) * business_count)")
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the number of businesses per user and of raters per business."""
    quantiles = F.percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        _compute_degrees(ratings)
        .groupBy("side")
        .agg(
            F.count("*").alias("entity_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("levels"),
        )
        .select(
            "side",
            "entity_count",
            F.explode("levels").alias("level_percent", "activity"),
        )
        .select("side", "level_percent", "entity_count", "activity")
    )


def compute_pairing_cost(ratings: DataFrame) -> DataFrame:
    """Bucket users and businesses by rating count, and count the rating pairs that each bucket would generate."""
    return (
        _compute_degrees(ratings)
        .groupBy("side", power_of_two_floor(F.col("count")).alias("min_degree"))
        .agg(
            F.count("*").alias("entity_count"),
            F.sum("count").alias("rating_count"),
            F.expr("sum(count / 2 * (count - 1))").alias("pair_count"),
        )
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the users and businesses that account for at least ``min_share`` of the rows, with their ``row_estimate``.

    A frequent-items sketch with ``2 / min_share`` counters per side selects candidates, and only those are counted.
    This avoids shuffling the long tail of ids, and makes ``row_estimate`` an exact count.
    """
    pairs = ratings.filter(has_both_ids()).select(*PAIR_KEYS)
    candidates = F.broadcast(
        _unpivot_sides(
            pairs.freqItems(PAIR_KEYS, min_share / 2).toDF(*PAIR_KEYS)
        ).withColumn("entity_id", F.explode("entity_id"))
    )
    candidate_rows = _unpivot_sides(pairs).join(
        candidates, ["side", "entity_id"], "left_semi"
    )
    counts = candidate_rows.groupBy("side", "entity_id").agg(
        F.count("*").alias("row_estimate")
    )
    return counts.filter(F.col("row_estimate") / max(pairs.count(), 1) >= min_share)


def _compute_degrees(ratings: DataFrame) -> DataFrame:
    return (
        _unpivot_sides(ratings.filter(is_usable()).select(*PAIR_KEYS).distinct())
        .groupBy("side", "entity_id")
        .count()
    )


def _unpivot_sides(df: DataFrame) -> DataFrame:
    side_ids = df.select(
        *(F.col(side.id).alias(side.name) for side in (USER, BUSINESS))
    )
    return side_ids.unpivot([], side_ids.columns, "side", "entity_id")


def _summarize_findings(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    return build_summary_rows(
        df,
        (
            {"finding": name, "row_count": F.zeroifnull(count)}
            for name, count in checks.items()
        ),
    )
