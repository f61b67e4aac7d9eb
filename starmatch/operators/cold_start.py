"""Mean-based fallback predictions for cold-start users and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.functions.stars import fallback_prediction
from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.ratings import BUSINESS, USER, is_usable
from starmatch.plans.joins import join_totals


def predict_from_means(
    ratings: DataFrame | RatingMatrix, requests: DataFrame
) -> DataFrame:
    """Add the cold-start ``segment`` (whether the user or business is unseen) and the mean-based ``prediction``.

    Passing a ``RatingMatrix`` instead of raw ratings reuses its precomputed means, which saves two passes.
    """
    if isinstance(ratings, RatingMatrix):
        df = ratings.encode(requests).withColumns(
            {"user_mean": USER.mean_all, "business_mean": BUSINESS.mean_all}
        )
    else:
        valid_ratings = ratings.filter(is_usable())
        df = requests
        for key, mean_col in (
            ("user_id", "user_mean"),
            ("business_id", "business_mean"),
        ):
            df = join_totals(
                df,
                valid_ratings.groupBy(key).agg(F.avg("stars").alias(mean_col)),
                key,
                "left",
            )
    user_known = F.col("user_mean").isNotNull()
    business_known = F.col("business_mean").isNotNull()
    segment = (
        F.when(user_known & business_known, "both_known")
        .when(business_known, "new_user")
        .when(user_known, "new_business")
        .otherwise("both_new")
    )
    prediction = fallback_prediction("business_mean", "user_mean")
    return df.select(
        *requests.columns, segment.alias("segment"), prediction.alias("prediction")
    )
