"""Evaluate predictors on held-out ratings and run hyperparameter sweeps.

Held-out ratings are requests with a valid ``stars`` value. That column is renamed to ``actual`` before the rows reach
any predictor, and no predictor reads it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.similarity import RANKING_DECIMALS
from starmatch.functions.stars import (
    DEFAULT_STARS,
    MIN_LIKED_STARS,
    MAX_STARS,
    blend_predictions,
    is_valid_rating,
    reset,
)
from starmatch.operators import item_cf
from starmatch.operators.biases import Biases
from starmatch.operators.boosting import (
    RatingModel,
    TrainingSet,
    TreeParams,
    training_set,
)
from starmatch.operators.cold_start import predict_from_means
from starmatch.operators.factors import FactorModel
from starmatch.operators.features import Profiles
from starmatch.operators.item_cf import ItemCF
from starmatch.operators.matrix import CELL_KEYS, RatingMatrix
from starmatch.operators.ratings import PAIR_KEYS, has_both_ids, is_usable
from starmatch.operators.recommend import item_based_lists
from starmatch.operators.residual_cf import (
    ResidualCF,
    ResidualParams,
    correlated_neighbors,
    neighbor_weights,
)
from starmatch.operators.user_cf import UserCF
from starmatch.plans.joins import join_totals
from starmatch.plans.staging import concurrently, literal_table, stage
from starmatch.plans.summaries import mark_best, build_summary_rows

# Absolute errors are bucketed by whole stars; the last bucket also includes all larger errors.
_MAX_ERROR_BUCKET = 4


def held_out(requests: DataFrame) -> DataFrame:
    return requests.filter(is_valid_rating(F.col("stars"))).select(
        *PAIR_KEYS, F.col("stars").alias("actual")
    )


def rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the root mean squared error against ``actual``; null on empty input."""
    return F.sqrt(F.avg(F.pow(prediction - F.col("actual"), 2)))


def compute_errors_by_segment(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Compute RMSE and MAE per predictor and ``segment``, with overall metrics under the segment ``all``."""
    labeled = (
        df.select(
            F.lit(predictor).alias("predictor"), "segment", "prediction", "actual"
        )
        for predictor, df in predictions.items()
    )
    return (
        reduce(DataFrame.union, labeled)
        .withColumn("segment", F.explode(F.array("segment", F.lit("all"))))
        .groupBy("predictor", "segment")
        .agg(
            F.count("*").alias("request_count"),
            rmse(F.col("prediction")).alias("rmse"),
            F.expr("avg(abs(prediction - actual))").alias("mae"),
        )
    )


def compare_collaborative(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare item-based and residual CF with two baselines, overall and by cold-start segment."""
    spark = ratings.sparkSession
    matrix, global_mean = concurrently(
        spark,
        lambda: RatingMatrix.build(ratings),
        lambda: ratings.filter(is_usable()).agg(F.avg("stars")).first()[0]
        or DEFAULT_STARS,
    )
    # The output contains no IDs, so the predictors can work on integer indices instead.
    encoded = (
        matrix.encode(held_out(requests))
        .select(*CELL_KEYS, "actual")
        .toDF(*PAIR_KEYS, "actual")
    )
    matrix = matrix.with_numbers_as_ids()
    mean_baseline = stage(predict_from_means(matrix, encoded))
    holdout = mean_baseline.drop("prediction")
    item_based, residual = concurrently(
        spark,
        lambda: ItemCF.for_requests(matrix, holdout).predict(holdout),
        lambda: ResidualCF.fit(matrix).predict(holdout),
    )
    global_baseline = holdout.withColumn("prediction", F.lit(global_mean))
    return compute_errors_by_segment(
        {
            "global_mean": global_baseline,
            "cold_start": mean_baseline,
            "item_cf": item_based,
            "residual_cf": residual,
        }
    )


def compare_fitted(
    ratings: DataFrame, profiles: Profiles, requests: DataFrame
) -> DataFrame:
    """Compare biases, matrix factorization, user-based CF and the rating model, overall and by cold-start segment."""
    spark = ratings.sparkSession
    matrix = RatingMatrix.build(ratings)
    holdout = stage(predict_from_means(matrix, held_out(requests)).drop("prediction"))
    # The bias and factor models each cache the ratings twice, so they are fitted sequentially.
    biases, user_based, model = concurrently(
        spark,
        lambda: Biases.fit(matrix).predict(holdout),
        lambda: UserCF.fit(matrix).predict(holdout),
        lambda: RatingModel.train(ratings, profiles).predict(holdout, profiles),
    )
    latent = FactorModel.fit(matrix).predict(holdout)
    return compute_errors_by_segment(
        {
            "biases": biases,
            "latent_factors": latent,
            "user_cf": user_based,
            "model": model,
        }
    )


def compute_hybrid_errors(predictions: DataFrame) -> DataFrame:
    """Compute RMSE and error buckets (``off_<n>``) on :func:`held_out` rows for the hybrid and both its components."""

    def build_metrics(predictor: str, prediction: Column) -> dict:
        floored_error = F.floor(
            F.round(F.abs(prediction - F.col("actual")), RANKING_DECIMALS)
        )
        error_bucket = F.least(floored_error, F.lit(_MAX_ERROR_BUCKET))
        bucket_counts = {
            f"off_{stars}": F.count_if(error_bucket == stars)
            for stars in range(_MAX_ERROR_BUCKET + 1)
        }
        return {
            "predictor": predictor,
            "request_count": F.count("*"),
            "rmse": rmse(prediction),
            **bucket_counts,
        }

    columns = {
        "model": "model_prediction",
        "cf": "cf_prediction",
        "hybrid": "prediction",
    }
    summaries = (
        build_metrics(predictor, F.col(column)) for predictor, column in columns.items()
    )
    return build_summary_rows(predictions, summaries)


def sweep_blend_weight(
    predictions: DataFrame,
    permilles: Sequence[int] = (0, 250, 500, 750, 900, 995, 1000),
) -> DataFrame:
    """Compute the RMSE for each model weight in the blend, given hybrid predictions for :func:`held_out` rows."""
    summaries = (
        {
            "model_permille": permille,
            "request_count": F.count("*"),
            "rmse": rmse(
                reset(
                    blend_predictions(
                        F.col("model_prediction"),
                        F.col("cf_prediction"),
                        permille / 1000,
                    )
                )
            ),
        }
        for permille in permilles
    )
    return mark_best(
        build_summary_rows(predictions, summaries), "rmse", "model_permille"
    )


def sweep_neighbor_limit(
    matrix: RatingMatrix, requests: DataFrame, limits: Sequence[int] = (5, 10, 20, 60)
) -> DataFrame:
    """Compute the item-based RMSE for each neighbor limit and ordering, shuffling the rating histories only once."""
    holdout = held_out(requests)
    predictor = ItemCF.for_requests(matrix, holdout)
    batch = predictor.batch(holdout)
    orders = (item_cf.FIRST, item_cf.STRONGEST)
    # Fetch one neighbor beyond the largest limit to detect whether a limit truncates the list.
    rankings = predictor.kept_neighbors(batch, max(limits) + 1, *orders)

    def evaluate_order(order: str, ranked: DataFrame) -> DataFrame:
        weights_by_limit = {
            limit: F.when(F.col("place") <= limit, F.col("weight")) for limit in limits
        }
        estimates = ranked.groupBy(*CELL_KEYS).agg(
            F.count("*").alias("available"),
            *(
                item_cf.weighted_mean_stars(weight).alias(f"estimate_{limit}")
                for limit, weight in weights_by_limit.items()
            ),
        )
        summaries = (
            {
                "neighbor_limit": limit,
                "neighbor_order": order,
                "request_count": F.count("*"),
                "cut_count": F.count_if(F.col("available") > limit),
                "rmse": rmse(item_cf.with_mean_fallback(F.col(f"estimate_{limit}"))),
            }
            for limit in limits
        )
        return build_summary_rows(
            join_totals(batch.encoded, estimates, CELL_KEYS, "left"), summaries
        )

    return reduce(DataFrame.union, map(evaluate_order, orders, rankings))


def sweep_min_support(
    matrix: RatingMatrix, requests: DataFrame, supports: Sequence[int] = (5, 10, 23, 50)
) -> DataFrame:
    """Compute residual CF coverage and RMSE per support threshold, reusing the lowest threshold's correlations."""
    base_params = ResidualParams(min(supports), min(supports))
    weights = neighbor_weights(matrix, base_params)
    holdout = stage(matrix.encode(held_out(requests)).drop(*PAIR_KEYS))
    neighbors = correlated_neighbors(matrix, base_params, weights, holdout)

    def evaluate_support(support: int) -> DataFrame:
        predictor = ResidualCF.fit(matrix, ResidualParams(support, support), weights)
        return predictor.predict_encoded(holdout, ["actual"], neighbors).agg(
            F.lit(support).alias("min_support"),
            F.lit(predictor.popular_count).cast("long").alias("popular_count"),
            F.count("*").alias("request_count"),
            F.count_if("is_covered").alias("covered_count"),
            rmse(F.col("prediction")).alias("rmse"),
        )

    return reduce(
        DataFrame.union,
        concurrently(
            matrix.spark, *(partial(evaluate_support, support) for support in supports)
        ),
    )


def sweep_tree_depth(
    ratings: DataFrame,
    profiles: Profiles,
    requests: DataFrame,
    depths: Sequence[int] = (2, 4, 6),
) -> DataFrame:
    """Compute the rating model's training and holdout RMSE for each tree depth."""

    def evaluate_depth(
        training_data: TrainingSet, holdout: DataFrame, depth: int
    ) -> DataFrame:
        model = RatingModel.fit(training_data, TreeParams(max_depth=depth))
        return stage(
            model.apply(
                training_data.rows.unionByName(holdout, allowMissingColumns=True)
            ).agg(
                F.lit(depth).alias("max_depth"),
                F.count("actual").alias("holdout_count"),
                rmse(F.lit(training_data.mean_label)).alias("baseline_rmse"),
                F.expr("sqrt(avg(pow(raw_prediction - label, 2)))").alias("train_rmse"),
                rmse(F.col("raw_prediction")).alias("holdout_rmse"),
            )
        )

    with training_set(ratings, profiles) as training_data:
        holdout = stage(profiles.scoring_rows(held_out(requests), training_data.fills))
        results = concurrently(
            ratings.sparkSession,
            *(
                partial(evaluate_depth, training_data, holdout, depth)
                for depth in depths
            ),
        )
    return mark_best(reduce(DataFrame.union, results), "holdout_rmse", "max_depth")


def compute_ranking_metrics(
    ratings: DataFrame, requests: DataFrame, list_sizes: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute precision, recall and NDCG of item-based recommendations against liked, previously unrated businesses."""
    liked = requests.filter(
        has_both_ids() & F.col("stars").between(MIN_LIKED_STARS, MAX_STARS)
    ).select(*PAIR_KEYS)
    matrix = RatingMatrix.build(ratings)
    relevant = stage(
        matrix.encode(liked.distinct())
        .join(matrix.cells.select(*CELL_KEYS), CELL_KEYS, "left_anti")
        .select(*PAIR_KEYS)
    )
    users = stage(relevant.groupBy("user_id").agg(F.count("*").alias("relevant")))
    user_count = F.lit(users.count()).cast("long")
    ideal_dcgs = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, max(list_sizes) + 1))
    )

    # Each metric is summed over hits and divided by the user count, so users with no hits contribute zero.
    hit = F.col("hit")
    ideal_dcg = F.get(
        F.lit(ideal_dcgs), F.least("list_size", "relevant").cast("int") - 1
    )
    totals = (
        item_based_lists(matrix, max(list_sizes), users)
        .join(users, "user_id")
        .join(relevant.withColumn("hit", F.lit(1.0)), PAIR_KEYS, "left")
        .withColumn("list_size", F.explode(F.lit(list(list_sizes))))
        .filter("place <= list_size")
        .groupBy("list_size")
        .agg(
            F.count(hit).alias("hit_count"),
            F.count_distinct("business_id").alias("business_count"),
            F.sum(hit / F.col("list_size")).alias("mean_precision"),
            F.sum(hit / F.col("relevant")).alias("mean_recall"),
            F.sum(hit / F.log2(F.col("place") + 1) / ideal_dcg).alias("mean_ndcg"),
        )
    )
    sizes = literal_table(
        ratings.sparkSession, [(size,) for size in list_sizes], "list_size INT"
    )
    means = (
        F.try_divide(name, user_count).alias(name)
        for name in ("mean_precision", "mean_recall", "mean_ndcg")
    )
    return (
        sizes.join(totals, "list_size", "left")
        .fillna(0)
        .select(
            "list_size",
            user_count.alias("user_count"),
            "hit_count",
            "business_count",
            *means,
        )
    )
