"""Offline evaluation of rating predictors and recommendation lists on requests with ground-truth ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmatch.operators import evaluation
from starmatch.operators.feed import backtest_means
from starmatch.operators.hybrid import predict_hybrid
from starmatch.plans.staging import releasing
from starmatch.queries.inputs import Inputs


@releasing
def evaluate_cf_predictors(spark: SparkSession, tables: str) -> DataFrame:
    """Compare item-based and residual collaborative filtering with baselines, overall and by cold-start segment."""
    inputs = Inputs(spark, tables)
    return evaluation.compare_collaborative(inputs.ratings, inputs["rating_requests"])


@releasing
def evaluate_fitted_predictors(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the bias, factorization, user-based CF and rating models, overall and by cold-start segment."""
    inputs = Inputs(spark, tables)
    return evaluation.compare_fitted(
        inputs.ratings, inputs.profiles(), inputs["rating_requests"]
    )


@releasing
def evaluate_hybrid(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the overall error and a histogram of errors in stars for the hybrid model and its two components."""
    return evaluation.compute_hybrid_errors(
        _predict_held_out_hybrid(Inputs(spark, tables))
    )


@releasing
def evaluate_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ranking metrics for item-based recommendations against held-out positive ratings."""
    inputs = Inputs(spark, tables)
    return evaluation.compute_ranking_metrics(inputs.ratings, inputs["rating_requests"])


@releasing
def sweep_neighbor_limit(spark: SparkSession, tables: str) -> DataFrame:
    """Compute item-based prediction error for each neighbor limit and selection order."""
    inputs = Inputs(spark, tables)
    return evaluation.sweep_neighbor_limit(inputs.matrix(), inputs["rating_requests"])


@releasing
def sweep_min_support(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the coverage and error of residual collaborative filtering for each minimum support threshold."""
    inputs = Inputs(spark, tables)
    return evaluation.sweep_min_support(inputs.matrix(), inputs["rating_requests"])


@releasing
def sweep_blend_weight(spark: SparkSession, tables: str) -> DataFrame:
    """Find the blend weight between model-based and collaborative predictions that minimizes error."""
    return evaluation.sweep_blend_weight(
        _predict_held_out_hybrid(Inputs(spark, tables))
    )


@releasing
def tune_rating_model(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the rating model's tree depth using its error on held-out ratings."""
    inputs = Inputs(spark, tables)
    return evaluation.sweep_tree_depth(
        inputs.ratings, inputs.profiles(), inputs["rating_requests"]
    )


@releasing
def backtest_mean_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the feed in event-time order, predicting each event from earlier ratings only."""
    inputs = Inputs(spark, tables)
    return backtest_means(inputs.ratings, inputs["rating_feed"])


def _predict_held_out_hybrid(inputs: Inputs) -> DataFrame:
    return predict_hybrid(
        inputs.ratings,
        inputs.profiles(),
        evaluation.held_out(inputs["rating_requests"]),
    )
