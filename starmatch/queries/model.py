"""Queries for profile features, the boosted-tree rating model and the hybrid model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.functions.stars import clamp, reset
from starmatch.jobs import reports
from starmatch.jobs.retrain import retrain
from starmatch.operators import features
from starmatch.operators.attribution import explain_predictions
from starmatch.operators.boosting import RatingModel
from starmatch.operators.drift import compute_feature_drift
from starmatch.plans.staging import literal_table, releasing
from starmatch.queries.inputs import Inputs


@releasing
def user_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build one feature row per user, imputing missing values with the feature mean."""
    return features.impute_features(
        features.build_user_features(Inputs(spark, tables)["user_profiles"])
    )


@releasing
def business_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build one numeric feature row per business: flatten attributes, encode flags and impute missing values."""
    return features.impute_features(
        features.build_business_features(Inputs(spark, tables)["business_profiles"])
    )


@releasing
def feature_fill_values(spark: SparkSession, tables: str) -> DataFrame:
    """Report the missing-value count and imputation value for each feature."""
    return Inputs(spark, tables).profiles().fill_report()


@releasing
def training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Join ratings to user and business profiles to build the rating model's labeled training set."""
    inputs = Inputs(spark, tables)
    profiles = inputs.profiles()
    return profiles.training_rows(inputs.ratings, profiles.fill_values())


@releasing
def scoring_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build a complete feature row for every request, even if its user or business has no profile."""
    inputs = Inputs(spark, tables)
    profiles = inputs.profiles()
    return profiles.scoring_rows(inputs.pairs, profiles.fill_values())


@releasing
def feature_label_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's correlation with the label in the training set."""
    return features.compute_label_correlations(training_table(spark, tables))


@releasing
def check_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure feature drift between the training set and the requests before scoring."""
    inputs = Inputs(spark, tables)
    return compute_feature_drift(inputs.profiles(), inputs.ratings, inputs.pairs)


@releasing
def train_rating_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save the rating model, and return its feature importances."""
    inputs = Inputs(spark, tables)
    model = RatingModel.train(inputs.ratings, inputs.profiles())
    model.save(spark, inputs.output_path(output))
    rows = [
        (feature, model.training_rows, importance)
        for feature, importance in model.importances.items()
    ]
    return literal_table(
        spark, rows, "feature STRING, training_rows BIGINT, importance DOUBLE"
    )


@releasing
def retrain_rating_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Retrain the saved model with the feed, promoting the new version only if its held-out error is lower."""
    inputs = Inputs(spark, tables)
    feed = inputs["rating_feed"]
    requests = inputs["rating_requests"]
    return retrain(
        inputs.ratings, feed, requests, inputs.profiles(), inputs.output_path(output)
    )


@releasing
def score_saved_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score requests with the saved model (trained first if missing) under both out-of-range rules: reset and clamp."""
    inputs = Inputs(spark, tables)
    profiles = inputs.profiles()
    model = RatingModel.load_or_fit(
        inputs.output_path(output), inputs.ratings, profiles
    )
    raw_prediction = F.col("raw_prediction")
    bounded_columns = {
        "reset_prediction": reset(raw_prediction),
        "clamped_prediction": clamp(raw_prediction),
    }
    return model.score(inputs.pairs, profiles).withColumns(bounded_columns)


@releasing
def explain_model_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose each rating model prediction into a base value and the contributions of its eleven features."""
    inputs = Inputs(spark, tables)
    profiles = inputs.profiles()
    return explain_predictions(
        RatingModel.train(inputs.ratings, profiles), inputs.pairs, profiles
    )


@releasing
def predict_model_based(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score each request with boosted trees trained on profile features, and write the predictions as CSV."""
    inputs = Inputs(spark, tables)
    return reports.report_model_based_predictions(
        _prediction_inputs(inputs), inputs.report(output)
    )


@releasing
def predict_hybrid(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score each request by blending the rating model with residual CF, and write the predictions as CSV."""
    inputs = Inputs(spark, tables)
    return reports.hybrid(_prediction_inputs(inputs), inputs.report(output))


def _prediction_inputs(inputs: Inputs) -> reports.PredictionInputs:
    return reports.PredictionInputs(inputs.ratings, inputs.pairs, inputs.profiles())
