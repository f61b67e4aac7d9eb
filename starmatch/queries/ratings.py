"""Queries that build, aggregate and profile the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmatch.operators import profiling, ratings
from starmatch.operators.biases import Biases
from starmatch.operators.core import compute_dense_core
from starmatch.operators.matrix import assign_dense_indices
from starmatch.operators.ratings import BUSINESS, PAIR_KEYS, USER, Side
from starmatch.plans.staging import concurrently, releasing, stage
from starmatch.queries.inputs import Inputs


@releasing
def audit_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Count ratings that are incomplete, out of range, superseded, or excluded from training by a missing profile."""
    inputs = Inputs(spark, tables)
    return profiling.audit_data_quality(
        inputs.ratings, inputs["user_profiles"], inputs["business_profiles"]
    )


def rating_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the latest rating and the rating count for each user-business pair."""
    inputs = Inputs(spark, tables)
    current_ratings = ratings.get_current_ratings(inputs.ratings)
    return inputs.store(
        current_ratings.select(*PAIR_KEYS, "stars", "rating_id", "times_rated"), output
    )


def user_rating_means(spark: SparkSession, tables: str) -> DataFrame:
    """Give each user's rating count and mean, over all rows and over current ratings."""
    return ratings.compute_user_means(Inputs(spark, tables).ratings)


def business_rating_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each business's rating counts and means, and flag those that meet the popularity threshold."""
    return ratings.compute_business_means(Inputs(spark, tables).ratings)


@releasing
def popular_business_residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Center the current ratings of popular businesses on each business's mean."""
    return ratings.compute_popular_residuals(Inputs(spark, tables).ratings)


@releasing
def indexed_rating_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Assign dense zero-based indices to users and businesses, store both mappings, and return the indexed matrix."""
    inputs = Inputs(spark, tables)
    folder = inputs.output_path(output)
    current_ratings = stage(ratings.get_current_stars(inputs.ratings))

    def store_indices(side: Side) -> DataFrame:
        return inputs.store(
            assign_dense_indices(current_ratings, side), f"{folder}/{side.name}_numbers"
        )

    users, businesses = concurrently(
        spark, lambda: store_indices(USER), lambda: store_indices(BUSINESS)
    )
    return (
        current_ratings.join(users, USER.id)
        .join(businesses, BUSINESS.id)
        .select(*PAIR_KEYS, USER.no, BUSINESS.no, "stars")
    )


@releasing
def user_rating_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Export each user's rating history as a sparse vector for lookup at prediction time."""
    return ratings.build_user_vectors(Inputs(spark, tables).ratings)


@releasing
def split_latest_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Build a leave-last-out split for evaluation when no requests are available.

    For each user who rated at least five businesses, hold out the one whose first rating by that user is most recent.
    """
    return ratings.hold_out_latest(Inputs(spark, tables).ratings)


@releasing
def dense_rating_core(spark: SparkSession, tables: str) -> DataFrame:
    """Find the k-core: the largest submatrix with at least 23 raters per business and five ratings per user."""
    return compute_dense_core(Inputs(spark, tables).matrix())


@releasing
def fit_rating_biases(spark: SparkSession, tables: str) -> DataFrame:
    """Fit user and business bias terms, which give a better baseline than plain means."""
    return Biases.fit(Inputs(spark, tables).matrix()).table()


@releasing
def pairwise_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Count the pairs that similarity jobs generate by user and business degree, to help set the hub threshold."""
    return profiling.compute_pairing_cost(Inputs(spark, tables).ratings)


def approx_matrix_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct counts of users, businesses and rated pairs, to size a run before starting it."""
    return profiling.estimate_matrix_shape(Inputs(spark, tables).ratings)


@releasing
def approx_activity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of rating counts per user and per business, to help choose thresholds and neighbor limits."""
    return profiling.estimate_activity_quantiles(Inputs(spark, tables).ratings)


@releasing
def approx_heavy_raters_and_businesses(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: users and businesses with at least 0.1% of all ratings, which dominate pairwise work."""
    return profiling.find_heavy_hitters(Inputs(spark, tables).ratings)
