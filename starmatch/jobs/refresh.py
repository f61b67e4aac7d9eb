"""Incrementally refresh stored results from an event feed, recomputing and rewriting only what it can affect.

Each job maintains a table at ``path``, bootstrapping it from the base data on the first run, and returns a
before/after diff. Each update is a single commit and is idempotent: rerunning with the same feed changes nothing.
Unless stated otherwise, ``feed`` contains all events since the ``ratings`` snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.jobs.ingest import BUSINESSES, read_inputs
from starmatch.jobs.similar_pairs import SimilarPairStore, diff_similar_pairs
from starmatch.operators.factors import FactorModel, stored_vectors
from starmatch.operators.features import flatten_attributes, get_latest_profiles
from starmatch.operators.feed import (
    append_events,
    get_effective_changes,
    filter_valid_events,
    get_latest_events,
    append_latest_events,
)
from starmatch.operators.item_cf import ItemCF, predict_item_based
from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.pearson import compute_supported_business_weights
from starmatch.operators.ratings import PAIR_KEYS, USER, get_current_stars, is_usable
from starmatch.plans.staging import concurrently, stage, stage_result
from starmatch.sources.json_lines import BUSINESS_FLAGS, BUSINESS_NUMERIC_FIELDS
from starmatch.sources.store import StoredTable, VersionedFolder

# Pre-filtering ratings to the affected users only pays off when they make up less than this fraction of all users.
_MAX_AFFECTED_USER_FRACTION = 0.1


def upsert_ratings(ratings: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Upsert the feed's winning events into the stored matrix of current ratings."""
    table = StoredTable(ratings.sparkSession, path, PAIR_KEYS)
    before_df = table.read_or_create(lambda: get_current_stars(ratings))
    table.merge(get_effective_changes(before_df, feed))
    old_stars = F.col("old_stars")
    new_stars = F.col("stars")
    change_kind = (
        F.when(old_stars.isNull(), "inserted")
        .when(old_stars != new_stars, "updated")
        .otherwise("unchanged")
    )
    diff_df = table.read().join(
        before_df.withColumnRenamed("stars", "old_stars"), PAIR_KEYS, "left"
    )
    return diff_df.select(
        *PAIR_KEYS, old_stars, new_stars, change_kind.alias("change_kind")
    )


def upsert_businesses(
    business_profiles: DataFrame, export_path: str, path: str
) -> DataFrame:
    """Upsert a JSON Lines export into the stored profiles. An incoming profile fully replaces the stored one."""
    spark = business_profiles.sparkSession
    value_cols = (*BUSINESS_NUMERIC_FIELDS, *BUSINESS_FLAGS)
    table = StoredTable(spark, f"{path}/profiles", ["business_id"])
    base_df = flatten_attributes(business_profiles).select(
        "line_no", "business_id", *value_cols
    )
    before_df, parsed_export = concurrently(
        spark,
        lambda: table.read_or_create(
            lambda: get_latest_profiles(base_df, "business_id")
        ),
        lambda: read_inputs(spark, {BUSINESSES: export_path}, path)[BUSINESSES],
    )
    incoming_df = get_latest_profiles(parsed_export.accepted, "business_id")
    table.merge(incoming_df)
    change_kind = (
        F.when(F.isnull("is_incoming"), "kept")
        .when(F.isnull("was_stored"), "inserted")
        .otherwise("replaced")
    )
    return (
        table.read()
        .join(
            before_df.select("business_id", F.lit(True).alias("was_stored")),
            "business_id",
            "left",
        )
        .join(
            incoming_df.select("business_id", F.lit(True).alias("is_incoming")),
            "business_id",
            "left",
        )
        .select("business_id", change_kind.alias("change_kind"), *value_cols)
    )


def similar_businesses(ratings: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Update the stored similar pairs. The store persists its raters, so ``feed`` may contain only new events."""
    store = SimilarPairStore(ratings.sparkSession, path)
    if not store.raters.exists():
        store.add(ratings)
    old_snapshot = store.snapshot()
    store.add(feed)
    return diff_similar_pairs(old_snapshot, store.snapshot())


def refresh_item_weights(ratings: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Upsert the correlations that meet minimum support for each business with an event, as its mean may have changed.

    Ratings are never deleted, so a pair cannot drop below minimum support.
    """
    spark = ratings.sparkSession
    keys = ["business_id_1", "business_id_2"]
    table = StoredTable(spark, path, keys)

    def recompute_weights() -> DataFrame:
        latest_events = stage(get_latest_events(feed))
        matrix = RatingMatrix.build(append_latest_events(ratings, latest_events))
        return stage(
            compute_supported_business_weights(
                matrix, businesses=latest_events.select("business_id").distinct()
            )
        )

    before_df, updates_df = concurrently(
        spark,
        lambda: table.read_or_create(
            lambda: compute_supported_business_weights(RatingMatrix.build(ratings))
        ),
        recompute_weights,
    )
    table.merge(updates_df)
    diff_df = table.read().join(
        before_df.select(*keys, F.col("weight").alias("old_weight")), keys, "left"
    )
    return diff_df.select(
        *keys, "common_raters", "old_weight", F.col("weight").alias("new_weight")
    )


def refresh_item_based_predictions(
    ratings: DataFrame, requests: DataFrame, feed: DataFrame, path: str
) -> DataFrame:
    """Update the stored item-based predictions for the requests affected by the feed."""
    spark = ratings.sparkSession
    pairs = requests.select("request_id", *PAIR_KEYS)
    table = StoredTable(spark, path, ["request_id"])

    def recompute_predictions() -> DataFrame:
        affected_requests, matrix = concurrently(
            spark,
            lambda: stage(_find_affected_requests(ratings, pairs, feed)),
            lambda: RatingMatrix.build(append_events(ratings, feed)),
        )
        return ItemCF.for_requests(matrix, affected_requests).predict(affected_requests)

    # Run sequentially so the old predictions' intermediate data is released before the new ones are computed.
    before_df = table.read_or_create(
        lambda: stage_result(spark, lambda: predict_item_based(ratings, pairs))
    )
    table.merge(stage_result(spark, recompute_predictions))
    diff_df = table.read().join(
        before_df.selectExpr("request_id", "prediction AS old_prediction"),
        "request_id",
        "left",
    )
    return diff_df.select(
        *pairs.columns, "old_prediction", F.col("prediction").alias("new_prediction")
    )


def user_factors(
    ratings: DataFrame, requests: DataFrame, feed: DataFrame, path: str
) -> DataFrame:
    """Refit and upsert the factors of users with an event for a business in the model. All other factors stay fixed.

    Returns each request's prediction before and after the update.
    """
    spark = ratings.sparkSession
    if not VersionedFolder(spark, path).exists():
        FactorModel.fit(RatingMatrix.build(ratings)).save(spark, path)
    old_model = FactorModel.load(spark, path)

    latest_events = stage(
        get_latest_events(feed).join(old_model.businesses, "business_id", "left_semi")
    )
    affected_users = stage(
        latest_events.select("user_id")
        .distinct()
        .withColumn("is_refitted", F.lit(True))
    )
    if affected_users.count() < old_model.users.count() * _MAX_AFFECTED_USER_FRACTION:
        ratings = stage(ratings.join(affected_users, "user_id", "left_semi"))
    stored_vectors(spark, path, USER).merge(
        old_model.refit_users(
            append_latest_events(ratings, latest_events), affected_users
        )
    )

    old_predictions = stage(
        old_model.predict(requests.select("request_id", *PAIR_KEYS))
    )
    old_predictions = old_predictions.withColumnsRenamed(
        {"is_modeled": "was_modeled", "prediction": "old_prediction"}
    )
    is_refreshed = F.col("is_refitted").isNotNull() & F.col("is_modeled")
    return (
        FactorModel.load(spark, path)
        .predict(old_predictions)
        .join(affected_users, "user_id", "left")
        .select(
            "request_id",
            *PAIR_KEYS,
            F.col("was_modeled").alias("is_modeled"),
            is_refreshed.alias("is_refreshed"),
            "old_prediction",
            F.when(is_refreshed, F.col("prediction"))
            .otherwise(F.col("old_prediction"))
            .alias("new_prediction"),
        )
    )


def _find_affected_requests(
    ratings: DataFrame, pairs: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the requests whose prediction may have changed.

    A prediction can change only if there is an event for the requested business or for one the user has rated.
    """
    events = filter_valid_events(feed)
    affected_businesses = stage(events.select("business_id").distinct())
    affected_ratings = ratings.filter(is_usable()).join(
        affected_businesses, "business_id", "left_semi"
    )
    affected_users = stage(
        affected_ratings.select("user_id").union(events.select("user_id")).distinct()
    )
    return (
        pairs.join(
            affected_businesses.withColumn("business_changed", F.lit(True)),
            "business_id",
            "left",
        )
        .join(affected_users.withColumn("user_changed", F.lit(True)), "user_id", "left")
        .filter("business_changed OR user_changed")
        .select(*pairs.columns)
    )
