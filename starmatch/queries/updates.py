"""Incremental batch updates of stored tables; see :mod:`starmatch.jobs.refresh`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmatch.jobs import refresh
from starmatch.jobs.ingest import BUSINESSES
from starmatch.plans.staging import releasing
from starmatch.queries.inputs import Inputs


@releasing
def merge_rating_feed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert new and updated ratings into the stored rating matrix and return each pair's change type."""
    inputs = Inputs(spark, tables)
    return refresh.upsert_ratings(
        inputs.ratings, inputs["rating_feed"], inputs.output_path(output)
    )


@releasing
def merge_business_profiles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert a raw JSON export of businesses into the stored profiles and return each profile's change type."""
    inputs = Inputs(spark, tables)
    export_path = inputs.restore_file(BUSINESSES)
    return refresh.upsert_businesses(
        inputs["business_profiles"], export_path, inputs.output_path(output)
    )


@releasing
def refresh_similar_businesses(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update the stored similar businesses for new ratings, and report which pairs came and went."""
    inputs = Inputs(spark, tables)
    return refresh.similar_businesses(
        inputs.ratings, inputs["rating_feed"], inputs.output_path(output)
    )


@releasing
def refresh_gated_similarity(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply new and updated ratings to the stored correlations that meet the minimum co-rater count."""
    inputs = Inputs(spark, tables)
    return refresh.refresh_item_weights(
        inputs.ratings, inputs["rating_feed"], inputs.output_path(output)
    )


@releasing
def refresh_item_cf_predictions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored item-based predictions with new and updated ratings."""
    inputs = Inputs(spark, tables)
    output_dir = inputs.output_path(output)
    return refresh.refresh_item_based_predictions(
        inputs.ratings, inputs.pairs, inputs["rating_feed"], output_dir
    )


@releasing
def refresh_user_factors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update the stored latent factors of users with new ratings, holding the business factors fixed (fold-in)."""
    inputs = Inputs(spark, tables)
    return refresh.user_factors(
        inputs.ratings, inputs.pairs, inputs["rating_feed"], inputs.output_path(output)
    )
