"""Streaming queries that run until all available input has been processed.

When rerun with the same ``output``, a query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmatch.jobs.ingest import RATINGS
from starmatch.plans.staging import releasing
from starmatch.queries.inputs import Inputs
from starmatch.streaming import feed
from starmatch.streaming.ingest import RatingFileIngestJob, read_landing_stream
from starmatch.streaming.serving import PredictionJob, PredictionErrorJob


@releasing
def stream_ingest_ratings_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream rating CSV files into a typed table from a landing folder populated from the archived export."""
    inputs = Inputs(spark, tables)
    output_dir = inputs.output_path(output)
    line_numbers = inputs.archive(RATINGS).land(
        f"{output_dir}/landing", ledger=f"{output_dir}/landed"
    )
    return RatingFileIngestJob(spark, output_dir, line_numbers).catch_up(
        read_landing_stream(spark, f"{output_dir}/landing")
    )


@releasing
def stream_rating_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and business from a feed with updates, duplicates and late events."""
    inputs = Inputs(spark, tables)
    return feed.CurrentRatingsJob(spark, inputs.output_path(output)).catch_up(
        inputs.stream("rating_feed")
    )


@releasing
def stream_business_means(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain each business's rater count, mean rating and popularity flag as ratings are inserted and updated."""
    inputs = Inputs(spark, tables)
    return feed.BusinessMeansJob(
        spark, inputs.output_path(output), inputs.ratings
    ).catch_up(inputs.stream("rating_feed"))


@releasing
def stream_daily_ratings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily rating count and mean per business, counting events over 72 hours late separately."""
    inputs = Inputs(spark, tables)
    return feed.DailyRatingsJob(spark, inputs.output_path(output)).catch_up(
        inputs.stream("rating_feed")
    )


@releasing
def stream_newly_popular(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect businesses that reach 23 raters in the feed, the hybrid model's threshold for collaborative filtering."""
    inputs = Inputs(spark, tables)
    return feed.NewlyPopularJob(
        spark, inputs.output_path(output), inputs.ratings
    ).catch_up(inputs.stream("rating_feed"))


@releasing
def stream_similar_businesses(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Keep the table of similar businesses current while the ratings stream in."""
    inputs = Inputs(spark, tables)
    return feed.SimilarBusinessesJob(spark, inputs.output_path(output)).catch_up(
        inputs.stream("ratings")
    )


@releasing
def stream_item_cf_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score a stream of requests with item-based collaborative filtering over static ratings."""
    inputs = Inputs(spark, tables)
    return PredictionJob.item_based(
        inputs.output_path(output), inputs.ratings
    ).catch_up(inputs.stream("rating_requests"))


@releasing
def stream_hybrid_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score a stream of requests with a hybrid model that is trained once."""
    inputs = Inputs(spark, tables)
    job = PredictionJob.hybrid(
        inputs.output_path(output), inputs.ratings, inputs.profiles()
    )
    return job.catch_up(inputs.stream("rating_requests"))


@releasing
def stream_prediction_error(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Monitor the daily prediction error of a static residual model against incoming ratings."""
    inputs = Inputs(spark, tables)
    return PredictionErrorJob(
        spark, inputs.output_path(output), inputs.ratings
    ).catch_up(inputs.stream("rating_feed"))
