"""Process the event feed of new and updated ratings.

An event has ``event_id``, ``user_id``, ``business_id``, ``stars``, ``rated_at`` and ``received_at``. Delivery is
at-least-once and unordered, and all events are newer than the stored ratings. For each user-business pair, the latest
event by ``rated_at`` takes precedence, with ties broken by the highest ``event_id``. The first three functions support
both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.functions.stars import fallback_prediction
from starmatch.operators.ratings import BUSINESS, PAIR_KEYS, USER, Side, is_usable
from starmatch.plans.joins import join_totals
from starmatch.plans.ordering import with_row_index, with_preceding_totals
from starmatch.plans.staging import stage

_SECONDS_PER_HOUR = 3_600
_MAX_RATING_ID = 2**63 - 1


def filter_valid_events(feed: DataFrame) -> DataFrame:
    """Keep events that are usable ratings with a non-null ``rated_at``. Duplicates are not removed."""
    return feed.filter(is_usable() & F.col("rated_at").isNotNull())


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Return the valid events without duplicates. Redelivered events are identical in every column.

    Streaming queries keep every id in state, because a watermark would also drop first deliveries that arrive late.
    """
    events = filter_valid_events(feed)
    return (
        events.dropDuplicates(["event_id"]) if feed.isStreaming else events.distinct()
    )


def get_latest_events(feed: DataFrame) -> DataFrame:
    """Return each pair's latest ``event_id``, ``stars`` and ``rated_at``. Duplicates cannot affect the maximum."""
    latest = (
        filter_valid_events(feed)
        .groupBy(*PAIR_KEYS)
        .agg(F.max(F.struct("rated_at", "event_id", "stars")).alias("winner"))
    )
    return latest.select(
        *PAIR_KEYS, "winner.event_id", "winner.stars", "winner.rated_at"
    )


def get_effective_changes(current_ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest events that insert a rating into ``current_ratings`` or update its stars."""
    return (
        get_latest_events(feed)
        .select(*PAIR_KEYS, "stars")
        .join(current_ratings, [*PAIR_KEYS, "stars"], "left_anti")
    )


def append_latest_events(ratings: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Raw ratings followed by :func:`winning_events`, which thereby become the current ratings of their pairs."""
    updates = latest_events.select(
        F.lit(_MAX_RATING_ID).alias("rating_id"), *PAIR_KEYS, "stars"
    )
    return ratings.select(*updates.columns).union(updates)


def append_events(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Append deduplicated events to raw ratings, continuing the ``rating_id`` sequence in event-time order."""
    next_id = (ratings.agg(F.max("rating_id")).first()[0] or 0) + 1
    events = with_row_index(
        deduplicate_events(feed.drop("received_at")),
        ["rated_at", "event_id"],
        "position",
    )
    new_ratings = events.select(
        (F.col("position") + next_id).alias("rating_id"), *PAIR_KEYS, "stars"
    )
    return ratings.select(*new_ratings.columns).union(new_ratings)


def backtest_means(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Predict each deduplicated event from point-in-time means of the stored ratings and strictly earlier events."""
    events = stage(
        deduplicate_events(feed.select("event_id", *PAIR_KEYS, "stars", "rated_at"))
    )
    enriched = events
    for side in (BUSINESS, USER):
        enriched = enriched.join(
            _compute_prior_totals(ratings, events, side), [side.id, "rated_at"]
        )

    def prior_mean(side: Side) -> Column:
        return F.try_divide(side.rows_total, side.rows)

    return enriched.select(
        "event_id",
        *PAIR_KEYS,
        "stars",
        F.col(BUSINESS.rows).alias("business_history"),
        F.col(USER.rows).alias("user_history"),
        fallback_prediction(prior_mean(BUSINESS), prior_mean(USER)).alias("prediction"),
    )


def _compute_prior_totals(
    ratings: DataFrame, events: DataFrame, side: Side
) -> DataFrame:
    """Compute each id's rating count and sum of stars strictly before each of its event timestamps."""
    aggs = (F.count("*").alias("added"), F.sum("stars").alias("added_stars"))
    per_timestamp = events.groupBy(side.id, "rated_at").agg(*aggs)
    hour = F.floor(F.unix_seconds("rated_at") / _SECONDS_PER_HOUR)
    increments = {side.rows: F.col("added"), side.rows_total: F.col("added_stars")}
    feed_totals = with_preceding_totals(
        per_timestamp, side.id, hour, ["rated_at"], increments
    ).drop("added", "added_stars")
    return join_totals(
        feed_totals,
        ratings.filter(is_usable()).groupBy(side.id).agg(*aggs),
        side.id,
        "left",
    ).select(
        side.id,
        "rated_at",
        (F.col(side.rows) + F.zeroifnull("added")).alias(side.rows),
        (F.col(side.rows_total) + F.zeroifnull("added_stars")).alias(side.rows_total),
    )
