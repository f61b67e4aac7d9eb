"""Streaming jobs over the rating feed. Late events are never dropped, so results are independent of batching and order.

This rules out a watermark on ``rated_at``. Spark's state store holds one entry per (user, business) pair or per event,
so a hot business does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.functions.values import utc_date
from starmatch.jobs.similar_pairs import SimilarPairStore
from starmatch.operators.feed import (
    deduplicate_events,
    filter_valid_events,
    get_latest_events,
)
from starmatch.operators.ratings import (
    PAIR_KEYS,
    MIN_POPULAR_RATERS,
    get_current_stars,
    is_usable,
)
from starmatch.operators.sets import MIN_SIMILARITY
from starmatch.plans.ordering import top_k
from starmatch.plans.staging import concurrently, stage
from starmatch.streaming.job import StreamJob

_PAIR_SCHEMA = "user_id STRING, business_id STRING"
# Running totals are decimals so that retracting an updated rating leaves no floating-point error.
_EXACT_DECIMAL_TYPE = "DECIMAL(32, 16)"


class CurrentRatingsJob(StreamJob):
    """Upsert the latest rating for each (user, business) pair."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = self.table(
            "ratings",
            f"{_PAIR_SCHEMA}, event_id BIGINT, stars DOUBLE, rated_at TIMESTAMP",
            PAIR_KEYS,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_events(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.merge(batch_df, batch=batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read()


class BusinessMeansJob(StreamJob):
    """Maintain the rater count and mean rating per business, initialized from ``ratings``.

    When a rating is updated, its previous value is retracted from the running total.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: DataFrame,
        min_support: int = MIN_POPULAR_RATERS,
    ):
        super().__init__(spark, folder)
        self.min_support = min_support
        self.ratings = self.table("ratings", f"{_PAIR_SCHEMA}, stars DOUBLE", PAIR_KEYS)
        self.totals = self.table(
            "totals",
            f"business_id STRING, rater_count BIGINT, total {_EXACT_DECIMAL_TYPE}",
            ["business_id"],
        )
        initial_ratings = self.ratings.read_or_create(
            lambda: get_current_stars(ratings)
        )
        self.totals.read_or_create(
            lambda: self._summed(self._entries(initial_ratings, sign=1))
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_events(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_ratings = batch_df.select(*PAIR_KEYS, "stars")
        old_ratings = self.ratings.read(before_batch=batch_id).join(
            latest_ratings, PAIR_KEYS, "left_semi"
        )
        affected_businesses = latest_ratings.select("business_id").distinct()
        old_totals = self.totals.read(before_batch=batch_id).join(
            affected_businesses, "business_id", "left_semi"
        )
        totals = self._summed(
            old_totals.union(self._entries(latest_ratings, sign=1)).union(
                self._entries(old_ratings, sign=-1)
            )
        )
        concurrently(
            self.spark,
            lambda: self.totals.merge(totals, batch=batch_id),
            lambda: self.ratings.merge(latest_ratings, batch=batch_id),
        )

    def result(self) -> DataFrame:
        rater_count = F.col("rater_count")
        return self.totals.read().select(
            "business_id",
            rater_count,
            (F.col("total").cast("double") / rater_count).alias("mean_stars"),
            (rater_count >= self.min_support).alias("is_popular"),
        )

    @staticmethod
    def _entries(ratings: DataFrame, sign: int) -> DataFrame:
        signed_stars = (F.col("stars") * sign).cast(_EXACT_DECIMAL_TYPE)
        return ratings.select(
            "business_id", F.lit(sign).alias("rater_count"), signed_stars.alias("total")
        )

    @staticmethod
    def _summed(deltas: DataFrame) -> DataFrame:
        total = F.sum("total").cast(_EXACT_DECIMAL_TYPE)
        return deltas.groupBy("business_id").agg(
            F.sum("rater_count").alias("rater_count"), total.alias("total")
        )


class DailyRatingsJob(StreamJob):
    """Aggregate the count and mean of on-time ratings per business and UTC day, counting late events separately."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 72):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self.days = self.table(
            "days",
            "business_id STRING, rating_day DATE, rating_count BIGINT, mean_stars DOUBLE, late_count BIGINT",
            ["business_id", "rating_day"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Compare epoch microseconds, because a day interval would be affected by daylight saving time.
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("rated_at")
            > self.late_after_hours * 3_600 * 10**6
        )
        return (
            deduplicate_events(stream_df)
            .groupBy("business_id", utc_date(F.col("rated_at")).alias("rating_day"))
            .agg(
                F.count_if(~is_late).alias("rating_count"),
                F.avg(F.when(~is_late, F.col("stars"))).alias("mean_stars"),
                F.count_if(is_late).alias("late_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.merge(batch_df, batch=batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class NewlyPopularJob(StreamJob):
    """Detect businesses that were below ``min_support`` raters in ``ratings`` and record when they reach it.

    Raters are only tracked for businesses that start below the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: DataFrame,
        min_support: int = MIN_POPULAR_RATERS,
    ):
        super().__init__(spark, folder)
        self.min_support = min_support
        self.raters = self.table(
            "raters", f"{_PAIR_SCHEMA}, is_starting BOOLEAN, since TIMESTAMP", PAIR_KEYS
        )
        self.arrivals = self.table(
            "arrivals",
            "business_id STRING, start_count BIGINT, final_count BIGINT, reached_at TIMESTAMP",
            ["business_id"],
        )
        initial_pairs = ratings.filter(is_usable()).select(*PAIR_KEYS).distinct()
        self.already_popular = self.table(
            "already_popular", "business_id STRING"
        ).read_or_create(
            lambda: initial_pairs.groupBy("business_id")
            .count()
            .filter(F.col("count") >= min_support)
            .drop("count")
        )
        self.raters.read_or_create(
            lambda: self._tracked(initial_pairs).selectExpr(
                *PAIR_KEYS, "true AS is_starting", "timestamp(NULL) AS since"
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_events(stream_df).selectExpr(
            *PAIR_KEYS, "false AS is_starting", "rated_at AS since"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = stage(self._tracked(batch_df))
        affected_businesses = stage(events.select("business_id").distinct())
        raters = stage(
            self.raters.read(before_batch=batch_id)
            .join(affected_businesses, "business_id", "left_semi")
            .unionByName(events)
            .groupBy(*PAIR_KEYS)
            .agg(
                F.max("is_starting").alias("is_starting"), F.min("since").alias("since")
            )
        )
        rater_counts = raters.groupBy("business_id").agg(
            F.count_if("is_starting").alias("start_count"),
            F.count("*").alias("final_count"),
        )
        earliest_raters = top_k(
            raters,
            ["business_id"],
            [F.desc("is_starting"), "since", "user_id"],
            self.min_support,
        )
        threshold_times = earliest_raters.filter(
            F.col("place") == self.min_support
        ).selectExpr("business_id", "since AS reached_at")
        concurrently(
            self.spark,
            lambda: self.arrivals.merge(
                rater_counts.join(threshold_times, "business_id"), batch=batch_id
            ),
            lambda: self.raters.merge(
                raters.join(
                    events.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi"
                ),
                batch=batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.arrivals.read()

    def _tracked(self, df: DataFrame) -> DataFrame:
        return df.join(self.already_popular, "business_id", "left_anti")


class SimilarBusinessesJob(StreamJob):
    """The exact table of similar businesses over all ratings so far; see :class:`SimilarPairStore`."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = MIN_SIMILARITY
    ):
        super().__init__(spark, folder)
        self.similar = SimilarPairStore(spark, self.folder, threshold)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*PAIR_KEYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.similar.add(batch_df)

    def result(self) -> DataFrame:
        return self.similar.pairs.read()
