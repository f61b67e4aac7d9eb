"""Streaming inference with static predictors. Tables derived only from the ratings are staged once for all batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.functions.values import utc_date
from starmatch.operators.boosting import RatingModel
from starmatch.operators.features import Profiles
from starmatch.operators.feed import deduplicate_events
from starmatch.operators.hybrid import Hybrid, HybridParams
from starmatch.operators.item_cf import ItemCF
from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.ratings import PAIR_KEYS
from starmatch.operators.residual_cf import ResidualCF
from starmatch.plans.staging import concurrently
from starmatch.streaming.job import StreamJob

_REQUEST_SCHEMA = "request_id BIGINT, user_id STRING, business_id STRING"
# A batch counts as small if the ratio of ratings to batch rows exceeds this value.
_SMALL_BATCH_RATIO = 100


def predict_batch(
    predictor: ItemCF | ResidualCF | Hybrid, requests: DataFrame
) -> DataFrame:
    """Score a staged batch of requests. Small batches only scan the predictor's tables; large batches shuffle them."""
    is_small_batch = (
        requests.count() * _SMALL_BATCH_RATIO < predictor.matrix.rating_count
    )
    return (predictor.narrowed(requests) if is_small_batch else predictor).predict(
        requests
    )


class PredictionJob(StreamJob):
    """Append one prediction per request to the ``predictions`` table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        predictor: ItemCF | Hybrid,
        prediction_schema: str,
    ):
        super().__init__(spark, folder)
        self.predictor = predictor
        self.predictions = self.table(
            "predictions", f"{_REQUEST_SCHEMA}, {prediction_schema}"
        )

    @classmethod
    def item_based(cls, folder: str, ratings: DataFrame) -> PredictionJob:
        return cls(
            ratings.sparkSession,
            folder,
            ItemCF.for_serving(RatingMatrix.build(ratings)),
            "prediction DOUBLE",
        )

    @classmethod
    def hybrid(
        cls,
        folder: str,
        ratings: DataFrame,
        profiles: Profiles,
        params: HybridParams = HybridParams(),
    ) -> PredictionJob:
        """Create a hybrid prediction job. The rating model is trained on the first run; every run serves the saved model."""
        spark = ratings.sparkSession
        base_models = concurrently(
            spark,
            lambda: RatingModel.load_or_fit(
                f"{folder}/model", ratings, profiles, params.trees, params.fill_strategy
            ),
            lambda: ResidualCF.fit(RatingMatrix.build(ratings), params.residual),
        )
        schema = "model_prediction DOUBLE, cf_prediction DOUBLE, prediction DOUBLE"
        return cls(spark, folder, Hybrid(*base_models, profiles, params), schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("request_id", *PAIR_KEYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(predict_batch(self.predictor, batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.predictions.read()


class PredictionErrorJob(StreamJob):
    """Track the daily prediction error on incoming events of a residual CF model fitted on ``ratings``.

    Each batch appends partial sums per day and :meth:`result` aggregates them, so late events require no upsert.
    """

    def __init__(self, spark: SparkSession, folder: str, ratings: DataFrame):
        super().__init__(spark, folder)
        self.predictor = ResidualCF.fit(RatingMatrix.build(ratings))
        self.sums = self.table(
            "sums",
            "rating_day DATE, events BIGINT, cold BIGINT, prediction DOUBLE, stars DOUBLE, squared_error DOUBLE",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = deduplicate_events(stream_df)
        return events.select(
            *PAIR_KEYS, "stars", utc_date(F.col("rated_at")).alias("rating_day")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_sums = (
            predict_batch(self.predictor, batch_df)
            .groupBy("rating_day")
            .agg(
                F.count("*").alias("events"),
                F.count_if(~F.col("is_covered")).alias("cold"),
                F.sum("prediction").alias("prediction"),
                F.sum("stars").alias("stars"),
                F.expr("sum(pow(prediction - stars, 2))").alias("squared_error"),
            )
        )
        self.sums.append(daily_sums, batch_id)

    def result(self) -> DataFrame:
        event_count = F.sum("events")
        return (
            self.sums.read()
            .groupBy("rating_day")
            .agg(
                event_count.alias("event_count"),
                F.sum("cold").alias("cold_count"),
                (F.sum("prediction") / event_count).alias("mean_prediction"),
                (F.sum("stars") / event_count).alias("mean_stars"),
                F.sqrt(F.sum("squared_error") / event_count).alias("rmse"),
            )
        )
