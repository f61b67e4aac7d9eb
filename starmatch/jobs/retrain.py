"""Retrain the rating model with the feed, and promote the new version only if it has a lower holdout RMSE.

Under ``path``, ``current`` holds the model trained on the base ratings and ``candidate`` holds each retrained version.
The latest commit of ``path`` itself points to the serving model, which ``RatingModel.load(spark, path)`` returns. That
commit is written last and atomically, so an interrupted job leaves the previous serving version in place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.operators.boosting import RatingModel, TreeParams
from starmatch.operators.evaluation import held_out, rmse
from starmatch.operators.features import Profiles
from starmatch.operators.feed import deduplicate_events
from starmatch.operators.ratings import PAIR_KEYS
from starmatch.plans.staging import concurrently, literal_table, stage
from starmatch.sources.store import VersionedFolder

_REPORT_SCHEMA = (
    "model STRING, training_rows BIGINT, holdout_count BIGINT, baseline_rmse DOUBLE, holdout_rmse DOUBLE, "
    "is_serving BOOLEAN"
)


class _ModelEvaluation(NamedTuple):
    model: str
    training_rows: int
    holdout_count: int
    baseline_rmse: float | None
    holdout_rmse: float | None


def retrain(
    ratings: DataFrame,
    feed: DataFrame,
    requests: DataFrame,
    profiles: Profiles,
    path: str,
    params: TreeParams = TreeParams(),
) -> DataFrame:
    """Evaluate the current and candidate models on a holdout set and serve the better one.

    The holdout set is the labeled requests whose (user, business) pair neither model was trained on. The candidate is
    promoted only if its RMSE is strictly lower. Without holdout or training rows the RMSE is null, and the candidate
    is not promoted.
    """
    spark = ratings.sparkSession
    events = deduplicate_events(feed.drop("received_at")).select(
        F.col("event_id").alias("rating_id"), *PAIR_KEYS, "stars"
    )
    combined_ratings = ratings.select(*events.columns).union(stage(events))
    overlapping_ratings = combined_ratings.join(
        held_out(requests), PAIR_KEYS, "left_semi"
    )
    trained_pairs = profiles.training_rows(
        overlapping_ratings, profiles.fill_values()
    ).select(*PAIR_KEYS)
    holdout_df = stage(held_out(requests).join(trained_pairs, PAIR_KEYS, "left_anti"))

    def evaluate_model(name: str, model: RatingModel) -> _ModelEvaluation:
        prediction_cols = F.lit(model.mean_label), F.col("prediction")
        rmse_exprs = (
            F.when(F.lit(model.training_rows > 0), rmse(prediction))
            for prediction in prediction_cols
        )
        return _ModelEvaluation(
            name,
            model.training_rows,
            *model.predict(holdout_df, profiles).agg(F.count("*"), *rmse_exprs).first(),
        )

    current_model, candidate_model = concurrently(
        spark,
        lambda: RatingModel.load_or_fit(f"{path}/current", ratings, profiles, params),
        lambda: RatingModel.train(combined_ratings, profiles, params),
    )
    candidate_model.save(spark, f"{path}/candidate")
    results = concurrently(
        spark,
        lambda: evaluate_model("current", current_model),
        lambda: evaluate_model("candidate", candidate_model),
    )
    holdout_rmses = [result.holdout_rmse for result in results]
    best_result = results[
        None not in holdout_rmses and holdout_rmses[1] < holdout_rmses[0]
    ]
    RatingModel.serve(
        spark, path, VersionedFolder(spark, f"{path}/{best_result.model}").current()
    )
    return literal_table(
        spark, [(*result, result is best_result) for result in results], _REPORT_SCHEMA
    )
