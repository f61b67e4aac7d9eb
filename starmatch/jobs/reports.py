"""The four main jobs. Each takes typed tables, writes a CSV report and returns the result with all its columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmatch.functions.minhash import MinHash
from starmatch.operators import lsh
from starmatch.operators.boosting import RatingModel, TreeParams
from starmatch.operators.features import Profiles
from starmatch.operators.hybrid import HybridParams, predict_hybrid
from starmatch.operators.item_cf import FIRST, MAX_NEIGHBORS, predict_item_based
from starmatch.operators.sets import MIN_SIMILARITY
from starmatch.plans.staging import stage
from starmatch.sources.reports import Report


@dataclass(frozen=True)
class PredictionInputs:
    """Prediction job inputs: raw ``ratings``, ``requests`` with a ``request_id``, and ``profiles`` if model-based."""

    ratings: DataFrame
    requests: DataFrame
    profiles: Profiles | None = None

    @property
    def pairs(self) -> DataFrame:
        """The requests with only their id columns, excluding any held-out ratings."""
        return self.requests.select("request_id", "user_id", "business_id")


def report_similar_businesses(
    ratings: DataFrame,
    report: Report,
    threshold: float = MIN_SIMILARITY,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Find business pairs with similar rater sets using MinHash LSH and write them sorted by both ids."""
    pairs = stage(lsh.find_similar_businesses(ratings, threshold, minhash))
    report.write_similar_pairs(pairs)
    return pairs


def item_based(
    inputs: PredictionInputs,
    report: Report,
    max_neighbors: int = MAX_NEIGHBORS,
    order: str = FIRST,
) -> DataFrame:
    """Compute item-based collaborative filtering predictions and write them in request order."""
    predictions = stage(
        predict_item_based(inputs.ratings, inputs.pairs, max_neighbors, order)
    )
    report.write_predictions(predictions, order=["request_id"])
    return predictions


def report_model_based_predictions(
    inputs: PredictionInputs,
    report: Report,
    trees: TreeParams = TreeParams(),
    fill_strategy: str = "mean",
    out_of_range: str = "reset",
) -> DataFrame:
    """Train a rating model and write its predictions sorted by user and business."""
    model = RatingModel.train(inputs.ratings, inputs.profiles, trees, fill_strategy)
    predictions = stage(model.predict(inputs.pairs, inputs.profiles, out_of_range))
    report.write_predictions(predictions)
    return predictions


def hybrid(
    inputs: PredictionInputs, report: Report, params: HybridParams = HybridParams()
) -> DataFrame:
    """Train a hybrid model and write its predictions sorted by user and business."""
    predictions = stage(
        predict_hybrid(inputs.ratings, inputs.profiles, inputs.pairs, params)
    )
    report.write_predictions(predictions)
    return predictions
