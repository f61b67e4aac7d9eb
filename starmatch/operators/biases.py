"""Baseline predictor with jointly estimated user and business biases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.functions.stars import clamp
from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.rating_grid import RatingGrid
from starmatch.operators.ratings import BUSINESS, USER
from starmatch.plans.staging import stage_all


@dataclass(frozen=True)
class Biases:
    """The model ``stars = global mean + user bias + business bias``. Each table has the entity index and ``bias``."""

    matrix: RatingMatrix
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, sweeps: int = 10, shrinkage: float = 5.0
    ) -> Biases:
        """Fit by alternating least squares: each sweep sets business biases, then user biases, to their mean residual.

        The mean is regularized toward 0, as if there were ``shrinkage`` additional ratings with a zero residual.
        """
        if sweeps < 1:
            raise ValueError("At least one sweep is needed")
        with RatingGrid(matrix, matrix.global_mean, [shrinkage]) as grid:
            fitted = zip((USER, BUSINESS), grid.alternate(F.array(F.lit(0.0)), sweeps))
            tables = (
                df.selectExpr(side.no, side.degree, "fitted[0] AS bias")
                for side, df in fitted
            )
            return cls(matrix, *stage_all(*tables))

    def table(self) -> DataFrame:
        """Return all biases in one table: ``side``, ``entity_id``, ``rating_count``, ``global_mean`` and ``bias``."""
        users, businesses = (
            self.matrix.decode(biases, side, entity_id=side.no).select(
                F.lit(side.name).alias("side"),
                "entity_id",
                F.col(side.degree).alias("rating_count"),
                F.lit(self.matrix.global_mean).alias("global_mean"),
                "bias",
            )
            for side, biases in ((USER, self.users), (BUSINESS, self.businesses))
        )
        return users.union(businesses)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``user_bias``, ``business_bias`` and the clamped ``prediction``. Unseen entities get a bias of 0."""
        with_biases = (
            self.matrix.encode(requests)
            .join(self.users.selectExpr(USER.no, "bias AS user_bias"), USER.no, "left")
            .join(
                self.businesses.selectExpr(BUSINESS.no, "bias AS business_bias"),
                BUSINESS.no,
                "left",
            )
            .fillna(0.0, ["user_bias", "business_bias"])
        )
        prediction = clamp(
            F.col("user_bias") + F.col("business_bias") + self.matrix.global_mean
        )
        return with_biases.select(
            *requests.columns,
            "user_bias",
            "business_bias",
            prediction.alias("prediction"),
        )
