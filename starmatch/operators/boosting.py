"""The rating model: gradient-boosted regression trees over the profile features, stored and applied by MLlib."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.filesystem import StoragePath
from starmatch.functions.stars import DEFAULT_STARS, get_out_of_range_rule
from starmatch.operators.features import FEATURES, Profiles
from starmatch.operators.levels import compute_feature_bins
from starmatch.operators.tree_growth import BinnedDataset
from starmatch.plans.staging import stage
from starmatch.sources.store import VersionedFolder

_SERVING_FILE = "serving.txt"


@dataclass(frozen=True)
class TreeParams:
    """Boosting hyperparameters. Training makes one pass over the data per level of each tree."""

    trees: int = 20
    max_depth: int = 5
    step_size: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class TrainingSet:
    """Staged ``rows`` with ``label`` and the features, plus the binned copy used to train the trees."""

    rows: DataFrame
    fills: Mapping[str, float]
    row_count: int
    mean_label: float
    leveled: BinnedDataset


@contextmanager
def training_set(
    ratings: DataFrame, profiles: Profiles, fill_strategy: str = "mean"
) -> Iterator[TrainingSet]:
    """Build the training set and keep it cached for the duration of the ``with`` block."""
    fill_values = profiles.fill_values(fill_strategy)
    rows = stage(
        profiles.training_rows(ratings, fill_values).select("label", *FEATURES)
    )
    count, mean = rows.selectExpr("count(*)", "avg(label)").first()
    if count:
        binned = BinnedDataset(
            rows,
            compute_feature_bins(rows.withColumn("weight", F.lit(1)), FEATURES, count),
            count,
        )
    else:
        defaults = {
            name: F.lit(value)
            for name, value in {"label": DEFAULT_STARS, **fill_values}.items()
        }
        bins = {name: [fill_values[name]] for name in FEATURES}
        binned = BinnedDataset(
            ratings.sparkSession.range(1).withColumns(defaults), bins, 1
        )
    with binned:
        yield TrainingSet(rows, fill_values, count, mean or DEFAULT_STARS, binned)


@dataclass(frozen=True)
class RatingModel:
    """Fitted trees, together with the fill values, row count and mean label of their training set."""

    trees: GBTRegressionModel
    fills: Mapping[str, float]
    training_rows: int
    # None if the model was saved without this field.
    mean_label: float | None = None

    @classmethod
    def train(
        cls,
        ratings: DataFrame,
        profiles: Profiles,
        params: TreeParams = TreeParams(),
        fill_strategy: str = "mean",
    ) -> RatingModel:
        """Build a training set from raw ratings and fit a model to it."""
        with training_set(ratings, profiles, fill_strategy) as training_data:
            return cls.fit(training_data, params)

    @classmethod
    def fit(
        cls, training_data: TrainingSet, params: TreeParams = TreeParams()
    ) -> RatingModel:
        """Fit a model to a prepared training set. If the set is empty, the model predicts the default rating."""
        boost_args = (params.trees, params.max_depth, params.step_size)
        trees = training_data.leveled.boost(
            *boost_args, seed=params.seed, predictionCol="raw_prediction"
        )
        return cls(
            trees,
            training_data.fills,
            training_data.row_count,
            training_data.mean_label,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load the model most recently saved or promoted to serving at ``path``."""
        folder = StoragePath(spark, VersionedFolder(spark, path).current())
        if (folder / _SERVING_FILE).exists():
            folder = StoragePath(spark, path) / (folder / _SERVING_FILE).read_text()
        metadata = json.loads((folder / "inputs.json").read_text())
        if tuple(features := metadata.pop("features")) != FEATURES:
            raise ValueError(
                f"The model at {path} was trained on other features: {features}"
            )
        return cls(GBTRegressionModel.load(f"{folder}/trees"), **metadata)

    @classmethod
    def load_or_fit(
        cls,
        path: str,
        ratings: DataFrame,
        profiles: Profiles,
        params: TreeParams = TreeParams(),
        fill_strategy: str = "mean",
    ) -> RatingModel:
        """Load the model at ``path``, training and saving one first if none exists."""
        spark = ratings.sparkSession
        if not VersionedFolder(spark, path).exists():
            cls.train(ratings, profiles, params, fill_strategy).save(spark, path)
        return cls.load(spark, path)

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the trees, feature order and fill values, replacing any model at ``path``."""
        metadata = {
            "features": FEATURES,
            "fills": dict(self.fills),
            "training_rows": self.training_rows,
            "mean_label": self.mean_label,
        }

        def write(folder: str, _: int) -> None:
            self.trees.save(f"{folder}/trees")
            StoragePath(spark, f"{folder}/inputs.json").create(
                json.dumps(metadata, indent=2)
            )

        return VersionedFolder(spark, path).commit(write)

    @staticmethod
    def serve(spark: SparkSession, path: str, version_path: str) -> None:
        """Atomically promote a version saved under ``path`` by :meth:`save`, so that :meth:`load` returns it."""
        name = version_path.removeprefix(str(path)).lstrip("/")
        VersionedFolder(spark, path).commit(
            lambda folder, _: StoragePath(spark, f"{folder}/{_SERVING_FILE}").create(
                name
            )
        )

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances: each feature's share of the total error reduction across all splits."""
        return dict(zip(FEATURES, self.trees.featureImportances.toArray().tolist()))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``raw_prediction`` to a DataFrame that has all the feature columns."""
        return self.trees.transform(df.select("*", feature_vector())).drop("features")

    def score(self, requests: DataFrame, profiles: Profiles) -> DataFrame:
        """Add ``raw_prediction``, which may be out of range, to rows with ``user_id`` and ``business_id``."""
        return self.apply(profiles.scoring_rows(requests, self.fills)).select(
            *requests.columns, "raw_prediction"
        )

    def predict(
        self, requests: DataFrame, profiles: Profiles, out_of_range: str = "reset"
    ) -> DataFrame:
        """Add ``prediction``, mapped to the valid rating range by the ``out_of_range`` rule."""
        prediction = get_out_of_range_rule(out_of_range)(F.col("raw_prediction"))
        return self.score(requests, profiles).select(
            *requests.columns, prediction.alias("prediction")
        )


def feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES)).alias("features")
