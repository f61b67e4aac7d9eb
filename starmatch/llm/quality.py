"""Score document quality with two co-trained classifiers.

One classifier uses only text content and the other only page metadata (see ``quality_views``). Both are first trained
on the labeled data. In each co-training round, Spark scores every unlabeled document with both, and a sample of each
view's high-confidence predictions is added to the other view's training set as pseudo-labels. Each view is calibrated
on out-of-fold predictions for the true labels, and a final logistic regression combines the two. See Blum and
Mitchell, Combining Labeled and Unlabeled Data with Co-Training, 1998.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.llm.labels import sample_labels
from starmatch.llm.logistic import LinearModel, fit_calibration, fit_logistic
from starmatch.llm.quality_views import content_view, metadata_view
from starmatch.llm.rows import add_struct_fields, bounded_sample, row_key, text_or_empty
from starmatch.plans.staging import concurrently, scratch_scope, stage

VIEWS = ("content", "metadata")
_NUM_FOLDS = 3
# Clip each view's log-odds so that an out-of-distribution page cannot make one view dominate the other.
_MAX_MARGIN = 6.0


@dataclass(frozen=True)
class QualityParams:
    # Categorical columns used by the metadata view, in addition to page size and layout.
    categories: tuple[str, ...] = ("source", "lang")
    # Each view is fitted on at most ``max_labeled`` labeled rows, plus up to ``pseudo_labels`` more per round.
    max_labeled: int = 20_000
    pseudo_labels: int = 1_000
    exchanges: int = 3
    # Minimum calibrated class probability for a prediction to be used as a pseudo-label.
    confidence: float = 0.97
    ridge: float = 1.0
    # Minimum score for a document to be accepted.
    threshold: float = 0.5


class TrainingExamples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, view: str) -> TrainingExamples:
        values = table[view].combine_chunks().flatten().to_numpy()
        return cls(values.reshape(len(table), -1), table["label"].to_numpy())


@dataclass(frozen=True)
class QualityModel:
    """A calibrated log-odds model per view, the model that combines them, and each view's pseudo-label count."""

    params: QualityParams
    views: dict[str, LinearModel]
    combination: LinearModel
    taught: dict[str, int]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, params: QualityParams = QualityParams()
    ) -> QualityModel:
        """Fit on all of ``docs`` and on ``labels``, which has ``doc_id`` and ``quality`` (1 for good) columns.

        Labels that are null, conflicting or have no matching document are ignored. Duplicate rows count once and blank
        texts are skipped. If either class has fewer than three examples, this warns and returns a model whose
        ``is_fitted`` is false and which scores every non-blank text 0.5.
        """
        spark = docs.sparkSession
        with scratch_scope(spark):
            featurized = docs.filter(_has_words()).select(
                "doc_id",
                F.xxhash64(row_key(*params.categories)).alias("row"),
                content_view().alias("content"),
                metadata_view(params.categories).alias("metadata"),
            )
            sampled_labels = sample_labels(labels, "quality", docs, params.max_labeled)
            rows = stage(
                featurized.join(F.broadcast(sampled_labels), "doc_id", "left").drop(
                    "doc_id"
                )
            )
            examples = rows.filter("label IS NOT NULL").distinct()
            labeled = bounded_sample(
                examples, params.max_labeled, F.col("row")
            ).toArrow()
            if min(np.bincount(labeled["label"].to_numpy(), minlength=2)) < _NUM_FOLDS:
                warnings.warn(
                    f"A class has fewer than {_NUM_FOLDS} usable labels, so no quality is judged",
                    stacklevel=2,
                )
                return cls(
                    params,
                    {},
                    LinearModel(np.zeros(len(VIEWS)), 0.0),
                    dict.fromkeys(VIEWS, 0),
                )

            pseudo_labeled = dict.fromkeys(VIEWS, labeled.slice(0, 0))
            for iteration in range(params.exchanges):
                view_margins = (
                    _fit_view(view, labeled, pseudo_labeled[view], params.ridge)[
                        0
                    ].margin(view)
                    for view in VIEWS
                )
                sampling_jobs = [
                    partial(
                        _sample_pseudo_labels, rows, margin, labeled, iteration, params
                    )
                    for margin in view_margins
                ]
                for target_view, sample in zip(
                    reversed(VIEWS), concurrently(spark, *sampling_jobs)
                ):
                    is_new = ~np.isin(
                        sample["row"].to_numpy(),
                        pseudo_labeled[target_view]["row"].to_numpy(),
                    )
                    pseudo_labeled[target_view] = pa.concat_tables(
                        [
                            pseudo_labeled[target_view],
                            sample.filter(is_new).cast(labeled.schema),
                        ]
                    )

        models, margins = zip(
            *(
                _fit_view(view, labeled, pseudo_labeled[view], params.ridge)
                for view in VIEWS
            )
        )
        clipped_margins = np.column_stack(margins).clip(-_MAX_MARGIN, _MAX_MARGIN)
        combination = fit_calibration(clipped_margins, labeled["label"].to_numpy())
        return cls(
            params,
            dict(zip(VIEWS, models)),
            combination,
            {view: len(pseudo_labeled[view]) for view in VIEWS},
        )

    @property
    def is_fitted(self) -> bool:
        return bool(self.views)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probabilities ``content_score``, ``metadata_score`` and combined ``score``, plus ``accepted``.

        Also adds ``is_fitted``, which is false if the model had too few labels to train on.

        The threshold is inclusive. Null, empty and blank texts get a ``score`` of 0, and null is treated as its own
        category. Duplicate rows are preserved, and existing columns with the same names are overwritten. Texts are
        never truncated, and empty input returns no rows.
        """
        features = {
            "content": content_view(),
            "metadata": metadata_view(self.params.categories),
        }
        margins = {
            f"{view}_score": (
                self.views[view].margin(features[view]) if self.views else F.lit(0.0)
            )
            for view in VIEWS
        }
        scored = add_struct_fields(
            docs, F.struct(*(margin.alias(name) for name, margin in margins.items()))
        )
        clipped_margins = F.array(
            *(
                F.least(F.greatest(name, F.lit(-_MAX_MARGIN)), F.lit(_MAX_MARGIN))
                for name in margins
            )
        )
        log_odds = {
            "score": self.combination.margin(clipped_margins),
            **{name: F.col(name) for name in margins},
        }
        probabilities = {
            name: (1 + F.tanh(value / 2)) / 2 for name, value in log_odds.items()
        }
        scored = scored.withColumns(
            {
                **probabilities,
                "score": F.when(_has_words(), probabilities["score"]).otherwise(0.0),
            }
        )
        is_accepted = F.col("score") >= self.params.threshold
        return scored.withColumns(
            {"accepted": is_accepted, "is_fitted": F.lit(self.is_fitted)}
        )


def _has_words() -> Column:
    return text_or_empty().rlike(r"\S")


def _fit_view(
    view: str, labeled: pa.Table, pseudo_labeled: pa.Table, ridge: float
) -> tuple[LinearModel, np.ndarray]:
    """Fit one view, returning its calibrated model and its calibrated out-of-fold margins for the labeled rows."""
    features, labels = TrainingExamples.of(
        pa.concat_tables([labeled, pseudo_labeled]), view
    )
    # Stratify the folds by class. Pseudo-labeled rows belong to no fold, so they are only used for training.
    folds = np.full(len(labels), -1)
    folds[np.argsort(labels[: len(labeled)], kind="stable")] = (
        np.arange(len(labeled)) % _NUM_FOLDS
    )
    models = [
        fit_logistic(features[folds != fold], labels[folds != fold], ridge)
        for fold in range(_NUM_FOLDS)
    ]
    oof_margins = np.choose(
        folds[: len(labeled)],
        [model.margins(features[: len(labeled)]) for model in models],
    )
    (slope,), intercept = fit_calibration(oof_margins[:, None], labels[: len(labeled)])
    weights, bias = (np.mean(fold_values, axis=0) for fold_values in zip(*models))
    return (
        LinearModel(slope * weights, float(slope * bias + intercept)),
        slope * oof_margins + intercept,
    )


def _sample_pseudo_labels(
    rows: DataFrame, margin: Column, labeled: pa.Table, turn: int, params: QualityParams
) -> pa.Table:
    """Draw a fresh sample of unlabeled rows with a high-confidence ``margin``, matching the labeled class proportions.

    A round never adds more rows than the labeled set has, so that a view's errors cannot outweigh the true labels.
    """
    min_margin = math.log(params.confidence / (1 - params.confidence))
    quotas = np.bincount(labeled["label"].to_numpy()) * min(
        params.pseudo_labels / len(labeled), 1
    )
    unlabeled = rows.filter("label IS NULL")
    sampling_key = F.struct("row", F.lit(turn))
    samples = [
        bounded_sample(unlabeled.filter(is_confident), int(quotas[label]), sampling_key)
        .withColumn("label", F.lit(label))
        .toArrow()
        for label, is_confident in enumerate(
            [margin <= -min_margin, margin >= min_margin]
        )
    ]
    return pa.concat_tables(samples)
