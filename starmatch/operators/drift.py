"""Feature drift between a model's training data and its scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.operators.features import FEATURES, Profiles
from starmatch.operators.ratings import PAIR_KEYS
from starmatch.plans.ordering import with_ordered_totals
from starmatch.plans.staging import literal_table

_DATASETS = ("training", "request")


def compute_feature_drift(
    profiles: Profiles, ratings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compare each feature's distribution between the training rows and the requests, before imputation.

    Reports non-null and null counts per dataset. ``outside_count`` counts requests outside the training range, where
    trees cannot extrapolate. ``distance`` is the exact Kolmogorov-Smirnov statistic: the largest difference between
    the two empirical CDFs. Both are null when a dataset they depend on has no values. Only distinct values are
    sorted, and no single task processes all the values of a feature.
    """
    null_fills = dict.fromkeys(FEATURES)
    training = profiles.training_rows(ratings, null_fills).selectExpr(
        "1L AS training", "0L AS request", *FEATURES
    )
    scoring = profiles.scoring_rows(requests.select(*PAIR_KEYS), null_fills).selectExpr(
        "0L", "1L", *FEATURES
    )
    values = training.union(scoring).unpivot(
        list(_DATASETS), list(FEATURES), "feature", "value"
    )
    schema = "training BIGINT, request BIGINT, feature STRING, value DOUBLE"
    values = values.union(
        literal_table(
            ratings.sparkSession, [(0, 0, name, None) for name in FEATURES], schema
        )
    )
    value_counts = values.groupBy("feature", "value").agg(
        *(F.sum(dataset).alias(dataset) for dataset in _DATASETS)
    )

    non_null = {
        dataset: F.expr(f"IF(value IS NULL, 0, {dataset})") for dataset in _DATASETS
    }
    cumulative, totals = (
        {f"{dataset}_{name}": non_null[dataset] for dataset in _DATASETS}
        for name in ("below", "total")
    )
    counts = (
        F.sum(count).alias(f"{dataset}_{name}")
        for dataset in _DATASETS
        for name, count in (
            ("present", non_null[dataset]),
            ("missing", F.col(dataset) - non_null[dataset]),
        )
    )
    is_out_of_range = F.expr(
        "training_below + training = 0 OR training_below = training_total"
    )
    cdf_diff = F.try_divide("training_below", "training_total") - F.try_divide(
        "request_below", "request_total"
    )
    out_of_range = F.when(
        F.col("training_total") > 0, non_null["request"] * is_out_of_range.cast("int")
    )
    by_feature = with_ordered_totals(
        value_counts, ["feature"], ["value"], cumulative, totals
    ).groupBy("feature")
    return by_feature.agg(
        *counts,
        F.sum(out_of_range).alias("outside_count"),
        F.max(F.abs(cdf_diff)).alias("distance"),
    )
