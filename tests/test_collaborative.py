"""Tests for neighborhood-based collaborative filtering, using a rating matrix small enough to verify by hand."""

import math
import random

import pytest
from pyspark.sql import functions as F

from starmatch.operators.item_cf import STRONGEST, ItemCF, neighbor_order
from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.pearson import DeferredEntries
from starmatch.plans import joins
from tests.support import (
    assert_rows_equal,
    make_ratings_df,
    make_requests_df,
    to_tuples,
)

STARS_BY_BUSINESS = {
    "A": {"u1": 5, "u2": 3, "u3": 1},
    "B": {"u1": 4, "u2": 3, "u3": 1, "u4": 4},
    "C": {"u1": 1, "u2": 3, "u3": 5, "u4": 2, "u5": 4},
    "D": {"u4": 5, "u6": 3},
    "E": {"u2": 2, "u4": 2},
    "F": {"u7": 5},
}
# Maps (user_id, business_id) to (item-based prediction, residual prediction, residual alpha).
EXPECTED_PREDICTIONS = {
    ("u4", "A"): (3.536811, 3.511625, 0.796),
    # No co-raters: only the item-based prediction inverts a ratio of means that exceeds 1.
    ("u1", "D"): (4.428571, 4.199, 0.597),
    # The only neighbor has a negative weight.
    ("u5", "A"): (3.0, 2.801, 0.199),
    # An undefined correlation has weight 1 in the item-based prediction and 0 in the residual prediction.
    ("u5", "E"): (4.0, 3.0, 0.199),
    # A business that was already rated is its own neighbor.
    ("u6", "D"): (3.0, 3.801, 0.199),
    # The user has not rated any popular business.
    ("u7", "A"): (5.0, 4.0, 0.0),
    # Residual filtering treats a business that is not popular as unknown.
    ("u1", "F"): (3.333333, 3.333333, 0.995),
    ("u9", "F"): (5.0, 2.5, 0.995),
    # Cold-start users and businesses, including a user ID that matches a business ID.
    ("B", "A"): (3.0, 3.0, 0.995),
    ("u1", "Z"): (3.333333, 3.333333, 0.995),
    (None, None): (2.5, 2.5, 0.995),
}


def make_rating_matrix(spark, stars_by_business):
    rows = [
        (user, business, float(stars))
        for business, stars_by_user in stars_by_business.items()
        for user, stars in stars_by_user.items()
    ]
    return RatingMatrix.build(make_ratings_df(spark, rows))


@pytest.fixture(scope="module")
def matrix(spark):
    return make_rating_matrix(spark, STARS_BY_BUSINESS)


@pytest.fixture(scope="module")
def item_based(matrix):
    return ItemCF.for_serving(matrix)


def test_item_based_predictions(spark, item_based):
    predictions_df = item_based.predict(
        make_requests_df(spark, list(EXPECTED_PREDICTIONS) * 2)
    ).drop("request_id")
    assert_rows_equal(
        predictions_df,
        [(*pair, values[0]) for pair, values in EXPECTED_PREDICTIONS.items()] * 2,
        tolerance=1e-6,
    )


def test_weights_center_on_overall_item_means_not_co_rater_means(spark, item_based):
    explanation_df = item_based.explain(make_requests_df(spark, [("u4", "A")])).select(
        "place", "neighbor_id", "weight", "basis"
    )
    expected = [
        (1, "B", 6 / math.sqrt(40), "pearson"),
        (2, "D", 0.75, "mean_ratio"),
        (3, "E", 1.0, "flat"),
    ]
    assert_rows_equal(explanation_df, expected)


def test_max_neighbors_keeps_first_or_strongest_neighbors(spark, item_based):
    request_df = make_requests_df(spark, [("u4", "A")])
    assert item_based.predict(
        request_df, max_neighbors=1
    ).first().prediction == pytest.approx(4.0)
    assert item_based.predict(
        request_df, max_neighbors=1, order=STRONGEST
    ).first().prediction == pytest.approx(2.0)
    with pytest.raises(ValueError, match="order"):
        neighbor_order("nearest")


def test_scans_full_history_when_prefix_has_no_usable_neighbors(spark, as_if_skewed):
    anticorrelated = {
        f"opposed{i}": {"fan": 1, "critic": 5, "keen": 3} for i in range(12)
    }
    correlated = {
        f"alike{i}": {"fan": 5, "critic": 1, "keen": stars}
        for i, stars in enumerate((2, 2, 5))
    }
    matrix = make_rating_matrix(
        spark, {"target": {"fan": 5, "critic": 1}, **anticorrelated, **correlated}
    )
    requests_df = make_requests_df(spark, [("keen", "target"), ("keen", "opposed5")])
    predictions_df = ItemCF.for_requests(matrix, requests_df).predict(
        requests_df, max_neighbors=2
    )
    assert_rows_equal(
        predictions_df.select("business_id", "prediction"),
        [("target", 2.0), ("opposed5", 3.0)],
    )


def test_hub_lookups_for_one_business_are_balanced_across_partitions(
    spark, as_if_skewed, monkeypatch
):
    entries_df = spark.range(200 * 200).selectExpr(
        "id DIV 200 AS item", "id % 200 AS link", "1D AS deviation"
    )
    partial_sums_df = spark.range(1, 200).selectExpr(
        "0L AS a", "id AS b", "0L AS common", "0D AS xy", "0D AS xx", "0D AS yy"
    )
    partition_sizes = []
    original_tiled_join = joins.tiled_join

    def tiled_join_spy(*args):
        joined_df = original_tiled_join(*args)
        partition_sizes.extend(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(joins, "tiled_join", tiled_join_spy)
    totals_df = DeferredEntries.of(entries_df).add_products(partial_sums_df, "a", "b")
    assert_rows_equal(
        totals_df,
        [(0, other_item, 200, 200.0, 200.0, 200.0) for other_item in range(1, 200)],
    )
    assert max(partition_sizes) < sum(partition_sizes) / 3
