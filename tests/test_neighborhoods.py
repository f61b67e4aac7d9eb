"""Test that item-based prediction shuffles rating histories rather than business pairs and remains exact."""

import random

import pytest

from starmatch.operators.item_cf import ItemCF
from starmatch.plans.staging import scratch_scope
from starmatch.queries import collaborative_sql
from starmatch.queries.inputs import Inputs
from starmatch.streaming.serving import predict_batch
from tests import made_up_tables
from tests.made_up_towns import write_synthetic_towns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    count_staged_rows,
    run_sql,
    to_tuples,
)


@pytest.fixture(scope="module")
def keen_towns(tmp_path_factory):
    return write_synthetic_towns(
        tmp_path_factory.mktemp("towns"),
        towns=6,
        users=12,
        businesses=300,
        history=150,
        asked=25,
    )


def test_serving_stages_far_fewer_rows_than_all_business_pairs(spark, keen_towns):
    inputs = Inputs(spark, keen_towns)
    total_pairs = 6 * 300 * 300 // 2
    matrix = inputs.matrix()
    small_batch_df = inputs.pairs.filter("request_id BETWEEN 1 AND 3")
    expected = [
        row
        for row in to_tuples(run_sql(keen_towns, collaborative_sql.ITEM_PREDICTIONS))
        if 1 <= row[0] <= 3
    ]
    assert (
        count_staged_rows(
            spark, lambda: predict_batch(ItemCF.for_serving(matrix), inputs.pairs)
        )
        < total_pairs / 10
    )
    with scratch_scope(spark):
        predictor = ItemCF.for_serving(matrix)
        for _ in range(2):
            assert (
                count_staged_rows(
                    spark,
                    lambda: assert_rows_equal(
                        predict_batch(predictor, small_batch_df), expected
                    ),
                )
                < total_pairs / 10
            )


def test_predictions_are_exact_with_hubs_hot_keys_and_split_communities(
    spark, tmp_path
):
    rng = random.Random(12)
    business_ids = [f"b{i}" for i in range(60)]
    rated_pairs = [
        (f"u{user}", business)
        for user in range(120)
        for business in (*rng.sample(business_ids, 5), "chain", f"mall{user % 3}")
    ]
    rated_pairs += (
        [("keen", business) for business in (*business_ids[:25], "chain")]
        + rng.sample(rated_pairs, 40)
        + [("loner", "remote")]
    )
    user_ids = ["keen", "loner", None, *(f"u{user}" for user in range(30))]
    requested_pairs = [
        (user, business)
        for user in user_ids
        for business in (
            "chain",
            "mall0",
            "b1",
            "remote",
            None,
            *rng.sample(business_ids, 3),
        )
    ]
    tables = {
        "ratings": [
            (rating_id, *pair, rng.randint(2, 10) / 2)
            for rating_id, pair in enumerate(rated_pairs)
        ],
        "rating_requests": [
            (request_id, *pair, None) for request_id, pair in enumerate(requested_pairs)
        ],
    }
    data_dir = made_up_tables.write(tmp_path, tables)
    matrix = Inputs(spark, data_dir).matrix()
    requests_df = Inputs(spark, data_dir).pairs
    settings = {
        "spark.starmatch.hubDegree": 20,
        "spark.starmatch.hotKeyRows": 100,
        "spark.starmatch.taskRows": 1_200,
    }
    with configured(spark, settings):
        predictor = ItemCF.for_requests(matrix, requests_df)
        assert predictor.communities().is_grouped
        assert_matches_sql(
            predictor.predict(requests_df), data_dir, collaborative_sql.ITEM_PREDICTIONS
        )
