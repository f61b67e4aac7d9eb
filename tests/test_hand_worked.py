"""Query tests on small synthetic datasets with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from starmatch.operators import core
from starmatch.operators.matrix import RatingMatrix
from starmatch.plans.staging import IterationStager
from starmatch.queries import evaluation, ratings
from tests import made_up_tables
from tests.support import assert_rows_equal, make_ratings_df


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the given tables, prefixing each row with a 1-based ID."""

    def write_tables(**rows_by_table):
        tables_with_ids = {
            name: [(row_id, *row) for row_id, row in enumerate(rows, 1)]
            for name, rows in rows_by_table.items()
        }
        return made_up_tables.write(tmp_path, tables_with_ids)

    return write_tables


def make_business_profile(business_id, latitude):
    return business_id, None, None, latitude, 7.0, None, None, None


def test_audit_counts_data_quality_issues(spark, tables):
    rows = [
        ("u", "A", 5.0),
        ("u", "A", 2.0),
        ("u", "A", 2.0),
        ("v", "B", 1.0),
        (None, None, 9.0),
        ("u", "A", None),
    ]
    data_dir = tables(
        ratings=rows,
        user_profiles=[("u", 1, 1.0)] * 2,
        business_profiles=[make_business_profile("B", 0.0)],
    )
    expected_counts = {
        "null_user": 1,
        "null_business": 1,
        "null_stars": 1,
        "bad_stars": 1,
        "usable": 4,
        "superseded": 2,
    }
    expected_counts |= {
        "contradicted": 1,
        "no_user_profile": 1,
        "no_business_profile": 3,
    }
    assert_rows_equal(ratings.audit_ratings(spark, data_dir), expected_counts.items())


def test_user_and_business_biases_split_residual_equally(spark, tables):
    # Each rating is 2 away from the global mean of 3, so both biases converge in magnitude to b = (2 - b) / 6.
    biases_df = ratings.fit_rating_biases(
        spark, tables(ratings=[("u", "A", 5.0), ("v", "B", 1.0)])
    )
    expected = [
        ("user", "u", 2 / 7),
        ("business", "A", 2 / 7),
        ("user", "v", -2 / 7),
        ("business", "B", -2 / 7),
    ]
    assert_rows_equal(
        biases_df,
        [(side, entity_id, 1, 3.0, bias) for side, entity_id, bias in expected],
    )


def test_backtest_uses_only_earlier_ratings(spark, tables):
    def make_event(user, business, stars, hour):
        return (
            user,
            business,
            stars,
            made_up_tables.START_TIME + timedelta(hours=hour),
            made_up_tables.START_TIME,
        )

    feed = [
        make_event("w", "B", 1.0, 2),
        make_event("u", "B", 2.0, 1),
        make_event("v", "B", 5.0, 1),
        make_event("v", "A", 3.0, 3),
    ]
    backtest_df = evaluation.backtest_mean_predictions(
        spark, tables(ratings=[("u", "A", 4.0)], rating_feed=feed)
    )
    expected = [(1, 2, 0, 3.5), (2, 0, 1, 4.0), (3, 0, 0, 2.5), (4, 1, 1, 4.0)]
    assert_rows_equal(backtest_df.drop("user_id", "business_id", "stars"), expected)


def test_recommendation_ranking_metrics(spark, tables):
    # User u likes A, so is recommended B (Jaccard 2/3), then C (1/3). The cold-start user gets no recommendations.
    rows = [
        ("u", "A", 5.0),
        *((user, business, 1.0) for user, business in ("vA", "vB", "vC", "wA", "wB")),
    ]
    requests = [
        ("u", "C", 5.0),
        ("u", "D", 4.0),
        ("u", "B", 3.0),
        ("u", "A", 5.0),
        ("newcomer", "A", 4.0),
    ]
    dcg = 1 / math.log2(3)
    expected = [
        (1, 2, 0, 1, 0.0, 0.0, 0.0),
        *((k, 2, 1, 2, 1 / k / 2, 0.25, dcg / (1 + dcg) / 2) for k in (5, 10)),
    ]
    assert_rows_equal(
        evaluation.evaluate_recommendations(
            spark, tables(ratings=rows, rating_requests=requests)
        ),
        expected,
    )


def test_dense_core_prunes_long_chain_in_few_iterations(spark, monkeypatch):
    core_rows = [
        (user, business, 3.0) for user in ("u0", "v") for business in ("A", "B")
    ]
    chain_rows = [
        (f"u{index + offset}", f"b{index}", 4.0)
        for index in range(100)
        for offset in (0, 1)
    ]
    staged_columns = []
    original_stage = IterationStager.stage
    monkeypatch.setattr(
        IterationStager,
        "stage",
        lambda stager, df: staged_columns.extend(df.columns)
        or original_stage(stager, df),
    )
    assert_rows_equal(
        core.compute_dense_core(
            RatingMatrix.build(make_ratings_df(spark, core_rows + chain_rows)), 2, 2
        ),
        core_rows,
    )
    assert staged_columns.count("spare") <= 8
