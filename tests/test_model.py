"""Tests for the rating model and hybrid predictor: holdout accuracy and exactly verifiable behavior."""

import pytest
from pyspark.sql import functions as F
from starmatch.jobs.retrain import retrain
from starmatch.operators.attribution import explain_predictions
from starmatch.operators.boosting import RatingModel, TreeParams
from starmatch.operators.features import FEATURES, Profiles
from starmatch.plans.staging import literal_table, stage
from starmatch.queries import (
    evaluation_sql,
    ingestion,
    ingestion_sql,
    model,
    model_sql,
)
from starmatch.queries import evaluation as evaluation_queries
from starmatch.queries.inputs import Inputs
from starmatch.queries.shared_sql import substitute_tables
from starmatch.sources.tables import SCHEMAS
from tests import made_up_tables
from tests.support import (
    assert_rows_equal,
    load_held_out_stars,
    make_ratings_df,
    make_requests_df,
    rmse,
    run_sql,
    to_tuples,
)


def valid_stars_or_default(value):
    return value if 1 <= value <= 5 else 2.5


@pytest.fixture(scope="module")
def inputs(spark, sample_tables):
    return Inputs(spark, sample_tables)


def test_feature_importances_are_consistent_with_label_correlations(
    spark, sample_tables, tmp_path
):
    report = (
        model.train_rating_model(spark, sample_tables, tmp_path)
        .orderBy(F.desc("importance"))
        .collect()
    )
    correlations = to_tuples(run_sql(sample_tables, model_sql.LABEL_CORRELATIONS))
    most_correlated_feature, row_count, *_ = max(
        correlations, key=lambda row: abs(row[3])
    )
    assert sorted(row.feature for row in report) == sorted(FEATURES)
    assert most_correlated_feature in [row.feature for row in report[:3]]
    assert (
        sum(row.importance for row in report) == pytest.approx(1)
        and report[-1].importance >= 0
    )
    assert (
        {row.training_rows for row in report}
        == {row_count}
        == {RatingModel.load(spark, tmp_path).training_rows}
    )


def test_only_predictive_feature_gets_attribution(spark):
    users = [(1, "kind", 5, 4.5), (2, "harsh", 5, 1.5)]
    businesses = [(1, "b", "Oslo", 3.0, 1.0, 1.0, 9, 1, None, None)]
    profiles = Profiles.build(
        literal_table(spark, users, SCHEMAS["user_profiles"]),
        spark.createDataFrame(businesses, SCHEMAS["business_profiles"]),
    )
    ratings_df = make_ratings_df(
        spark, [("kind", "b", 5.0)] * 3 + [("harsh", "b", 1.0)]
    )
    trained_model = RatingModel.train(ratings_df, profiles, TreeParams(trees=2))
    attributions_df = explain_predictions(
        trained_model,
        make_requests_df(spark, [("kind", "b"), ("harsh", "new")]),
        profiles,
    )
    expected = [
        (1, 5.0, 4.0, 0.0, 1.0, *[0.0] * 9),
        (2, 1.0, 4.0, 0.0, -3.0, *[0.0] * 9),
    ]
    assert_rows_equal(attributions_df.drop("user_id", "business_id"), expected)
    assert trained_model.importances == {
        name: float(name == "user_average_stars") for name in FEATURES
    }


@pytest.fixture
def corners(spark, tmp_path):
    """Return synthetic inputs where a "kind" user and an open business each add three stars.

    No row in the ratings table combines both effects.
    """
    ratings = [
        ("harsh", "closed", 1.0),
        ("kind", "closed", 4.0),
        ("harsh", "open", 4.0),
    ]
    users = [("harsh", 1, 1.0), ("kind", 1, 5.0), ("also kind", 1, 5.0)]
    tables = {
        "ratings": ratings,
        "user_profiles": users,
        "business_profiles": [
            (business_id, *[None] * 5, is_open, None)
            for business_id, is_open in (("closed", 0), ("open", 1))
        ],
        "rating_requests": [
            ("also kind", "open", 5.0),
            ("new", "closed", None),
            ("kind", "closed", 1.0),
        ],
        "rating_feed": [
            ("kind", "open", 4.5, made_up_tables.START_TIME, made_up_tables.START_TIME)
        ],
    }
    tables_with_ids = {
        name: [(row_id, *row) for row_id, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return Inputs(
        spark,
        made_up_tables.write(
            tmp_path,
            {**tables_with_ids, "rating_feed": tables_with_ids["rating_feed"] * 2},
        ),
    )


def test_retrained_model_is_promoted_only_if_strictly_better(spark, corners, tmp_path):
    profiles = corners.profiles()
    model_path = tmp_path / "model"

    def run_retrain(ratings_df, feed_df):
        report_df = retrain(
            ratings_df,
            feed_df,
            corners["rating_requests"],
            profiles,
            model_path,
            TreeParams(trees=1),
        )
        return to_tuples(report_df), RatingModel.load(spark, model_path).training_rows

    current_metrics = ("current", 3, 1, 2.0, 1.0)
    feed_df = corners["rating_feed"]
    assert run_retrain(corners.ratings, feed_df.limit(0)) == (
        [(*current_metrics, True), ("candidate", *current_metrics[1:], False)],
        3,
    )
    assert run_retrain(corners.ratings, feed_df) == (
        [(*current_metrics, False), ("candidate", 4, 1, 1.625, 0.5, True)],
        4,
    )
    # The saved model keeps its own baseline even if the ratings have changed since it was trained.
    assert (
        run_retrain(corners.ratings.filter("stars > 1"), feed_df)[0][0][:5]
        == current_metrics
    )


def test_retrain_holdout_joins_profiles_only_for_requested_pairs(
    corners, tmp_path, monkeypatch
):
    original_training_rows = Profiles.training_rows
    joined_row_counts = []

    def spy_training_rows(profiles, ratings, fills):
        joined_row_counts.append(ratings.count())
        return original_training_rows(profiles, ratings, fills)

    monkeypatch.setattr(Profiles, "training_rows", spy_training_rows)
    feed_df = corners["rating_feed"]
    requests_df = corners["rating_requests"]
    retrain(
        corners.ratings,
        feed_df,
        requests_df,
        corners.profiles(),
        tmp_path / "model",
        TreeParams(trees=1),
    )
    assert sorted(joined_row_counts) == [1, 3, 4]


def test_tuning_selects_depth_with_lowest_holdout_rmse(spark, sample_tables):
    rows = (
        evaluation_queries.tune_rating_model(spark, sample_tables)
        .orderBy("max_depth")
        .collect()
    )
    (mean,) = to_tuples(
        run_sql(sample_tables, f"SELECT avg(label) FROM ({model_sql.TRAINING_ROWS})")
    )[0]
    labels = load_held_out_stars(sample_tables).values()
    baseline_rmse = rmse((mean, stars) for stars in labels)
    assert_rows_equal(
        [row[:3] for row in rows],
        [(depth, len(labels), baseline_rmse) for depth in (2, 4, 6)],
    )
    assert rows[2].train_rmse < rows[1].train_rmse < rows[0].train_rmse
    (best,) = [row for row in rows if row.is_best]
    assert (
        best.holdout_rmse
        == min(row.holdout_rmse for row in rows)
        <= 0.9 * baseline_rmse
    )


def test_all_fitted_predictors_beat_mean_baseline(spark, sample_tables):
    error_rows = to_tuples(run_sql(sample_tables, evaluation_sql.COLLABORATIVE_ERRORS))
    baseline_by_segment = {
        segment: metrics
        for predictor, segment, *metrics in error_rows
        if predictor == "global_mean"
    }
    rows = evaluation_queries.evaluate_fitted_predictors(spark, sample_tables).collect()
    assert len(rows) == 4 * len(baseline_by_segment) and all(
        row.request_count == baseline_by_segment[row.segment][0] for row in rows
    )
    assert all(
        row.rmse < baseline_by_segment["all"][1] for row in rows if row.segment == "all"
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "query",
    [ingestion.predict_model_based_from_folder, ingestion.predict_hybrid_from_folder],
)
def test_model_trained_from_raw_files_beats_mean_baseline(spark, sample_tables, query):
    labeled_requests_sql = substitute_tables(
        ingestion_sql.PARSED_RATINGS, rating_lines="SELECT * FROM request_lines"
    )
    labels = dict(
        to_tuples(
            run_sql(
                sample_tables,
                f"SELECT line_no, stars FROM ({labeled_requests_sql}) WHERE status = 'ok'",
            )
        )
    )
    ((mean,),) = to_tuples(
        run_sql(
            sample_tables, f"SELECT avg(stars) FROM ({ingestion_sql.PARSED_RATINGS})"
        )
    )
    rows = query(spark, sample_tables).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        to_tuples(run_sql(sample_tables, ingestion_sql.REQUESTS_FROM_LINES)),
    )
    model_rmse = rmse(
        (row.prediction, labels[row.line_no]) for row in rows if row.line_no in labels
    )
    assert len(labels) >= 500 and model_rmse < rmse(
        (mean, stars) for stars in labels.values()
    )
