"""Test that streaming jobs match their reference SQL across micro-batches, mid-batch failures and restarts."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starmatch.jobs.ingest import RATINGS
from starmatch.operators.boosting import RatingModel
from starmatch.queries import collaborative_sql, shared_sql, streams, streams_sql
from starmatch.queries.inputs import Inputs
from starmatch.sources.store import VersionedFolder
from starmatch.sources.tables import Tables
from starmatch.streaming import feed
from starmatch.streaming.ingest import RatingFileIngestJob, read_landing_stream
from starmatch.streaming.serving import PredictionJob, PredictionErrorJob
from tests import made_up_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    run_sql,
    to_tuples,
)

# Job name -> (source table, stored table whose commit is interrupted, reference SQL, job factory).
JOBS = {
    "current ratings": (
        "rating_feed",
        "ratings",
        shared_sql.LATEST_EVENTS,
        lambda inputs, job_dir: feed.CurrentRatingsJob(inputs.spark, job_dir),
    ),
    "business means": (
        "rating_feed",
        "totals",
        streams_sql.FINAL_BUSINESS_MEANS,
        lambda inputs, job_dir: feed.BusinessMeansJob(
            inputs.spark, job_dir, inputs.ratings
        ),
    ),
    "daily ratings": (
        "rating_feed",
        "days",
        streams_sql.DAILY_RATINGS,
        lambda inputs, job_dir: feed.DailyRatingsJob(inputs.spark, job_dir),
    ),
    "newly popular": (
        "rating_feed",
        "arrivals",
        streams_sql.NEWLY_POPULAR_BUSINESSES,
        lambda inputs, job_dir: feed.NewlyPopularJob(
            inputs.spark, job_dir, inputs.ratings
        ),
    ),
    "similar businesses": (
        "ratings",
        "raters",
        streams_sql.FINAL_SIMILAR_BUSINESSES,
        lambda inputs, job_dir: feed.SimilarBusinessesJob(inputs.spark, job_dir),
    ),
    "item-based answers": (
        "rating_requests",
        "predictions",
        collaborative_sql.ITEM_PREDICTIONS,
        lambda inputs, job_dir: PredictionJob.item_based(job_dir, inputs.ratings),
    ),
    "prediction error": (
        "rating_feed",
        "sums",
        streams_sql.DAILY_PREDICTION_ERROR,
        lambda inputs, job_dir: PredictionErrorJob(
            inputs.spark, job_dir, inputs.ratings
        ),
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def run_until_commit(job, stream, table_name, after_commit):
    """Run the job and inject a failure just before it commits to ``table_name``, or just after if ``after_commit``."""
    original_commit = VersionedFolder.commit

    def failing_commit(folder, *args):
        is_target = folder.path.endswith(f"/{table_name}")
        result = (
            original_commit(folder, *args) if after_commit or not is_target else None
        )
        if is_target:
            raise InterruptedError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(VersionedFolder, "commit", failing_commit)
        job.catch_up(stream)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_across_batches_and_restarts(
    spark, odd_tables, tmp_path, name
):
    source, failing_table, reference_sql, create_job = JOBS[name]
    rows = made_up_tables.generate_edge_case_rows()[source]
    random.Random(1).shuffle(rows)
    inputs = Inputs(spark, odd_tables)
    landing_dir = tmp_path / f"{source}.parquet"
    first_split = len(rows) * 6 // 10
    second_split = len(rows) * 98 // 100

    made_up_tables.write_parquet_file(
        landing_dir / "0.parquet", source, rows[:first_split]
    )
    stream = Tables(spark, tmp_path).stream(source, files_per_batch=1)
    job = create_job(inputs, tmp_path / "job")
    job.catch_up(stream)
    made_up_tables.write_parquet_file(
        landing_dir / "1.parquet", source, rows[first_split:second_split]
    )
    run_until_commit(job, stream, failing_table, after_commit=False)
    run_until_commit(job, stream, failing_table, after_commit=True)
    made_up_tables.write_parquet_file(
        landing_dir / "2.parquet", source, rows[second_split:]
    )

    assert (
        assert_matches_sql(
            create_job(inputs, tmp_path / "job").catch_up(stream),
            odd_tables,
            reference_sql,
        )
        > 0
    )


def test_first_delivery_of_late_event_is_counted(spark, tmp_path):
    for index, day in enumerate((20, 21, 1, 20)):
        event = (
            day,
            "u",
            "b",
            4.0,
            made_up_tables.START_TIME,
            made_up_tables.START_TIME + timedelta(days=day),
        )
        file = tmp_path / "rating_feed.parquet" / f"{index}.parquet"
        made_up_tables.write_parquet_file(file, "rating_feed", [event])
        os.utime(file, (index, index))
    daily_df = feed.DailyRatingsJob(spark, tmp_path / "job").catch_up(
        Tables(spark, tmp_path).stream("rating_feed", 1)
    )
    assert_rows_equal(daily_df, [("b", made_up_tables.START_TIME.date(), 1, 4.0, 2)])


def test_line_numbers_are_preserved_when_files_arrive_out_of_order(
    spark, odd_tables, tmp_path
):
    landing_dir = tmp_path / "landing"
    line_numbers = (
        Inputs(spark, odd_tables)
        .archive(RATINGS)
        .land(str(landing_dir), tmp_path / "ledger", lines_per_file=200)
    )
    files = sorted(landing_dir.rglob("part-*"), reverse=True)
    for mtime, file in enumerate(files):
        os.utime(file, (mtime, mtime))
    ingested_df = RatingFileIngestJob(spark, tmp_path / "job", line_numbers).catch_up(
        read_landing_stream(spark, landing_dir, 1)
    )
    assert (
        len(files) > 2
        and assert_matches_sql(
            ingested_df, odd_tables, streams_sql.ACCEPTED_RATING_LINES
        )
        > 0
    )


def test_rerun_ingests_only_new_lines(spark, tmp_path):
    lines = [(10, "u1,A,5"), (20, "u2,A,4"), (15, "u3,A,3"), (99, "u1,A,5")]
    for count in (2, 4, 4):
        tables = made_up_tables.write(tmp_path, {"rating_lines": lines[:count]})
        ingested_df = streams.stream_ingest_ratings_csv(spark, tables, tmp_path / "job")
        assert (
            assert_matches_sql(ingested_df, tables, streams_sql.ACCEPTED_RATING_LINES)
            == count
        )


def test_rating_files_are_ingested_exactly_once_with_consecutive_line_numbers(
    spark, tmp_path
):
    # All lines, including the malformed ones, are synthetic test data.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "monday.csv").write_text(
        "user_id,business_id,stars\nu1,A,5\nu1,A,5\nbroken\n"
    )
    stream = read_landing_stream(spark, landing_dir, files_per_batch=1)
    RatingFileIngestJob(spark, tmp_path / "job").catch_up(stream)
    (landing_dir / "friday.csv").write_text("u2,B,nine\nu2,B,2.5")
    run_until_commit(
        RatingFileIngestJob(spark, tmp_path / "job"),
        stream,
        "ratings",
        after_commit=False,
    )

    job = RatingFileIngestJob(spark, tmp_path / "job")
    assert_rows_equal(
        job.catch_up(stream),
        [(2, "u1", "A", 5.0), (3, "u1", "A", 5.0), (6, "u2", "B", 2.5)],
    )
    assert_rows_equal(
        job.rejected.read().drop("source_file"),
        [(4, "short", "broken"), (5, "bad_stars", "u2,B,nine")],
    )


def test_restarted_hybrid_job_reuses_saved_model(
    spark, odd_tables, tmp_path, monkeypatch
):
    inputs = Inputs(spark, odd_tables)
    landing_dir = tmp_path / "rating_requests.parquet"
    requests = made_up_tables.generate_edge_case_rows()["rating_requests"]
    repeated_requests = [
        (request_id + 10_000, user, business, None)
        for request_id, user, business, _ in requests
    ]

    made_up_tables.write_parquet_file(
        landing_dir / "0.parquet", "rating_requests", requests
    )
    stream = Tables(spark, tmp_path).stream("rating_requests")
    profiles = inputs.profiles()
    first_run = to_tuples(
        PredictionJob.hybrid(tmp_path / "job", inputs.ratings, profiles).catch_up(
            stream
        )
    )
    made_up_tables.write_parquet_file(
        landing_dir / "1.parquet", "rating_requests", repeated_requests
    )
    monkeypatch.delattr(RatingModel, "fit")
    all_predictions_df = PredictionJob.hybrid(
        tmp_path / "job", inputs.ratings, profiles
    ).catch_up(stream)

    assert_rows_equal(
        all_predictions_df,
        first_run + [(row[0] + 10_000, *row[1:]) for row in first_run],
    )
    residual_predictions = to_tuples(
        run_sql(odd_tables, collaborative_sql.RESIDUAL_PREDICTIONS)
    )
    assert_rows_equal(
        [(*row[:3], row[4]) for row in first_run],
        [row[:4] for row in residual_predictions],
    )
