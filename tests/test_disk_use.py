"""Tests that intermediate data is deleted from disk as soon as it is no longer needed."""

import time
from pathlib import Path

from pyspark import SparkFiles

from starmatch.jobs import refresh
from starmatch.plans.staging import stage_all
from starmatch.queries import updates
from tests.support import count_scratch_rows


def test_staging_cleans_up_shuffle_files_and_restores_config(spark):
    def list_shuffle_files():
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*.data")
        )

    files_before = list_shuffle_files()
    config_before = spark.conf.getAll
    stage_all(spark.range(100).repartition(3), spark.range(50).repartition(2))
    deadline = time.monotonic() + 20
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert spark.conf.getAll == config_before


def test_refresh_retains_only_previous_predictions_while_recomputing(
    spark, odd_tables, tmp_path, monkeypatch
):
    original_concurrently = refresh.concurrently
    rows_before = count_scratch_rows(spark)
    retained_row_counts = []

    def measure_and_run(*args):
        retained_row_counts.append(count_scratch_rows(spark) - rows_before)
        return original_concurrently(*args)

    monkeypatch.setattr(refresh, "concurrently", measure_and_run)
    predictions_df = updates.refresh_item_cf_predictions(spark, odd_tables, tmp_path)
    assert retained_row_counts == [predictions_df.count()]
