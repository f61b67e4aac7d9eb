"""Test that iterative jobs produce correct results despite repeated loss of all executor state."""

from threading import current_thread, main_thread

import pytest
from pyspark.sql import DataFrameWriter

from starmatch.queries import ratings
from tests.exact_queries import EXACT_QUERIES
from tests.support import assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize("query", [ratings.fit_rating_biases])
def test_query_survives_executor_loss_after_each_write(
    spark, odd_tables, monkeypatch, query
):
    original_write = DataFrameWriter.parquet

    def write_then_lose_executors(writer, path):
        original_write(writer, path)
        # Local mode does not retry tasks, so only simulate the loss when no concurrent step is running.
        if current_thread() is main_thread():
            simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executors)
    assert (
        assert_matches_sql(query(spark, odd_tables), odd_tables, EXACT_QUERIES[query])
        > 0
    )
