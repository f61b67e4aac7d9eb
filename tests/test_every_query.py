"""Tests for invariants that every query must satisfy."""

import pytest
from pyspark.sql import DataFrameWriter

from starmatch.queries.catalog import all_queries
from tests import made_up_tables
from tests.exact_queries import EXACT_QUERIES
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_matches_sql,
    configured,
    get_physical_plan,
    to_tuples,
)

parametrize_queries = pytest.mark.parametrize(
    "query", all_queries().values(), ids=list(all_queries())
)


@pytest.fixture(scope="module")
def requests_only(tmp_path_factory):
    tables = {
        "rating_requests": [(1, "u", "b", None), (2, None, None, 9.0)],
        "request_lines": [(5, "u,b")],
    }
    return made_up_tables.write(tmp_path_factory.mktemp("requests_only"), tables)


@parametrize_queries
@pytest.mark.usefixtures("as_if_skewed")
def test_edge_case_rows_with_skew_handling(
    spark, odd_tables, monkeypatch, side_by_side, query
):
    """Check that plans are scalable, no config, streams or caches leak, and exact queries match their reference SQL."""
    original_write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, path):
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(writer._df))
        original_write_parquet(writer, path)

    def check_query(query_fn):
        result_df = query_fn(spark, odd_tables)
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))
        assert (
            assert_matches_sql(result_df, odd_tables, EXACT_QUERIES[query_fn])
            if query_fn in EXACT_QUERIES
            else to_tuples(result_df)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        config_before = spark.conf.getAll
        side_by_side(check_query, query)
        assert spark.conf.getAll == config_before
    assert (
        not spark.streams.active
        and spark._jsparkSession.sharedState().cacheManager().isEmpty()
    )
