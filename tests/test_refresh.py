"""Test that incremental refreshes write only changed rows and are idempotent."""

import pytest

from starmatch.queries import updates
from starmatch.sources.store import VersionedFolder
from tests import made_up_tables
from tests.exact_queries import EXACT_QUERIES
from tests.support import assert_matches_sql, assert_rows_equal, to_tuples


@pytest.fixture(scope="module")
def small_feed_tables(tmp_path_factory):
    ratings = [
        ("walker02", "chain00", 1.0),
        ("walker03", "chain00", 5.0),
        ("walker09", "lonely", 2.0),
    ]
    ratings += [("walker10", "lonely", 2.0), ("u21", "all fives", 1.0)]
    feed = [
        (event_id, *rating, made_up_tables.START_TIME, made_up_tables.START_TIME)
        for event_id, rating in enumerate(ratings)
    ]
    tables = made_up_tables.generate_edge_case_rows() | {"rating_feed": feed}
    return made_up_tables.write(tmp_path_factory.mktemp("small_feed"), tables)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (updates.merge_rating_feed, ""),
        (updates.refresh_similar_businesses, "pairs"),
        (updates.refresh_gated_similarity, ""),
        (updates.refresh_item_cf_predictions, ""),
    ],
)
def test_incremental_refresh_writes_few_rows_and_matches_full_recompute(
    spark, small_feed_tables, tmp_path, query, table
):
    row_count = assert_matches_sql(
        query(spark, small_feed_tables, tmp_path),
        small_feed_tables,
        EXACT_QUERIES[query],
    )
    assert (
        0
        < spark.read.parquet(VersionedFolder(spark, tmp_path / table).current()).count()
        < row_count / 2
    )


def test_merge_rating_feed_is_idempotent(spark, odd_tables, tmp_path):
    first_run = to_tuples(updates.merge_rating_feed(spark, odd_tables, tmp_path))
    expected = [
        (user, business, stars, stars, "unchanged")
        for user, business, _, stars, _ in first_run
    ]
    assert_rows_equal(updates.merge_rating_feed(spark, odd_tables, tmp_path), expected)


def test_merge_business_profiles_preserves_values_on_rerun(spark, odd_tables, tmp_path):
    first_run = to_tuples(updates.merge_business_profiles(spark, odd_tables, tmp_path))
    expected = [
        (business, action.replace("inserted", "replaced"), *values)
        for business, action, *values in first_run
    ]
    assert_rows_equal(
        updates.merge_business_profiles(spark, odd_tables, tmp_path), expected
    )
