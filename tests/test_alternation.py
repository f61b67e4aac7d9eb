"""Tests that block-partitioned ratings aggregate to complete sums without shuffling the ratings."""

from pyspark.sql import functions as F

from starmatch.operators.alternation import RatingBlocks
from starmatch.operators.ratings import BUSINESS, USER
from starmatch.queries.inputs import Inputs
from tests.support import (
    FORCE_SKEW_CONFIG,
    assert_rows_equal,
    configured,
    get_final_plan,
    get_physical_plan,
    to_tuples,
)


def test_totals_are_complete_and_merge_partial_sums_only_for_hot_businesses(
    spark, odd_tables
):
    matrix = Inputs(spark, odd_tables).matrix()
    users_df = matrix.users.select(USER.no, USER.degree)
    degree_sum = F.sum(USER.degree)
    expected = to_tuples(matrix.cells.groupBy(BUSINESS.no).agg(degree_sum))
    for settings in ({}, FORCE_SKEW_CONFIG):
        with configured(spark, settings), RatingBlocks(matrix) as blocks:
            totals_df = blocks.totals(BUSINESS, users_df, [degree_sum])
            assert (
                "Exchange hashpartitioning"
                not in get_final_plan(totals_df).split("InMemoryTableScan")[0]
            )
            assert (
                "Exchange hashpartitioning(business_no" in get_physical_plan(totals_df)
            ) == bool(settings)
            assert_rows_equal(totals_df, expected)
