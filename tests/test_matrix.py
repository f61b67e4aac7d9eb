"""Tests for the rating matrix: ID encoding, per-entity totals and the volume of data staged to build it."""

import pytest

from starmatch.operators.matrix import RatingMatrix
from starmatch.operators.ratings import (
    BUSINESS,
    USER,
    get_current_ratings,
    compute_side_totals,
)
from starmatch.queries.inputs import Inputs
from tests.support import (
    FORCE_SKEW_CONFIG,
    assert_rows_equal,
    configured,
    make_ratings_df,
    count_staged_rows,
    to_tuples,
)


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SKEW_CONFIG], ids=["whole ids", "hot ids in shards"]
)
def test_matrix_stages_ratings_once_and_encodes_ids_in_sorted_order(
    spark, odd_tables, settings
):
    ratings_df = Inputs(spark, odd_tables).ratings
    current_df = get_current_ratings(ratings_df)
    totals_by_side = {
        side: compute_side_totals(current_df, side) for side in (USER, BUSINESS)
    }

    def build_and_verify_matrix():
        matrix = RatingMatrix.build(ratings_df)
        for side, totals_df in totals_by_side.items():
            entities = sorted(to_tuples(matrix.entities(side)))
            assert_rows_equal([row[:-1] for row in entities], to_tuples(totals_df))
            assert [row[-1] for row in entities] == sorted(
                {row[-1] for row in entities}
            )
        cells_df = matrix.decode_cells(matrix.cells)
        expected_df = current_df.join(totals_by_side[USER], USER.id).join(
            totals_by_side[BUSINESS], BUSINESS.id
        )
        assert_rows_equal(cells_df, to_tuples(expected_df.select(*cells_df.columns)))

    with configured(spark, settings):
        staged_row_count = count_staged_rows(spark, build_and_verify_matrix)
    assert staged_row_count < 2 * current_df.count() + sum(
        df.count() for df in totals_by_side.values()
    )


def test_ids_spanning_multiple_partitions_get_one_index_and_complete_totals(spark):
    rows = [(f"u{i:03d}", "hot", 1.0 + i % 5) for i in range(300)] * 2
    rows += [("keen", f"b{i:03d}", 1.0 + i % 4) for i in range(400)]
    ratings_df = make_ratings_df(
        spark, [*rows, ("keen", "hot", 2.0), ("keen", "hot", 5.0), ("é", "hot\0", 3.0)]
    )
    with configured(spark, {"spark.starmatch.taskRows": 500}):
        matrix = RatingMatrix.build(ratings_df)
    current_df = get_current_ratings(ratings_df)
    cells_df = matrix.decode_cells(matrix.cells)
    expected_df = current_df.join(compute_side_totals(current_df, USER), USER.id).join(
        compute_side_totals(current_df, BUSINESS), BUSINESS.id
    )
    assert_rows_equal(cells_df, to_tuples(expected_df.select(*cells_df.columns)))
    rows_per_file_df = (
        matrix.cells.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(count for _, count in to_tuples(rows_per_file_df)) < 200
