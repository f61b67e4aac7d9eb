"""Test that the approximate profiling queries stay within their documented error bounds."""

from collections import Counter

import pytest

from starmatch.queries import ratings, shared_sql
from tests.support import run_sql, to_tuples

_NON_NULL_PAIRS_SQL = "SELECT user_id, business_id FROM ratings WHERE user_id IS NOT NULL AND business_id IS NOT NULL"


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def count_by_user_and_business(pairs):
    return dict(zip(("user", "business"), map(Counter, zip(*pairs))))


def test_matrix_shape(spark, tables):
    pairs = to_tuples(run_sql(tables, _NON_NULL_PAIRS_SQL))
    row_count, user_count, business_count, pair_count, density = (
        ratings.approx_matrix_shape(spark, tables).first()
    )
    assert row_count == len(pairs) and density == pytest.approx(
        pair_count / (user_count * business_count)
    )
    exact_counts = [
        *map(len, count_by_user_and_business(pairs).values()),
        len(set(pairs)),
    ]
    assert [user_count, business_count, pair_count] == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_activity_quantiles(spark, tables):
    degrees = count_by_user_and_business(
        row[:2] for row in to_tuples(run_sql(tables, shared_sql.CURRENT_RATINGS))
    )
    rows = to_tuples(ratings.approx_activity_quantiles(spark, tables))
    assert sorted(row[:2] for row in rows) == [
        (side, pct) for side in sorted(degrees) for pct in (10, 50, 90, 99)
    ]
    for side, percentile, count, activity in rows:
        ranks = [
            rank
            for rank, degree in enumerate(sorted(degrees[side].values()), 1)
            if degree == activity
        ]
        assert count == len(degrees[side])
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_heavy_hitters(spark, tables):
    pairs = to_tuples(run_sql(tables, _NON_NULL_PAIRS_SQL))
    expected = [
        (side, entity, count)
        for side, counts in count_by_user_and_business(pairs).items()
        for entity, count in counts.items()
        if count * 1000 >= len(pairs)
    ]
    assert sorted(
        to_tuples(ratings.approx_heavy_raters_and_businesses(spark, tables))
    ) == sorted(expected)
