"""Tests comparing hard negative mining with a brute-force search over all anchor-candidate pairs."""

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmatch.llm import hard_negatives, queries
from starmatch.llm.hard_negatives import MiningParams, mine_hard_negatives
from starmatch.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    ScoreBands,
    LabeledVectors,
    compute_angular_bounds,
    fit_centroids,
    search_top_k,
)
from starmatch.plans.staging import literal_table
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_rows_equal,
    get_physical_plan,
    to_tuples,
)

SMALL_TILE_PARAMS = MiningParams(
    cluster_anchors=3, tile_anchors=16, tile_candidates=100
)


def make_embeddings_df(spark, rows, label_type="INT"):
    return literal_table(
        spark, rows, f"vec_id BIGINT, embedding ARRAY<DOUBLE>, label {label_type}"
    )


def brute_force_hard_negatives(rows, is_anchor, params=MiningParams()):
    points = [
        (vec_id, [math.floor(params.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    low, high = params.band_percent
    for anchor_id, vector, label in (point for point in points if is_anchor(point[0])):
        ranked = sorted(
            (-sum(a * b for a, b in zip(vector, x)), other_id, other_label)
            for other_id, x, other_label in points
        )
        positives = [
            (other_id, -score)
            for score, other_id, other_label in ranked
            if other_label == label and other_id != anchor_id
        ]
        for positive_id, positive_score in positives[: params.positives]:
            negatives = [
                row
                for row in ranked
                if row[2] != label
                and low * positive_score <= -100 * row[0] <= high * positive_score
            ]
            for rank, (score, negative_id, _) in enumerate(
                negatives[: params.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, -score


def make_points(vectors, labels=None):
    ids = np.arange(len(vectors))
    return LabeledVectors.of(
        ids, ids % 2 if labels is None else labels, np.asarray(vectors, np.int64)
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    seed=st.integers(0, 2**32),
    dim=st.integers(1, 5),
    max_abs=st.sampled_from([1, 3, 200]),
    same_label=st.booleans(),
)
def test_search_finds_top_k_per_band_with_ties_zero_and_opposite_vectors(
    seed, dim, max_abs, same_label
):
    rng = np.random.default_rng(seed)
    candidates = make_points(rng.integers(-max_abs, max_abs + 1, (300, dim)))
    members = candidates.take(rng.choice(300, rng.integers(1, 5), replace=False))
    scores = members.vectors @ candidates.vectors.T
    assert (
        members.lengths[:, None] * compute_angular_bounds(members, candidates) >= scores
    ).all()

    bands = ScoreBands(
        rng.integers(0, len(members.ids), 6),
        *rng.choice([LOWEST, HIGHEST, *scores[0, :6]], (2, 6)),
    )
    expected = []
    for band, (member, low, high) in enumerate(zip(*bands)):
        is_eligible = ((candidates.labels == members.labels[member]) == same_label) & (
            candidates.ids != members.ids[member]
        )
        in_band = np.flatnonzero(
            is_eligible & (low <= scores[member]) & (scores[member] <= high)
        )
        expected += [
            (band, candidate, -score)
            for score, candidate in sorted(zip(-scores[member, in_band], in_band))[:3]
        ]
    assert (
        list(zip(*search_top_k(members, bands, candidates, 3, same_label)[:3]))
        == expected
    )


def test_search_terminates_early_on_clustered_data():
    rng = np.random.default_rng(3)
    candidates = make_points(
        rng.normal(0, 50, (40, 32))[rng.integers(0, 40, 8_000)]
        + rng.normal(0, 8, (8_000, 32))
    )
    anchors = candidates.take(np.arange(800))
    dot_product_count = 0
    clusters = (anchors.vectors @ fit_centroids(anchors.vectors, 120).T).argmax(axis=1)
    for cluster in np.unique(clusters):
        members = anchors.take(clusters == cluster)
        bands = ScoreBands(
            np.arange(len(members.ids)),
            *np.tile([[LOWEST], [HIGHEST]], len(members.ids)),
        )
        dot_product_count += search_top_k(
            members, bands, candidates, 5, same_label=True
        ).products
    assert dot_product_count < 0.1 * 800 * 8_000


def test_scores_beyond_float_precision_are_exact_or_raise_overflow():
    def get_top_scores(magnitude):
        candidates = make_points(
            [[magnitude, 1], [magnitude, 2], [magnitude, 3]], np.zeros(3)
        )
        return search_top_k(
            candidates.take([0]),
            ScoreBands(*np.array([[0], [LOWEST], [HIGHEST]])),
            candidates,
            2,
            True,
        ).score

    assert get_top_scores(2**30).tolist() == [2**60 + 3, 2**60 + 2]
    with pytest.raises(OverflowError):
        get_top_scores(2**32)


def test_tile_size_stays_bounded_with_skewed_labels_and_vectors(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_search_tile = hard_negatives._search_tile
    vectors = rng.normal(0, 0.3, (900, 6))
    labels = rng.integers(0, 30, 900)
    vectors[rng.random(900) < 1 / 3], labels[rng.random(900) < 1 / 3] = vectors[0], 0
    rows = [
        (index - 100, *row)
        for index, row in enumerate(zip(vectors.tolist(), map(str, labels)))
    ]

    def search_tile_with_size_limit(anchors, candidates, *args):
        if len(anchors) > 60 or len(candidates) > 150:
            raise MemoryError(
                f"A tile of {len(anchors)} anchors and {len(candidates)} candidates"
            )
        return original_search_tile(anchors, candidates, *args)

    monkeypatch.setattr(hard_negatives, "_search_tile", search_tile_with_size_limit)
    params = replace(
        SMALL_TILE_PARAMS, positives=2, negatives=4, band_percent=(30, 100), scale=16
    )
    triples = mine_hard_negatives(
        make_embeddings_df(spark, rows, "STRING"), F.col("vec_id") % 9 == 0, params
    )
    assert_rows_equal(
        triples,
        brute_force_hard_negatives(rows, lambda vec_id: vec_id % 9 == 0, params),
    )


def test_handles_invalid_rows_duplicates_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1.0, 0.0], 0),
        (2, [1.0, 1.0], 0),
        (3, [0.5], 1),
        (4, [0.75, 0.0, 0.25], 1),
        (5, [0.0, 0.0], 0),
    ]
    valid_rows += [
        (6, [-1.0, 0.0], 0),
        (7, [], 1),
        (8, [0.75, 9.0], 2),
        (9, [0.625] * 30_000, 3),
    ]
    dropped_rows = [
        (None, [0.9, 0.0], 1),
        (10, None, 1),
        (11, [0.9, None], 1),
        (12, [math.nan, 0.0], 0),
    ]
    dropped_rows += [
        (13, [math.inf, 0.0], 0),
        (14, [0.9, 0.0], None),
        valid_rows[2],
        (2, [2.0, 1.0], 0),
    ]
    colliding_columns = dict.fromkeys(
        ["id", "vector", "pool", "rank", "is_anchor", "anchor_id"], F.lit("mine")
    )
    triples = mine_hard_negatives(
        make_embeddings_df(spark, valid_rows + dropped_rows).withColumns(
            colliding_columns
        ),
        F.lit(True),
    )
    assert_rows_equal(triples, brute_force_hard_negatives(valid_rows, lambda _: True))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 0), (3, [1.0], 0)], [(2, [1.0], 0)]],
    ids=["no", "no anchor", "one"],
)
def test_returns_no_triples_for_too_few_rows(spark, rows):
    triples = mine_hard_negatives(make_embeddings_df(spark, rows), F.col("vec_id") == 2)
    assert triples.isEmpty() and len(triples.columns) == 6


def test_sample_embeddings_match_brute_force_without_cross_joins(
    spark, sample_tables, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(get_physical_plan(writer._df)),
            write_parquet(writer, path),
        ),
    )
    rows = to_tuples(pq.read_table(f"{sample_tables}/embeddings.parquet"))
    expected = list(brute_force_hard_negatives(rows, lambda vec_id: vec_id % 10 == 3))
    assert len(expected) > 500
    assert_rows_equal(
        queries.training_triples(spark, sample_tables, "vec_id % 10 = 3"), expected
    )
    assert plans and not UNSCALABLE_PLAN_PATTERN.search("".join(plans))
